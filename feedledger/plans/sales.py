"""Sales feed queries.

Sales are allow-listed on ``dataStore``, split on the upper-cased
``salesType`` (CASH or CARD) while keeping its spelling, net of a rounded
card fee on the card branch, routed by data store and totalled per raw
sales type: ``CARD`` and ``card`` pay the same fee but keep two totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedledger.operators import reports
from feedledger.plans import daybook, feeds, stores
from feedledger.session import work_folder
from feedledger.sources.settings import DEFAULT_PROFILE
from feedledger.specs import SALES


def sales_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed sale rows, one per feed row, written as a table."""
    return feeds.decode(spark, root, SALES)


def sales_dispositions(spark: SparkSession, root: str) -> DataFrame:
    """seq and the disposition of every sales record."""
    return feeds.dispositions(spark, root, SALES)


def sales_supported(spark: SparkSession, root: str) -> DataFrame:
    """Decoded sales for supported data stores."""
    return feeds.supported(spark, root, SALES)


def sales_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Supported sales labelled with their sales-type branch."""
    return feeds.by_branch(spark, root, SALES)


def sales_net_of_fee(spark: SparkSession, root: str) -> DataFrame:
    """Card-branch sales net of the rounded card fee."""
    return feeds.adjusted_branch(spark, root, SALES)


def sales_merged(spark: SparkSession, root: str) -> DataFrame:
    """Cash sales and net card sales as one stream."""
    return feeds.merged(spark, root, SALES)


def sales_routed(spark: SparkSession, root: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Merged sales with their destination topic."""
    return feeds.routed(spark, root, SALES, profile)


def sales_rekeyed(spark: SparkSession, root: str) -> DataFrame:
    """seq, raw sales type and net amount."""
    return feeds.rekeyed(spark, root, SALES)


def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per raw sales type, written as the totalAmount store."""
    return feeds.key_totals(spark, root, SALES)


def sales_destination_totals(spark: SparkSession, root: str) -> DataFrame:
    """Record count and net total per sales destination topic."""
    return feeds.destination_totals(spark, root, SALES)


def running_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each sales type's total after every sale, in landing order."""
    return feeds.running_totals(spark, root, SALES)


def sales_encode(spark: SparkSession, root: str) -> DataFrame:
    """Merged sales as keyed JSON records."""
    return feeds.encoded(spark, root, SALES)


def sales_publish(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales published as records keyed by event id."""
    return feeds.publish(spark, root, SALES)


def sales_readback(spark: SparkSession, root: str, topic: str = "db-store-topic") -> DataFrame:
    """One routed sales destination, read back and decoded."""
    return feeds.readback(spark, root, SALES, topic)


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid sales records with the first failed check."""
    return feeds.quarantine(spark, root, SALES)


def sales_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Nothing lost or invented between dispositions, routing and totals."""
    return feeds.conservation(spark, root, SALES)


def sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Batch run of the sales feed; returns the routed records."""
    return feeds.job(spark, root, SALES)


def sales_resume_routing(spark: SparkSession, root: str) -> DataFrame:
    """Routed sales from the consumer group's committed offsets on."""
    return feeds.resumed_routing(spark, root, SALES)


def sales_totals_resume(spark: SparkSession, root: str) -> DataFrame:
    """Sales totals restored from the change log plus newer sales."""
    return feeds.resumed_key_totals(spark, root, SALES)


def sales_total_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each sales-total request answered from the kept totals."""
    return feeds.lookup(spark, root, SALES)


def sales_total_lookup_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each sales-total request answered as of its request time."""
    return feeds.lookup_as_of(spark, root, SALES)


def repeated_sale_ids(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sale event ids delivered more than once."""
    return feeds.repeated_ids(spark, root, SALES)


def card_fee_ties(spark: SparkSession, root: str) -> DataFrame:
    """Card sales whose fee lands exactly on a rounding tie."""
    return reports.fee_ties(feeds.classified(spark, root, SALES), SALES)


def card_fees_collected(spark: SparkSession, root: str) -> DataFrame:
    """Card fees, gross and net per destination topic and raw sales type."""
    frame = feeds.classified(spark, root, SALES, DEFAULT_PROFILE)
    return reports.fees_collected(frame, SALES)


def sales_store_load(spark: SparkSession, root: str) -> DataFrame:
    """Store tables after a load of all routed sales, one row per event."""
    return stores.load_stores(spark, sales_routed(spark, root), SALES, work_folder(spark, "sales-stores"))


def sales_total_lookup_from_daybook(spark: SparkSession, root: str) -> DataFrame:
    """Each sales-total request answered as of its request time from stored daily sums."""
    return daybook.answers(spark, root, SALES)
