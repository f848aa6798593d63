"""Payment feed queries.

Payments are allow-listed on ``rails``, split on ``currency`` (GBP or USD,
case-sensitive), converted from USD to GBP at a fixed rate, routed by rails
and totalled per paying account (``fromAccount``): the balance store holds
the money each account has sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators import reports, stages
from feedledger.plans import daybook, feeds, trails
from feedledger.sources.settings import DEFAULT_PROFILE
from feedledger.specs import PAYMENTS


def payments_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed payment rows, one per feed row, written as a table."""
    return feeds.decode(spark, root, PAYMENTS)


def payments_dispositions(spark: SparkSession, root: str) -> DataFrame:
    """seq and the disposition of every payment record."""
    return feeds.dispositions(spark, root, PAYMENTS)


def payments_supported(spark: SparkSession, root: str) -> DataFrame:
    """Decoded payments on supported rails."""
    return feeds.supported(spark, root, PAYMENTS)


def payments_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Supported payments labelled with their currency branch."""
    return feeds.by_branch(spark, root, PAYMENTS)


def payments_converted(spark: SparkSession, root: str) -> DataFrame:
    """USD-branch payments converted to GBP."""
    return feeds.adjusted_branch(spark, root, PAYMENTS)


def payments_merged(spark: SparkSession, root: str) -> DataFrame:
    """GBP payments and converted USD payments as one stream."""
    return feeds.merged(spark, root, PAYMENTS)


def payments_routed(spark: SparkSession, root: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Merged payments with their destination topic."""
    return feeds.routed(spark, root, PAYMENTS, profile)


def payments_rekeyed(spark: SparkSession, root: str) -> DataFrame:
    """seq, paying account and adjusted amount."""
    return feeds.rekeyed(spark, root, PAYMENTS)


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Money sent per paying account, written as the balance store."""
    return feeds.key_totals(spark, root, PAYMENTS)


def payments_destination_totals(spark: SparkSession, root: str) -> DataFrame:
    """Record count and amount total per payment destination topic."""
    return feeds.destination_totals(spark, root, PAYMENTS)


def running_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each account's total after every payment, in landing order."""
    return feeds.running_totals(spark, root, PAYMENTS)


def payments_encode(spark: SparkSession, root: str) -> DataFrame:
    """Merged payments as keyed JSON records."""
    return feeds.encoded(spark, root, PAYMENTS)


def payments_publish(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments published as records keyed by payment id."""
    return feeds.publish(spark, root, PAYMENTS)


def payments_readback(spark: SparkSession, root: str, topic: str = "rails-foo-topic") -> DataFrame:
    """One routed payment destination, read back and decoded."""
    return feeds.readback(spark, root, PAYMENTS, topic)


def payments_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid payment records with the first failed check."""
    return feeds.quarantine(spark, root, PAYMENTS)


def payments_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Nothing lost or invented between dispositions, routing and totals."""
    return feeds.conservation(spark, root, PAYMENTS)


def payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Batch run of the payment feed; returns the routed records."""
    return feeds.job(spark, root, PAYMENTS)


def payments_resume_routing(spark: SparkSession, root: str) -> DataFrame:
    """Routed payments from the consumer group's committed offsets on."""
    return feeds.resumed_routing(spark, root, PAYMENTS)


def balances_resume(spark: SparkSession, root: str) -> DataFrame:
    """Balances restored from the change log plus newer payments."""
    return feeds.resumed_key_totals(spark, root, PAYMENTS)


def balance_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each balance request answered from the kept balances."""
    return feeds.lookup(spark, root, PAYMENTS)


def balance_lookup_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each balance request answered as of its request time."""
    return feeds.lookup_as_of(spark, root, PAYMENTS)


def repeated_payment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Accepted payment ids delivered more than once."""
    return feeds.repeated_ids(spark, root, PAYMENTS)


def usd_conversion_summary(spark: SparkSession, root: str) -> DataFrame:
    """USD received and GBP produced per destination topic."""
    frame = feeds.classified(spark, root, PAYMENTS, DEFAULT_PROFILE)
    return reports.conversion_summary(frame, PAYMENTS)


def payee_only_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that receive accepted payments but never send one."""
    frame = feeds.classified(spark, root, PAYMENTS)
    return reports.payee_only(stages.merged(frame, PAYMENTS))


def top_senders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k accounts that sent the most money."""
    return feeds.top_keys(spark, root, PAYMENTS, k)


def distinct_senders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paying accounts per destination topic."""
    return feeds.distinct_senders(spark, root, PAYMENTS)


def balance_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the per-account totals."""
    return feeds.total_quantiles(spark, root, PAYMENTS)


def heavy_senders_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Accounts behind more than ``share`` of accepted payments."""
    return feeds.heavy_keys(spark, root, PAYMENTS, share)


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    """Daily opening, sent, received and closing amounts of each account."""
    return reports.account_statements(feeds.classified(spark, root, PAYMENTS))


def money_trail(spark: SparkSession, root: str, source: str = "AC0000000007") -> DataFrame:
    """Every account that money sent by ``source`` can have reached."""
    sent = F.col("fromAccount").isNotNull() & F.col("toAccount").isNotNull() & (F.col("amount") > 0)
    paid = payments_merged(spark, root).where(sent).select("seq", F.col("fromAccount").alias("payer"), F.col("toAccount").alias("payee"))
    return trails.money_trail(feeds.keep(spark, paid, "paid"), source)


def balance_lookup_from_daybook(spark: SparkSession, root: str) -> DataFrame:
    """Each balance request answered as of its request time from stored daily sums."""
    return daybook.answers(spark, root, PAYMENTS)


def weekly_senders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paying accounts of the last seven days, by topic and day."""
    seen = daybook.distinct_keys(spark, daybook.filled(spark, root, PAYMENTS))
    return seen.withColumnRenamed("distinct_keys", "distinct_senders")
