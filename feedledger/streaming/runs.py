"""Runs of the streaming jobs: catch up and stop, or serve lookups live.

A run with an ``availableNow`` trigger processes everything that has landed
and stops; running it again with the same folders resumes from the
checkpoint, which is how a stopped job is restarted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators.totals import lookup_totals
from feedledger.plans.feeds import key_name, topics_for
from feedledger.session import work_folder
from feedledger.sources.settings import DEFAULT_PROFILE
from feedledger.sources.tables import read_table
from feedledger.specs import PAYMENTS, SALES, FeedSpec
from feedledger.streaming import history
from feedledger.streaming.batches import BatchTables
from feedledger.streaming.feeds import (
    FeedSource,
    Trigger,
    hourly_sales,
    read_feed_stream,
    stage_counts_when_done,
    start_hourly_sales,
    start_routing,
    start_totals,
    state_totals,
    table_source,
)


@dataclass(frozen=True)
class StreamFolders:
    """Sink and checkpoint folders of one streaming job; reuse them to resume."""

    base: str

    @property
    def routed(self) -> str:
        return f"{self.base}/routed"

    @property
    def rejects(self) -> str:
        return f"{self.base}/rejects"

    @property
    def changelog(self) -> str:
        return f"{self.base}/changelog"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def totals(self) -> StreamFolders:
        """Folders of the totals kept beside the routing of the same feed."""
        return StreamFolders(f"{self.base}/totals")


def route_until_caught_up(
    spark: SparkSession,
    source: FeedSource,
    spec: FeedSpec,
    topics: dict[str, str],
    folders: StreamFolders,
) -> dict[str, int]:
    """Route everything landed so far, then stop (resuming if run before).
    Returns the stage counts of the records routed in this run."""
    queries = start_routing(
        read_feed_stream(spark, source),
        spec,
        topics,
        folders.routed,
        folders.rejects,
        folders.checkpoint,
    )
    counts = stage_counts_when_done(queries[0], spec)
    queries[1].awaitTermination()
    return counts


def total_until_caught_up(
    spark: SparkSession, source: FeedSource, spec: FeedSpec, folders: StreamFolders
) -> None:
    """Fold everything landed so far into the kept totals, then stop."""
    start_totals(
        read_feed_stream(spark, source), spec, folders.changelog, folders.checkpoint
    ).awaitTermination()


def start_feed(
    spark: SparkSession,
    source: FeedSource,
    spec: FeedSpec,
    topics: dict[str, str],
    folders: StreamFolders,
    interval: str = "10 seconds",
) -> list:
    """Start routing, rejects and kept totals of one feed and leave them
    running on a processing-time trigger; returns the running queries.  They
    resume what catch-up runs with the same folders have done."""
    trigger = Trigger(available_now=False, interval=interval)
    routing = start_routing(
        read_feed_stream(spark, source), spec, topics,
        folders.routed, folders.rejects, folders.checkpoint, trigger,
    )
    totals = start_totals(
        read_feed_stream(spark, source), spec, folders.totals.changelog, folders.totals.checkpoint, trigger,
    )
    return [*routing, totals]


def routed_stream(
    spark: SparkSession, root: str, spec: FeedSpec, profile: str = DEFAULT_PROFILE
) -> DataFrame:
    """Route a feed table as a stream into new folders; return what it delivered."""
    return history.routed_so_far(spark, counted_stream(spark, root, spec, profile))


def totals_stream(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """Keep a feed table's totals as a stream in new folders; return them."""
    folders = StreamFolders(work_folder(spark, f"{spec.name}-totals-stream"))
    total_until_caught_up(spark, table_source(root, spec), spec, folders)
    return state_totals(spark, folders.checkpoint, key_name(spec))


def history_stream(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """Append a feed table's running totals as a stream; return the history."""
    folders = StreamFolders(work_folder(spark, f"{spec.name}-history-stream"))
    tables = BatchTables(f"{folders.base}/tables")
    history.start_history(read_feed_stream(spark, table_source(root, spec)), spec, tables, folders.checkpoint).awaitTermination()
    return tables.rows(spark, "history", history.history_schema(spec))


def counted_stream(spark: SparkSession, root: str, spec: FeedSpec, profile: str = DEFAULT_PROFILE) -> BatchTables:
    """Route a feed table as a stream that counts its stages; return its tables."""
    topics = topics_for(spark, root, profile)
    folders = StreamFolders(work_folder(spark, f"{spec.name}-counted-stream"))
    tables = BatchTables(f"{folders.base}/tables")
    source = read_feed_stream(spark, table_source(root, spec))
    history.start_counted_routing(source, spec, topics, tables, folders.checkpoint).awaitTermination()
    return tables


def live_lookup(
    spark: SparkSession, root: str, spec: FeedSpec = PAYMENTS, interval: str = "1 second"
) -> DataFrame:
    """Answer lookup requests against the totals of a running stream.

    The totals stream runs on a processing-time trigger; once it has caught
    up with the landed feed, the requests are answered from its aggregation
    state as of the last finished micro-batch and the answers written, all while
    the stream is still running; then the stream is stopped.  Returns the
    written answers.
    """
    folders = StreamFolders(work_folder(spark, f"{spec.name}-live"))
    query = start_totals(
        read_feed_stream(spark, table_source(root, spec)),
        spec,
        folders.changelog,
        folders.checkpoint,
        Trigger(available_now=False, interval=interval),
    )
    answers_dir = f"{folders.base}/answers"
    try:
        query.processAllAvailable()
        requests = read_table(spark, root, "lookup_requests").where(
            F.col("store") == F.lit(spec.store)
        )
        totals = state_totals(spark, folders.checkpoint, key_name(spec))
        lookup_totals(requests, totals, key_name(spec)).write.parquet(answers_dir)
    finally:
        query.stop()
    return spark.read.parquet(answers_dir)


def payments_stream(spark: SparkSession, root: str) -> DataFrame:
    """Payments routed by a stream."""
    return routed_stream(spark, root, PAYMENTS)


def sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sales routed by a stream."""
    return routed_stream(spark, root, SALES)


def balances_stream(spark: SparkSession, root: str) -> DataFrame:
    """Money sent per account, kept by a stream."""
    return totals_stream(spark, root, PAYMENTS)


def sales_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per type, kept by a stream."""
    return totals_stream(spark, root, SALES)


def live_sales_total_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Requests for sales totals answered while the totals stream runs."""
    return live_lookup(spark, root, SALES)


def running_balances_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each account's total after every payment, appended by a stream."""
    return history_stream(spark, root, PAYMENTS)


def stage_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stage counts of both feeds, kept by the streams that route them."""
    payments, sales = (history.stage_counts(spark, spec, counted_stream(spark, root, spec)) for spec in (PAYMENTS, SALES))
    return payments.unionByName(sales)


def hourly_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sales per store and type, kept by a stream."""
    checkpoint = StreamFolders(work_folder(spark, "hourly-sales-stream")).checkpoint
    start_hourly_sales(read_feed_stream(spark, table_source(root, SALES)), SALES, checkpoint).awaitTermination()
    return hourly_sales(spark, checkpoint)
