"""Running totals and stage counts kept by streams, one micro-batch after another."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedledger.operators import audit, stages, totals
from feedledger.plans.feeds import keep, key_name
from feedledger.specs import FeedSpec
from feedledger.streaming.batches import BatchTables
from feedledger.streaming.feeds import Trigger

#: Stands before every landing sequence number.
BEFORE_ALL = -(1 << 62)
COUNTS_SCHEMA = "stage string, records bigint"
#: Partition of a routing table that holds the invalid records.
REJECTED = "rejected"
RECORDS_SCHEMA = (
    "seq bigint, key string, value string, feed_partition int, feed_offset bigint, raw_key binary, raw_value binary, reason string, topic string"
)


def history_schema(spec: FeedSpec) -> str:
    return f"{key_name(spec)} string, seq bigint, amount bigint, running_total bigint"


def totals_schema(spec: FeedSpec) -> str:
    return f"{key_name(spec)} string, total bigint"


def start_history(stream: DataFrame, spec: FeedSpec, tables: BatchTables, checkpoint_dir: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append each key's running total after every record of a feed stream.

    A batch starts from the totals that the batches before it left.  They enter
    its prefix sums as one more record of each key, ahead of all others, so a hot
    key is spread over tasks here as in a batch run.
    """
    name = key_name(spec)

    def extended(batch: DataFrame, whole: bool) -> Iterator[tuple[str, DataFrame]]:
        spark = batch.sparkSession
        rows = stages.rekeyed(stages.classify(batch, spec), spec, name).where(F.col(name).isNotNull() & F.col("amount").isNotNull())
        rows = keep(spark, rows, f"{spec.name}-batch")
        before = tables.latest(spark, "totals", totals_schema(spec), name)
        carried = before.select(F.lit(BEFORE_ALL).alias("seq"), name, F.col("total").alias("amount"))
        moved = carried.join(rows.select(name).distinct(), name, "left_semi").select(rows.columns)
        ran = totals.running_totals(rows.unionByName(moved), name, "amount", name)
        yield "history", ran.where(F.col("seq") != BEFORE_ALL)
        yield "totals", totals.key_totals(rows.unionByName(carried if whole else moved), name, "amount", name)

    writer = stream.writeStream.foreachBatch(tables.extend(extended)).option("checkpointLocation", checkpoint_dir)
    return trigger.apply(writer).start()


def start_counted_routing(
    stream: DataFrame, spec: FeedSpec, topics: Mapping[str, str], tables: BatchTables, checkpoint_dir: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Route a feed stream, keep its invalid records and count its stages.

    Each record is decoded once: a batch writes routed and invalid records in one
    pass, which also counts them, and one log line makes all of it valid.
    """

    def routed(batch: DataFrame, whole: bool) -> Iterator[tuple[str, DataFrame]]:
        frame, observation = audit.observe_stages(stages.classify(batch, spec, topics), spec)
        yield "records", stages.outcomes(frame, spec, REJECTED)
        counts = observation.get  # filled in by the pass that wrote the records
        yield "counts", batch.sparkSession.createDataFrame([(stage, counts[stage]) for stage in audit.STAGES], COUNTS_SCHEMA)

    writer = stream.writeStream.foreachBatch(tables.extend(routed)).option("checkpointLocation", checkpoint_dir)
    return trigger.apply(writer).start()


def stage_counts(spark: SparkSession, spec: FeedSpec, tables: BatchTables) -> DataFrame:
    """feed, stage and records of all finished micro-batches together."""
    named = spark.createDataFrame([(stage,) for stage in audit.STAGES], "stage string")
    counted = tables.rows(spark, "counts", COUNTS_SCHEMA).groupBy("stage").agg(F.sum("records").alias("records"))
    return named.join(counted, "stage", "left").select(F.lit(spec.name).alias("feed"), "stage", F.coalesce("records", F.lit(0)).alias("records"))


def routed_so_far(spark: SparkSession, tables: BatchTables) -> DataFrame:
    """seq, topic, key and value of the records delivered by finished micro-batches."""
    return tables.rows(spark, "records", RECORDS_SCHEMA).where(F.col("topic") != REJECTED).select("seq", "topic", "key", "value")


def rejected_so_far(spark: SparkSession, tables: BatchTables) -> DataFrame:
    """Invalid records with their raw bytes and the first failed check."""
    rows = tables.rows(spark, "records", RECORDS_SCHEMA).where(F.col("topic") == REJECTED)
    return rows.select("seq", "feed_partition", "feed_offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reason")
