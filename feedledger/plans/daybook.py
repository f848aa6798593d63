"""A daybook of a feed: what each key moved and when, stored as records land.

Every run adds one part, made only of records that landed since the last one:
amounts by key and moment, their sums by day, and a sketch of each day's keys.
All three can be merged, so questions about any time are answered from what is
stored, late records included, without decoding the feed again.  A part counts
once its end offsets are logged, which is the last thing a run does.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators import stages, totals
from feedledger.operators.changelog import feed_end_offsets, records_from
from feedledger.plans import feeds
from feedledger.session import work_folder
from feedledger.sources.settings import DEFAULT_PROFILE
from feedledger.sources.tables import read_feed, read_if_written
from feedledger.specs import FeedSpec

LOG_SCHEMA = "part bigint, topic string, feed_partition int, end_offset bigint"
SCHEMAS = {
    "moments": "topic string, key string, record_ts timestamp, amount decimal(30,0), part bigint, day date",
    "days": "topic string, key string, day date, amount decimal(38,0), part bigint",
    "keys": "topic string, day date, sketch binary, part bigint",
}
#: Sketches have two to this power registers: a standard error below 1 %.
SKETCH_BITS = 14


def _utc_day(stamp: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(stamp) / 86400).cast("int"))


def _log(spark: SparkSession, path: str) -> DataFrame:
    return read_if_written(spark, f"{path}/log", LOG_SCHEMA)


def _stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Rows of ``table`` from all finished parts."""
    rows = read_if_written(spark, f"{path}/{table}", SCHEMAS[table])
    return rows.join(_log(spark, path).select("part").distinct(), "part", "left_semi")


def add_part(
    spark: SparkSession,
    root: str,
    spec: FeedSpec,
    path: str,
    profile: str = DEFAULT_PROFILE,
    until_offset: int | None = None,
) -> None:
    """Add the records that landed since the last part to the daybook under ``path``.

    With ``until_offset`` only records below it are taken.  Rows without a key
    are left out; keys whose amounts are all null count as seen, without a sum.
    """
    topics = feeds.topics_for(spark, root, profile)
    feed = read_feed(spark, root, spec)
    if until_offset is not None:
        feed = feed.where(F.col("feed_offset") < until_offset)
    read = _log(spark, path).groupBy("topic", "feed_partition").agg(F.max("end_offset").alias("start_offset"))
    new = records_from(feed, feeds.keep(spark, read, "start-offsets"))
    ends = feeds.keep(spark, feed_end_offsets(new), "end-offsets")

    part = time.time_ns()
    rows = stages.accepted(stages.classify(new, spec, topics)).where(F.col(spec.total_field).isNotNull())
    amount = F.sum(F.col(f"adj_{spec.amount_field}").cast("decimal(20,0)")).alias("amount")
    moments = rows.groupBy("topic", F.col(spec.total_field).alias("key"), "record_ts").agg(amount)
    # rebalancing gives each day files of a sensible size: busy days are split, quiet ones share a task
    dated = moments.withColumn("day", _utc_day("record_ts")).hint("rebalance", F.col("day"))
    dated.write.partitionBy("day").parquet(f"{path}/moments/part={part}")

    added = read_if_written(spark, f"{path}/moments", SCHEMAS["moments"]).where(F.col("part") == part)
    days = added.groupBy("topic", "key", "day").agg(F.sum("amount").cast("decimal(38,0)").alias("amount"))
    days = feeds.keep(spark, days, "days", f"{path}/days/part={part}")
    # sketches skip empty texts, which are keys like any other, so each key gets a mark in front
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "key"), F.lit(SKETCH_BITS)).alias("sketch")
    days.groupBy("topic", "day").agg(sketch).write.parquet(f"{path}/keys/part={part}")
    ends.select(F.lit(part).alias("part"), "*").coalesce(1).write.mode("append").parquet(f"{path}/log")


def lookup_as_of(spark: SparkSession, requests: DataFrame, path: str) -> DataFrame:
    """Answer each request with its key's total over records stamped at or
    before the request time.

    Single moments are read only for the days on which something was asked;
    every other day lies wholly before or after each request, so its sum will do.
    """
    asked = [r["day"] for r in requests.select(_utc_day("requested_at").alias("day")).distinct().collect()]  # calendar days
    moments = _stored(spark, path, "moments").where(F.col("day").isin(asked)).select("key", "record_ts", "amount")
    midnight = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400).alias("record_ts")
    days = _stored(spark, path, "days").where(~F.col("day").isin(asked)).select("key", midnight, "amount")
    wanted = requests.select(F.col("lookup_key").alias("key")).distinct()
    rows = moments.unionByName(days).join(wanted, "key", "left_semi")
    return totals.lookup_totals_as_of(requests, rows, "key", "amount")


def distinct_keys(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """topic, day and distinct_keys: about how many keys the topic saw on that
    day and the ``days - 1`` before it, for each day on which it saw any."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    counted = _stored(spark, path, "keys").select("topic", "day", "sketch", ahead)
    merged = counted.groupBy("topic", F.date_add("day", F.col("ahead")).alias("day")).agg(
        F.hll_union_agg("sketch").alias("sketch"), F.min("ahead").alias("nearest")
    )
    estimate = F.hll_sketch_estimate("sketch").cast("double").alias("distinct_keys")
    return merged.where("nearest = 0").select("topic", "day", estimate)


def filled(spark: SparkSession, root: str, spec: FeedSpec, parts: int = 2) -> str:
    """Enter the whole feed into a new daybook in ``parts`` runs; returns its folder."""
    path = work_folder(spark, f"{spec.name}-daybook")
    end = (read_feed(spark, root, spec).agg(F.max("feed_offset")).first()[0] or 0) + 1
    for run in range(1, parts + 1):
        add_part(spark, root, spec, path, until_offset=end * run // parts if run < parts else None)
    return path


def answers(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """The store's lookup requests, answered as of their time from a daybook."""
    return lookup_as_of(spark, feeds.store_requests(spark, root, spec), filled(spark, root, spec))
