"""Store tables that loads update: one per destination topic, one row per event.

Events are dealt over buckets by their id.  A load writes new versions of the
buckets that its records fall in and leaves the files of all others as they are,
so a small load costs little however large the tables have grown.  A version
counts once the load's log rows are written, which is the last thing it does.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators.reports import latest_events
from feedledger.plans.feeds import keep
from feedledger.sources.tables import read_if_written
from feedledger.specs import FeedSpec

#: Buckets of a store; all loads of one store must use the same number.
BUCKETS = 64
LOG_SCHEMA = "bucket int, version bigint"


def _bucket(spec: FeedSpec, buckets: int) -> Column:
    """The bucket of an event; rows without an id are dealt by their landing number."""
    event = F.coalesce(F.col(spec.id_field), F.col("seq").cast("string"))
    return F.pmod(F.xxhash64(event), F.lit(buckets)).cast("int").alias("bucket")


def _versions(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """The rows of each bucket's latest version, with bucket and version."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.payload_schema)
    rows = read_if_written(spark, f"{path}/tables", f"seq bigint, {fields}, topic string, bucket int, version bigint")
    latest = read_if_written(spark, f"{path}/log", LOG_SCHEMA).groupBy("bucket").agg(F.max("version").alias("version"))
    return rows.join(latest, ["bucket", "version"], "left_semi")


def stored_events(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """topic, seq and payload of the events in the store under ``path``."""
    return _versions(spark, path, spec).select("topic", "seq", *spec.fields)


def load_stores(spark: SparkSession, routed: DataFrame, spec: FeedSpec, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Load routed records into the store under ``path``; returns all its events.

    An event that is there already is replaced if the new row landed later, so
    loading rows again, or in another order, gives the same tables.
    """
    columns = ["topic", "seq", *spec.fields]
    new = keep(spark, routed.select(*columns, _bucket(spec, buckets)), f"{spec.name}-load")
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
    there = _versions(spark, path, spec).where(F.col("bucket").isin(touched))
    merged = latest_events(there.select(columns).unionByName(new.select(columns)), spec)
    version = time.time_ns()
    dealt = merged.select("*", _bucket(spec, buckets), F.lit(version).alias("version")).repartition("topic", "bucket")
    dealt.write.mode("append").partitionBy("topic", "bucket", "version").parquet(f"{path}/tables")
    log = spark.createDataFrame([(bucket, version) for bucket in touched], LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return stored_events(spark, path, spec)
