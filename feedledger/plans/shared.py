"""Queries over both feeds and over the kept-state tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators import audit, reports, stages
from feedledger.operators.changelog import (
    compact_changelog,
    consumer_lag as lag_of,
    differing_totals,
    feed_end_offsets,
    records_before,
    restore_totals,
)
from feedledger.operators.totals import key_totals
from feedledger.plans import feeds, restarts
from feedledger.sources.settings import DEFAULT_PROFILE
from feedledger.sources.settings import settings_binding as bind_frame
from feedledger.sources.tables import read_feed, read_table
from feedledger.specs import PAYMENTS, SALES, FeedSpec


# SQL statements of the results (DuckDB dialect, one view per table) of the queries below
# that do not depend on payload decoding; tests compare each query with it.

RESTORED_TOTALS_SQL = """
SELECT store, key, total
FROM (
  SELECT store, key, total,
         row_number() OVER (PARTITION BY store, key ORDER BY feed_offset DESC) AS rn
  FROM store_changelog
) AS latest
WHERE rn = 1 AND total IS NOT NULL
"""

COMPACTED_CHANGELOG_SQL = """
SELECT seq, store, feed_partition, feed_offset, record_ts, key, total
FROM (
  SELECT *, row_number() OVER (PARTITION BY store, key ORDER BY feed_offset DESC) AS rn
  FROM store_changelog
) AS latest
WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT topic, feed_partition, max(feed_offset) + 1 AS end_offset
  FROM payment_feed GROUP BY topic, feed_partition
  UNION ALL
  SELECT topic, feed_partition, max(feed_offset) + 1 AS end_offset
  FROM sales_feed GROUP BY topic, feed_partition
),
groups AS (SELECT DISTINCT group_id FROM offset_commits),
latest AS (
  SELECT group_id, topic, feed_partition, committed_offset
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY group_id, topic, feed_partition
      ORDER BY committed_at DESC, commit_id DESC) AS rn
    FROM offset_commits
  ) AS ranked
  WHERE rn = 1
)
SELECT g.group_id, e.topic, e.feed_partition, e.end_offset, l.committed_offset,
       e.end_offset - coalesce(l.committed_offset, 0) AS lag
FROM groups AS g
CROSS JOIN ends AS e
LEFT JOIN latest AS l
  ON l.group_id = g.group_id AND l.topic = e.topic AND l.feed_partition = e.feed_partition
"""

REPLAYED_RECORDS_SQL = """
WITH landed AS (
  SELECT 'payments' AS feed, feed_partition, seq, key, value FROM payment_feed
  UNION ALL
  SELECT 'sales' AS feed, feed_partition, seq, key, value FROM sales_feed
),
records AS (
  SELECT feed, feed_partition, seq, any_value(key) AS key, any_value(value) AS value, count(*) AS n
  FROM landed GROUP BY feed, feed_partition, seq
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, feed_partition, key, value ORDER BY seq) AS delivery
  FROM records
)
SELECT feed, feed_partition, count(*) AS records,
       count(*) FILTER (delivery > 1) AS replayed, sum(n) - count(*) AS copies
FROM ranked GROUP BY feed, feed_partition
"""

SETTINGS_BINDING_SQL = """
WITH required(name) AS (
  VALUES ('id'), ('paymentInboundTopic'), ('railsFooOutboundTopic'),
         ('railsBarOutboundTopic'), ('salesInboundTopic'),
         ('dbStoreOutboundTopic'), ('esStoreOutboundTopic')
),
latest AS (
  SELECT name, value
  FROM (
    SELECT name, value,
           row_number() OVER (PARTITION BY name ORDER BY setting_id DESC) AS rn
    FROM stream_settings
    WHERE profile = 'default'
  ) AS ranked
  WHERE rn = 1
)
SELECT r.name, l.value, l.value IS NOT NULL AS present
FROM required AS r
LEFT JOIN latest AS l ON l.name = r.name
"""


def _both(spark: SparkSession, root: str, build) -> DataFrame:
    parts = [build(feeds.classified(spark, root, spec), spec) for spec in (PAYMENTS, SALES)]
    return reduce(DataFrame.unionByName, parts)


def stage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Record counts at inbound, allow-listed and merged, per feed."""
    return _both(spark, root, audit.stage_counts)


def disposition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records per feed, disposition and offending value."""
    return _both(spark, root, audit.disposition_summary)


def unknown_fields_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-level payload names outside each feed's schema, with counts."""
    return _both(spark, root, reports.unknown_fields)


def key_id_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Decodable records whose key is not the payload id."""
    return _both(spark, root, reports.key_id_mismatches)


def store_restore(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Kept totals of both stores rebuilt from the change log, written."""
    restored = restore_totals(read_table(spark, root, "store_changelog"))
    return feeds.keep(spark, restored, "restored-totals", path)


def changelog_compact(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The change log compacted to its latest row per store and key, written
    as a new change-log table."""
    compacted = compact_changelog(read_table(spark, root, "store_changelog"))
    return feeds.keep(spark, compacted, "changelog-compacted", path)


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lag of every consumer group on every feed partition."""
    ends = reduce(
        DataFrame.unionByName,
        [
            feed_end_offsets(read_feed(spark, root, spec))
            for spec in (PAYMENTS, SALES)
        ],
    )
    return lag_of(read_table(spark, root, "offset_commits"), ends)


def settings_binding(spark: SparkSession, root: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """The seven required settings of ``profile`` and whether each is set."""
    return bind_frame(spark, read_table(spark, root, "stream_settings"), profile)


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of both feeds stamped earlier than an earlier record of
    their log partition."""

    def late(frame: DataFrame, spec: FeedSpec) -> DataFrame:
        # the running maximum reads its input twice, so the feed is decoded before it
        stamps = frame.select("feed_topic", "feed_partition", "feed_offset", "seq", "record_ts", "disposition")
        return reports.late_records(feeds.keep(spark, stamps, f"{spec.name}-stamps"), spec)

    return _both(spark, root, late)


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Invalid records of both feeds per failed check and log partition."""
    return _both(spark, root, reports.rejects_by_reason)


def replayed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records, replays and exact copies per log partition of both feeds."""
    parts = [reports.replayed_records(read_feed(spark, root, spec), spec) for spec in (PAYMENTS, SALES)]
    return reduce(DataFrame.unionByName, parts)


def kept_totals_audit(spark: SparkSession, root: str, group: str = feeds.DEFAULT_GROUP) -> DataFrame:
    """Kept totals that differ from a recount of the records that the group
    has committed, to be settled before a restart builds on them."""
    starts = feeds.group_starts(spark, read_table(spark, root, "offset_commits"), group)

    def recount(spec: FeedSpec) -> DataFrame:
        rows = stages.merged(stages.classify(records_before(read_feed(spark, root, spec), starts), spec), spec)
        return key_totals(rows, spec.total_field, spec.amount_field, "key").withColumn("store", F.lit(spec.store))

    kept = restore_totals(read_table(spark, root, "store_changelog"))
    return differing_totals(kept, recount(PAYMENTS).unionByName(recount(SALES)))


def ledger_restarts(
    spark: SparkSession,
    root: str,
    group: str = feeds.DEFAULT_GROUP,
    profile: str = DEFAULT_PROFILE,
    runs: int = 2,
) -> DataFrame:
    """Totals of both stores after several runs of the whole ledger, each
    taking up where the one before it stopped."""
    return restarts.totals_after_restarts(spark, root, group, profile, runs)


def changelog_upkeep(spark: SparkSession, root: str, group: str = feeds.DEFAULT_GROUP) -> DataFrame:
    """Totals of both stores before and after a run between two compactions of
    the change log."""
    return restarts.upkeep(spark, root, group)


def split_totals(spark: SparkSession, root: str) -> DataFrame:
    """Kept totals of accounts and sales types that others are spelled like."""

    def kept(frame: DataFrame, spec: FeedSpec) -> DataFrame:
        sums = key_totals(stages.merged(frame, spec), spec.total_field, spec.amount_field, "key")
        return sums.select(F.lit(spec.store).alias("store"), "key", "total")

    return reports.look_alikes(feeds.keep(spark, _both(spark, root, kept), "kept-totals"))
