"""Change log of kept totals, committed offsets and restart after a stop.

The change log holds one row per change of a key's total; the latest row
of a (store, key) is the one with the greatest offset, and a null total is a
deletion marker.  ``max_by`` is a declarative aggregate with a partial
(map-side) phase, so finding the latest row of a hot key never gathers that
key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedledger.operators.totals import running_sums

CHANGELOG_COLUMNS = ("seq", "store", "feed_partition", "feed_offset", "record_ts", "key", "total")
# Buckets of keys numbered separately when offsets are assigned to new rows.
OFFSET_BUCKETS = 1024


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """The latest row per (store, key), deletion markers included, unchanged."""
    latest = changelog.groupBy("store", "key").agg(
        F.max_by(F.struct(*CHANGELOG_COLUMNS), "feed_offset").alias("_latest")
    )
    return latest.select(*[F.col(f"_latest.{c}").alias(c) for c in CHANGELOG_COLUMNS])


def restore_totals(changelog: DataFrame) -> DataFrame:
    """Kept totals rebuilt from the change log: store, key, total.

    A key whose latest row is a deletion marker is absent.
    """
    latest = changelog.groupBy("store", "key").agg(F.max_by("total", "feed_offset").alias("total"))
    return latest.where(F.col("total").isNotNull())


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition): greatest committed_at,
    ties to the greater commit_id, even when it points back."""
    return commits.groupBy("group_id", "topic", "feed_partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "commit_id")).alias("committed_offset")
    )


def start_offsets(commits: DataFrame, group: str) -> DataFrame:
    """topic, feed_partition and start_offset for one consumer group.

    Partitions the group never committed are absent; their start is 0.
    """
    return latest_commits(commits.where(F.col("group_id") == F.lit(group))).select(
        "topic", "feed_partition", F.col("committed_offset").alias("start_offset")
    )


def _may_be_new(starts: list[Row]) -> Column:
    """A condition on plain feed columns that every record at or after its start
    offset meets: file readers use it to skip what was read long ago.

    It compares with the lowest start of each topic; partitions of no start, the
    gaps between the others included, are read whole.
    """
    topic, partition = F.col("topic"), F.col("feed_partition")
    condition = topic.isNull() | partition.isNull()
    unknown = F.lit(True)
    for name in sorted({r["topic"] for r in starts}):
        of_topic = {r["feed_partition"]: r["start_offset"] for r in starts if r["topic"] == name}
        known = sorted(of_topic)
        gaps = [(a, b) for a, b in zip(known, known[1:]) if b > a + 1]
        new = (F.col("feed_offset") >= min(of_topic.values())) | (partition < known[0]) | (partition > known[-1])
        for low, high in gaps:
            new = new | ((partition > low) & (partition < high))
        condition = condition | ((topic == name) & new)
        unknown = unknown & (topic != name)
    return condition | unknown


def records_from(feed: DataFrame, starts: DataFrame) -> DataFrame:
    """Feed rows at or after their partition's start offset (0 if none).

    ``starts`` has one row per log partition.  Pass it as a written table: it is
    read once for the lowest offsets, which are pushed into the scan of the feed,
    and its size is known before the join that decides on each record.
    """
    joined = feed.where(_may_be_new(starts.collect())).join(starts, ["topic", "feed_partition"], "left")
    keep = F.col("feed_offset") >= F.coalesce(F.col("start_offset"), F.lit(0))
    return joined.where(keep).select(*feed.columns)


def records_before(feed: DataFrame, starts: DataFrame) -> DataFrame:
    """Feed rows below their partition's start offset: what the group has
    already processed.  A partition it never committed adds nothing."""
    joined = feed.join(starts, ["topic", "feed_partition"])
    return joined.where(F.col("feed_offset") < F.col("start_offset")).select(*feed.columns)


def differing_totals(kept: DataFrame, recounted: DataFrame) -> DataFrame:
    """store, key, kept and recounted where the two totals differ or only one
    exists.  Both inputs hold store, key and total, one row per key."""
    left = kept.select("store", "key", F.col("total").alias("kept"))
    right = recounted.select("store", "key", F.col("total").alias("recounted"))
    both = left.join(right, ["store", "key"], "full_outer")
    return both.where(~F.col("kept").eqNullSafe(F.col("recounted"))).select("store", "key", "kept", "recounted")


def resumed_totals(restored: DataFrame, new_totals: DataFrame, key_name: str) -> DataFrame:
    """Restored total (0 if absent) plus the new records' total, per key.

    One row per key present in either input; keys match exactly.  ``changed``
    is true where the new records gave a key its first total, even 0, or
    another one than it had.
    """
    old = restored.select(F.col("key").alias(key_name), F.col("total").alias("_old"))
    new = new_totals.select(key_name, F.col("total").alias("_new"))
    both = old.join(new, key_name, "full_outer")
    total = F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))
    return both.select(key_name, total.alias("total"), (~total.eqNullSafe(F.col("_old"))).alias("changed"))


def feed_end_offsets(feed: DataFrame) -> DataFrame:
    """topic, feed_partition and end_offset (greatest offset + 1) of a feed."""
    return feed.groupBy("topic", "feed_partition").agg(
        (F.max("feed_offset") + 1).alias("end_offset")
    )


def consumer_lag(commits: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Lag of every consumer group on every feed partition.

    The result has one row per group and partition by definition, so groups
    and partitions (both small: configured consumers and log partitions) are
    crossed; the latest commits are then joined on (group, topic, partition).
    A never-committed partition lags by its whole end offset.
    """
    groups = commits.select("group_id").distinct()
    grid = groups.crossJoin(end_offsets)
    last = latest_commits(commits)
    joined = grid.join(last, ["group_id", "topic", "feed_partition"], "left")
    return joined.select(
        "group_id",
        "topic",
        "feed_partition",
        "end_offset",
        "committed_offset",
        (F.col("end_offset") - F.coalesce("committed_offset", F.lit(0))).alias("lag"),
    )


def changelog_appends(
    changelog: DataFrame, store: str, changed: DataFrame, key_name: str
) -> DataFrame:
    """Change-log rows recording new totals of one store.

    ``changed`` holds ``key_name`` and ``total`` for every key whose total
    changed.  A key keeps the change-log partition of its earlier rows; a
    new key goes to the partition chosen by hashing it over the store's
    partitions.  Offsets continue each partition's log; rows are stamped
    with the time of the run and get unique sequence numbers above the
    log's greatest.
    """
    rows = changelog.where(F.col("store") == F.lit(store))
    key_parts = rows.groupBy("key").agg(F.max("feed_partition").alias("_part"))
    part_ends = rows.groupBy("feed_partition").agg(F.max("feed_offset").alias("_last"))
    max_seq = changelog.agg(F.max("seq")).scalar()
    parts = rows.agg(F.max("feed_partition") + 1).scalar()
    keyed = changed.select(F.col(key_name).alias("key"), "total").join(key_parts, "key", "left")
    placed = keyed.select(
        "key",
        "total",
        F.coalesce(
            F.col("_part"), F.pmod(F.xxhash64("key"), F.coalesce(parts, F.lit(1))).cast("int")
        ).alias("feed_partition"),
        F.pmod(F.xxhash64("key", F.lit(1)), F.lit(OFFSET_BUCKETS)).alias("_bucket"),
        F.lit(1).cast("bigint").alias("_one"),
    )
    # Consecutive offsets per partition, numbered in (bucket, key) order by a
    # chunked running count, so no task holds a whole partition's keys.
    numbered = running_sums(placed, "feed_partition", ["_bucket", "key"], ["_one"], F.col("_bucket"))
    return numbered.join(part_ends, "feed_partition", "left").select(
        (F.coalesce(max_seq, F.lit(-1)) + 1 + F.monotonically_increasing_id()).alias("seq"),
        F.lit(store).alias("store"),
        "feed_partition",
        (F.coalesce(F.col("_last"), F.lit(-1)) + F.col("running__one")).alias("feed_offset"),
        F.current_timestamp().alias("record_ts"),
        "key",
        "total",
    )


def next_commits(processed: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Commits to record after processing, in the columns of ``commits``: for
    every partition with processed records, the offset after the last one.
    Partitions with nothing new keep their earlier commit.  The new commits
    are the latest of the log even if the clock was set back since."""
    last_id = F.coalesce(commits.agg(F.max("commit_id")).scalar(), F.lit(0))
    last_time = commits.agg(F.max("committed_at")).scalar()
    ends = processed.groupBy("topic", "feed_partition").agg((F.max("feed_offset") + 1).alias("committed_offset"))
    return ends.select(
        (last_id + 1 + F.monotonically_increasing_id()).alias("commit_id"),
        F.lit(group).alias("group_id"),
        "topic",
        "feed_partition",
        "committed_offset",
        F.greatest(F.current_timestamp(), last_time).alias("committed_at"),
    )
