"""The whole ledger, run again after every stop.

A run takes up the change log and the commit log that the runs before it
left, routes and totals only the records that are new since, and leaves
longer logs.  Each run writes to a folder of its own, and its folders count
only once the state that names them is returned: a run that fails half way
is repeated from the same state, without delivering or adding a record twice.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators import stages
from feedledger.operators.changelog import compact_changelog, next_commits, records_from, restore_totals
from feedledger.plans import feeds
from feedledger.session import work_folder
from feedledger.sources.settings import DEFAULT_PROFILE
from feedledger.sources.tables import read_feed, read_if_written, table_path
from feedledger.specs import PAYMENTS, SALES

STATES_SCHEMA = "recorded bigint, state string"


@dataclass(frozen=True)
class LedgerState:
    """What runs leave for the next one: folders that together hold the
    change log, the commit log, the delivered records and, by store, the
    kept totals of the last run."""

    changelog: tuple[str, ...]
    commits: tuple[str, ...]
    routed: tuple[str, ...] = ()
    kept: tuple[tuple[str, str], ...] = ()


def first_state(root: str) -> LedgerState:
    """The state that the tables of ``root`` describe."""
    return LedgerState((table_path(root, "store_changelog"),), (table_path(root, "offset_commits"),))


def _read_log(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    return spark.read.schema(spark.read.parquet(folders[0]).schema).parquet(*folders)


def run_ledger(
    spark: SparkSession,
    root: str,
    state: LedgerState,
    out_dir: str,
    group: str = feeds.DEFAULT_GROUP,
    profile: str = DEFAULT_PROFILE,
    until_offset: int | None = None,
) -> LedgerState:
    """Process what both feeds hold at or after the group's commits.

    Delivers accepted records to their topics, extends the totals of both
    stores and the change log, and commits what was read.  With
    ``until_offset`` only records below it are taken, which bounds a run
    after a long stop.  Returns the state for the next run.
    """
    topics = feeds.topics_for(spark, root, profile)
    changelog, commits, routed, kept = state.changelog, state.commits, state.routed, ()
    for spec in (PAYMENTS, SALES):
        folder = f"{out_dir}/{spec.name}"
        committed = _read_log(spark, commits)
        feed = read_feed(spark, root, spec)
        if until_offset is not None:
            feed = feed.where(F.col("feed_offset") < until_offset)
        new = records_from(feed, feeds.group_starts(spark, committed, group))
        frame = stages.classify(new, spec, topics)
        adjusted = [c for c in frame.columns if c.startswith("adj_")]
        positions = ["feed_topic", "feed_partition", "feed_offset", "seq"]
        slim = frame.select(*positions, "key", "disposition", "topic", *spec.fields, *adjusted)
        read = feeds.keep(spark, slim, "classified", f"{folder}/classified")
        stages.deliveries(read, spec).write.partitionBy("topic").parquet(f"{folder}/routed")
        feeds.extend_totals(spark, _read_log(spark, changelog), stages.merged(read, spec), spec, folder)
        ends = read.select(F.col("feed_topic").alias("topic"), "feed_partition", "feed_offset")
        next_commits(ends, committed, group).write.parquet(f"{folder}/offset_commits")
        changelog += (f"{folder}/changelog",)
        commits += (f"{folder}/offset_commits",)
        routed += (f"{folder}/routed",)
        kept += ((spec.store, f"{folder}/{spec.store}"),)
    return LedgerState(changelog, commits, routed, kept)


def compact(spark: SparkSession, state: LedgerState, out_dir: str) -> LedgerState:
    """The same state with its change log compacted to the latest row of each key.

    Runs and restores that take up the returned state read the compacted log; the
    files of the longer one stay as they are.
    """
    folder = f"{out_dir}/changelog-compacted"
    feeds.keep(spark, compact_changelog(_read_log(spark, state.changelog)), "changelog", folder)
    return replace(state, changelog=(folder,))


def record(spark: SparkSession, state: LedgerState, states_dir: str) -> None:
    """Make ``state`` the one that ``latest_state`` finds from now on."""
    version = spark.createDataFrame([(time.time_ns(), json.dumps(asdict(state)))], STATES_SCHEMA)
    version.coalesce(1).write.mode("append").parquet(states_dir)


def latest_state(spark: SparkSession, root: str, states_dir: str) -> LedgerState:
    """The state recorded last, or the one that the tables of ``root`` describe."""
    found = read_if_written(spark, states_dir, STATES_SCHEMA).agg(F.max_by("state", "recorded")).first()[0]
    if found is None:
        return first_state(root)
    saved = json.loads(found)
    pairs = tuple((store, folder) for store, folder in saved.pop("kept"))
    return LedgerState(**{name: tuple(folders) for name, folders in saved.items()}, kept=pairs)


def restored(spark: SparkSession, state: LedgerState) -> DataFrame:
    """store, key and total rebuilt from the change log of ``state``."""
    return restore_totals(_read_log(spark, state.changelog))


def extend_changelog(spark: SparkSession, root: str, state: LedgerState, out_dir: str, group: str = feeds.DEFAULT_GROUP) -> LedgerState:
    """Add the new records of both feeds to the totals and the change log only."""
    starts = feeds.group_starts(spark, _read_log(spark, state.commits), group)
    changelog = state.changelog
    for spec in (PAYMENTS, SALES):
        rows = stages.merged(stages.classify(records_from(read_feed(spark, root, spec), starts), spec), spec)
        feeds.extend_totals(spark, _read_log(spark, changelog), rows, spec, f"{out_dir}/{spec.name}")
        changelog += (f"{out_dir}/{spec.name}/changelog",)
    return replace(state, changelog=changelog)


def upkeep(spark: SparkSession, root: str, group: str = feeds.DEFAULT_GROUP) -> DataFrame:
    """Compact the change log, continue it with a run, and compact it again.

    Each step records the state that it leaves and takes up the latest one.
    Returns store, key, restored (what the run started from) and total for each
    row of the last log.
    """
    base = work_folder(spark, "changelog-upkeep")
    states = f"{base}/states"
    record(spark, compact(spark, latest_state(spark, root, states), f"{base}/before"), states)
    before = restored(spark, latest_state(spark, root, states)).withColumnRenamed("total", "restored")
    record(spark, extend_changelog(spark, root, latest_state(spark, root, states), f"{base}/run", group), states)
    record(spark, compact(spark, latest_state(spark, root, states), f"{base}/after"), states)
    last = _read_log(spark, latest_state(spark, root, states).changelog)
    return last.join(before, ["store", "key"], "left").select("store", "key", "restored", "total")


def kept_totals(spark: SparkSession, state: LedgerState) -> DataFrame:
    """store, key and total as the last run left them."""
    parts = [
        spark.read.parquet(folder).toDF("key", "total", "changed").select(F.lit(store).alias("store"), "key", "total")
        for store, folder in state.kept
    ]
    return reduce(DataFrame.unionByName, parts)


def delivered(spark: SparkSession, state: LedgerState) -> DataFrame:
    """Records that all runs together delivered."""
    return reduce(DataFrame.unionByName, [feeds.read_routed(spark, folder) for folder in state.routed])


def totals_after_restarts(
    spark: SparkSession,
    root: str,
    group: str = feeds.DEFAULT_GROUP,
    profile: str = DEFAULT_PROFILE,
    runs: int = 2,
) -> DataFrame:
    """Totals of both stores after catching up in ``runs`` runs, each of
    which takes up where the one before it stopped."""
    ends = [read_feed(spark, root, spec).agg(F.max("feed_offset")).first()[0] for spec in (PAYMENTS, SALES)]
    end = max((e + 1 for e in ends if e is not None), default=0)
    base, state = work_folder(spark, "ledger"), first_state(root)
    for run in range(1, runs + 1):
        until = end * run // runs if run < runs else None
        state = run_ledger(spark, root, state, f"{base}/run-{run}", group, profile, until)
    return kept_totals(spark, state)
