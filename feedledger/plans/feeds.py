"""Queries over one feed, written once for both feeds.

Each function takes a session, the root folder of the tables and a
``FeedSpec``; ``plans.payments`` and ``plans.sales`` bind the spec.  Steps
that keep a result (a typed table, a totals store, a reject table) write it
under a new folder of the shared work folder and return the written table,
which also cuts the lineage of anything built on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.codec import encode_payload
from feedledger.operators import audit, reports, sketches, stages, totals
from feedledger.operators.changelog import (
    changelog_appends,
    next_commits,
    records_from,
    restore_totals,
    resumed_totals,
    start_offsets,
)
from feedledger.operators.decode import decode_feed
from feedledger.session import work_folder
from feedledger.sources.settings import DEFAULT_PROFILE, bind_settings
from feedledger.sources.tables import read_feed, read_table
from feedledger.specs import ROUTED_SCHEMA, FeedSpec

DEFAULT_GROUP = "ledger-streams"


def topics_for(spark: SparkSession, root: str, profile: str = DEFAULT_PROFILE) -> dict[str, str]:
    """Bound settings of ``profile``; fails before any feed is read."""
    return bind_settings(spark, read_table(spark, root, "stream_settings"), profile)


def classified(
    spark: SparkSession, root: str, spec: FeedSpec, profile: str | None = None
) -> DataFrame:
    """The classified feed; routed to topics when a profile is given."""
    topics = topics_for(spark, root, profile) if profile is not None else None
    return stages.classify(read_feed(spark, root, spec), spec, topics)


def keep(spark: SparkSession, frame: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``frame`` as a Parquet table (a new folder unless ``path`` is
    given) and return the table as written."""
    target = path or work_folder(spark, label)
    frame.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def read_routed(spark: SparkSession, routed_dir: str) -> DataFrame:
    """Routed records as written, one folder per destination topic; the
    explicit schema also reads a run that routed nothing."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(routed_dir)


def key_name(spec: FeedSpec) -> str:
    """Name of the totals key column: account or sales_type."""
    return spec.total_key


# Decoding and the per-record stages.


def decode(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    frame = stages.decoded_rows(classified(spark, root, spec), spec)
    return keep(spark, frame, f"{spec.name}-typed")


def dispositions(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return stages.dispositions(classified(spark, root, spec))


def supported(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return stages.supported(classified(spark, root, spec), spec)


def by_branch(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return stages.by_branch(classified(spark, root, spec), spec)


def adjusted_branch(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return stages.adjusted_branch_rows(classified(spark, root, spec), spec)


def merged(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return stages.merged(classified(spark, root, spec), spec)


def routed(spark: SparkSession, root: str, spec: FeedSpec, profile: str = DEFAULT_PROFILE) -> DataFrame:
    return stages.routed(classified(spark, root, spec, profile), spec)


def rekeyed(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return stages.rekeyed(classified(spark, root, spec), spec, key_name(spec))


def encoded(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return stages.encoded(classified(spark, root, spec), spec)


def quarantine(spark: SparkSession, root: str, spec: FeedSpec, path: str | None = None) -> DataFrame:
    """Invalid rows with raw bytes and reason, appended to a reject table."""
    rows = stages.rejects(classified(spark, root, spec))
    target = path or work_folder(spark, f"{spec.name}-rejects")
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def publish(spark: SparkSession, root: str, spec: FeedSpec, path: str | None = None) -> DataFrame:
    """Typed rows published as keyed JSON records (key = the payload id).

    The records are written as a feed folder (UTF-8 key and value bytes) and
    returned as text.
    """
    typed = stages.decoded_rows(classified(spark, root, spec), spec).where(F.col("decoded"))
    records = typed.select(
        "seq",
        F.col(spec.id_field).alias("key"),
        encode_payload(spec.fields).alias("value"),
    )
    feed = records.select(
        "seq", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value")
    )
    written = keep(spark, feed, f"{spec.name}-published", path)
    return written.select(
        "seq", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# Totals.


def key_totals(spark: SparkSession, root: str, spec: FeedSpec, path: str | None = None) -> DataFrame:
    """Totals per grouping key, written as the kept store table."""
    rows = stages.merged(classified(spark, root, spec), spec)
    sums = totals.key_totals(rows, spec.total_field, spec.amount_field, key_name(spec))
    return keep(spark, sums, f"{spec.name}-{spec.store}", path)


def destination_totals(spark: SparkSession, root: str, spec: FeedSpec, profile: str = DEFAULT_PROFILE) -> DataFrame:
    rows = stages.routed(classified(spark, root, spec, profile), spec)
    return totals.destination_totals(rows, spec.amount_field)


def running_totals(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """History of the totals.  Prefix sums read their input twice, so the
    slim rows are written once instead of decoding the feed again."""
    rows = keep(spark, rekeyed(spark, root, spec), f"{spec.name}-amounts")
    return totals.running_totals(rows, key_name(spec), "amount", key_name(spec))


def _totals_frame(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    rows = stages.merged(classified(spark, root, spec), spec)
    return totals.key_totals(rows, spec.total_field, spec.amount_field, key_name(spec))


def store_requests(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """Lookup requests for the totals of this feed."""
    return read_table(spark, root, "lookup_requests").where(F.col("store") == F.lit(spec.store))


def lookup(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return totals.lookup_totals(
        store_requests(spark, root, spec), _totals_frame(spark, root, spec), key_name(spec)
    )


def lookup_as_of(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    frame = classified(spark, root, spec)
    slim = stages.accepted(frame).select(
        "record_ts", spec.total_field, F.col(f"adj_{spec.amount_field}").alias(spec.amount_field)
    )
    rows = keep(spark, slim, f"{spec.name}-stamped-amounts")
    return totals.lookup_totals_as_of(
        store_requests(spark, root, spec), rows, spec.total_field, spec.amount_field
    )


# Restart after a stop.


def group_starts(spark: SparkSession, commits: DataFrame, group: str) -> DataFrame:
    """Start offsets of a consumer group, written so that joins know their size."""
    return keep(spark, start_offsets(commits, group), "start-offsets")


def extend_totals(
    spark: SparkSession, changelog: DataFrame, new_rows: DataFrame, spec: FeedSpec, out_dir: str
) -> DataFrame:
    """Add new merged rows to the totals that ``changelog`` holds.

    Writes the kept totals (key, total, changed) and, from them, a change-log
    row under ``changelog`` for every key whose total changed.  Returns the
    kept totals as written.
    """
    name = key_name(spec)
    restored = restore_totals(changelog).where(F.col("store") == F.lit(spec.store))
    added = totals.key_totals(new_rows, spec.total_field, spec.amount_field, name)
    kept = keep(spark, resumed_totals(restored, added, name), spec.store, f"{out_dir}/{spec.store}")
    changelog_appends(changelog, spec.store, kept.where("changed"), name).write.mode("append").parquet(
        f"{out_dir}/changelog"
    )
    return kept


def run_resume_totals(
    spark: SparkSession, root: str, spec: FeedSpec, out_dir: str, group: str = DEFAULT_GROUP
) -> str:
    """Restart the kept totals after a stop; returns the kept totals folder.

    Restores the totals from the change log (honouring deletion markers) and
    adds the records at or after the group's committed offsets.
    """
    starts = group_starts(spark, read_table(spark, root, "offset_commits"), group)
    new = records_from(read_feed(spark, root, spec), starts)
    new_rows = stages.merged(stages.classify(new, spec), spec)
    extend_totals(spark, read_table(spark, root, "store_changelog"), new_rows, spec, out_dir)
    return f"{out_dir}/{spec.store}"


def resumed_key_totals(
    spark: SparkSession, root: str, spec: FeedSpec, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Totals restored from the change log plus records at or after the
    group's committed offsets, as written by the restart job."""
    kept_dir = run_resume_totals(spark, root, spec, work_folder(spark, f"{spec.name}-resume"), group)
    return spark.read.parquet(kept_dir).drop("changed")


def run_resume_routing(
    spark: SparkSession,
    root: str,
    spec: FeedSpec,
    out_dir: str,
    group: str = DEFAULT_GROUP,
    profile: str = DEFAULT_PROFILE,
) -> str:
    """Restart routing after a stop; returns the routed folder.

    Routes only the records at or after the group's committed offsets,
    appends them to the per-topic folders, and only once they are written
    records the group's new committed offsets.
    """
    topics = topics_for(spark, root, profile)
    commits = read_table(spark, root, "offset_commits")
    new = records_from(read_feed(spark, root, spec), group_starts(spark, commits, group))
    routed_dir = f"{out_dir}/routed"
    stages.deliveries(stages.classify(new, spec, topics), spec).write.mode("append").partitionBy(
        "topic"
    ).parquet(routed_dir)
    next_commits(new, commits, group).write.mode("append").parquet(f"{out_dir}/offset_commits")
    return routed_dir


def resumed_routing(
    spark: SparkSession,
    root: str,
    spec: FeedSpec,
    group: str = DEFAULT_GROUP,
    profile: str = DEFAULT_PROFILE,
) -> DataFrame:
    """Deliveries of the records at or after the group's committed offsets,
    as appended by the restart job."""
    out_dir = work_folder(spark, f"{spec.name}-resume-routing")
    routed_dir = run_resume_routing(spark, root, spec, out_dir, group, profile)
    return read_routed(spark, routed_dir).select("seq", "topic", "key", "value")


# Reports.


def repeated_ids(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return reports.repeated_ids(classified(spark, root, spec), spec)


def conservation(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """The two conservation checks over what a run wrote; the run fails when
    one is not ok.  The feed is decoded once: dispositions and merged rows are
    parts of one written table, and the kept totals are a table of their own."""
    frame = classified(spark, root, spec)
    fields = [spec.total_field, f"adj_{spec.amount_field}"]
    written = keep(spark, frame.select("seq", "disposition", *fields), f"{spec.name}-disposed")
    routed = stages.accepted(written).withColumnRenamed(fields[1], spec.amount_field)
    sums = totals.key_totals(routed, spec.total_field, spec.amount_field, key_name(spec))
    kept = keep(spark, sums, f"{spec.name}-{spec.store}")
    checks = audit.conservation_check(read_feed(spark, root, spec), stages.dispositions(written), routed, kept, spec)
    return audit.enforce(keep(spark, checks, f"{spec.name}-conservation"))


def distinct_senders(spark: SparkSession, root: str, spec: FeedSpec, profile: str = DEFAULT_PROFILE) -> DataFrame:
    rows = stages.routed(classified(spark, root, spec, profile), spec)
    return sketches.distinct_per_topic(rows, spec.total_field, "distinct_senders")


def total_quantiles(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return sketches.quantiles(_totals_frame(spark, root, spec))


def heavy_keys(spark: SparkSession, root: str, spec: FeedSpec, share: float = 0.01) -> DataFrame:
    rows = stages.merged(classified(spark, root, spec), spec)
    return sketches.heavy_hitters(rows, spec.total_field, key_name(spec), share)


def top_keys(spark: SparkSession, root: str, spec: FeedSpec, k: int = 100) -> DataFrame:
    return reports.top_by_total(_totals_frame(spark, root, spec), key_name(spec), k)


# The batch job.


@dataclass(frozen=True)
class JobOutputs:
    """Folders written by one batch run, and its stage counts."""

    routed: str
    totals: str
    rejects: str
    stage_counts: dict


def run_job(
    spark: SparkSession,
    root: str,
    spec: FeedSpec,
    out_dir: str,
    profile: str = DEFAULT_PROFILE,
    stop_on_invalid: bool = False,
) -> JobOutputs:
    """Batch run of one feed.

    Binds the destination topics (failing before any feed is read when a
    setting is missing), decodes and classifies every record once, and from
    that one pass writes: the routed records under ``routed/topic=<name>``,
    the kept totals per key, the invalid records with their raw bytes, and
    the stage counts (inbound, allow-listed, merged).  With
    ``stop_on_invalid`` the first invalid record fails the run instead of
    going to the reject table.
    The classified rows are written once, in a narrow projection, to the
    shared work folder; the three outputs are read from there, so they neither
    decode the feed again nor depend on an executor that may be lost.  Stage
    counts are observed on the same pass.
    """
    topics = topics_for(spark, root, profile)
    frame = stages.classify(read_feed(spark, root, spec), spec, topics)
    if stop_on_invalid:
        frame = stages.stop_on_invalid(frame)
    observed, observation = audit.observe_stages(frame, spec)
    invalid = F.col("disposition") == F.lit("invalid")
    slim = observed.select(
        "seq",
        "feed_partition",
        "feed_offset",
        "key",
        "disposition",
        "reason",
        "topic",
        *spec.fields,
        *[c for c in observed.columns if c.startswith("adj_")],
        F.when(invalid, F.col("raw_key")).alias("raw_key"),
        F.when(invalid, F.col("raw_value")).alias("raw_value"),
    )
    slim = keep(spark, slim, f"{spec.name}-classified")
    counts = observation.get
    routed_dir, totals_dir, rejects_dir = (
        f"{out_dir}/routed",
        f"{out_dir}/{spec.store}",
        f"{out_dir}/rejects",
    )
    stages.deliveries(slim, spec).write.partitionBy("topic").parquet(routed_dir)
    sums = totals.key_totals(
        stages.merged(slim, spec), spec.total_field, spec.amount_field, key_name(spec)
    )
    sums.write.parquet(totals_dir)
    stages.rejects(slim).write.parquet(rejects_dir)
    report = [(spec.name, stage, counts[stage]) for stage in audit.STAGES]
    spark.createDataFrame(report, "feed string, stage string, records bigint").write.parquet(
        f"{out_dir}/stage_counts"
    )
    return JobOutputs(routed_dir, totals_dir, rejects_dir, counts)


def job(spark: SparkSession, root: str, spec: FeedSpec, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Run the batch job into a new work folder; return its routed records."""
    outputs = run_job(spark, root, spec, work_folder(spark, f"{spec.name}-job"), profile)
    return read_routed(spark, outputs.routed).select("seq", "topic", "key", "value")


def readback(
    spark: SparkSession, root: str, spec: FeedSpec, topic: str, profile: str = DEFAULT_PROFILE
) -> DataFrame:
    """Route the feed, then read one destination back and decode it."""
    routed_dir = work_folder(spark, f"{spec.name}-routed")
    records = stages.deliveries(classified(spark, root, spec, profile), spec)
    records.write.partitionBy("topic").parquet(routed_dir)
    delivered = read_routed(spark, routed_dir).where(F.col("topic") == F.lit(topic))
    decoded = decode_feed(delivered.drop("topic"), spec)
    return decoded.select("seq", "key", *spec.fields)
