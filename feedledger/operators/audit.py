"""Audit of a feed run: stage counts, disposition summary, conservation.

Counts are taken in one aggregation pass per feed (``count_if`` per stage),
never by counting each stage separately.  A running job can report the same
counts without an extra pass through ``observe_stages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedledger.operators.records import route_supported
from feedledger.operators.totals import exact_sum
from feedledger.specs import ACCEPTED, UNMATCHED_BRANCH, UNSUPPORTED_ROUTE, FeedSpec

# Audit points of a feed, in pipeline order.
STAGES = ("inbound", "allow_listed", "merged")


def _stage_counts(spec: FeedSpec) -> list[Column]:
    allow_listed = F.col("decoded") & route_supported(spec)
    return [
        F.count(F.lit(1)).alias("inbound"),
        F.count_if(allow_listed).alias("allow_listed"),
        F.count_if(F.col("disposition") == F.lit(ACCEPTED)).alias("merged"),
    ]


def stage_counts(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """feed, stage and records for the three audit points of one feed."""
    counts = classified.agg(*_stage_counts(spec))
    return counts.select(
        F.lit(spec.name).alias("feed"),
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("records")) for s in STAGES])
        ),
    )


def observe_stream_stages(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """The same stream, observed: each micro-batch's progress reports its
    stage counts under ``<feed>_stages`` (no extra pass, data unchanged)."""
    return classified.observe(f"{spec.name}_stages", *_stage_counts(spec))


def observe_stages(classified: DataFrame, spec: FeedSpec) -> tuple[DataFrame, Observation]:
    """The same frame, observed: the stage counts are filled in by whatever
    action runs on it, with no extra pass and no change to the data."""
    observation = Observation(f"{spec.name}_stages")
    return classified.observe(observation, *_stage_counts(spec)), observation


def disposition_summary(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """feed, disposition, offending value and records.

    The value is the route field for unsupported rows, the branch field for
    unmatched rows, and null otherwise; values are kept exactly.
    """
    disposition = F.col("disposition")
    value = (
        F.when(disposition == F.lit(UNSUPPORTED_ROUTE), F.col(spec.route_field))
        .when(disposition == F.lit(UNMATCHED_BRANCH), F.col(spec.branch_field))
    )
    return classified.groupBy(
        F.lit(spec.name).alias("feed"), disposition.alias("disposition"), value.alias("value")
    ).agg(F.count(F.lit(1)).alias("records"))


def conservation_check(
    feed: DataFrame, disposed: DataFrame, routed: DataFrame, kept: DataFrame, spec: FeedSpec
) -> DataFrame:
    """Two checks over the outputs of a run, each with expected, actual and ok.

    dispositions_cover_input: ``disposed`` has a row for every row of ``feed``.
    routed_equals_totals: the amounts in ``routed`` of rows with a key add up
    to the totals in ``kept``.
    """
    counted = F.col(spec.total_field).isNotNull() & F.col(spec.amount_field).isNotNull()
    found = feed.agg(F.count(F.lit(1)).alias("landed")).select(
        "landed",
        disposed.agg(F.count(F.lit(1))).scalar().alias("disposed"),
        kept.agg(F.coalesce(exact_sum("total"), F.lit(0))).scalar().alias("kept"),
        routed.where(counted).agg(F.coalesce(exact_sum(spec.amount_field), F.lit(0))).scalar().alias("routed"),
    )
    checks = F.array(
        *[
            F.struct(F.lit(name).alias("check"), F.col(expected).alias("expected"), F.col(actual).alias("actual"))
            for name, expected, actual in (
                ("dispositions_cover_input", "landed", "disposed"),
                ("routed_equals_totals", "kept", "routed"),
            )
        ]
    )
    return found.select(F.inline(checks)).select("*", F.col("expected").eqNullSafe(F.col("actual")).alias("ok"))


class ConservationError(RuntimeError):
    """Raised when a conservation check fails."""


def enforce(checks: DataFrame) -> DataFrame:
    """Fail when any check is not ok; return the two written checks otherwise."""
    rows = checks.collect()
    failed = [r["check"] for r in rows if not r["ok"]]
    if failed:
        raise ConservationError(f"conservation checks failed: {', '.join(failed)}")
    return checks

