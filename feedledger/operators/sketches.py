"""Approximate statistics that stay cheap as the feeds grow.

Distinct senders use HyperLogLog++ and quantiles use Spark's mergeable
quantile summaries; both aggregate partially on the map side and keep a
fixed-size state per group, whatever the number of rows.  Heavy senders are
counted exactly with a partial aggregation (one partial count per account
per task), which already meets any error bound an estimate would offer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count estimate.  Five percent
# relative error is five standard deviations at this setting.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000
DEFAULT_QUANTILES = (0.5, 0.9, 0.99)


def distinct_per_topic(routed: DataFrame, field: str, out: str) -> DataFrame:
    """Estimated distinct non-null values of ``field`` per topic."""
    return (
        routed.where(F.col(field).isNotNull())
        .groupBy("topic")
        .agg(F.approx_count_distinct(field, rsd=DISTINCT_RSD).cast("double").alias(out))
    )


def quantiles(totals: DataFrame, qs: Sequence[float] = DEFAULT_QUANTILES) -> DataFrame:
    """One row per requested q: q and a total whose rank is within
    N / QUANTILE_ACCURACY of q * N."""
    probs = [float(q) for q in qs]
    summary = totals.agg(
        F.percentile_approx("total", probs, QUANTILE_ACCURACY).alias("_values")
    )
    return summary.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in probs]).alias("q"), F.col("_values").alias("balance")
            )
        )
    ).where(F.col("balance").isNotNull())


def heavy_hitters(rows: DataFrame, field: str, out_key: str, share: float = 0.01) -> DataFrame:
    """Values of ``field`` holding more than ``share`` of the non-null rows,
    with their row counts.

    The per-value counts aggregate partially on the map side, so a hot value
    costs one partial row per task.  The total is the sum of those counts,
    a scalar subquery that reuses the same shuffle instead of reading the
    rows again.
    """
    present = rows.where(F.col(field).isNotNull())
    counts = present.groupBy(F.col(field).alias(out_key)).agg(F.count(F.lit(1)).alias("payments"))
    total = counts.agg(F.sum("payments")).scalar()
    return counts.where(F.col("payments") > total * F.lit(float(share)))
