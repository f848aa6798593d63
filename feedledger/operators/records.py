"""Per-record steps after decoding: disposition, branch, adjustment, route.

All of them are column expressions over the decoded row, so a whole feed is
classified, adjusted and routed in one narrow projection: no shuffle, one
read of the feed, and a split followed by a merge costs nothing because the
branches are a label column rather than separate DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.functions.rounding import half_up_round, times_rate
from feedledger.specs import (
    ACCEPTED,
    CARD_FEE_RATE,
    CONVERTED_CURRENCY,
    INVALID,
    PAYMENTS,
    SALES,
    UNDECODABLE,
    UNMATCHED_BRANCH,
    UNSUPPORTED_ROUTE,
    USD_TO_GBP_RATE,
    FeedSpec,
)


def branch_match(spec: FeedSpec) -> Column:
    """The value compared with the branch literals (upper-cased for sales)."""
    col = F.col(spec.branch_field)
    return F.upper(col) if spec.branch_upper else col


def route_supported(spec: FeedSpec) -> Column:
    """Allow-list test on the route field; exact match, null is not supported."""
    return F.coalesce(F.col(spec.route_field).isin(*spec.route_values), F.lit(False))


def _ordered_checks(spec: FeedSpec) -> list[tuple[Column, str, str | None]]:
    """Ordered (condition, disposition, reason); the first that holds applies."""
    route = F.col(spec.route_field)
    branch = F.col(spec.branch_field)
    match = branch_match(spec)
    checks: list[tuple[Column, str, str | None]] = [(~F.col("decoded"), INVALID, UNDECODABLE)]
    if spec.null_route_reason is not None:
        checks.append((route.isNull(), INVALID, spec.null_route_reason))
    checks += [
        (~route_supported(spec), UNSUPPORTED_ROUTE, None),
        (branch.isNull(), INVALID, spec.null_branch_reason),
        (~match.isin(*spec.branch_values), UNMATCHED_BRANCH, None),
        (
            (match == F.lit(spec.adjusted_value)) & F.col(spec.amount_field).isNull(),
            INVALID,
            spec.null_amount_reason,
        ),
    ]
    return checks


def _first(checks: list[tuple[Column, str, str | None]], pick: int, default) -> Column:
    expr = None
    for check in checks:
        cond, value = check[0], F.lit(check[pick])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(default))


def with_disposition(decoded: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add ``disposition``, ``reason`` and ``branch``.

    The checks run in one ordered ``when`` chain so that a record dropped by
    an earlier check never fails a later one, whatever order the optimizer
    would give separate filters.  ``reason`` names the failed check of an
    invalid record.  ``branch`` is the split label of an allow-listed record
    whose branch field matches, whether or not its amount is usable.
    """
    checks = _ordered_checks(spec)
    branch = None
    allowed = F.col("decoded") & route_supported(spec)
    for value, label in spec.branches:
        cond = allowed & (branch_match(spec) == F.lit(value))
        branch = F.when(cond, F.lit(label)) if branch is None else branch.when(cond, F.lit(label))
    return decoded.select(
        "*",
        _first(checks, 1, ACCEPTED).alias("disposition"),
        _first(checks, 2, None).cast("string").alias("reason"),
        branch.alias("branch"),
    )


def _usd_to_gbp(amount: Column) -> Column:
    return half_up_round(times_rate(amount, USD_TO_GBP_RATE))


def card_fee(amount: Column) -> Column:
    """Card fee of one sale, rounded per record (ties toward +infinity)."""
    return half_up_round(times_rate(amount, CARD_FEE_RATE))


def adjusted_columns(spec: FeedSpec) -> dict[str, Column]:
    """Payload columns as the merged stream carries them.

    Payments: on the USD branch the amount is converted at the fixed rate and
    the currency relabelled GBP.  Sales: on the card branch the rounded fee
    is deducted.  Other rows keep their values; a null amount stays null.
    """
    on_adjusted = F.col("branch") == F.lit(spec.adjusted_branch)
    amount = F.col(spec.amount_field)
    if spec.name == PAYMENTS.name:
        return {
            "amount": F.when(on_adjusted, _usd_to_gbp(amount)).otherwise(amount),
            "currency": F.when(on_adjusted, F.lit(CONVERTED_CURRENCY)).otherwise(
                F.col("currency")
            ),
        }
    if spec.name == SALES.name:
        return {
            "salesAmount": F.when(on_adjusted, amount - card_fee(amount)).otherwise(amount),
        }
    raise ValueError(f"no adjustment defined for feed {spec.name!r}")


def route_topic(spec: FeedSpec, topics: Mapping[str, str]) -> Column:
    """Destination topic of a record from its route field and bound settings."""
    expr = None
    for value, setting in spec.routes:
        cond, topic = F.col(spec.route_field) == F.lit(value), F.lit(topics[setting])
        expr = F.when(cond, topic) if expr is None else expr.when(cond, topic)
    return expr

