"""Kept totals: sums by key, running totals, lookups and reconciliation.

Sums use ``groupBy().agg(sum)``, which Spark aggregates partially on the map
side, so a hot key (one payer sending a large share of payments, or the few
sales types) costs one partial row per task instead of one shuffled row per
record.  Running totals use a two-level prefix sum over fixed-width chunks of
the ordering column, so no single task ever holds all rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a running-total chunk in landing-sequence values: rows of one key
# within one chunk are ordered in one task, so this bounds a task's rows.
DEFAULT_SEQ_CHUNK = 1 << 20
# Width of an as-of chunk in seconds of event time.
DEFAULT_TIME_CHUNK_SECONDS = 60
# Copies of one row expanded by one task when running totals are listed.
DEFAULT_COPY_BLOCK = 1 << 16


def exact_sum(amount: str | Column) -> Column:
    """Sum of 64-bit amounts that fails only if the sum itself is out of range,
    whatever order the rows are added in."""
    return F.sum(F.col(amount).cast("decimal(20,0)") if isinstance(amount, str) else amount.cast("decimal(20,0)")).cast("bigint")


def key_totals(rows: DataFrame, key_field: str, amount_field: str, key_name: str) -> DataFrame:
    """One row per distinct non-null key: ``key_name`` and ``total``.

    Rows with a null key or amount are skipped; every repeated row counts.
    A total outside the signed 64-bit range is an error (ANSI mode).
    """
    return (
        rows.where(F.col(key_field).isNotNull() & F.col(amount_field).isNotNull())
        .groupBy(F.col(key_field).alias(key_name))
        .agg(exact_sum(amount_field).alias("total"))
    )


def destination_totals(routed: DataFrame, amount_field: str) -> DataFrame:
    """Per destination topic: records routed there and the sum of amounts."""
    return routed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), exact_sum(amount_field).alias("total")
    )


def running_sums(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    amounts: Sequence[str],
    chunk: Column,
    prefix: str = "running_",
    combine: str = "sum",
) -> DataFrame:
    """Add ``prefix + a`` for each amount column ``a``: the sum of ``a`` over
    the rows of the same key up to and including this one, in ``order``.

    ``chunk`` must be non-decreasing in ``order``.  Within each (key, chunk)
    a window gives the local running sum; the chunk totals of a key (one row
    per chunk) give, by a second and much smaller window, the sum of all
    earlier chunks; a join on (key, chunk) adds the two.  A hot key is thus
    spread over as many tasks as it has chunks.  Rows with equal ``order``
    values get distinct consecutive sums (a ROWS frame), so exact repeated
    rows still each add their amount.  ``combine="max"`` gives running
    maxima instead, by the same two levels.
    """
    agg = {"sum": F.sum, "max": F.max}[combine]
    chunked = rows.withColumn("_chunk", chunk)
    upto = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = chunked.select("*", *[agg(a).over(upto).alias(f"_local_{a}") for a in amounts])
    # Chunk totals are aggregated partially on the map side from a second
    # read of the input: one small row per (key, chunk) and task is shuffled,
    # which costs less than sorting every row a second time.
    per_chunk = chunked.groupBy(key, "_chunk").agg(
        *[agg(a).alias(f"_chunk_{a}") for a in amounts]
    )
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        key,
        "_chunk",
        *[agg(f"_chunk_{a}").over(earlier).alias(f"_before_{a}") for a in amounts],
    )
    joined = local.join(offsets, [key, "_chunk"])
    return joined.select(
        *rows.columns, *[_with_earlier(a, combine).alias(prefix + a) for a in amounts]
    )


def _with_earlier(a: str, combine: str) -> Column:
    before, local = F.col(f"_before_{a}"), F.col(f"_local_{a}")
    if combine == "max":
        return F.greatest(before, local)  # greatest skips a null (no earlier chunk)
    return F.coalesce(before, F.lit(0)) + local


def expand_copies(
    groups: DataFrame, copies: str, keys: Sequence[str], block: int = DEFAULT_COPY_BLOCK
) -> DataFrame:
    """One row per copy of each group: adds ``_k``, 1 to the group's count.

    Each group is cut into blocks of at most ``block`` copies (one block for
    almost every group), the blocks are spread over tasks by a hash of
    (keys, block), and each block is expanded there, so no task produces
    more than ``block`` rows of one group.  The spreading shuffle moves one
    slim row per block; the groups are computed once.
    """
    count = F.col(copies).cast("bigint")
    width = F.lit(block).cast("bigint")
    cut = groups.select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((count - 1) / width))).alias("_block")
    )
    first, last = F.col("_block") * width + 1, F.least(count, (F.col("_block") + 1) * width)
    return cut.repartition(*keys, "_block").select(
        *groups.columns, F.explode(F.sequence(first, last)).alias("_k")
    )


def running_totals(
    rows: DataFrame,
    key_field: str,
    amount_field: str,
    key_name: str,
    seq_chunk: int = DEFAULT_SEQ_CHUNK,
    copy_block: int = DEFAULT_COPY_BLOCK,
) -> DataFrame:
    """History of each key's total in landing order.

    One row per row with non-null key and amount: ``key_name``, seq, amount
    and running_total.  The last running_total of a key equals its total.

    Exact copies share their landing sequence number, so a group of copies
    would land in one task however the sequence is chunked.  Copies are
    therefore counted once (a partially aggregated group by key, seq and
    amount), the running sum is taken over the distinct rows weighted by
    their copy count, and each group is expanded back to one row per copy:
    the k-th copy's total is the group's end total less the amounts of the
    copies after it.  A group larger than ``copy_block`` is expanded in
    blocks spread over tasks.
    """
    base = rows.where(F.col(key_field).isNotNull() & F.col(amount_field).isNotNull()).select(
        F.col(key_field).alias(key_name), "seq", F.col(amount_field).alias("amount")
    )
    groups = base.groupBy(key_name, "seq", "amount").agg(F.count(F.lit(1)).alias("_copies"))
    weighted = groups.withColumn("_weight", F.col("amount").cast("decimal(20,0)") * F.col("_copies").cast("decimal(18,0)"))
    chunk = F.floor(F.col("seq") / F.lit(seq_chunk))
    ran = running_sums(weighted, key_name, ["seq", "amount"], ["_weight"], chunk)
    expanded = expand_copies(ran, "_copies", [key_name, "seq"], copy_block)
    total = F.col("running__weight") - (F.col("_copies") - F.col("_k")) * F.col("amount")
    return expanded.select(key_name, "seq", "amount", total.cast("bigint").alias("running_total"))


def _askable(requests: DataFrame) -> Column:
    key = F.col("lookup_key")
    return key.isNotNull() & (key != F.lit(""))


def lookup_totals(requests: DataFrame, totals: DataFrame, key_name: str) -> DataFrame:
    """Answer each request from a totals table keyed by ``key_name``.

    found is true exactly when the key equals a kept key (no trimming or
    case folding); null and empty keys are never found; a found total of 0
    stays distinct from not found.  The totals side holds one row per key,
    so a hot requested key is skew on one side only, which adaptive skew-join
    handling splits; a small totals table is broadcast by adaptive execution
    from its measured size.
    """
    kept = totals.select(F.col(key_name).alias("_kept_key"), F.col("total").alias("_kept_total"))
    joined = requests.join(
        kept, (F.col("lookup_key") == F.col("_kept_key")) & _askable(requests), "left"
    )
    found = F.col("_kept_key").isNotNull()
    return joined.select(
        "request_id", "lookup_key", found.alias("found"), F.col("_kept_total").alias("total")
    )


def lookup_totals_as_of(
    requests: DataFrame,
    rows: DataFrame,
    key_field: str,
    amount_field: str,
    chunk_seconds: int = DEFAULT_TIME_CHUNK_SECONDS,
) -> DataFrame:
    """Answer each request with the key's total over rows stamped at or
    before the request time.

    Rows and requests of a key are put in one time line (rows before
    requests at equal time stamps) and a running sum and a running count are
    taken along it; a request reads both at its own position.  No request is
    paired with the rows it covers, so a hot key costs no more than its rows.
    """
    amount = F.col(amount_field)
    # Rows of a key stamped alike (copies among them) are summed first, with
    # partial aggregation, so a hot group of copies is one fact, not one task.
    facts = (
        rows.where(F.col(key_field).isNotNull() & amount.isNotNull())
        .groupBy(F.col(key_field).alias("_key"), F.col("record_ts").alias("_ts"))
        .agg(F.sum(amount.cast("decimal(28,0)")).alias("_amount"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "_key",
            "_ts",
            F.lit(0).alias("_kind"),
            "_amount",
            "_rows",
            F.lit(None).cast("bigint").alias("request_id"),
        )
    )
    asks = requests.where(_askable(requests)).select(
        F.col("lookup_key").alias("_key"),
        F.col("requested_at").alias("_ts"),
        F.lit(1).alias("_kind"),
        F.lit(0).cast("decimal(30,0)").alias("_amount"),
        F.lit(0).cast("bigint").alias("_rows"),
        "request_id",
    )
    micros = F.lit(int(chunk_seconds) * 1_000_000)
    timeline = facts.unionByName(asks)
    chunk = F.floor(F.unix_micros(F.col("_ts")) / micros)
    ran = running_sums(timeline, "_key", ["_ts", "_kind"], ["_amount", "_rows"], chunk)
    found = F.col("running__rows") > 0
    answered = ran.where(F.col("_kind") == 1).select(
        "request_id",
        F.col("_key").alias("lookup_key"),
        found.alias("found"),
        F.when(found, F.col("running__amount").cast("bigint")).alias("total"),
    )
    unanswerable = requests.where(~_askable(requests)).select(
        "request_id", "lookup_key", F.lit(False).alias("found"), F.lit(None).cast("bigint").alias("total")
    )
    return answered.unionByName(unanswerable)
