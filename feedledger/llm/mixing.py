"""Mixing of sources to token targets by entropy balancing.

Among all document rates that meet every source's target, the one closest to
the corpus as it is, by relative entropy over tokens, tilts each document's rate
exponentially: exp(multiplier of its source). The multipliers solve a convex
dual, here by Newton steps over the distributed documents. Rates then become
whole copies: everyone's whole part, and one more for a chosen share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.llm.storage import saved

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-9
NEWTON_STEPS = 60
BIN_BITS = 12
FILLING_TURNS = 4


def word_targets(sizes: DataFrame, most: int) -> DataFrame:
    """Targets of sources (source, source_size), weighing 1, 2, 3, 1, ... in their order.

    Targets share all words by weight. None exceeds ``most`` times its source's
    size; what is above goes to the others by weight. Sources are ordered and
    summed in one task, which holds a row for each source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighed = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    limit = most * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onward))
    # sources below their level are full; the first other one's level holds for the rest
    open_level = F.min(F.when(limit / F.col("weight") >= F.col("level"), F.struct(limit / F.col("weight"), "source", "level"))).over(everything)
    target = F.least(limit.cast("double"), F.col("weight") * F.coalesce(open_level["level"], F.lit(0.0)))
    return levels.select("source", "source_size", target.alias("target"))


def balanced_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Rates of each source that meet ``targets``: Newton steps on the dual.

    ``sizes`` has source, size and n, the number of documents alike. With the
    multiplier m of a source, the dual's slope is sum(size * exp(m)) - target and
    its curvature sum(size * exp(m)).
    """
    state = saved(targets.where("target > 0").withColumn("multiplier", F.lit(0.0)), "multipliers")
    for _ in range(NEWTON_STEPS):
        mass = F.sum(F.col("size") * F.col("n") * F.exp("multiplier"))
        measured = sizes.join(state, sizes["source"].eqNullSafe(state["source"])).groupBy(state["source"]).agg(
            F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first("multiplier").alias("multiplier"), mass.alias("mass")
        )
        state = saved(measured.withColumn("off", F.abs(F.col("mass") / F.col("target") - 1)), "multipliers")
        if (state.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
        state = state.withColumn("multiplier", F.col("multiplier") - 1 + F.col("target") / F.col("mass")).drop("mass", "off")
    return state.select("source", F.exp("multiplier").alias("rate"))


def _chosen_share(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """For each source, a limit of ``draw`` and single draws that hold ``needed`` words.

    Draws below the limit hold no more than needed: sums over bins of the draw
    find it to 36 bits, without ordering documents. The largest documents that
    still fit then fill the gap.
    """
    state = needed.withColumn("limit", F.lit(0).cast("long"))
    for level in range(1, 4):
        shift = 63 - BIN_BITS * level
        state = saved(state, "limits")
        inside = docs.join(state, docs["source"].eqNullSafe(state["source"])).where(
            F.shiftright("draw", shift + BIN_BITS) == F.shiftright("limit", shift + BIN_BITS)
        )
        bins = inside.groupBy(state["source"], F.shiftright("draw", shift).alias("bin")).agg(F.sum("size").alias("words"))
        bins = bins.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("bin"))).withColumnRenamed("source", "of")
        full = state.join(bins, state["source"].eqNullSafe(bins["of"]) & (bins["upto"] <= state["needed"]), "left")
        full = full.groupBy("source", "needed", "limit").agg(F.max("bin").alias("bin"), F.max("upto").alias("upto"))
        state = full.select(
            "source",
            (F.col("needed") - F.coalesce("upto", F.lit(0))).alias("needed"),
            F.coalesce(F.shiftleft(F.col("bin") + 1, shift), F.col("limit")).alias("limit"),
        )
    state = saved(state.withColumn("single", F.array().cast("array<long>")), "limits")
    for _ in range(FILLING_TURNS):
        free = docs.join(state, docs["source"].eqNullSafe(state["source"])).where("draw >= limit and not array_contains(single, draw) and size > 0 and size <= needed")
        units = free.groupBy(state["source"], "draw", "needed").agg(F.sum("size").alias("words")).where("words <= needed")
        best = units.groupBy("source").agg(F.max(F.struct("words", "draw")).alias("best")).withColumnRenamed("source", "of")
        state = saved(
            state.join(best, state["source"].eqNullSafe(best["of"]), "left").select(
                "source",
                (F.col("needed") - F.coalesce("best.words", F.lit(0))).alias("needed"),
                "limit",
                F.when(F.col("best").isNull(), F.col("single")).otherwise(F.array_append("single", F.col("best.draw"))).alias("single"),
            ),
            "limits",
        )
    return state.select("source", "limit", "single")


def mix_sources(docs: DataFrame, most: int = 3) -> DataFrame:
    """Decide how often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns one row per input row: doc_id, source, size (its words; 0 for null
    texts), source_size, target (its source's words in the mix), copies (0 to
    ``most``) and taken (copies times size). Which documents get one copy more
    than others of their source depends on a hash of doc_id alone, so reruns
    agree, and rows of one doc_id in a source fare alike.
    """
    draw: Column = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", "source", size.alias("size"), draw.alias("draw")), "sizes")
    alike = saved(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    totals = alike.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = saved(word_targets(totals, most), "targets")
    rates = balanced_rates(alike, targets).withColumnRenamed("source", "of")
    whole = F.floor(F.coalesce("rate", F.lit(0.0)) + 1e-6)
    plan = targets.join(rates, targets["source"].eqNullSafe(rates["of"]), "left").withColumn("whole", whole).drop("of", "rate")
    plan = saved(plan, "plan")
    needed = plan.select("source", F.greatest(F.lit(0), F.round(F.col("target") - F.col("whole") * F.col("source_size"))).cast("long").alias("needed"))
    chosen = _chosen_share(sized, needed).withColumnRenamed("source", "of")
    plan = plan.join(chosen, plan["source"].eqNullSafe(chosen["of"])).drop("of").withColumnRenamed("source", "of")
    extra = ((F.col("draw") < F.col("limit")) | F.array_contains("single", F.col("draw"))).cast("long")
    return (
        sized.join(plan, sized["source"].eqNullSafe(plan["of"]))
        .withColumn("copies", F.least(F.lit(most), F.col("whole") + extra))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
