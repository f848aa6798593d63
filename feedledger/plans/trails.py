"""Where money can have gone: accounts reached by payments in landing order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.plans.feeds import keep


def money_trail(payments: DataFrame, source: str) -> DataFrame:
    """Every account that money sent by ``source`` can have reached.

    ``payments`` has seq, payer and payee.  A payment carries the money if its
    payer is the source or was reached by a carrying payment with a smaller seq.
    Returns account, first_seq (of the earliest carrying payment to it), payer
    and hops from the source.

    Each pass lets only the accounts that were just reached, or reached earlier
    than known, pay on.  An earlier arrival carries at least as much as a later
    one, so one row per account is enough, whatever the number of payments.
    """
    spark = payments.sparkSession
    reached = keep(spark, payments.where(F.col("payer") == source).groupBy("payee").agg(_earliest()).select("payee", "first.*"), "trail")
    frontier = reached
    while not frontier.isEmpty():
        known = frontier.select(F.col("payee").alias("payer"), F.col("first_seq").alias("since")).where(F.col("payer") != source)
        paid_on = payments.join(known, "payer").where(F.col("seq") > F.col("since")).groupBy("payee").agg(_earliest())
        before = reached.select("payee", F.struct("first_seq", "payer").alias("before"))
        news = paid_on.join(before, "payee", "left").where(F.col("before").isNull() | (F.col("first.first_seq") < F.col("before.first_seq")))
        frontier = keep(spark, news.select("payee", "first.*"), "trail-frontier")
        both = reached.join(frontier.select("payee"), "payee", "left_anti").unionByName(frontier)
        reached = keep(spark, both, "trail")
    found = reached.where(F.col("payee") != source)
    return _with_hops(found, source).select(F.col("payee").alias("account"), "first_seq", "payer", "hops")


def _earliest() -> Column:
    return F.min(F.struct(F.col("seq").alias("first_seq"), "payer")).alias("first")


def _with_hops(reached: DataFrame, source: str) -> DataFrame:
    """Add hops, the number of payments back to the source.

    Each pass doubles how far back an account points, so a long chain takes a
    logarithmic number of passes.
    """
    spark = reached.sparkSession
    back = keep(spark, reached.select("payee", F.col("payer").alias("to"), F.lit(1).alias("hops")), "trail-hops")
    while not back.where(F.col("to") != source).isEmpty():
        further = back.select(F.col("payee").alias("to"), F.col("to").alias("beyond"), F.col("hops").alias("more"))
        moved = back.join(further, "to", "left").select(
            "payee", F.coalesce("beyond", "to").alias("to"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")
        )
        back = keep(spark, moved, "trail-hops")
    return reached.join(back.select("payee", "hops"), "payee")
