"""How document filters overlap, and what each removes in any order.

The filters play a game: a coalition of them is worth the documents that at
least one of its members removes. The game's potential, computed from smaller
coalitions to larger ones, gives each filter's Shapley value as the potential of
all filters less that of all others. What a filter removes at its place in an
order is the difference between the worth of two coalitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ("documents", "good", "toxic")
#: The four text checks and the removal of copies, a bit each in this order.
FILTERS = "ABCDE"


def text_checks(text: Column) -> dict[str, Column]:
    """Whether a text fails each of four filters: A short, B repetitive, C shouting, D holds symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and by the set of filters that they fail.

    Filters are the four ``text_checks`` and E, which removes a document whose
    text an earlier doc_id has too. Returns part, failed (a bit for each filter,
    A the lowest), documents, good and toxic.

    Equal texts meet as counts, not as rows: they fail the same text checks, so
    a group of copies is a few rows however large it is.
    """
    text = F.coalesce("text", F.lit(""))
    checks = text_checks(F.col("text"))
    bits = F.lit(0)
    for k, failing in enumerate(checks.values()):
        bits = bits + failing.cast("int") * (1 << k)
    # equal texts share their digest; rows without a doc_id are nobody's copies
    copies = F.when(F.col("doc_id").isNotNull(), F.sha2("text", 256)).alias("copies")
    whole = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    judged = whole.select("doc_id", "part", copies, bits.alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").select(*judged.columns, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])

    alike = ["copies", "part", "failed", "good", "toxic"]
    rows = marked.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    groups = rows.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    earliest = F.min("first.doc_id").over(Window.partitionBy("copies"))
    originals = F.when(F.col("copies").isNull(), F.col("n")).when(F.col("first.doc_id") == earliest, F.col("first.n")).otherwise(0)
    split = groups.withColumn("originals", originals).select(
        "part",
        "good",
        "toxic",
        F.inline(F.array(
            F.struct(F.col("failed"), F.col("originals").alias("n")),
            F.struct((F.col("failed") + (1 << len(checks))).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
        )),
    )
    sums = [F.sum("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0))]
    return split.groupBy("part", "failed").agg(*[s.alias(c) for s, c in zip(sums, COUNTS, strict=True)])


def removal_game(counts: dict[int, int], players: int) -> list[int]:
    """The worth of each coalition: documents that fail at least one of its filters."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(1 << players)]


def potentials(worth: Sequence[int], players: int) -> list[int]:
    """The potential of each coalition, times the number of orders of all players.

    A coalition's potential is its worth plus the potentials of the coalitions
    with one member less, shared among its members.
    """
    orders = math.factorial(players)
    found = [0] * len(worth)
    for coalition in range(1, len(worth)):  # subsets have smaller numbers
        members = [1 << k for k in range(players) if coalition >> k & 1]
        found[coalition] = (orders * worth[coalition] + sum(found[coalition ^ m] for m in members)) // len(members)
    return found


def order_steps(counts: dict[str, dict[int, int]], filters: str) -> Iterator[tuple]:
    """A row for each order of ``filters`` and each step in it."""
    players, everyone = len(filters), (1 << len(filters)) - 1
    worth = {name: removal_game(of, players) for name, of in counts.items()}
    removed, total = worth["documents"], sum(counts["documents"].values())
    potential = potentials(removed, players)
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << filters.index(name)
            after = before | own
            here = removed[after] - removed[before]
            yield (
                "".join(order),
                step,
                total - removed[after],
                here,
                removed[own] - here,
                removed[everyone] - removed[everyone ^ own],
                worth["good"][after] - worth["good"][before],
                worth["toxic"][after] - worth["toxic"][before],
                potential[everyone] - potential[everyone ^ own],
            )
            before = after


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Follow the documents of each part (``lang``) through every order of the filters.

    ``docs`` needs doc_id, text and lang; ``labels`` doc_id, quality and toxic.
    Returns part, filter_order, step and the documents that are then kept, removed
    by this step's filter, redundant (fail it, but are gone already), unique_fails
    (fail it alone), good_lost and toxic_lost (removed here with that label), and
    shapley, what the filter removes in all orders together.

    Null text is empty, null lang the part "". Rows without a doc_id are never
    copies. Rows that repeat the smallest doc_id of a text all count as its
    original. A document is good or toxic if any of its labels says so. An empty
    table gives no rows.
    """
    steps = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

    def follow(part: pd.DataFrame) -> pd.DataFrame:
        counts = {c: dict(zip(part["failed"].tolist(), part[c].tolist(), strict=True)) for c in COUNTS}
        rows = pd.DataFrame(order_steps(counts, FILTERS), columns=["filter_order", "step", *steps])
        rows.insert(0, "part", part["part"].iloc[0])
        return rows

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in steps)
    return failure_counts(docs, labels).groupBy("part").applyInPandas(follow, schema)
