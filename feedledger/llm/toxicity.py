"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of words and word beginnings is learned from a bounded sample of
labelled texts. Trees are trained on lexicon densities, second-person
proximity, capitals, punctuation and obfuscation rates of the same sample, each
half of it described by the lexicon of the other half, and isotonic regression
turns their margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm.storage import saved
from feedledger.llm.words import term_hashes, text_slices, word_hashes

#: Labelled texts a model is fitted on, at most; they are chosen by a hash of their id.
SAMPLE_ROWS = 20_000
#: Lexicon entries, at most: the strongest words and word beginnings.
LEXICON_ENTRIES = 4_000
PREFIX_BYTES = (4, 5, 6)
#: Words that address the reader, in the four languages of the corpus.
SECOND_PERSON = ("you", "your", "yours", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "te", "toi", "ton", "vous", "votre", "tú", "ti", "usted", "vosotros")
NEAR = 5  # words between a lexicon word and one that addresses the reader


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, data, offsets in text_slices(batch.column("text")):
            terms, rows = term_hashes(data, offsets, PREFIX_BYTES)
            for k, (start, end) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
                if end > start:
                    found = np.unique(np.concatenate([t[start:end] for t in terms])).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(np.full(len(found), toxic[first + k], np.int64))], names=["term", "toxic"]
                    )


def term_counts(texts: DataFrame) -> DataFrame:
    """For each term, in how many texts of either half, toxic or not, it occurs."""
    halves = []
    for half in (0, 1):
        terms = texts.where(F.col("half") == half).mapInArrow(_distinct_terms, "term long, toxic long")
        halves.append(terms.withColumn("half", F.lit(half)))
    return halves[0].union(halves[1]).groupBy("term", "half").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))


def learned_lexicon(counts: DataFrame, bad: int, good: int) -> list[tuple[int, float]]:
    """Terms far more frequent in ``bad`` toxic texts than in ``good`` others, with their log odds."""
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (good + 1))
    strongest = (
        counts.groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        .where("bad >= 3")
        .select("term", odds.alias("odds"), "bad")
        .where("odds > 2")
        .orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "term")
        .limit(LEXICON_ENTRIES)
    )
    return [(r["term"], r["odds"]) for r in strongest.collect()]


def described(text: Column, lexicon: list[tuple[int, float]]) -> Column:
    """The dense features of each text. Only the texts go to Python, and none comes back."""
    entries = sorted((np.int64(t).view(np.uint64).item(), w) for t, w in lexicon)
    terms, weights = np.array([t for t, _ in entries], np.uint64), np.array([w for _, w in entries])

    def odds(hashes: np.ndarray) -> np.ndarray:
        if not len(terms):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        return np.where(terms[at] == hashes, weights[at], 0.0)

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        joined = [w.encode() for w in SECOND_PERSON]
        ends = np.cumsum([0, *map(len, joined)])
        second_person = np.sort(word_hashes(np.frombuffer(b"".join(joined), np.uint8), ends)[0])
        parts = []
        for _, data, offsets in text_slices(texts):
            found, rows = term_hashes(data, offsets, PREFIX_BYTES)
            size = np.maximum(np.diff(rows), 1)
            length = np.maximum(np.diff(offsets), 1)

            def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
                return sums[at[1:]] - sums[at[:-1]]

            words, *beginnings = [odds(h) for h in found]
            start = np.max(beginnings, axis=0) if len(words) else words
            addressed = np.isin(found[0], second_person)
            window = np.concatenate([[0], np.cumsum(addressed)])
            at = np.arange(len(words))
            near = window[np.minimum(at + NEAR + 1, len(words))] > window[np.maximum(at - NEAR, 0)]
            upper = (data >= 65) & (data <= 90)
            letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
            digit = (data >= 48) & (data <= 57)
            mark = ~letter & ~digit & (data > 32)
            hidden = np.zeros(len(data), bool)  # a sign or digit between two letters
            hidden[1:-1] = letter[:-2] & letter[2:] & (digit | mark)[1:-1]
            hits, start_hits = total(words > 0, rows), total(start > 0, rows)
            parts.append(
                np.stack(
                    [
                        hits,
                        hits / size,
                        total(words, rows) / size,
                        start_hits,
                        start_hits / size,
                        total(start, rows) / size,
                        total((words > 0) & near, rows) / size,
                        total(addressed, rows) / size,
                        total(upper, offsets) / length,
                        total(data == 33, offsets) / length,
                        total(mark, offsets) / length,
                        total(hidden, offsets) / length,
                        np.log1p(size),
                    ],
                    axis=1,
                )
            )
        values = np.concatenate(parts) if parts else np.zeros((0, 13))
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, 13, dtype=np.int32), pa.array(values.reshape(-1)))

    return describe(text)


def bounded_sample(docs: DataFrame, labels: DataFrame, label: str, learnable: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts of ``docs`` whose doc_id satisfies ``learnable``.

    Equal texts count once, so a group of copies doesn't outweigh others.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learnable)
        .groupBy("doc_id")
        .agg(F.max(label).cast("long").alias(label))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    # the ids of the sample: 16 bytes for each of at most ``rows`` rows
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return texts.dropDuplicates(["text"])


def score_toxicity(docs: DataFrame, labels: DataFrame, learnable: Column, sample_rows: int = SAMPLE_ROWS, whole_rows: bool = False) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for toxicity, 0 to 1.

    ``labels`` (doc_id, toxic) teach the model where ``learnable``, a condition
    on doc_id, holds; at most ``sample_rows`` of them are used. Returns doc_id
    and score for each input row; with ``whole_rows`` row, which holds all columns
    of ``docs``, instead of doc_id. Null and empty texts get the score of a text
    without any sign of toxicity. If the labels hold only one class, every score
    is that class, and 0 without labels.
    """
    row = F.struct(*docs.columns).alias("row") if whole_rows else F.col("doc_id")
    half = F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")
    sample = saved(bounded_sample(docs, labels, "toxic", learnable, sample_rows).select("*", half), "toxicity-sample")
    sizes = {r["half"]: (r["bad"], r["n"] - r["bad"]) for r in sample.groupBy("half").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).collect()}
    bad, good = (sum(x[k] for x in sizes.values()) for k in (0, 1))
    if not bad or not good:
        return docs.select(row, F.lit(1.0 if bad else 0.0).alias("score"))
    counts = saved(term_counts(sample), "toxicity-terms")
    known = None
    for half in sizes:  # each half is described by what the other one teaches
        lexicon = learned_lexicon(counts.where(F.col("half") != half), *sizes.get(1 - half, (0, 0)))
        part = sample.where(F.col("half") == half).select("toxic", described(F.col("text"), lexicon).alias("features"))
        known = part if known is None else known.union(part)
    known = saved(known, "toxicity-features")
    known = known.select("toxic", array_to_vector("features").alias("features")).coalesce(4).cache()
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(known)

    def margin(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])

    calibration = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="score").fit(margin(known))
    known.unpersist()
    features = described(F.col("text"), learned_lexicon(counts, bad, good))
    rows = docs.select(row, array_to_vector(features).alias("features"))
    return calibration.transform(margin(rows)).select(row if not whole_rows else "row", "score")
