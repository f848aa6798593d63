"""Marginals, edit distances and held-out rules against plain versions; empty tables."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedledger.llm import queries
from feedledger.llm.archives import index_captures, read_captures, write_archives
from feedledger.llm.decontamination import best_match, contaminated
from feedledger.llm.embeddings import near_embeddings
from feedledger.llm.extraction import extract_articles
from feedledger.llm.quality import marginals, score_quality
from feedledger.llm.toxicity import score_toxicity


def test_line_marginals_equal_enumerated_labellings():
    rng = np.random.default_rng(8)
    lines = np.array([0, 1, 5, 8])
    good, follow = rng.normal(size=8) * 2, rng.normal(size=(2, 2))
    found, pairs, scale = marginals(good, follow, lines)
    for chain, (start, end) in enumerate(zip(lines[:-1], lines[1:], strict=True)):
        total, by_line, by_pair = 0.0, np.zeros(end - start), np.zeros((2, 2))
        for labels in product((0, 1), repeat=end - start):
            score = sum((label - 0.5) * good[start + k] for k, label in enumerate(labels))
            weight = np.exp(score + sum(follow[a, b] for a, b in zip(labels, labels[1:], strict=False)))
            total += weight
            by_line += weight * np.array(labels)
            for a, b in zip(labels, labels[1:], strict=False):
                by_pair[a, b] += weight
        assert found[start:end] == pytest.approx(by_line / total)
        assert pairs[chain] == pytest.approx(by_pair / total)
        assert scale[start:end].sum() == pytest.approx(np.log(total))


def least_edits(item: str, text: str) -> int:
    """The least edit distance of ``item`` to any part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            last, row[j] = row[j], min(last + (char != other), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_bit_parallel_distance_equals_the_plain_one():
    rng = random.Random(4)
    for _ in range(300):
        item = "".join(rng.choice("abcé") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abcé") for _ in range(rng.randint(0, 60)))
        if rng.random() < 0.5:  # a part that is close to the item
            at = rng.randrange(len(item))
            text += item[:at] + rng.choice(("", "x", "ab")) + item[at + 1 :] + "c"
        distance, end = best_match(item, text)
        assert distance == least_edits(item, text)
        assert distance == len(item) or least_edits(item, text[:end]) == distance


def test_scores_hold_out_their_share_of_the_labels(spark, scratch):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(("fine", "words", "in", "a", "row")) for _ in range(30)) for _ in range(60)]
    rows = [(k, t + (" vile idiot" if k % 3 == 0 else "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, int(k % 2), int(k % 3 == 0)) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for query, folds, held in ((queries.document_quality, 5, 0), (queries.toxic_documents, 4, 2)):
        got = query(spark, scratch).collect()
        assert len(got) == 60
        for row in got:
            assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == held)
            assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.3)


def test_operators_of_empty_tables_give_no_rows(spark):
    def empty(schema):
        return spark.createDataFrame([], schema)

    docs, labels = empty("doc_id long, text string"), empty("doc_id long, quality int, toxic int")
    pages = empty("page_id long, url string, html string")
    results = [
        contaminated(docs, empty("item_id long, text string")),
        score_quality(docs, labels, F.lit(True)),
        score_toxicity(docs, labels, F.lit(True)),
        near_embeddings(empty("vec_id long, embedding array<float>")),
        extract_articles(pages),
        read_captures(index_captures(write_archives(pages))),
    ]
    for result in results:
        assert result.collect() == []
