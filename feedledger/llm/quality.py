"""Text quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. A line's evidence is what it looks like
and what its neighbours look like; the chain adds how labels follow each other.
Forward-backward marginals, weighted by line length, give the share of good
text, and a logistic curve turns that share into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm.toxicity import bounded_sample
from feedledger.llm.words import mix, text_slices, word_bounds, word_hashes

#: Labelled texts the field is fitted on, at most; they are chosen by a hash of their id.
SAMPLE_ROWS = 6_000
OWN = 14  # features of one line
FEATURES = 3 * OWN + 1  # its own, those of the lines before and after, and a constant
STEPS = 120
RIDGE = 1e-3


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of each line, and where each text's lines begin.

    A text has one line more than it has line feeds; empty texts have one too.
    """
    feeds = np.flatnonzero(data == 10)
    lines = np.concatenate([[0], np.searchsorted(feeds, offsets[1:]) + np.arange(1, len(offsets))])
    starts, ends = np.zeros(lines[-1], np.int64), np.zeros(lines[-1], np.int64)
    begins = np.ones(lines[-1], bool)
    begins[lines[:-1]] = False
    starts[begins], starts[lines[:-1]] = feeds + 1, offsets[:-1]
    closes = np.ones(lines[-1], bool)
    closes[lines[1:] - 1] = False
    ends[closes], ends[lines[1:] - 1] = feeds, offsets[1:]

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return sums[ends] - sums[starts]

    length = ends - starts
    hashes, _ = word_hashes(data, offsets)
    word_starts, _, _ = word_bounds(data, offsets)
    from_word, to_word = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    words = to_word - from_word
    again = np.zeros(len(hashes), bool)  # a word repeated within the three before it
    for back in (1, 2, 3):
        again[back:] |= hashes[back:] == hashes[:-back]
    repeats = np.concatenate([[0], np.cumsum(again)])
    # equal lines of a text hold the same words
    plain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    content = mix(plain[to_word] - plain[from_word])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(lines))
    _, inverse, copies = np.unique(mix(content + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    upper = count((data >= 65) & (data <= 90))
    lower = count((data >= 97) & (data <= 122))
    wide = count(data >= 192)
    digit = count((data >= 48) & (data <= 57))
    stop = count((data == 46) | (data == 44))
    mark = count((data > 32) & (data < 127)) - upper - lower - digit - stop
    size, n = np.maximum(length, 1), np.maximum(words, 1)
    own = np.stack(
        [
            upper / size,
            lower / size,
            wide / size,
            digit / size,
            np.minimum(stop / n, 1),
            mark / size,
            np.minimum(mark / n, 3),
            np.minimum(size / n, 30) / 10,
            (repeats[to_word] - repeats[from_word]) / n,
            np.log1p(words) / 5,
            words == 0,
            (copies[inverse] > 1) & (words > 0),
            np.log1p(copies[inverse]) * (words > 0) / 3,
            words < 4,
        ],
        axis=1,
    ).astype(np.float64)
    return own, length, lines


def with_neighbours(own: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it, and a constant."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[lines[:-1]], after[lines[1:] - 1] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1))])


def marginals(good: np.ndarray, follow: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``good`` is each line's score for good against bad, ``follow`` the 2 x 2
    scores of successive labels, ``lines`` where chains begin. Returns the
    probability of good for each line, the expected label pairs of each chain
    and its log partition. Chains are sorted by length, so that step t works on
    those that have a line t.
    """
    sizes = np.diff(lines)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = lines[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    emit = np.exp(np.stack([-good / 2, good / 2], axis=1).clip(-300, 300))
    step = np.exp(follow)
    forward, scale = np.zeros_like(emit), np.ones(len(good))
    for t in range(longest):
        at = starts[: active[t]] + t
        state = emit[at] if t == 0 else (forward[at - 1] @ step) * emit[at]
        scale[at] = state.sum(axis=1)
        forward[at] = state / scale[at, None]
    backward = np.ones_like(emit)
    pairs = np.zeros((len(order), 2, 2))
    for t in range(longest - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        ahead = emit[at + 1] * backward[at + 1] / scale[at + 1, None]
        pairs[: len(at)] += forward[at][:, :, None] * step * ahead[:, None, :]
        backward[at] = ahead @ step.T
    both = forward * backward
    result = np.empty_like(pairs)
    result[order] = pairs
    return both[:, 1] / both.sum(axis=1), result, np.log(scale)


def fit_field(features: np.ndarray, lines: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and label-pair scores of greatest penalised likelihood (Adam steps).

    Every line of a labelled text has the text's label; both classes weigh alike.
    """
    sizes = np.diff(lines)
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) / sizes
    of_line = np.repeat(np.arange(len(sizes)), sizes)
    truth, line_weight = labels[of_line], weight[of_line]
    true_pairs = np.zeros((2, 2))
    for k in (0, 1):
        true_pairs[k, k] = ((sizes - 1) * weight)[labels == k].sum()
    values = np.zeros(FEATURES + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        good, pairs, _ = marginals(features @ values[:FEATURES], values[FEATURES:].reshape(2, 2), lines)
        slope = np.concatenate(
            [features.T @ ((truth - good) * line_weight), (true_pairs - (pairs * weight[:, None, None]).sum(axis=0)).ravel()]
        ) - RIDGE * values * np.concatenate([np.ones(FEATURES), np.full(4, 20)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return values[:FEATURES], values[FEATURES:].reshape(2, 2)


def good_share(features: np.ndarray, length: np.ndarray, lines: np.ndarray, field: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Length-weighted mean of each text's line marginals."""
    good, _, _ = marginals(features @ field[0], field[1], lines)
    weight = length + 1.0
    return np.add.reduceat(good * weight, lines[:-1]) / np.add.reduceat(weight, lines[:-1])


def fit_curve(share: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve from the share of good text to the probability of label 1."""
    x = np.stack([share - 0.5, np.ones(len(share))], axis=1)
    b = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ b).clip(-30, 30)))
        b = b + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2, x.T @ (labels - p) - 1e-2 * b)
    return float(b[0]), float(b[1])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compact line features of labelled texts, for fitting."""
    for batch in batches:
        labels = batch.column("quality").to_numpy(zero_copy_only=False)
        for first, data, offsets in text_slices(batch.column("text")):
            own, length, lines = line_features(data, offsets)
            own = own.astype(np.float32)
            for k, (start, end) in enumerate(zip(lines[:-1], lines[1:], strict=True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(labels[first + k])], pa.int64()), pa.array([own[start:end].tobytes()]), pa.array([length[start:end].tobytes()])],
                    names=["quality", "own", "length"],
                )


def score_quality(docs: DataFrame, labels: DataFrame, learnable: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for quality, 0 to 1.

    ``labels`` (doc_id, quality) teach the field where ``learnable``, a condition
    on doc_id, holds; at most ``sample_rows`` labelled texts are used, and only
    their line features reach the driver. Returns doc_id and score for each input
    row. Null and empty texts are one empty line. If the labels hold only one
    class, every score is that class, and 0 without labels.
    """
    sample = bounded_sample(docs, labels, "quality", learnable, sample_rows).select("quality", "text")
    rows = sample.mapInArrow(_described, "quality long, own binary, length binary").collect()
    truth = np.array([r["quality"] for r in rows], np.float64)
    if not len(truth) or truth.min() == truth.max():
        return docs.select("doc_id", F.lit(float(truth[0]) if len(truth) else 0.0).alias("score"))
    own = np.concatenate([np.frombuffer(r["own"], np.float32).reshape(-1, OWN) for r in rows]).astype(np.float64)
    length = np.concatenate([np.frombuffer(r["length"], np.int64) for r in rows])
    lines = np.cumsum([0, *(len(r["length"]) // 8 for r in rows)])
    features = with_neighbours(own, lines)
    field = fit_field(features, lines, truth)
    slope, level = fit_curve(good_share(features, length, lines, field), truth)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = []
            for _, data, offsets in text_slices(batch.column("text")):
                own, length, lines = line_features(data, offsets)
                shares.append(good_share(with_neighbours(own, lines), length, lines, field))
            share = np.concatenate(shares) if shares else np.zeros(0)
            scores = 1 / (1 + np.exp(-(slope * (share - 0.5) + level).clip(-30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
