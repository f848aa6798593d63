"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random by three rounds of sign flips and a fast Hadamard
transform. Its hash is the coordinate axis, with sign, that it then lies closest
to. Several such hashes name a bucket of a table, more of them the more vectors
there are, so that few vectors meet by chance. Each vector also looks into the
buckets of its next closest axes. Candidate pairs are verified by cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.components import connected_components
from feedledger.llm.storage import saved
from feedledger.llm.words import mix

PROBES = ((0,), (1,), (0, 1))  # hashes closest to a tie that take their second axis, for each further bucket
SPARE = 8  # buckets of a table for each vector, at least
SLICE = 4096  # vectors rotated at a time, so that they stay in the processor's cache


def bucket_hashes(vectors: int, width: int) -> int:
    """Hashes that name a bucket, so that few of ``vectors`` share one by chance."""
    return max(2, math.ceil(math.log(SPARE * max(vectors, 1)) / math.log(2 * width)))


def table_count(hashes: int) -> int:
    """Tables in which a pair at cosine 0.95 shares a bucket but for about one in a thousand."""
    return 3 * hashes + 1


def _hadamard(size: int) -> np.ndarray:
    matrix = np.ones((1, 1), np.float32)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix / np.float32(np.sqrt(size))


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """``vectors``, padded to a power of two, after a random rotation.

    Each Hadamard transform is done as two small ones, over the rows and the
    columns of a vector laid out as a rectangle.
    """
    bits = max(1, (vectors.shape[1] - 1).bit_length())
    rows, columns = 1 << bits // 2, 1 << bits - bits // 2
    out = np.zeros((len(vectors), rows * columns), np.float32)
    out[:, : vectors.shape[1]] = vectors
    for signs in np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (3, rows * columns)):
        half = ((out * signs).reshape(-1, columns) @ _hadamard(columns)).reshape(-1, rows, columns)
        out = (half.swapaxes(1, 2).reshape(-1, rows) @ _hadamard(rows)).reshape(-1, rows * columns)
    return out


def _two_axes(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The axis closest to each rotated vector, the next one, and how much closer the first is."""
    turned, row = rotated(vectors, seed), np.arange(len(vectors))
    size = np.abs(turned)
    axes, lengths = [], []
    for _ in range(2):
        axis = size.argmax(axis=1)
        axes.append((axis * 2 + (turned[row, axis] < 0)).astype(np.uint64))
        lengths.append(size[row, axis])
        size[row, axis] = -1
    return axes[0], axes[1], lengths[0] - lengths[1]


def buckets(vectors: np.ndarray, table: int, hashes: int) -> np.ndarray:
    """Each vector's own bucket in a table, then those it probes."""
    first, second, lead = (np.stack(x, axis=1) for x in zip(*(_two_axes(vectors, 1000 * table + k) for k in range(hashes)), strict=True))
    order, row = np.argsort(lead, axis=1, kind="stable"), np.arange(len(vectors))
    found = []
    for changed in ((), *PROBES):
        axes = first.copy()
        for k in changed:
            axes[row, order[:, k]] = second[row, order[:, k]]
        key = np.full(len(vectors), table * 1_000_003 + vectors.shape[1], np.uint64)
        for k in range(hashes):
            key = mix(key * np.uint64(65_537) + axes[:, k])
        found.append(key)
    return np.stack(found, axis=1)


def _hashed(count: int):
    """Arrow function: the buckets of each vector, where ``count`` vectors are hashed in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = column.value_lengths().to_numpy()
            for width in np.unique(sizes).tolist():
                same = np.flatnonzero(sizes == width)
                hashes = bucket_hashes(count, width)
                for start in range(0, len(same), SLICE):
                    rows = pa.array(same[start : start + SLICE])
                    vectors = column.take(rows).flatten().to_numpy().reshape(-1, width).astype(np.float64)
                    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                    for table in range(table_count(hashes)):
                        found = buckets(vectors, table, hashes).view(np.int64)
                        offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("node").take(rows), pa.array(found[:, 0]), pa.ListArray.from_arrays(offsets, pa.array(found.reshape(-1)))],
                            names=["node", "own", "probed"],
                        )

    return run


def _close(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("x").value_lengths().to_numpy()
            close = np.zeros(batch.num_rows, bool)
            for width in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == width)
                x, y = (batch.column(c).take(pa.array(rows)).flatten().to_numpy().reshape(-1, width).astype(np.float64) for c in "xy")
                x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
                close[rows] = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)) >= least
            yield batch.select(["a", "b"]).filter(pa.array(close))

    return run


def near_embeddings(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding) whose cosine is ``least`` or more.

    Returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable, itself included) and kept
    (vec_id is component_id). Null and zero vectors, and those that hold a null
    or a component that isn't finite, link with nothing; vectors of different
    lengths don't link. Equal vectors count as one in the search, so a common
    vector costs no more than a rare one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    node = F.when(valid, F.unhex(F.md5(F.concat_ws(",", F.col("embedding").cast("array<string>")).cast("binary"))))
    rows = saved(vectors.select("vec_id", "embedding", node.alias("node")), "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("embedding").alias("vector"), F.count("*").alias("n"), F.min("vec_id").alias("least"))
    nodes = saved(nodes, "vectors")
    hashed = saved(nodes.select("node", "vector").mapInArrow(_hashed(nodes.count()), "node binary, own long, probed array<long>"), "buckets")
    looking = hashed.select(F.col("node").alias("x"), F.explode("probed").alias("own"))
    pairs = looking.join(hashed.select("own", F.col("node").alias("y")), "own").where("x <> y")
    pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    left, right = nodes.select(F.col("node").alias("a"), F.col("vector").alias("x")), nodes.select(F.col("node").alias("b"), F.col("vector").alias("y"))
    both = pairs.join(left, "a").join(right, "b").where(F.size("x") == F.size("y"))
    links = saved(both.select("a", "b", "x", "y").mapInArrow(_close(least), "a binary, b binary"), "links")
    ends = links.union(links.select("b", "a")).toDF("node", "other")
    linked = ends.join(nodes.select(F.col("node").alias("other"), "n"), "other").groupBy("node").agg(F.sum("n").alias("others"))
    labels = connected_components(links)
    grouped = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    described = grouped.join(first, "component").join(linked, "node", "left")
    described = described.select("node", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links"), "component_id")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(described, "node", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"),
    )
