"""Near-duplicate documents by b-bit MinHash.

Every document is a set of word shingles. Minima of the set under many hash
functions are grouped in bands; documents that agree on a band are candidates.
For those, the lowest bit of many more minima is kept, packed into 64-bit words,
so that a pair's similarity is estimated by counting bits and corrected for
chance agreement. What passes is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm.components import connected_components
from feedledger.llm.storage import passing_tables, saved
from feedledger.llm.words import mix, shingle_sets

ROWS = 4  # minima in a band
LONGS = 32  # 64-bit words of a signature, one bit for each minimum
#: A linked pair shares no band, or is estimated too low, about once in 100,000.
MISS = 1e-5
SIGMAS = 4.5


def band_count(similarity: float) -> int:
    """Bands needed so that a pair at ``similarity`` shares one but for MISS."""
    needed = math.log(MISS) / math.log(1 - min(similarity, 0.999) ** ROWS)
    return math.ceil(needed)


def _multipliers(count: int) -> np.ndarray:
    return (mix(np.arange(1, count + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (multipliers[:, None] * short[None, at : at + 4096]).min(axis=1), out=least)
    return least


def _banded(words: int, bands: int):
    """Arrow function: the size, digest and band keys of each text's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers(bands * ROWS)
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            sizes, digests, minima = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                minima.append(_minima(shingles, multipliers))
            least = np.array(minima, np.uint32).reshape(len(sizes), bands, ROWS).astype(np.uint64)
            keys = np.broadcast_to(salt, (len(sizes), bands)).copy()
            for k in range(ROWS):
                keys = mix(keys + least[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    _lists(keys.view(np.int64)),
                ],
                names=["doc_id", "text_hash", "n_shingles", "node", "bands"],
            )

    return run


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1)))


def _sets(words: int):
    """Arrow function: the full shingle set of each text and its packed signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers(64 * LONGS)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = list(shingle_sets(part.column("text"), words))
                # a product's low bits depend on few bits of its factors, so mix first
                low = mix(np.array([_minima(s, multipliers) for s in sets], np.uint64)) & np.uint64(1)
                packed = np.packbits(low.astype(np.uint8), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), _lists(packed)],
                    names=["node", "shingles", "bits"],
                )

    return run


def _words(prefix: str) -> list[Column]:
    """The signature ``bits`` as plain columns, which a join reads much faster than an array."""
    return [F.col("bits")[k].alias(f"{prefix}{k}") for k in range(LONGS)]


def estimated_similarity(left: str, right: str) -> Column:
    """Jaccard similarity estimated from packed lowest bits, corrected for chance."""
    differing = F.lit(0)
    for k in range(LONGS):
        differing = differing + F.bit_count(F.col(f"{left}{k}").bitwiseXOR(F.col(f"{right}{k}")))
    return 1 - differing / F.lit(32.0 * LONGS)  # half of the unequal minima agree by chance


def least_estimate(similarity: float) -> float:
    """The estimate that a pair at ``similarity`` reaches but for about MISS."""
    agreeing = (1 + similarity) / 2
    return similarity - SIGMAS * 2 * math.sqrt(agreeing * (1 - agreeing) / (64 * LONGS))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b and others) whose full sets are at least ``percent`` % similar."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"), *_words("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"), *_words("y"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    similar = (estimated_similarity("x", "y") >= least_estimate(percent / 100)) & (
        common * (100 + percent) >= percent * (F.size("of_a") + F.size("of_b"))
    )
    return pairs.join(left, "a").join(right, "b").where(similar).select(pairs.columns)


def _grouped(docs: DataFrame, words: int, percent: int, passing: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each document's doc_id, n_shingles and the component of its shingle set, null without words."""
    bands = band_count(percent / 100)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = passing(
        texts.mapInArrow(
            _banded(words, bands),
            f"doc_id {id_type}, text_hash long, n_shingles long, node binary, bands array<long>",
        ),
        "signatures",
    )
    nodes = (
        rows.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min(F.struct("text_hash", "doc_id")).alias("source"), F.first("bands").alias("bands"))
    )
    bucketed = passing(nodes.select("node", "source", F.explode("bands").alias("band")), "bands")
    shared = bucketed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = passing(bucketed.join(shared, "band"), "candidates")

    wanted = members.select("node", "source.text_hash", F.col("source.doc_id").alias("source_id")).distinct()
    sets = passing(
        texts.join(wanted, (texts["text_hash"] == wanted["text_hash"]) & texts["doc_id"].eqNullSafe(wanted["source_id"]))
        .select("node", "text")
        .mapInArrow(_sets(words), "node binary, shingles array<long>, bits array<long>")
        .dropDuplicates(["node"]),
        "sets",
    )
    # the original of a group of edited copies shares the most bands with the others
    central = members.groupBy("node").agg(F.sum("n").alias("shares"))
    members = passing(members.select("band", "node").join(central, "node"), "members")

    def unsettled(labels: DataFrame) -> DataFrame:
        """Members of the buckets that still hold several components."""
        labelled = members.join(labels, "node")
        largest = (
            labelled.groupBy("band", "component")
            .agg(F.count("*").alias("n"))
            .groupBy("band")
            .agg(F.count("*").alias("parts"), F.max_by("component", F.struct("n", "component")).alias("largest"))
            .where("parts > 1")
            .select("band", "largest")
        )
        return passing(labelled.join(largest, "band"), "unsettled")

    def starred(of: DataFrame) -> DataFrame:
        """Each node with its bucket's most central one, if that is of another component."""
        hubs = of.groupBy("band").agg(F.max_by(F.struct("node", "component"), F.struct("shares", "node")).alias("hub"))
        one, other = F.struct("node", "component"), F.col("hub")
        pairs = of.join(hubs, "band").where("component <> hub.component")
        pairs = pairs.select(F.least(one, other).alias("one"), F.greatest(one, other).alias("other")).distinct()
        return pairs.select(
            F.col("one.node").alias("a"),
            F.col("other.node").alias("b"),
            F.col("one.component").alias("component_a"),
            F.col("other.component").alias("component_b"),
        )

    def merged(labels: DataFrame, pairs: DataFrame) -> DataFrame:
        """``labels`` after joining the components that a pair links."""
        links = _confirmed(pairs, sets, percent).select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
        moved = connected_components(links, passing).toDF("component", "to")
        return passing(labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "labels")

    labels = members.select("node", F.col("node").alias("component")).distinct()
    labels = merged(labels, starred(unsettled(labels)))
    labels = merged(labels, starred(unsettled(labels).where("component <> largest")))
    rest = unsettled(labels)
    compared = sets.select("node", F.size("shingles").alias("size"), *_words("y"))
    shared_bands = rest.groupBy("node").agg(F.collect_set("band").alias("bands"))
    rest = passing(rest.join(compared, "node").join(shared_bands, "node"), "rest")
    outside = rest.where("component <> largest").select(
        "band",
        F.col("node").alias("a"),
        F.col("component").alias("component_a"),
        F.col("size").alias("size_a"),
        F.col("bands").alias("bands_a"),
        *[F.col(f"y{k}").alias(f"x{k}") for k in range(LONGS)],
    )
    # a pair is judged in the first band that it shares only
    pairs = (
        outside.join(rest, "band")
        .where(
            (F.col("component") != F.col("component_a"))
            & ((F.col("component") == F.col("largest")) | (F.col("a") < F.col("node")))
            & (100 * F.least("size", "size_a") >= percent * F.greatest("size", "size_a"))
            & (estimated_similarity("x", "y") >= least_estimate(percent / 100))
            & (F.array_min(F.array_intersect("bands", "bands_a")) == F.col("band"))
        )
        .select("a", F.col("node").alias("b"), "component_a", F.col("component").alias("component_b"))
        .distinct()
    )
    labels = merged(labels, pairs)

    grouped = rows.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
    # a text without words is a group of its own, by its id
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    return grouped.select("doc_id", "n_shingles", group.alias("component"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % similar.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, null ids aside) and kept (doc_id is component_id).

    Texts without words, null ones included, link with nothing; texts of fewer
    than ``words`` words are one shingle. A repeated doc_id is judged by each
    row's own text. A null doc_id is never kept if its group has another id.

    Documents of equal sets become one node first, so a large group of copies
    costs one row. In each band's bucket every node is compared with one hub,
    the node that shares the most bands with others, and then those outside the
    bucket's largest component with one of them, which joins large groups at
    linear cost. Only nodes still outside the largest component are then
    compared with all of the bucket. Nodes of one component are never compared.
    """
    with passing_tables(docs.sparkSession) as passing:
        grouped = saved(_grouped(docs, words, percent, passing), "grouped")
    first = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.join(first, "component", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )
