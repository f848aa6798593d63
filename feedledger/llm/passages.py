"""Removal of long passages that occur more than once in a corpus.

A window is ``LENGTH`` bytes of a text. To bring equal windows together without
moving the corpus, each window is represented by an anchor: the 32 bytes in it
with the smallest hash. Equal windows have equal anchors at the same place.

1. Successive windows of one anchor form a stretch. A stretch that occurs twice
   is repeated as a whole; one whose anchor occurs once holds no repeat.
2. The others are cut into cells of at most 32 windows, which share a core of
   ``LENGTH`` - 31 bytes. The same two rules settle most cells.
3. What is left are cells of equal cores with different surroundings. A core
   becomes one symbol, so a cell is a string of at most 63 symbols. A suffix
   array of a shard of such cells shows which windows are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.storage import passing_tables, saved
from feedledger.llm.suffixes import repeated_starts
from feedledger.llm.words import mix, powers, raw_byte_values, text_slices

ANCHOR = 32
CELL = 32
#: Windows handled at a time in a long text, so that positions fit beside hashes.
PIECE = 1 << 22
#: Symbols of a shard's suffix array, about; a core's cells stay together.
SHARD_SYMBOLS = 200_000
#: Cells of one core that a suffix array takes; those of more frequent cores are
#: exploded into windows, which are counted.
CORE_CELLS = 5_000


class _Hashes:
    """Hashes of any parts of ``data``."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(raw_byte_values()[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each position that has so many."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _stretches(length: int):
    """Arrow function: the stretches of windows of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key")
            for first, whole, offsets in text_slices(batch.column("text")):
                for base in range(0, len(whole), PIECE):
                    data = whole[base : base + PIECE + length - 1]
                    if len(data) < length:
                        continue
                    hashes = _Hashes(data)
                    at = np.arange(len(data) - ANCHOR + 1)
                    grams = hashes.of(at, at + ANCHOR)
                    packed = (grams & ~np.uint64(0xFFFFFF)) | at.astype(np.uint64)
                    anchor = (_least_ahead(packed, length - ANCHOR + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
                    anchor = anchor[:PIECE]
                    start = np.arange(len(anchor))
                    row = np.searchsorted(offsets, base + start, side="right") - 1
                    inside = base + start + length <= offsets[row + 1]
                    start, anchor, row = start[inside], anchor[inside], row[inside]
                    if not len(start):
                        continue
                    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
                    a, b = start[new], start[np.append(new[1:], len(start)) - 1]
                    p, row = anchor[new], row[new]
                    place = ((p - a) * PIECE + b - a).astype(np.uint64)
                    origin = offsets[row] - base
                    yield pa.RecordBatch.from_arrays(
                        [
                            keys.take(pa.array(first + row)),
                            pa.array(a - origin),
                            pa.array(b - origin),
                            pa.array(p - origin),
                            pa.array(grams[p].view(np.int64)),
                            pa.array(mix(hashes.of(a, b + length) + place).view(np.int64)),
                        ],
                        names=["key", "a", "b", "p", "shared", "whole"],
                    )

    return run


def _cells(length: int):
    """Arrow function: the cells of a text's unsettled stretches."""
    core = length - CELL + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (key, text, stretches) in enumerate(zip(*(batch.column(c) for c in ("key", "text", "stretches")), strict=True)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                hashes = _Hashes(data)
                a, b, p = (np.asarray(stretches.values.field(n)) for n in ("a", "b", "p"))
                low, high = (p - b) // CELL, (p - a) // CELL
                of = np.repeat(np.arange(len(a)), high - low + 1)
                cell = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1)
                left = p[of] - CELL * cell  # where the core begins
                start, end = np.maximum(a[of], left - CELL + 1), np.minimum(b[of], left)
                raw = data.tobytes()
                around = [raw[s:m] + raw[m + core : e + length] for s, m, e in zip(start.tolist(), left.tolist(), end.tolist(), strict=True)]
                place = ((left - start) * CELL + end - start).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([key.as_py()] * len(of), pa.binary()),
                        pa.array(start),
                        pa.array(end),
                        pa.array(left - start),
                        pa.array(around, pa.binary()),
                        pa.array(hashes.of(left, left + core).view(np.int64)),
                        pa.array(mix(hashes.of(start, end + length) + place).view(np.int64)),
                    ],
                    names=["key", "a", "b", "before", "around", "shared", "whole"],
                )

    return run


def _settled(parts: DataFrame) -> DataFrame:
    """Parts that are repeated (n > 1) or share their anchor or core with different ones.

    ``open`` marks one part of each kind that must still be compared with others;
    only those keep what they are compared by.
    """
    wholes = parts.groupBy("shared", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "a")).alias("first"))
    groups = wholes.groupBy("shared").agg(F.count("*").alias("variants"))
    chosen = (F.col("variants") > 1) & (F.col("key") == F.col("first.key")) & (F.col("a") == F.col("first.a"))
    settled = parts.join(wholes.join(groups, "shared"), ["shared", "whole"]).where("n > 1 or variants > 1").withColumn("open", chosen)
    compared = [c for c in parts.columns if c not in ("key", "a", "b", "whole")]
    return settled.select("key", "a", "b", "n", "variants", "open", *[F.when(F.col("open"), F.col(c)).alias(c) for c in compared])


def _sorted_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated windows of cells that arrive ordered by core."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) * 2 * CELL >= SHARD_SYMBOLS:
            rows = pd.concat(held, ignore_index=True)
            open_core = rows["shared"] == rows["shared"].iloc[-1]
            held = [rows[open_core]]
            if not open_core.all():
                yield from _repeated_in(rows[~open_core])
    if held and len(rows := pd.concat(held, ignore_index=True)):
        yield from _repeated_in(rows)


def _repeated_in(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    begin = 0
    cores = rows["shared"].to_numpy()
    limits = np.append(np.flatnonzero(cores[1:] != cores[:-1]) + 1, len(rows))
    for end in limits:
        if (end - begin) * 2 * CELL < SHARD_SYMBOLS and end < len(rows):
            continue
        part = rows.iloc[begin:end]
        begin = end
        names = np.unique(part["shared"].to_numpy(), return_inverse=True)[1] + 258
        symbols, starts = [], []
        size = 0
        for around, before, name in zip(part["around"], part["before"], names, strict=True):
            text = np.frombuffer(around, np.uint8).astype(np.int64) + 2
            symbols += [text[:before], [name], text[before:], [1]]
            starts.append(size)
            size += len(text) + 2
        values = np.unique(np.concatenate([*symbols, [0]]), return_inverse=True)[1]
        repeated = repeated_starts(values, CELL)
        found = []
        for key, a, b, start in zip(part["key"], part["a"], part["b"], starts, strict=True):
            marks = np.flatnonzero(np.diff(np.concatenate([[False], repeated[start : start + b - a + 1], [False]])))
            found += [(key, a + s, a + e - 1) for s, e in zip(marks[::2].tolist(), marks[1::2].tolist(), strict=True)]
        yield pd.DataFrame(found, columns=["key", "a", "b"])


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Find every ``length``-byte string of ``docs`` (text) that starts in two places.

    Strings don't cross texts. Returns, for each text that has any, its key (the
    MD5 of the text) and the windows that are repeated, as ranges (a, b) of
    their first bytes.
    """
    texts = docs.where("text is not null").select(F.unhex(F.md5(F.col("text").cast("binary"))).alias("key"), "text")
    part = "key binary, a long, b long"
    stretches = texts.where(F.octet_length("text") >= length).mapInArrow(_stretches(length), f"{part}, p long, shared long, whole long")
    with passing_tables(docs.sparkSession) as passing:
        stretches = saved(_settled(passing(stretches, "stretches")), "stretches")
    unsettled = stretches.where("open").groupBy("key").agg(F.collect_set(F.struct("a", "b", "p")).alias("stretches"))
    cells = texts.join(unsettled, "key").dropDuplicates(["key"]).mapInArrow(_cells(length), f"{part}, before long, around binary, shared long, whole long")
    with passing_tables(docs.sparkSession) as passing:
        cells = saved(_settled(passing(cells, "cells")), "cells")
    rest = cells.where("open")
    sorted_cells = (
        rest.where(F.col("variants") <= CORE_CELLS)
        .select("key", "a", "b", "before", "around", "shared")
        .repartition("shared")
        .sortWithinPartitions("shared")
        .mapInPandas(_sorted_shards, part)
    )
    windows = rest.where(F.col("variants") > CORE_CELLS).withColumn("k", F.explode(F.sequence(F.lit(0), (F.col("b") - F.col("a")).cast("int"))))
    windows = windows.select(
        "key",
        (F.col("a") + F.col("k")).alias("a"),
        "shared",
        F.xxhash64("shared", F.col("before") - F.col("k"), F.substring("around", F.col("k") + 1, F.lit(CELL - 1))).alias("whole"),
    )
    counted = windows.groupBy("shared", "whole").agg(F.count("*").alias("n")).where("n > 1")
    frequent = windows.join(counted, ["shared", "whole"]).select("key", "a", F.col("a").alias("b"))
    found = stretches.where("n > 1").select("key", "a", "b").union(cells.where("n > 1").select("key", "a", "b")).union(sorted_cells).union(frequent)
    return found.distinct().groupBy("key").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("windows"))


def _without(length: int):
    """Arrow function: each text without its repeated passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, windows in zip(batch.column("text"), batch.column("windows"), strict=True):
                raw = (text.as_py() or "").encode()
                kept, spans, at = [], [], 0
                if windows.is_valid:
                    for a, b in zip(windows.values.field("a").to_pylist(), windows.values.field("b").to_pylist(), strict=True):
                        if spans and a <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], b + length)
                        else:
                            spans.append([a, b + length])
                for start, end in spans:
                    kept.append(raw[at:start])
                    at = end
                rest = b"".join([*kept, raw[at:]])
                out.append((len(raw), len(raw) - len(rest), len(spans), rest, hashlib.sha256(rest).hexdigest()))
            columns = list(zip(*out, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            made = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            names = ["n_bytes", "n_removed", "n_spans", "rest", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], names=["doc_id", *names])

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte of ``docs`` (doc_id, text) that a repeated string covers.

    A string is ``length`` UTF-8 bytes of one text that start anywhere else in
    the corpus too, the same text included; it is judged on the texts as they
    come. Every occurrence goes, the first one too. Returns one row per input
    row: doc_id, n_bytes, n_removed, n_spans (runs removed), rest (the remaining
    bytes, which may cut a character) and kept_sha256 (their hex digest). Null
    texts count as empty.
    """
    found = repeated_passages(docs, length)
    keyed = docs.select("doc_id", "text", F.unhex(F.md5(F.col("text").cast("binary"))).alias("key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        keyed.join(found, "key", "left")
        .select("doc_id", "text", "windows")
        .mapInArrow(_without(length), f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, rest binary, kept_sha256 string")
    )
