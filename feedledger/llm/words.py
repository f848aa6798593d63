"""Vectorised hashing of words and word shingles over Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: ASCII white space: words are runs of any other bytes.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text hashed at a time; bounds a worker's memory and keeps arrays in the processor's cache.
SLICE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def raw_byte_values() -> np.ndarray:
    """A random value for each byte, all of them different."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


#: A random value for each byte, the same for A-Z and a-z.
_BYTE_VALUES = raw_byte_values()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


@lru_cache(maxsize=2)
def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, _BASE, np.uint64), np.full(length, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``length`` powers of the base of rolling hashes, and of its inverse."""
    return _power_table(1 << max(21, length.bit_length()))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) of successive parts of a string column.

    A part holds about ``SLICE_BYTES`` or one longer text; nulls are empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and where each row's words begin."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~SPACE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    cut = np.zeros(len(data) + 1, dtype=bool)  # words don't run on into the next row
    cut[offsets] = True
    starts = np.flatnonzero(inside & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def _hash_spans(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the bytes from ``starts`` to each of ``ends``."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    before, scale = sums[starts], down[starts]
    return [mix((sums[end] - before) * scale + (end - starts).astype(np.uint64)) for end in ends]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word, and where each row's words begin."""
    starts, ends, rows = word_bounds(data, offsets)
    return _hash_spans(data, starts, ends)[0], rows


def term_hashes(data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of each word and of its first bytes, as many as each of ``lengths`` says.

    Beginnings have other hashes than whole words. Also returns where each row's words begin.
    """
    starts, ends, rows = word_bounds(data, offsets)
    words, *beginnings = _hash_spans(data, starts, ends, *(np.minimum(starts + n, ends) for n in lengths))
    return [words, *(mix(h + np.uint64(n)) for h, n in zip(beginnings, lengths, strict=True))], rows


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct hashes of ``words`` successive words.

    A row of fewer words gives one hash of them all, a row without any none.
    """
    for _, data, offsets in text_slices(column):
        hashes, rows = word_hashes(data, offsets)
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            joined = mix(joined + hashes[k : k + len(joined)] + np.uint64(k + 1))
        for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            if end - start >= words:
                yield np.unique(joined[start : end - words + 1])
            elif end > start:
                whole = np.uint64(end - start)
                for h in hashes[start:end]:
                    whole = mix(np.array([whole], np.uint64) * np.uint64(3) + h)[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
