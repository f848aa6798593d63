"""Suffix arrays by induced sorting, and permuted common prefixes."""

from __future__ import annotations

import numpy as np


def _bucket_ends(text: list[int], symbols: int) -> list[int]:
    return np.cumsum(np.bincount(text, minlength=symbols)).tolist()


def _induce(text: list[int], small: list[bool], seeds: list[int], ends: list[int]) -> list[int]:
    """Order all suffixes, given leftmost-smaller ones in the order of ``seeds``."""
    order = [-1] * len(text)
    tail = ends[:]
    for at in reversed(seeds):
        tail[text[at]] -= 1
        order[tail[text[at]]] = at
    head = [0, *ends[:-1]]
    for k in range(len(text)):
        at = order[k] - 1
        if at >= 0 and not small[at]:
            order[head[text[at]]] = at
            head[text[at]] += 1
    tail = ends[:]
    for k in range(len(text) - 1, -1, -1):
        at = order[k] - 1
        if at >= 0 and small[at]:
            tail[text[at]] -= 1
            order[tail[text[at]]] = at
    return order


def suffix_array(values: np.ndarray) -> list[int]:
    """Starts of all suffixes of ``values``, in order.

    ``values`` are dense symbols from 0; the last one is 0 and occurs only there.
    """
    text = values.tolist()
    size = len(text)
    if size < 2:
        return list(range(size))
    # a suffix is smaller than the next one if its first different symbol is
    change = np.flatnonzero(np.append(values[1:] != values[:-1], True))
    following = change[np.searchsorted(change, np.arange(size))]
    small_array = np.append(values[:-1] < values[np.minimum(following[:-1] + 1, size - 1)], True)
    leftmost = np.flatnonzero(small_array[1:] & ~small_array[:-1]) + 1
    small, starts = small_array.tolist(), leftmost.tolist()
    ends = _bucket_ends(text, int(values.max()) + 1)
    rough = _induce(text, small, starts, ends)
    # name the substrings between leftmost-smaller suffixes in their sorted order
    stop = dict(zip(starts, [*(s + 1 for s in starts[1:]), size], strict=True))
    names, name, last = {}, -1, None
    for at in rough:
        if at in stop:
            piece = text[at : stop[at]]
            if piece != last:
                name, last = name + 1, piece
            names[at] = name
    reduced = np.array([names[s] for s in starts])
    if name + 1 == len(starts):
        seeds = [s for s in rough if s in stop]
    else:
        seeds = [starts[k] for k in suffix_array(reduced)]
    return _induce(text, small, seeds, ends)


def common_prefixes(values: np.ndarray, order: list[int]) -> np.ndarray:
    """For each suffix, by its start, the prefix it shares with its predecessor in ``order``."""
    text, size = values.tolist(), len(values)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    shared, length = [0] * size, 0
    for at, other in enumerate(before.tolist()):
        if other < 0:
            length = 0
            continue
        while at + length < size and other + length < size and text[at + length] == text[other + length]:
            length += 1
        shared[at] = length
        length = max(0, length - 1)
    return np.array(shared)


def repeated_starts(values: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each position also start elsewhere."""
    order = suffix_array(values)
    shared = common_prefixes(values, order)
    repeated = shared >= length
    repeated[np.array(order[:-1], dtype=int)[repeated[order[1:]]]] = True
    return repeated
