"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves where a tokenizer's pre-tokens end whatever stands
around them: before a single space between two other characters. A segment tree
over the leaves holds characters and tokens of each subtree. An edit re-encodes
the leaves it touches and one on either side, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: Splits text into pre-tokens, as the rank files expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 256
SAFE = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ranks of a .tiktoken file, by default one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def leaves(text: str) -> list[str]:
    """``text`` in parts of at least LEAF_CHARS, but for the last, cut at safe places."""
    parts, start = [], 0
    while cut := SAFE.search(text, start + LEAF_CHARS):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


class CountTree:
    """Characters and tokens of each subtree; node k has children 2k and 2k + 1, leaves come last."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens, self.width = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, parts: list[str], count: Callable[[list[str]], list[int]]) -> CountTree:
        width = 1 << (len(parts) - 1).bit_length()
        room = [0] * (width - len(parts))
        tree = cls([0] * width + [len(p) for p in parts] + room, [0] * width + count(parts) + room)
        for node in range(width - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds character ``place``, and where that leaf begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if place - begin >= self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node - self.width, begin

    def replace(self, text: str, start: int, end: int, new: str, count: Callable[[list[str]], list[int]]) -> tuple[str, int]:
        """Put ``new`` in place of text[start:end]; returns the text and how many characters were encoded."""
        first, begin = self.leaf_at(start)
        last, stop = self.leaf_at(max(start, end - 1))
        stop += self.chars[self.width + last]
        # neighbours with text: what an edit joins to them may form other tokens
        if begin:
            first, begin = self.leaf_at(begin - 1)
        if stop < len(text):
            last, at = self.leaf_at(stop)
            stop = at + self.chars[self.width + last]
        region = text[begin:start] + new + text[end:stop]
        parts, slots = leaves(region), last - first + 1
        parts = [*parts[: slots - 1], "".join(parts[slots - 1 :])]
        for k, (part, tokens) in enumerate(zip(parts, count(parts), strict=True)):
            self.chars[self.width + first + k], self.tokens[self.width + first + k] = len(part), tokens
        for k in range(first + len(parts), last + 1):
            self.chars[self.width + k] = self.tokens[self.width + k] = 0
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2
        return text[:begin] + region + text[stop:], len(region)


def _counter(ranks: dict[bytes, int]) -> Callable[[list[str]], list[int]]:
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda parts: [len(encoding.encode_ordinary(p)) for p in parts]


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add a count tree (node_chars, node_tokens) and n_tokens to ``docs`` (text).

    Null texts count as empty: one leaf without tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(ranks)
        for batch in batches:
            trees = [CountTree.of(leaves(t.as_py() or ""), count) for t in batch.column("text")]
            lists = [pa.array([getattr(t, c) for t in trees], pa.list_(pa.int64())) for c in ("chars", "tokens")]
            # a tree of one leaf has it as its root
            total = pa.array([t.tokens[1] for t in trees], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists, total], names=[*batch.schema.names, "node_chars", "node_tokens", "n_tokens"])

    kept = docs.drop("node_chars", "node_tokens", "n_tokens")
    added = "node_chars array<long>, node_tokens array<long>, n_tokens long"
    return kept.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), added]))


def apply_edits(counted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply ``edits`` to counted texts and bring their trees up to date.

    ``counted`` is what count_tokens returns, with a column edits: an array of
    (start, end, new), which are applied one after the other, each to the text
    that the one before left. Places beyond the text mean its end; null edits
    change nothing. Returns doc_id, text, the tree, n_tokens, tokens_before and
    encoded_chars, the characters that had to be encoded again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(ranks)
        for batch in batches:
            rows = []
            for text, chars, tokens, edits in zip(*(batch.column(c) for c in ("text", "node_chars", "node_tokens", "edits")), strict=True):
                tree, whole, encoded = CountTree(chars.as_py(), tokens.as_py()), text.as_py() or "", 0
                for edit in edits.as_py() or []:
                    if edit is not None:
                        start = min(max(edit["start"] or 0, 0), len(whole))
                        end = min(max(edit["end"] or 0, start), len(whole))
                        whole, again = tree.replace(whole, start, end, edit["new"] or "", count)
                        encoded += again
                rows.append((whole, tree.chars, tree.tokens, tree.tokens[1], encoded))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64())
            made = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *made, batch.column("n_tokens")],
                names=["doc_id", "text", "node_chars", "node_tokens", "n_tokens", "encoded_chars", "tokens_before"],
            )

    id_type = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(run, f"doc_id {id_type}, text string, node_chars array<long>, node_tokens array<long>, n_tokens long, encoded_chars long, tokens_before long")
