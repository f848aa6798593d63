"""Documents that contain benchmark items, allowing for small edits.

An item with a budget of k edits is cut into k + 1 pieces: whatever the edits
are, one piece survives unchanged. All pieces are searched at once, and around
each hit the edit distance of the whole item is computed bit-parallel.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed for each character of an item.
EDIT_RATE = 0.05
#: Bytes of item text searched for in one pass over the documents, about.
BLOCK_BYTES = 4_000_000


def normalised(text: str) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


def pieces(text: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 successive parts of ``text`` with their places."""
    cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and that part's end."""
    where: dict[str, int] = defaultdict(int)
    for k, char in enumerate(item):
        where[char] |= 1 << k
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for at, char in enumerate(text, 1):
        match = where.get(char, 0)
        vertical = match | down
        diagonal = (((match & up) + up) ^ up) | match
        rise, fall = down | (~(diagonal | up) & full), up & diagonal
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (~(vertical | rise) & full), rise & vertical
        if distance < best:
            best, end = distance, at
    return best, end


def _matches(items: list[tuple[object, str]], edit_rate: float):
    """Arrow function: the items that occur in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same: dict[str, list[object]] = defaultdict(list)
        for item_id, text in items:
            same[text].append(item_id)
        texts = list(same)
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, text in enumerate(texts):
            for at, piece in pieces(text, math.floor(edit_rate * len(text))):
                places[piece].append((k, at))
        search = ahocorasick.Automaton()
        for piece, found in places.items():
            search.add_word(piece, (len(piece), found))
        search.make_automaton()
        for batch in batches:
            rows: list[int] = []
            found_items: list[object] = []
            edits_made: list[int] = []
            passages: list[str] = []
            for row, text in enumerate(batch.column("text")):
                whole = normalised(text.as_py() or "")
                best: dict[int, tuple[int, str]] = {}
                tried = set()
                for end, (size, found) in search.iter(whole):
                    for k, at in found:
                        item = texts[k]
                        begin = end + 1 - size - at  # where the item would begin without edits
                        budget = math.floor(edit_rate * len(item))
                        if (k, begin) in tried or best.get(k, (budget + 1,))[0] == 0:
                            continue
                        tried.add((k, begin))
                        low = max(0, begin - budget)
                        part = whole[low : max(0, begin + len(item) + budget)]
                        distance, stop = (0, begin - low + len(item)) if whole.startswith(item, max(0, begin)) and begin >= 0 else best_match(item, part)
                        if distance <= budget and distance < best.get(k, (budget + 1,))[0]:
                            best[k] = distance, part[max(0, stop - len(item)) : stop]
                for k, (distance, passage) in best.items():
                    for item_id in same[texts[k]]:
                        rows.append(row)
                        found_items.append(item_id)
                        edits_made.append(distance)
                        passages.append(passage)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(found_items, pa.int64()), pa.array(edits_made, pa.int64()), pa.array(passages, pa.string())],
                names=["doc_id", "item_id", "edits", "passage"],
            )

    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Find benchmark items (item_id, text) in the texts of ``docs`` (doc_id, text).

    An item occurs if some part of a text is at most ``edit_rate`` edits a
    character away from it; case and white space don't count. Returns doc_id,
    item_id, edits and passage, the part found, once for each item and input
    row. Null and blank texts and items match nothing.

    The documents are read once for each block of about BLOCK_BYTES of items,
    so a benchmark of any size is searched with bounded memory.
    """
    items = benchmark.where("trim(text) <> ''").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id long, edits long, passage string"
    result = None
    for block in range(max(1, math.ceil(size / BLOCK_BYTES))):
        of_block = F.pmod(F.xxhash64("text"), F.lit(max(1, math.ceil(size / BLOCK_BYTES)))) == block
        rows = [(r["item_id"], text) for r in items.where(of_block).collect() if (text := normalised(r["text"]))]
        if rows:
            found = docs.select("doc_id", "text").mapInArrow(_matches(sorted(rows, key=str), edit_rate), schema)
            result = found if result is None else result.union(found)
    return docs.sparkSession.createDataFrame([], schema) if result is None else result
