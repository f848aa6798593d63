"""Decode landed feed records into typed payload rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.codec import (
    integer_field,
    json_kind,
    parse_payload,
    root_is_object,
    text_field,
    utf8_text,
)
from feedledger.specs import FeedSpec

# Feed columns carried through decoding unchanged (the log position and time).
_CARRIED = ("seq", "feed_partition", "feed_offset", "record_ts")


def decode_feed(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per feed row, repeats included.

    Output: seq, feed_topic, feed_partition, feed_offset, record_ts, raw_key and
    raw_value (the bytes as landed), key and value_text (the bytes as UTF-8
    text), decoded, and one typed column per payload field, all null when the
    record cannot be decoded.  Columns that a query does not use are pruned
    by the optimizer, raw bytes included.
    """
    carried = [F.col(c) for c in _CARRIED if c in feed.columns]
    if "topic" in feed.columns:
        carried.append(F.col("topic").alias("feed_topic"))
    texts = feed.select(
        *carried,
        F.col("key").alias("raw_key"),
        F.col("value").alias("raw_value"),
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value_text"),
    )
    kept = texts.columns
    parsed = texts.withColumn("_payload", parse_payload(F.col("value_text"), spec.fields))
    typed = parsed.select(
        *kept,
        root_is_object(F.col("_payload")).alias("_root_ok"),
        *[F.col("_payload")[f].alias(f"_v_{f}") for f in spec.fields],
        *[json_kind(F.col("_payload")[f]).alias(f"_k_{f}") for f in spec.fields],
    )
    values, bads = {}, {}
    for f in spec.fields:
        read = integer_field if f == spec.amount_field else text_field
        values[f], bads[f] = read(F.col(f"_v_{f}"), F.col(f"_k_{f}"))
    # Typed values get their own projection, so each is computed once for
    # both the decoded flag and the output column.
    extracted = typed.select(
        *kept,
        "_root_ok",
        *[values[f].alias(f"_t_{f}") for f in spec.fields],
        *[bads[f].alias(f"_bad_{f}") for f in spec.fields],
    )
    decoded = F.col("_root_ok") & ~reduce(lambda a, b: a | b, [F.col(f"_bad_{f}") for f in spec.fields])
    flagged = extracted.withColumn("decoded", decoded)
    return flagged.select(
        *kept,
        "decoded",
        *[F.when(F.col("decoded"), F.col(f"_t_{f}")).alias(f) for f in spec.fields],
    )
