"""The stages of a feed, each a DataFrame over one classified frame.

``classify`` decodes a feed and adds every per-record result in one narrow
stage (no shuffle).  The stage functions select and filter it; landed
columns a query does not use, raw bytes included, are pruned at the Parquet
scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.codec import encode_payload
from feedledger.operators.decode import decode_feed
from feedledger.operators.records import (
    adjusted_columns,
    route_supported,
    route_topic,
    with_disposition,
)
from feedledger.specs import ACCEPTED, INVALID, FeedSpec


# Columns of a landed feed (and their text forms) carried through
# classification outside the generator, so queries that do not use them
# prune them.
_LANDED = (
    "seq", "feed_topic", "feed_partition", "feed_offset", "record_ts", "raw_key", "raw_value", "key",
    "value_text",
)


def classify(feed: DataFrame, spec: FeedSpec, topics: Mapping[str, str] | None = None) -> DataFrame:
    """Decoded feed plus disposition, reason, branch, adjusted payload
    columns (``adj_<field>``) and, when ``topics`` is given, ``topic``.

    The derived columns are emitted by one generator over a one-element
    array.  Catalyst copies a projected expression into every filter it
    pushes through that projection; without this boundary a filter on the
    disposition would carry the whole JSON decoding (parsing each payload
    again) and the plan would grow with every stage built on top.  Filters
    on the landed columns (sequence, partition, offset, time) still reach
    the scan.
    """
    classified = with_disposition(decode_feed(feed, spec), spec)
    extra = [col.alias(f"adj_{name}") for name, col in adjusted_columns(spec).items()]
    if topics is not None:
        extra.append(route_topic(spec, topics).alias("topic"))
    full = classified.select("*", *extra)
    landed = [c for c in _LANDED if c in full.columns]
    derived = [c for c in full.columns if c not in landed]
    return full.select(*landed, F.inline(F.array(F.struct(*derived))))


def _merged_fields(frame: DataFrame, spec: FeedSpec) -> list:
    adjusted = {c[4:] for c in frame.columns if c.startswith("adj_")}
    return [F.col(f"adj_{f}").alias(f) if f in adjusted else F.col(f) for f in spec.fields]


def decoded_rows(frame: DataFrame, spec: FeedSpec) -> DataFrame:
    """seq, key, decoded and the typed payload, one row per feed row."""
    return frame.select("seq", "key", "decoded", *spec.fields)


def dispositions(frame: DataFrame) -> DataFrame:
    """seq and disposition, one row per feed row."""
    return frame.select("seq", "disposition")


def supported(frame: DataFrame, spec: FeedSpec) -> DataFrame:
    """Decoded rows whose route field is on the allow-list."""
    return frame.where(F.col("decoded") & route_supported(spec)).select("seq", "key", *spec.fields)


def by_branch(frame: DataFrame, spec: FeedSpec) -> DataFrame:
    """Allow-listed rows that match a branch, with the branch label."""
    return frame.where(F.col("branch").isNotNull()).select("seq", "key", *spec.fields, "branch")


def adjusted_branch_rows(frame: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows of the adjusted branch with an amount, after the adjustment."""
    return frame.where(
        (F.col("branch") == F.lit(spec.adjusted_branch)) & F.col(spec.amount_field).isNotNull()
    ).select("seq", "key", *_merged_fields(frame, spec))


def accepted(frame: DataFrame) -> DataFrame:
    """Rows whose disposition is accepted (repeats and replays kept)."""
    return frame.where(F.col("disposition") == F.lit(ACCEPTED))


def merged(frame: DataFrame, spec: FeedSpec) -> DataFrame:
    """Both branches merged: adjusted payload of every accepted row."""
    return accepted(frame).select("seq", "key", *_merged_fields(frame, spec))


def routed(frame: DataFrame, spec: FeedSpec) -> DataFrame:
    """Merged rows with their destination topic."""
    return accepted(frame).select("seq", "key", *_merged_fields(frame, spec), "topic")


def rekeyed(frame: DataFrame, spec: FeedSpec, key_name: str) -> DataFrame:
    """seq, the grouping field as received under ``key_name``, and the amount."""
    return merged(frame, spec).select(
        "seq", F.col(spec.total_field).alias(key_name), F.col(spec.amount_field).alias("amount")
    )


def encoded(frame: DataFrame, spec: FeedSpec) -> DataFrame:
    """seq, key and the merged payload as compact JSON text, nulls written."""
    return merged(frame, spec).select("seq", "key", encode_payload(spec.fields).alias("value"))


def deliveries(frame: DataFrame, spec: FeedSpec) -> DataFrame:
    """Routed records as written to destination topics: seq, topic, key, value."""
    return routed(frame, spec).select(
        "seq", "topic", "key", encode_payload(spec.fields).alias("value")
    )


def rejects(frame: DataFrame) -> DataFrame:
    """Invalid records with their raw bytes and the first failed check."""
    return frame.where(F.col("disposition") == F.lit(INVALID)).select(
        "seq",
        "feed_partition",
        "feed_offset",
        F.col("raw_key").alias("key"),
        F.col("raw_value").alias("value"),
        "reason",
    )


def outcomes(frame: DataFrame, spec: FeedSpec, rejected: str) -> DataFrame:
    """Routed and invalid records together, so that one pass writes both.

    Routed records have their topic, key and value; invalid ones the topic
    ``rejected``, their raw bytes and the first failed check.
    """
    invalid = F.col("disposition") == F.lit(INVALID)
    kept = frame.where(invalid | (F.col("disposition") == F.lit(ACCEPTED))).select(
        "seq",
        "feed_partition",
        "feed_offset",
        F.when(~invalid, F.col("key")).alias("key"),
        F.when(invalid, F.col("raw_key")).alias("raw_key"),
        F.when(invalid, F.col("raw_value")).alias("raw_value"),
        "reason",
        F.when(invalid, F.lit(rejected)).otherwise(F.col("topic")).alias("topic"),
        *_merged_fields(frame, spec),
    )
    value = F.when(F.col("topic") != rejected, encode_payload(spec.fields)).alias("value")
    return kept.select("seq", "key", value, "feed_partition", "feed_offset", "raw_key", "raw_value", "reason", "topic")


def stop_on_invalid(frame: DataFrame) -> DataFrame:
    """The same rows, but the first invalid record met fails the job with
    its sequence number and failed check, as a consumer without a reject
    path would stop.  The check is a filter, so no plan prunes it away."""
    invalid = F.col("disposition") == F.lit(INVALID)
    message = F.concat(
        F.lit("invalid feed record at seq "),
        F.col("seq").cast("string"),
        F.lit(": "),
        F.coalesce(F.col("reason"), F.lit("unknown")),
    )
    return frame.where(F.when(invalid, F.raise_error(message)).otherwise(F.lit(True)))
