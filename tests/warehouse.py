"""Build small feed warehouses (Parquet tables in a folder) for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

FEED_TYPE = pa.schema(
    [
        ("seq", pa.int64()),
        ("topic", pa.string()),
        ("feed_partition", pa.int32()),
        ("feed_offset", pa.int64()),
        ("record_ts", pa.timestamp("us", tz="UTC")),
        ("key", pa.binary()),
        ("value", pa.binary()),
    ]
)

START = datetime(2026, 6, 1, tzinfo=timezone.utc)

DEFAULT_SETTINGS = [
    ("default", "id", "ledger-app"),
    ("default", "paymentInboundTopic", "payment-topic"),
    ("default", "railsFooOutboundTopic", "rails-foo-topic"),
    ("default", "railsBarOutboundTopic", "rails-bar-topic"),
    ("default", "salesInboundTopic", "sales-topic"),
    ("default", "dbStoreOutboundTopic", "db-store-topic"),
    ("default", "esStoreOutboundTopic", "es-store-topic"),
    ("test", "id", "ledger-app-test"),
    ("test", "paymentInboundTopic", "payment-topic"),
    ("test", "railsFooOutboundTopic", "rails-foo-topic"),
    ("test", "railsBarOutboundTopic", "rails-bar-topic"),
    ("test", "salesInboundTopic", "sales-topic"),
    ("test", "dbStoreOutboundTopic", "db-topic"),
    ("test", "esStoreOutboundTopic", "es-topic"),
]


def as_bytes(v) -> bytes | None:
    if v is None:
        return None
    if isinstance(v, bytes):
        return v
    if isinstance(v, str):
        return v.encode("utf-8")
    return json.dumps(v, separators=(",", ":")).encode("utf-8")


def feed_rows(topic: str, records, partitions: int = 2, start_seq: int = 0) -> list[dict]:
    """records: (key, value) pairs; value a dict (encoded), str or bytes."""
    rows, offsets = [], [0] * partitions
    for i, (key, value) in enumerate(records):
        part = i % partitions
        rows.append(
            {
                "seq": start_seq + i,
                "topic": topic,
                "feed_partition": part,
                "feed_offset": offsets[part],
                "record_ts": START + timedelta(minutes=i),
                "key": as_bytes(key),
                "value": as_bytes(value),
            }
        )
        offsets[part] += 1
    return rows


def write_feed(folder: str, table: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=FEED_TYPE), f"{folder}/{table}.parquet")


def write_settings(folder: str, settings=DEFAULT_SETTINGS) -> None:
    rows = [
        {"setting_id": i + 1, "profile": p, "name": n, "value": v}
        for i, (p, n, v) in enumerate(settings)
    ]
    schema = pa.schema(
        [("setting_id", pa.int64()), ("profile", pa.string()), ("name", pa.string()), ("value", pa.string())]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/stream_settings.parquet")


def write_requests(folder: str, requests) -> None:
    """requests: (store, lookup_key, minutes after START)."""
    rows = [
        {
            "request_id": i + 1,
            "requested_at": START + timedelta(minutes=m),
            "store": s,
            "lookup_key": k,
        }
        for i, (s, k, m) in enumerate(requests)
    ]
    schema = pa.schema(
        [
            ("request_id", pa.int64()),
            ("requested_at", pa.timestamp("us", tz="UTC")),
            ("store", pa.string()),
            ("lookup_key", pa.string()),
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/lookup_requests.parquet")


def payment(pid, amount, currency, to_acct, from_acct, rails) -> dict:
    return {
        "paymentId": pid,
        "amount": amount,
        "currency": currency,
        "toAccount": to_acct,
        "fromAccount": from_acct,
        "rails": rails,
    }


def sale(eid, sales_type, amount, store) -> dict:
    return {"eventId": eid, "salesType": sales_type, "salesAmount": amount, "dataStore": store}
