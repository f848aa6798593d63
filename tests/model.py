"""A brute-force, row-at-a-time model of the feed rules, without Spark.

It reads the Parquet tables with pyarrow and applies the rules with the
Python standard library, one record at a time.  The tests compare every
query's Spark output with this model, so the two implementations share no
code: a mistake in an expression shows up as a difference.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from decimal import Decimal

import pyarrow.parquet as pq

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

PAYMENT_FIELDS = ("paymentId", "amount", "currency", "toAccount", "fromAccount", "rails")
SALE_FIELDS = ("eventId", "salesType", "salesAmount", "dataStore")


class Undecodable(Exception):
    pass


def _reject_constant(name):
    raise Undecodable(name)


_DECODER = json.JSONDecoder(
    object_pairs_hook=dict, parse_float=Decimal, parse_constant=_reject_constant
)
_WS = re.compile(r"[ \t\n\r]*")


def text(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode("utf-8", errors="replace")


def parse_root(value: str | None) -> dict:
    if value is None:
        raise Undecodable("null")
    start = _WS.match(value).end()
    try:
        obj, _ = _DECODER.raw_decode(value, start)
    except (json.JSONDecodeError, RecursionError) as err:
        raise Undecodable(str(err)) from err
    if not isinstance(obj, dict):
        raise Undecodable("not an object")
    return obj


def text_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, Decimal)):
        return str(v)
    raise Undecodable("structure in a text field")


def integer_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise Undecodable("boolean amount")
    if isinstance(v, int):
        n = v
    elif isinstance(v, Decimal):
        n = int(v)  # truncates toward zero
    elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        n = int(v)
    else:
        raise Undecodable("bad amount")
    if not LONG_MIN <= n <= LONG_MAX:
        raise Undecodable("amount out of range")
    return n


def decode(value: str | None, fields: tuple[str, ...], amount_field: str):
    """(decoded, {field: value})"""
    try:
        obj = parse_root(value)
        out = {}
        for f in fields:
            v = obj.get(f)
            out[f] = integer_value(v) if f == amount_field else text_value(v)
        return True, out
    except Undecodable:
        return False, {f: None for f in fields}


def half_up(x: float) -> int:
    fl = math.floor(x)
    return fl + (1 if x - fl >= 0.5 else 0)


@dataclass
class Record:
    seq: int
    feed_topic: str
    feed_partition: int
    feed_offset: int
    record_ts: object
    raw_key: bytes | None
    raw_value: bytes | None
    key: str | None
    value_text: str | None
    decoded: bool
    payload: dict
    disposition: str = ""
    reason: str | None = None
    branch: str | None = None
    adjusted: dict = field(default_factory=dict)
    topic: str | None = None


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def settings(root: str, profile: str = "default") -> dict:
    best = {}
    for r in read_rows(f"{root}/stream_settings.parquet"):
        if r["profile"] != profile:
            continue
        prev = best.get(r["name"])
        if prev is None or r["setting_id"] > prev[0]:
            best[r["name"]] = (r["setting_id"], r["value"])
    return {k: v for k, (_, v) in best.items()}


def payments(root: str, profile: str = "default") -> list[Record]:
    topics = settings(root, profile)
    out = []
    for r in read_rows(f"{root}/payment_feed.parquet"):
        key, vtext = text(r["key"]), text(r["value"])
        ok, p = decode(vtext, PAYMENT_FIELDS, "amount")
        rec = Record(r["seq"], r["topic"], r["feed_partition"], r["feed_offset"], r["record_ts"],
                     r["key"], r["value"], key, vtext, ok, p)
        rails, cur, amt = p["rails"], p["currency"], p["amount"]
        if not ok:
            rec.disposition, rec.reason = "invalid", "undecodable"
        elif rails is None:
            rec.disposition, rec.reason = "invalid", "null_rails"
        elif rails not in ("BANK_RAILS_FOO", "BANK_RAILS_BAR"):
            rec.disposition = "unsupported_route"
        elif cur is None:
            rec.disposition, rec.reason = "invalid", "null_currency"
        elif cur not in ("GBP", "USD"):
            rec.disposition = "unmatched_branch"
        elif cur == "USD" and amt is None:
            rec.disposition, rec.reason = "invalid", "null_usd_amount"
        else:
            rec.disposition = "accepted"
        if ok and rails in ("BANK_RAILS_FOO", "BANK_RAILS_BAR") and cur in ("GBP", "USD"):
            rec.branch = "currency-gbp" if cur == "GBP" else "currency-usd"
        adj = dict(p)
        if rec.branch == "currency-usd" and amt is not None:
            adj["amount"] = half_up(float(amt) * 0.8)
            adj["currency"] = "GBP"
        rec.adjusted = adj
        if rails == "BANK_RAILS_FOO":
            rec.topic = topics.get("railsFooOutboundTopic")
        elif rails == "BANK_RAILS_BAR":
            rec.topic = topics.get("railsBarOutboundTopic")
        out.append(rec)
    return out


def sales(root: str, profile: str = "default") -> list[Record]:
    topics = settings(root, profile)
    out = []
    for r in read_rows(f"{root}/sales_feed.parquet"):
        key, vtext = text(r["key"]), text(r["value"])
        ok, p = decode(vtext, SALE_FIELDS, "salesAmount")
        rec = Record(r["seq"], r["topic"], r["feed_partition"], r["feed_offset"], r["record_ts"],
                     r["key"], r["value"], key, vtext, ok, p)
        store, st, amt = p["dataStore"], p["salesType"], p["salesAmount"]
        up = st.upper() if st is not None else None
        if not ok:
            rec.disposition, rec.reason = "invalid", "undecodable"
        elif store not in ("DB", "ES"):
            rec.disposition = "unsupported_route"
        elif st is None:
            rec.disposition, rec.reason = "invalid", "null_sales_type"
        elif up not in ("CASH", "CARD"):
            rec.disposition = "unmatched_branch"
        elif up == "CARD" and amt is None:
            rec.disposition, rec.reason = "invalid", "null_card_amount"
        else:
            rec.disposition = "accepted"
        if ok and store in ("DB", "ES") and up in ("CASH", "CARD"):
            rec.branch = "sales-type-cash" if up == "CASH" else "sales-type-card"
        adj = dict(p)
        if rec.branch == "sales-type-card" and amt is not None:
            adj["salesAmount"] = amt - half_up(float(amt) * 0.0025)
        rec.adjusted = adj
        if store == "DB":
            rec.topic = topics.get("dbStoreOutboundTopic")
        elif store == "ES":
            rec.topic = topics.get("esStoreOutboundTopic")
        out.append(rec)
    return out


def totals(recs: list[Record], key_field: str, amount_field: str) -> dict:
    sums: dict = defaultdict(int)
    for r in recs:
        if r.disposition != "accepted":
            continue
        k, a = r.adjusted[key_field], r.adjusted[amount_field]
        if k is not None and a is not None:
            sums[k] += a
    return dict(sums)


def running(recs: list[Record], key_field: str, amount_field: str) -> Counter:
    rows = sorted(
        (r for r in recs if r.disposition == "accepted"
         and r.adjusted[key_field] is not None and r.adjusted[amount_field] is not None),
        key=lambda r: r.seq,
    )
    acc: dict = defaultdict(int)
    out = Counter()
    for r in rows:
        k, a = r.adjusted[key_field], r.adjusted[amount_field]
        acc[k] += a
        out[(k, r.seq, a, acc[k])] += 1
    return out
