"""Randomized payloads decoded by Spark and by the brute-force model.

The payloads are made up for this test: a seeded generator mixes strings,
integers, decimals, exponents, booleans, nulls, nested objects and arrays,
repeated and unknown fields, wrong-case names, surrounding white space and
trailing text, and a few malformed texts.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from feedledger.functions.rounding import half_up_round, times_rate
from feedledger.plans import payments as P
from tests import model
from tests.warehouse import feed_rows, write_feed

FIELDS = model.PAYMENT_FIELDS


def _value(rng: random.Random, amount: bool):
    kind = rng.randrange(12)
    if kind == 0:
        return "null"
    if kind == 1:
        return str(rng.randint(-(10**6), 10**6))
    if kind == 2:
        return f"{rng.randint(-9999, 9999)}.{rng.randint(0, 99):02d}"
    if kind == 3:
        return rng.choice(["1e3", "-2.5E2", "9223372036854775807", "9223372036854775808", "-9223372036854775808"])
    if kind == 4:
        return rng.choice(["true", "false"])
    if kind == 5:
        return json.dumps({"n": rng.randint(0, 9)})
    if kind == 6:
        return json.dumps([rng.randint(0, 9)])
    if kind == 7 and amount:
        return json.dumps(rng.choice(["123", "-45", "007", "1.5", "abc", "", " 12", "99999999999999999999"]))
    text = rng.choice(["GBP", "USD", "usd", "BANK_RAILS_FOO", "AC0000000007", " pad ", "é", "x\\ty", "ｃａｒｄ"])
    return json.dumps(text) if "\\" not in text else f'"{text}"'


def _payload(rng: random.Random) -> str:
    parts = []
    for f in FIELDS:
        if rng.random() < 0.1:
            continue
        name = f if rng.random() > 0.05 else f.upper()
        parts.append(f'"{name}":{_value(rng, f == "amount")}')
        if rng.random() < 0.05:
            parts.append(f'"{f}":{_value(rng, f == "amount")}')
    if rng.random() < 0.3:
        parts.insert(rng.randrange(len(parts) + 1), '"memo":{"amount":1,"rails":"x"}')
    rng.shuffle(parts)
    text = "{" + ",".join(parts) + "}"
    shape = rng.randrange(10)
    if shape == 0:
        text = " \n\t" + text
    elif shape == 1:
        text = text + " trailing"
    elif shape == 2:
        text = text[: max(1, len(text) // 2)]
    elif shape == 3:
        text = "[" + text + "]"
    return text


def _non_integer_text_fields(value: str) -> set[str]:
    """Text fields whose JSON value is a non-integer number."""
    try:
        obj = model.parse_root(value)
    except model.Undecodable:
        return set()
    return {f for f in FIELDS if f != "amount" and isinstance(obj.get(f), Decimal)}


def test_random_payloads_decode_like_the_model(spark, scratch):
    rng = random.Random(20260601)
    values = [_payload(rng) for _ in range(400)]
    write_feed(scratch, "payment_feed", feed_rows("payment-topic", [(f"k{i}", v) for i, v in enumerate(values)]))
    got = {r["seq"]: r for r in P.payments_decode(spark, scratch).collect()}
    assert sorted(got) == list(range(len(values)))
    for i, v in enumerate(values):
        ok, fields = model.decode(v, FIELDS, "amount")
        row = got[i]
        assert row["decoded"] is ok, v
        # A non-integer number in a text field keeps its value, but its text
        # is the normalised number (1e3 reads as 1000.0); all else is exact.
        loose = _non_integer_text_fields(v) if ok else set()
        for f in FIELDS:
            if f in loose:
                assert Decimal(row[f]) == Decimal(fields[f]), (v, f)
            else:
                assert row[f] == fields[f], (v, f)


def test_half_up_rounding_matches_the_model(spark):
    rng = random.Random(7)
    amounts = [rng.randint(-(10**13), 10**13) for _ in range(3000)]
    amounts += [t * 200 + d for t in range(-50, 50) for d in (-1, 0, 1)]
    df = spark.createDataFrame([(a,) for a in amounts], "a bigint")
    got = df.select(
        "a",
        half_up_round(times_rate(F.col("a"), 0.0025)).alias("fee"),
        half_up_round(times_rate(F.col("a"), 0.8)).alias("gbp"),
    ).collect()
    for r in got:
        assert r["fee"] == model.half_up(float(r["a"]) * 0.0025)
        assert r["gbp"] == model.half_up(float(r["a"]) * 0.8)


def test_random_sales_types_branch_like_the_model(spark, scratch):
    from feedledger.plans import sales as S
    from tests.warehouse import sale, write_settings

    rng = random.Random(99)
    # Made-up sales types: case variants and Unicode look-alikes of CASH and CARD.
    pieces = ["c", "C", "a", "A", "s", "S", "ſ", "h", "H", "r", "R", "d", "D", "ı", "ß", "ｃ", "Á", " "]
    types = ["".join(rng.choice(pieces) for _ in range(rng.randint(3, 5))) for _ in range(300)]
    types += ["CASH", "cash", "Cash", "CARD", "card", "caſh", "ＣＡＲＤ", "CÁRD", "cash ", None]
    stores = ["DB", "ES", "db", "ES ", None]
    records = [
        (f"e{i}", sale(f"e{i}", t, rng.choice([None, 200, -200, 1000]), rng.choice(stores)))
        for i, t in enumerate(types)
    ]
    write_feed(scratch, "sales_feed", feed_rows("sales-topic", records))
    write_settings(scratch)
    want = {r.seq: (r.disposition, r.branch) for r in model.sales(scratch)}
    frame_rows = S.sales_dispositions(spark, scratch).collect()
    got_disp = {r["seq"]: r["disposition"] for r in frame_rows}
    got_branch = {r["seq"]: r["branch"] for r in S.sales_by_type(spark, scratch).collect()}
    assert got_disp == {k: d for k, (d, _) in want.items()}
    assert got_branch == {k: b for k, (_, b) in want.items() if b is not None}
