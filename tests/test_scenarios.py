"""Golden scenarios, rounding vectors and one case per decoding and null rule.

All inputs are small rows built here; expected values are literals worked
out by hand from the rules, not from the code under test.
"""

from __future__ import annotations

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from feedledger.functions.rounding import half_up_round, times_rate
from feedledger.operators.records import card_fee
from feedledger.operators.totals import key_totals
from feedledger.plans import payments as P
from feedledger.plans import sales as S
from feedledger.sources.settings import MissingSettingsError, settings_binding
from tests.warehouse import feed_rows, payment, sale, write_feed, write_requests, write_settings


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def payment_scenario(scratch):
    records = [
        ("p-17", payment("p-17", 999, "USD", "AC-2", "AC-1", "BANK_RAILS_BAR")),  # 799.2
        ("p-18", payment("p-18", 251, "GBP", "AC-3", "AC-1", "BANK_RAILS_FOO")),
        ("p-19", payment("p-19", -33, "USD", "AC-1", "AC-2", "BANK_RAILS_FOO")),  # -26.4
        ("p-20", payment("p-20", 77, "GBP", "AC-1", "AC-3", "BANK_RAILS_BAZ")),
        ("p-21", payment("p-21", 12, "EUR", "AC-1", "AC-3", "BANK_RAILS_FOO")),
        ("p-22", payment("p-22", 40, "GBP", "AC-1", "AC-2", "BANK_RAILS_BAR")),
    ]
    write_feed(scratch, "payment_feed", feed_rows("payment-topic", records))
    write_settings(scratch)
    write_requests(scratch, [("balance", "AC-1", 10), ("balance", "AC-3", 10), ("balance", "AC-2", 10)])
    return scratch


def test_payment_scenario(spark, payment_scenario):
    root = payment_scenario
    assert rows_of(P.account_balances(spark, root), "account", "total") == [("AC-1", 1050), ("AC-2", 14)]
    assert rows_of(P.payments_destination_totals(spark, root), "topic", "records", "total") == [
        ("rails-bar-topic", 2, 839),
        ("rails-foo-topic", 2, 225),
    ]
    routed = rows_of(P.payments_routed(spark, root), "paymentId", "amount", "currency", "topic")
    assert routed == [
        ("p-17", 799, "GBP", "rails-bar-topic"),
        ("p-18", 251, "GBP", "rails-foo-topic"),
        ("p-19", -26, "GBP", "rails-foo-topic"),
        ("p-22", 40, "GBP", "rails-bar-topic"),
    ]
    lookups = rows_of(P.balance_lookup(spark, root), "lookup_key", "found", "total")
    assert lookups == [("AC-1", True, 1050), ("AC-2", True, 14), ("AC-3", False, None)]


@pytest.fixture
def sales_scenario(scratch):
    records = [
        ("e-31", sale("e-31", "CARD", 1234, "DB")),  # a fee of 3.085
        ("e-32", sale("e-32", "CARD", 200, "ES")),  # a fee of 0.5
        ("e-33", sale("e-33", "CASH", 555, "ES")),
        ("e-34", sale("e-34", "Card", 9999, "DB")),  # a fee of 24.9975
        ("e-35", sale("e-35", "VOUCHER", 10, "DB")),
        ("e-36", sale("e-36", "CARD", 50, "REDIS")),
    ]
    write_feed(scratch, "sales_feed", feed_rows("sales-topic", records))
    write_settings(scratch)
    return scratch


def test_sales_scenario(spark, sales_scenario):
    root = sales_scenario
    assert rows_of(S.sales_totals(spark, root), "sales_type", "total") == [("CARD", 1430), ("CASH", 555), ("Card", 9974)]
    assert rows_of(S.sales_destination_totals(spark, root), "topic", "records", "total") == [
        ("db-store-topic", 2, 11205),
        ("es-store-topic", 2, 754),
    ]


def test_missing_setting_refuses_to_start(spark, sales_scenario):
    root = sales_scenario
    write_settings(root, [("default", "id", "only-an-id")])
    table = spark.read.parquet(f"{root}/stream_settings.parquet")
    binding = rows_of(settings_binding(spark, table, "default"), "name", "present")
    assert ("id", True) in binding and ("railsFooOutboundTopic", False) in binding
    with pytest.raises(MissingSettingsError):
        S.sales_job(spark, root)


# Card fee and USD conversion vectors: input -> expected result.
CARD_NET = [(0, 0), (199, 199), (200, 199), (1000, 997), (-200, -200), (-201, -200), (-600, -599)]
USD_TO_GBP = [(1, 1), (3, 2), (-1, -1), (9223372036854775807, 7378697629483821056)]


def test_rounding_vectors(spark):
    df = spark.createDataFrame([(a,) for a, _ in CARD_NET], "amount bigint")
    got = dict(df.select("amount", (F.col("amount") - card_fee(F.col("amount"))).alias("net")).collect())
    assert got == dict(CARD_NET)
    df = spark.createDataFrame([(a,) for a, _ in USD_TO_GBP], "amount bigint")
    conv = df.select("amount", half_up_round(times_rate(F.col("amount"), 0.8)).alias("gbp"))
    assert dict(conv.collect()) == dict(USD_TO_GBP)


def test_half_up_ties(spark):
    values = [0.5, 1.5, 2.5, -0.5, -1.5, -2.5, 0.49999999999999994, 1e16, -1e16]
    want = [1, 2, 3, 0, -1, -2, 0, 10**16, -(10**16)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(half_up_round(F.col("x"))).collect()] == want


# Payloads made up for these tests, one per decoding rule.
GOOD = '{"paymentId":"p","amount":100,"currency":"GBP","toAccount":"T","fromAccount":"F","rails":"BANK_RAILS_FOO"}'
DECODE_CASES = [
    ("malformed", '{"paymentId":"p",', False, None),
    ("null value", None, False, None),
    ("json null", "null", False, None),
    ("empty", "", False, None),
    ("blank", "   ", False, None),
    ("root array", "[" + GOOD + "]", False, None),
    ("single quotes", GOOD.replace('"', "'"), False, None),
    ("text after object", GOOD + " trailing", True, 100),
    ("leading space", "  \n" + GOOD, True, 100),
    ("amount as text", GOOD.replace('"amount":100', '"amount":"100"'), True, 100),
    ("amount decimal", GOOD.replace('"amount":100', '"amount":100.7'), True, 100),
    ("negative decimal", GOOD.replace('"amount":100', '"amount":-100.7'), True, -100),
    ("amount exponent", GOOD.replace('"amount":100', '"amount":1e3'), True, 1000),
    ("amount bad text", GOOD.replace('"amount":100', '"amount":"abc"'), False, None),
    ("amount decimal text", GOOD.replace('"amount":100', '"amount":"100.7"'), False, None),
    ("amount too large", GOOD.replace('"amount":100', '"amount":9223372036854775808'), False, None),
    ("amount text too large", GOOD.replace('"amount":100', '"amount":"99999999999999999999"'), False, None),
    ("amount largest", GOOD.replace('"amount":100', '"amount":9223372036854775807'), True, 9223372036854775807),
    ("amount object", GOOD.replace('"amount":100', '"amount":{"v":1}'), False, None),
    ("amount null", GOOD.replace('"amount":100', '"amount":null'), True, None),
    ("amount missing", GOOD.replace('"amount":100,', ""), True, None),
    ("repeated field", GOOD.replace('"amount":100', '"amount":1,"amount":100'), True, 100),
    ("wrong case name", GOOD.replace('"amount":100', '"Amount":100'), True, None),
    ("unknown fields", GOOD.replace("{", '{"memo":"x","meta":{"amount":5},'), True, 100),
    ("object in text field", GOOD.replace('"toAccount":"T"', '"toAccount":{"a":1}'), False, None),
    ("raw control character", GOOD.replace('"T"', '"T\tU"'), False, None),
]


@pytest.mark.parametrize("label,value,decoded,amount", DECODE_CASES, ids=[c[0] for c in DECODE_CASES])
def test_decode_rules(spark, scratch, label, value, decoded, amount):
    write_feed(scratch, "payment_feed", feed_rows("payment-topic", [("p", value)]))
    row = P.payments_decode(spark, scratch).first()
    assert row["decoded"] is decoded
    assert row["amount"] == amount
    if not decoded:
        assert all(row[f] is None for f in ("paymentId", "currency", "toAccount", "fromAccount", "rails"))


def test_text_rules(spark, scratch):
    values = [
        GOOD.replace('"toAccount":"T"', '"toAccount":24102157'),
        GOOD.replace('"toAccount":"T"', '"toAccount":" T\\u00e9 "'),
        b'{"paymentId":"p","amount":1,"currency":"GBP","toAccount":"AC\xff1","fromAccount":"F","rails":"BANK_RAILS_FOO"}',
    ]
    write_feed(scratch, "payment_feed", feed_rows("payment-topic", [(b"k\xfe", v) for v in values]))
    rows = sorted(P.payments_decode(spark, scratch).collect(), key=lambda r: r["seq"])
    assert [r["toAccount"] for r in rows] == ["24102157", " Té ", "AC�1"]
    assert all(r["key"] == "k�" for r in rows)


def _disposition_feed(scratch):
    records = [
        ("null rails", payment("a", 1, "GBP", "T", "F", None)),
        ("xxx rails", payment("b", 1, "GBP", "T", "F", "BANK_RAILS_XXX")),
        ("lower rails", payment("c", 1, "GBP", "T", "F", "bank_rails_foo")),
        ("null currency", payment("d", 1, None, "T", "F", "BANK_RAILS_FOO")),
        ("eur", payment("e", 1, "EUR", "T", "F", "BANK_RAILS_FOO")),
        ("usd lower", payment("f", 1, "usd", "T", "F", "BANK_RAILS_FOO")),
        ("gbp padded", payment("g", 1, "GBP ", "T", "F", "BANK_RAILS_FOO")),
        ("usd null amount", payment("h", None, "USD", "T", "F", "BANK_RAILS_FOO")),
        ("gbp null amount", payment("i", None, "GBP", "T", "F", "BANK_RAILS_FOO")),
        ("null payer", payment("j", 5, "GBP", "T", None, "BANK_RAILS_FOO")),
        ("refund", payment("k", -100, "GBP", "T", "F", "BANK_RAILS_BAR")),
        ("payment", payment("l", 100, "GBP", "T", "F", "BANK_RAILS_BAR")),
        ("undecodable", "{oops"),
    ]
    write_feed(scratch, "payment_feed", feed_rows("payment-topic", records))
    write_settings(scratch)
    write_requests(scratch, [("balance", "F", 100), ("balance", "", 100), ("balance", None, 100), ("balance", "T", 100)])
    return [k for k, _ in records]


def test_payment_dispositions(spark, scratch):
    labels = _disposition_feed(scratch)
    got = {labels[r["seq"]]: r["disposition"] for r in P.payments_dispositions(spark, scratch).collect()}
    assert got == {
        "null rails": "invalid",
        "xxx rails": "unsupported_route",
        "lower rails": "unsupported_route",
        "null currency": "invalid",
        "eur": "unmatched_branch",
        "usd lower": "unmatched_branch",
        "gbp padded": "unmatched_branch",
        "usd null amount": "invalid",
        "gbp null amount": "accepted",
        "null payer": "accepted",
        "refund": "accepted",
        "payment": "accepted",
        "undecodable": "invalid",
    }
    reasons = {labels[r["seq"]]: r["reason"] for r in P.payments_quarantine(spark, scratch).collect()}
    assert reasons == {
        "null rails": "null_rails",
        "null currency": "null_currency",
        "usd null amount": "null_usd_amount",
        "undecodable": "undecodable",
    }
    # 100 and -100 give a found total of 0; null and empty keys are never found.
    lookups = rows_of(P.balance_lookup(spark, scratch), "request_id", "found", "total")
    assert lookups == [(1, True, 0), (2, False, None), (3, False, None), (4, False, None)]
    payee = rows_of(P.payee_only_accounts(spark, scratch), "account", "payments")
    assert payee == [("T", 4)]


def test_sales_dispositions_and_raw_type_totals(spark, scratch):
    records = [
        ("card upper", sale("a", "CARD", 400, "DB")),
        ("card lower", sale("b", "card", 400, "ES")),
        ("cash mixed", sale("c", "Cash", 100, "DB")),
        ("cash padded", sale("d", "cash ", 100, "DB")),
        ("full width", sale("e", "ｃａｒｄ", 100, "DB")),
        ("accented", sale("f", "CÁRD", 100, "DB")),
        ("null store", sale("g", "CASH", 100, None)),
        ("lower store", sale("h", "CASH", 100, "db")),
        ("padded store", sale("i", "CASH", 100, "ES ")),
        ("null type", sale("j", None, 100, "DB")),
        ("card null amount", sale("k", "Card", None, "DB")),
        ("cash null amount", sale("l", "CASH", None, "DB")),
        ("card refund tie", sale("m", "CARD", -200, "DB")),
    ]
    write_feed(scratch, "sales_feed", feed_rows("sales-topic", records))
    write_settings(scratch)
    labels = [k for k, _ in records]
    got = {labels[r["seq"]]: r["disposition"] for r in S.sales_dispositions(spark, scratch).collect()}
    assert got == {
        "card upper": "accepted",
        "card lower": "accepted",
        "cash mixed": "accepted",
        "cash padded": "unmatched_branch",
        "full width": "unmatched_branch",
        "accented": "unmatched_branch",
        "null store": "unsupported_route",
        "lower store": "unsupported_route",
        "padded store": "unsupported_route",
        "null type": "invalid",
        "card null amount": "invalid",
        "cash null amount": "accepted",
        "card refund tie": "accepted",
    }
    totals = rows_of(S.sales_totals(spark, scratch), "sales_type", "total")
    # The CASH row has a null amount, so CASH has no total.
    assert totals == [("CARD", 199), ("Cash", 100), ("card", 399)]
    ties = rows_of(S.card_fee_ties(spark, scratch), "gross", "fee", "net")
    assert ties == [(-200, 0, -200)]


def test_repeated_delivery_counts_twice(spark, scratch):
    rec = payment("dup", 70, "GBP", "T", "F", "BANK_RAILS_FOO")
    rows = feed_rows("payment-topic", [("dup", rec), ("dup", rec)])
    rows.append(dict(rows[0]))  # an exact copy of a landed row (same seq)
    write_feed(scratch, "payment_feed", rows)
    write_settings(scratch)
    assert rows_of(P.account_balances(spark, scratch), "account", "total") == [("F", 210)]
    assert rows_of(P.repeated_payment_ids(spark, scratch), "paymentId", "rows", "deliveries", "summed_amount") == [
        ("dup", 3, 2, 210)
    ]
    running = rows_of(P.running_balances(spark, scratch), "seq", "running_total")
    assert running == [(0, 70), (0, 140), (1, 210)]


def test_stop_on_invalid(spark, scratch):
    from pyspark.errors import PySparkException

    from feedledger.plans.feeds import run_job
    from feedledger.specs import PAYMENTS

    records = [("ok", payment("ok", 1, "GBP", "T", "F", "BANK_RAILS_FOO")), ("bad", "{oops")]
    write_feed(scratch, "payment_feed", feed_rows("payment-topic", records))
    write_settings(scratch)
    outputs = run_job(spark, scratch, PAYMENTS, f"{scratch}/kept")
    assert spark.read.parquet(outputs.rejects).count() == 1
    with pytest.raises(PySparkException, match="invalid feed record at seq 1: undecodable"):
        run_job(spark, scratch, PAYMENTS, f"{scratch}/stopped", stop_on_invalid=True)


def test_readback_of_an_empty_destination(spark, payment_scenario):
    # Only rails-foo and rails-bar receive records; another topic reads back empty.
    assert P.payments_readback(spark, payment_scenario, topic="rails-baz-topic").count() == 0
    assert P.payments_readback(spark, payment_scenario, topic="rails-bar-topic").count() == 2


def test_typed_rows_follow_the_payload_schema(spark, payment_scenario, sales_scenario):
    from feedledger.specs import PAYMENTS, SALES

    for spec, query, root in (
        (PAYMENTS, P.payments_decode, payment_scenario),
        (SALES, S.sales_decode, sales_scenario),
    ):
        typed = query(spark, root).select(*spec.fields)
        assert [(f.name, f.dataType) for f in typed.schema.fields] == [
            (f.name, f.dataType) for f in spec.payload_schema.fields
        ]


def test_hot_group_of_copies_in_running_totals(spark, scratch):
    from feedledger.operators import stages, totals
    from feedledger.plans.feeds import classified
    from feedledger.specs import PAYMENTS

    hot = payment("hot", 7, "GBP", "T", "HOT", "BANK_RAILS_FOO")
    rows = feed_rows("payment-topic", [("hot", hot), ("x", payment("x", 5, "GBP", "T", "HOT", "BANK_RAILS_FOO"))])
    rows += [dict(rows[0]) for _ in range(24)]  # 25 exact copies of the first landed row
    write_feed(scratch, "payment_feed", rows)
    merged = stages.merged(classified(spark, scratch, PAYMENTS), PAYMENTS)
    ran = totals.running_totals(merged, "fromAccount", "amount", "account", seq_chunk=1, copy_block=4)
    got = sorted((r["seq"], r["amount"], r["running_total"]) for r in ran.collect())
    assert got == [(0, 7, 7 * k) for k in range(1, 26)] + [(1, 5, 175 + 5)]


@pytest.mark.parametrize(
    "value,decoded,amount",
    [
        ('{"amount": "100\\n"}', False, None),
        ('{"amount": 5, "currency": NaN}', False, None),
        ('{"amount": 0.9999999999999999999999}', True, 0),
        ('{"amount": -0.5}', True, 0),
    ],
)
def test_amounts_at_the_edge_of_the_rules(spark, scratch, value, decoded, amount):
    write_feed(scratch, "payment_feed", feed_rows("payment-topic", [("k", value)]))
    assert rows_of(P.payments_decode(spark, scratch), "decoded", "amount") == [(decoded, amount)]


@pytest.mark.parametrize("tasks", [1, 3])
def test_totals_in_range_do_not_depend_on_the_order_of_amounts(spark, tasks):
    rows = spark.createDataFrame([("a", 2**63 - 1), ("a", 5), ("a", -10)], "k string, v bigint").repartition(tasks)
    assert key_totals(rows, "k", "v", "key").collect() == [("a", 2**63 - 6)]
    with pytest.raises(ArithmeticException):
        key_totals(rows.where("v > 0"), "k", "v", "key").collect()
