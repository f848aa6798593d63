"""Every feed query against the brute-force model, on the smallest scale
and on the dirty copy of the tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import json
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedledger.plans import payments as P
from feedledger.plans import sales as S
from feedledger.plans import shared
from tests import model
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]

# Keeps every (name, value) pair of an object, repeated names included.
_PAIRS = json.JSONDecoder(object_pairs_hook=lambda pairs: pairs, parse_float=Decimal)


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    root = data_dir(request.param)
    return root, model.payments(root), model.sales(root)


def _fields(rec, fields, adjusted=False):
    src = rec.adjusted if adjusted else rec.payload
    return tuple(src[f] for f in fields)


def test_decode(spark, case):
    root, pay, sal = case
    want = Counter((r.seq, r.key, r.decoded, *_fields(r, model.PAYMENT_FIELDS)) for r in pay)
    assert bag(P.payments_decode(spark, root)) == want
    want = Counter((r.seq, r.key, r.decoded, *_fields(r, model.SALE_FIELDS)) for r in sal)
    assert bag(S.sales_decode(spark, root)) == want


def test_dispositions(spark, case):
    root, pay, sal = case
    assert bag(P.payments_dispositions(spark, root)) == Counter((r.seq, r.disposition) for r in pay)
    assert bag(S.sales_dispositions(spark, root)) == Counter((r.seq, r.disposition) for r in sal)


def test_branch_stages(spark, case):
    root, pay, sal = case
    sup = [r for r in pay if r.decoded and r.payload["rails"] in ("BANK_RAILS_FOO", "BANK_RAILS_BAR")]
    assert bag(P.payments_supported(spark, root)) == Counter(
        (r.seq, r.key, *_fields(r, model.PAYMENT_FIELDS)) for r in sup
    )
    assert bag(P.payments_by_currency(spark, root)) == Counter(
        (r.seq, r.key, *_fields(r, model.PAYMENT_FIELDS), r.branch) for r in pay if r.branch
    )
    conv = [r for r in pay if r.branch == "currency-usd" and r.payload["amount"] is not None]
    assert bag(P.payments_converted(spark, root)) == Counter(
        (r.seq, r.key, *_fields(r, model.PAYMENT_FIELDS, True)) for r in conv
    )
    sup = [r for r in sal if r.decoded and r.payload["dataStore"] in ("DB", "ES")]
    assert bag(S.sales_supported(spark, root)) == Counter(
        (r.seq, r.key, *_fields(r, model.SALE_FIELDS)) for r in sup
    )
    assert bag(S.sales_by_type(spark, root)) == Counter(
        (r.seq, r.key, *_fields(r, model.SALE_FIELDS), r.branch) for r in sal if r.branch
    )
    net = [r for r in sal if r.branch == "sales-type-card" and r.payload["salesAmount"] is not None]
    assert bag(S.sales_net_of_fee(spark, root)) == Counter(
        (r.seq, r.key, *_fields(r, model.SALE_FIELDS, True)) for r in net
    )


def test_merged_routed_rekeyed(spark, case):
    root, pay, sal = case
    acc = [r for r in pay if r.disposition == "accepted"]
    assert bag(P.payments_merged(spark, root)) == Counter(
        (r.seq, r.key, *_fields(r, model.PAYMENT_FIELDS, True)) for r in acc
    )
    assert bag(P.payments_routed(spark, root)) == Counter(
        (r.seq, r.key, *_fields(r, model.PAYMENT_FIELDS, True), r.topic) for r in acc
    )
    assert bag(P.payments_rekeyed(spark, root)) == Counter(
        (r.seq, r.adjusted["fromAccount"], r.adjusted["amount"]) for r in acc
    )
    acc = [r for r in sal if r.disposition == "accepted"]
    assert bag(S.sales_merged(spark, root)) == Counter(
        (r.seq, r.key, *_fields(r, model.SALE_FIELDS, True)) for r in acc
    )
    assert bag(S.sales_routed(spark, root)) == Counter(
        (r.seq, r.key, *_fields(r, model.SALE_FIELDS, True), r.topic) for r in acc
    )
    assert bag(S.sales_rekeyed(spark, root)) == Counter(
        (r.seq, r.adjusted["salesType"], r.adjusted["salesAmount"]) for r in acc
    )


def test_totals_and_running(spark, case):
    root, pay, sal = case
    balances = model.totals(pay, "fromAccount", "amount")
    assert bag(P.account_balances(spark, root)) == Counter(balances.items())
    sums = model.totals(sal, "salesType", "salesAmount")
    assert bag(S.sales_totals(spark, root)) == Counter(sums.items())
    assert bag(P.running_balances(spark, root)) == model.running(pay, "fromAccount", "amount")
    assert bag(S.running_sales_totals(spark, root)) == model.running(sal, "salesType", "salesAmount")


def _dest(recs, amount_field):
    out = {}
    for r in recs:
        if r.disposition != "accepted":
            continue
        n, t = out.get(r.topic, (0, None))
        a = r.adjusted[amount_field]
        out[r.topic] = (n + 1, t if a is None else (a if t is None else t + a))
    return Counter((k, n, t) for k, (n, t) in out.items())


def test_destination_totals(spark, case):
    root, pay, sal = case
    assert bag(P.payments_destination_totals(spark, root)) == _dest(pay, "amount")
    assert bag(S.sales_destination_totals(spark, root)) == _dest(sal, "salesAmount")


def _jobs(recs, fields):
    return Counter(
        (r.seq, r.topic, r.key, json.dumps({f: r.adjusted[f] for f in fields}))
        for r in recs
        if r.disposition == "accepted"
    )


def _parsed(df, value_at):
    out = Counter()
    for row in df.collect():
        row = list(row)
        obj = json.loads(row[value_at], object_pairs_hook=lambda pairs: pairs)
        row[value_at] = json.dumps(dict(obj)) if [k for k, _ in obj] else None
        out[tuple(row)] += 1
    return out


def test_encode_and_jobs(spark, case):
    root, pay, sal = case
    enc = Counter(
        (r.seq, r.key, json.dumps({f: r.adjusted[f] for f in model.PAYMENT_FIELDS}))
        for r in pay
        if r.disposition == "accepted"
    )
    assert _parsed(P.payments_encode(spark, root), 2) == enc
    assert _parsed(P.payments_job(spark, root), 3) == _jobs(pay, model.PAYMENT_FIELDS)
    assert _parsed(S.sales_job(spark, root), 3) == _jobs(sal, model.SALE_FIELDS)


def test_publish_and_readback(spark, case):
    root, pay, sal = case
    want = Counter(
        (r.seq, r.payload["paymentId"], json.dumps({f: r.payload[f] for f in model.PAYMENT_FIELDS}))
        for r in pay
        if r.decoded
    )
    assert _parsed(P.payments_publish(spark, root), 2) == want
    foo = Counter(
        (r.seq, r.key, *_fields(r, model.PAYMENT_FIELDS, True))
        for r in pay
        if r.disposition == "accepted" and r.adjusted["rails"] == "BANK_RAILS_FOO"
    )
    assert bag(P.payments_readback(spark, root)) == foo
    db = Counter(
        (r.seq, r.key, *_fields(r, model.SALE_FIELDS, True))
        for r in sal
        if r.disposition == "accepted" and r.adjusted["dataStore"] == "DB"
    )
    assert bag(S.sales_readback(spark, root)) == db


def test_quarantine(spark, case):
    root, pay, sal = case
    want = Counter(
        (r.seq, r.feed_partition, r.feed_offset, r.raw_key, r.raw_value, r.reason)
        for r in pay
        if r.disposition == "invalid"
    )
    got = Counter(
        (a, b, c, None if d is None else bytes(d), None if e is None else bytes(e), f)
        for a, b, c, d, e, f in P.payments_quarantine(spark, root).collect()
    )
    assert got == want


def test_lookups(spark, case):
    root, pay, sal = case
    requests = model.read_rows(f"{root}/lookup_requests.parquet")
    for store, kept, query in (
        ("balance", model.totals(pay, "fromAccount", "amount"), P.balance_lookup),
        ("totalAmount", model.totals(sal, "salesType", "salesAmount"), S.sales_total_lookup),
    ):
        want = Counter()
        for q in requests:
            if q["store"] != store:
                continue
            k = q["lookup_key"]
            found = k not in (None, "") and k in kept
            want[(q["request_id"], k, found, kept[k] if found else None)] += 1
        assert bag(query(spark, root)) == want


def test_lookups_as_of(spark, case):
    root, pay, sal = case
    requests = model.read_rows(f"{root}/lookup_requests.parquet")
    for store, recs, key_field, amount_field, query in (
        ("balance", pay, "fromAccount", "amount", P.balance_lookup_as_of),
        ("totalAmount", sal, "salesType", "salesAmount", S.sales_total_lookup_as_of),
    ):
        want = Counter()
        for q in requests:
            if q["store"] != store:
                continue
            k = q["lookup_key"]
            rows = [
                r.adjusted[amount_field]
                for r in recs
                if k not in (None, "")
                and r.disposition == "accepted"
                and r.adjusted[key_field] == k
                and r.adjusted[amount_field] is not None
                and r.record_ts <= q["requested_at"]
            ]
            want[(q["request_id"], k, bool(rows), sum(rows) if rows else None)] += 1
        assert bag(query(spark, root)) == want


def test_reports(spark, case):
    root, pay, sal = case
    for recs, id_field, amount_field, query in (
        (pay, "paymentId", "amount", P.repeated_payment_ids),
        (sal, "eventId", "salesAmount", S.repeated_sale_ids),
    ):
        groups: dict = {}
        for r in recs:
            if r.disposition == "accepted" and r.adjusted[id_field] is not None:
                groups.setdefault(r.adjusted[id_field], []).append(r)
        want = Counter()
        for k, rs in groups.items():
            if len(rs) > 1:
                amounts = [r.adjusted[amount_field] for r in rs if r.adjusted[amount_field] is not None]
                want[(k, len(rs), len({r.seq for r in rs}), sum(amounts) if amounts else None)] += 1
        assert bag(query(spark, root)) == want

    ties = Counter()
    for r in sal:
        a = r.payload["salesAmount"]
        if r.branch == "sales-type-card" and a is not None:
            x = float(a) * 0.0025
            if x - math.floor(x) == 0.5:
                fee = model.half_up(x)
                ties[(r.seq, r.payload["salesType"], a, fee, a - fee)] += 1
    assert bag(S.card_fee_ties(spark, root)) == ties

    fees: dict = {}
    for r in sal:
        if r.disposition == "accepted" and r.branch == "sales-type-card":
            k = (r.topic, r.payload["salesType"])
            g, n = r.payload["salesAmount"], r.adjusted["salesAmount"]
            c = fees.get(k, (0, 0, 0, 0))
            fees[k] = (c[0] + 1, c[1] + g, c[2] + g - n, c[3] + n)
    assert bag(S.card_fees_collected(spark, root)) == Counter((*k, *v) for k, v in fees.items())

    usd: dict = {}
    for r in pay:
        if r.disposition == "accepted" and r.branch == "currency-usd":
            c = usd.get(r.topic, (0, 0, 0))
            usd[r.topic] = (c[0] + 1, c[1] + r.payload["amount"], c[2] + r.adjusted["amount"])
    assert bag(P.usd_conversion_summary(spark, root)) == Counter((k, *v) for k, v in usd.items())

    balances = model.totals(pay, "fromAccount", "amount")
    received = Counter(
        r.adjusted["toAccount"]
        for r in pay
        if r.disposition == "accepted" and r.adjusted["toAccount"] is not None
    )
    want = Counter((k, n) for k, n in received.items() if k not in balances)
    assert bag(P.payee_only_accounts(spark, root)) == want

    ranked = sorted(balances.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    want = Counter((i + 1, k, v) for i, (k, v) in enumerate(ranked))
    assert bag(P.top_senders(spark, root)) == want


def test_audits(spark, case):
    root, pay, sal = case
    want = Counter()
    summary = Counter()
    for name, recs, route, branch, supported_routes in (
        ("payments", pay, "rails", "currency", ("BANK_RAILS_FOO", "BANK_RAILS_BAR")),
        ("sales", sal, "dataStore", "salesType", ("DB", "ES")),
    ):
        want[(name, "inbound", len(recs))] += 1
        allowed = sum(1 for r in recs if r.decoded and r.payload[route] in supported_routes)
        want[(name, "allow_listed", allowed)] += 1
        want[(name, "merged", sum(1 for r in recs if r.disposition == "accepted"))] += 1
        for r in recs:
            value = (
                r.payload[route] if r.disposition == "unsupported_route"
                else r.payload[branch] if r.disposition == "unmatched_branch" else None
            )
            summary[(name, r.disposition, value)] += 1
    assert bag(shared.stage_audit(spark, root)) == want
    assert bag(shared.disposition_summary(spark, root)) == Counter(
        (k[0], k[1], k[2], n) for k, n in summary.items()
    )
    for query in (P.payments_conservation_check, S.sales_conservation_check):
        rows = query(spark, root).collect()
        assert {r["check"] for r in rows} == {"dispositions_cover_input", "routed_equals_totals"}
        assert all(r["ok"] for r in rows)


def test_unknown_fields_and_mismatches(spark, case):
    root, pay, sal = case
    want = Counter()
    mism = set()
    for name, recs, fields, id_field in (
        ("payments", pay, model.PAYMENT_FIELDS, "paymentId"),
        ("sales", sal, model.SALE_FIELDS, "eventId"),
    ):
        for r in recs:
            if not r.decoded:
                continue
            start = model._WS.match(r.value_text).end()
            top, _ = _PAIRS.raw_decode(r.value_text, start)
            for k in {k for k, _ in top}:
                if k not in fields:
                    want[(name, k)] += 1
            if r.key != r.payload[id_field]:
                mism.add((name, r.seq, r.key, r.payload[id_field]))
    assert bag(shared.unknown_fields_report(spark, root)) == Counter(
        (f, k, n) for (f, k), n in want.items()
    )
    assert bag(shared.key_id_mismatches(spark, root)) == Counter(mism)


def test_sketches(spark, case):
    root, pay, sal = case
    accepted = [r for r in pay if r.disposition == "accepted" and r.adjusted["fromAccount"] is not None]
    exact: dict = {}
    for r in accepted:
        exact.setdefault(r.topic, set()).add(r.adjusted["fromAccount"])
    got = {r["topic"]: r["distinct_senders"] for r in P.distinct_senders_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for t, accounts in exact.items():
        assert abs(got[t] - len(accounts)) <= 0.05 * len(accounts)

    totals = sorted(model.totals(pay, "fromAccount", "amount").values())
    n = len(totals)
    for row in P.balance_quantiles_approx(spark, root).collect():
        q, value = row["q"], row["balance"]
        ranks = [i + 1 for i, v in enumerate(totals) if v == value]
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)

    counts = Counter(r.adjusted["fromAccount"] for r in accepted)
    m = sum(counts.values())
    got = {r["account"]: r["payments"] for r in P.heavy_senders_approx(spark, root).collect()}
    for acct, c in counts.items():
        if c > 0.01 * m:
            assert acct in got
    for acct, est in got.items():
        assert counts[acct] > 0.9 * 0.01 * m
        assert counts[acct] - 0.001 * m <= est <= counts[acct]


def test_late_records_and_rejects_by_reason(spark, case):
    root, pay, sal = case
    late = Counter()
    rejects = {}
    for name, recs in (("payments", pay), ("sales", sal)):
        logs = {}
        for r in recs:
            logs.setdefault((r.feed_topic, r.feed_partition), []).append(r)
            if r.disposition == "invalid":
                k = (name, r.reason, r.feed_partition)
                n, first = rejects.get(k, (0, r.seq))
                rejects[k] = (n + 1, min(first, r.seq))
        for rows in logs.values():
            latest = None
            for r in sorted(rows, key=lambda r: (r.feed_offset, r.seq)):
                latest = r.record_ts if latest is None else max(latest, r.record_ts)
                if latest > r.record_ts:
                    late[(name, r.seq, r.feed_offset, (latest - r.record_ts).total_seconds())] += 1
    got = Counter(
        (r["feed"], r["seq"], r["feed_offset"], r["lateness_seconds"])
        for r in shared.late_records(spark, root).collect()
    )
    assert got == late
    want = Counter((*k, n, first) for k, (n, first) in rejects.items())
    assert bag(shared.rejects_by_reason(spark, root)) == want


def test_chunked_prefixes_with_tiny_chunks(spark, case):
    """Force many chunks per key so the two-level prefix paths are used."""
    from feedledger.operators import reports, stages, totals
    from feedledger.plans.feeds import classified
    from feedledger.specs import PAYMENTS, SALES

    root, pay, sal = case
    for spec, recs, key_field, amount_field, key_name in (
        (PAYMENTS, pay, "fromAccount", "amount", "account"),
        (SALES, sal, "salesType", "salesAmount", "sales_type"),
    ):
        frame = classified(spark, root, spec)
        ran = totals.running_totals(stages.merged(frame, spec), key_field, amount_field, key_name, seq_chunk=7)
        assert bag(ran) == model.running(recs, key_field, amount_field)

    frame = classified(spark, root, PAYMENTS)
    rows = stages.accepted(frame).select("record_ts", "fromAccount", F.col("adj_amount").alias("amount"))
    requests = spark.read.parquet(f"{root}/lookup_requests.parquet").where("store = 'balance'")
    tiny = totals.lookup_totals_as_of(requests, rows, "fromAccount", "amount", chunk_seconds=300)
    wide = totals.lookup_totals_as_of(requests, rows, "fromAccount", "amount")
    assert bag(tiny) == bag(wide)

    late_tiny = reports.late_records(frame, PAYMENTS, offset_chunk=3)
    late_wide = reports.late_records(frame, PAYMENTS)
    assert bag(late_tiny) == bag(late_wide)


def test_round_trips(spark, case):
    """Publishing or encoding rows and decoding them again gives them back."""
    from feedledger.operators import stages
    from feedledger.operators.decode import decode_feed
    from feedledger.plans.feeds import classified
    from feedledger.specs import PAYMENTS, SALES

    root = case[0]
    for spec, publish in ((PAYMENTS, P.payments_publish), (SALES, S.sales_publish)):
        frame = classified(spark, root, spec)
        typed = stages.decoded_rows(frame, spec).where("decoded").select("seq", *spec.fields)
        back = decode_feed(publish(spark, root), spec)
        assert back.where("NOT decoded").count() == 0
        assert bag(back.select("seq", *spec.fields)) == bag(typed)
        merged = stages.merged(frame, spec)
        again = decode_feed(stages.encoded(frame, spec), spec)
        assert bag(again.select("seq", "key", *spec.fields)) == bag(merged)
