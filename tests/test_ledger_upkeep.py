"""Compacted change logs, look-alike keys and money trails against plain versions."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from feedledger.operators.changelog import records_from
from feedledger.operators.reports import look_alikes
from feedledger.plans import feeds, payments, restarts, sales, shared
from feedledger.plans.trails import money_trail
from feedledger.sources.tables import read_feed, read_table
from feedledger.specs import PAYMENTS
from tests.conftest import data_dir
from tests.warehouse import feed_rows, payment, write_feed, write_settings


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_upkeep_continues_the_compacted_log(spark, tables):
    root = data_dir(tables)
    rows = shared.changelog_upkeep(spark, root).collect()
    assert len({(r["store"], r["key"]) for r in rows}) == len(rows)
    restored = {(r["store"], r["key"], r["restored"]) for r in rows if r["restored"] is not None}
    assert restored == {tuple(r) for r in shared.store_restore(spark, root).collect()}
    totals = {(r["store"], r["key"], r["total"]) for r in rows if r["total"] is not None}
    resumed = {("balance", *r) for r in map(tuple, payments.balances_resume(spark, root).collect())}
    resumed |= {("totalAmount", *r) for r in map(tuple, sales.sales_totals_resume(spark, root).collect())}
    assert totals == resumed
    logged = {(r["store"], r["key"]) for r in read_table(spark, root, "store_changelog").collect()}
    assert logged <= {(r["store"], r["key"]) for r in rows}


def test_runs_from_a_compacted_log_give_the_same_totals(spark, scratch):
    root, states = data_dir("sf0.001"), f"{scratch}/states"
    assert restarts.latest_state(spark, root, states) == restarts.first_state(root)
    first = restarts.run_ledger(spark, root, restarts.first_state(root), f"{scratch}/one", until_offset=60)
    restarts.record(spark, first, states)
    short = restarts.compact(spark, restarts.latest_state(spark, root, states), f"{scratch}/short")
    restarts.record(spark, short, states)
    assert restarts.latest_state(spark, root, states) == short != first
    assert len(short.changelog) == 1 and bag(restarts.restored(spark, short)) == bag(restarts.restored(spark, first))
    ends = [restarts.run_ledger(spark, root, state, f"{scratch}/end-{k}") for k, state in enumerate((first, short))]
    assert bag(restarts.kept_totals(spark, ends[0])) == bag(restarts.kept_totals(spark, ends[1]))


def test_restarts_push_start_offsets_into_the_scan(spark, capsys):
    root = data_dir("sf0.001")
    feed = read_feed(spark, root, PAYMENTS)
    starts = feeds.group_starts(spark, read_table(spark, root, "offset_commits"), feeds.DEFAULT_GROUP)
    new = records_from(feed, starts)
    new.explain("formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(feed_offset", capsys.readouterr().out)
    least = {(r["topic"], r["feed_partition"]): r["start_offset"] for r in starts.collect()}
    wanted = [r for r in feed.collect() if r["feed_offset"] >= least.get((r["topic"], r["feed_partition"]), 0)]
    assert bag(new) == Counter(map(tuple, wanted))


def test_start_offsets_leave_unknown_partitions_whole(spark):
    rows = [(t, p, o) for t in ("a", "b", None) for p in (None, 0, 1, 2, 3, 4, 5) for o in range(4)]
    feed = spark.createDataFrame(rows, "topic string, feed_partition int, feed_offset bigint")
    starts = spark.createDataFrame([("a", 1, 3), ("a", 4, 2), ("c", 0, 9)], "topic string, feed_partition int, start_offset bigint")
    least = {("a", 1): 3, ("a", 4): 2}
    assert bag(records_from(feed, starts)) == Counter(r for r in rows if r[2] >= least.get(r[:2], 0))
    assert records_from(feed, starts.limit(0)).count() == len(rows)


def test_totals_of_look_alike_keys_are_joined(spark):
    keys = [("CARD", 5), ("card", -5), ("ｃａｒｄ", 7), (" C A​RD", 0), ("CÁRD", 1), ("CASH", 2), ("{x~", 3), ("｛Ｘ～", 4)]
    kept = spark.createDataFrame([("s", k, v) for k, v in keys] + [("t", "CARD", 9)], "store string, key string, total bigint")
    got = {(r["key"], r["folded"]): (r["total"], r["joint_total"]) for r in look_alikes(kept).collect()}
    assert got == {
        ("CARD", "CARD"): (5, 7), ("card", "CARD"): (-5, 7), ("ｃａｒｄ", "CARD"): (7, 7), (" C A​RD", "CARD"): (0, 7),
        ("{x~", "{X~"): (3, 7), ("｛Ｘ～", "{X~"): (4, 7),
    }


def trail(rows, source):
    """Follow payments one by one in landing order."""
    found = {}
    for _, payer, payee, seq in sorted((r[0], r[1], r[2], r[0]) for r in rows):
        if (payer == source or payer in found and found[payer][0] < seq) and payee != source and payee not in found:
            found[payee] = (seq, payer, 1 if payer == source else found[payer][2] + 1)
    return found


def test_money_trail_equals_payments_followed_one_by_one(spark):
    chain = [(2 * k, f"n{k}", f"n{k + 1}") for k in range(12)]
    shortcuts = [(25, "n0", "n9"), (27, "n9", "late"), (3, "n5", "early"), (30, "n4", "n0"), (31, "n0", "n0")]
    rows = chain + shortcuts + [(40 + k * 7 % 50, f"m{k % 9}", f"m{k * 5 % 11}") for k in range(50)] + [(45, "n3", "m0")]
    rows = list({r[0]: r for r in rows}.values())  # one payment for each landing number
    table = spark.createDataFrame(rows * 2, "seq bigint, payer string, payee string")
    got = {r["account"]: (r["first_seq"], r["payer"], r["hops"]) for r in money_trail(table, "n0").collect()}
    assert got == trail(rows, "n0") and max(hops for _, _, hops in got.values()) > 8
    assert money_trail(table, "nobody").collect() == []


def test_money_trail_of_a_feed(spark):
    root = data_dir("sf0.001")
    merged = payments.payments_merged(spark, root).where("amount > 0 and fromAccount is not null and toAccount is not null")
    rows = [(r["seq"], r["fromAccount"], r["toAccount"]) for r in merged.select("seq", "fromAccount", "toAccount").distinct().collect()]
    got = {r["account"]: (r["first_seq"], r["payer"], r["hops"]) for r in payments.money_trail(spark, root).collect()}
    assert got == trail(rows, "AC0000000007") and got


def test_summaries_hold_where_partial_sums_leave_the_range(spark, scratch):
    top = 2**63 - 1
    amounts = [("p1", top), ("p1", 5), ("p1", -10)]
    records = [(k, payment(k, v, "USD", "T", "F", "BANK_RAILS_FOO")) for k, v in amounts]
    write_feed(scratch, "payment_feed", feed_rows("payment-topic", records))
    event = [{"eventId": "e", "salesType": "CARD", "salesAmount": v, "dataStore": "DB"} for v in (top, 10**17, -(10**17) - 5)]
    write_feed(scratch, "sales_feed", feed_rows("sales-topic", [("e", json.dumps(e)) for e in event]))
    write_settings(scratch)
    assert [r["usd_amount"] for r in payments.usd_conversion_summary(spark, scratch).collect()] == [top - 5]
    assert [r["gross"] for r in sales.card_fees_collected(spark, scratch).collect()] == [top - 5]
    assert payments.repeated_payment_ids(spark, scratch).count() == 1 == sales.repeated_sale_ids(spark, scratch).count()
