"""Daybooks give what the whole feed would, and read only what is new."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from feedledger.operators import stages
from feedledger.plans import daybook, feeds, payments, sales
from feedledger.specs import PAYMENTS
from tests.conftest import data_dir
from tests.warehouse import feed_rows, payment, write_feed, write_requests, write_settings


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_answers_equal_those_of_the_whole_feed(spark, tables):
    root = data_dir(tables)
    assert bag(payments.balance_lookup_from_daybook(spark, root)) == bag(payments.balance_lookup_as_of(spark, root))
    assert bag(sales.sales_total_lookup_from_daybook(spark, root)) == bag(sales.sales_total_lookup_as_of(spark, root))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_weekly_senders_are_close_to_exact_counts(spark, tables):
    root, seen = data_dir(tables), defaultdict(set)
    frame = stages.accepted(feeds.classified(spark, root, PAYMENTS, "default")).where("fromAccount is not null")
    for r in frame.selectExpr("topic", "to_date(record_ts) as day", "fromAccount").collect():
        seen[r["topic"], r["day"]].add(r["fromAccount"])
    exact = {(t, d): len(set().union(*(seen.get((t, d - timedelta(k)), set()) for k in range(7)))) for t, d in list(seen)}
    got = {(r["topic"], r["day"]): r["distinct_senders"] for r in payments.weekly_senders_approx(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_parts_add_only_finished_and_new_records(spark, scratch, capsys):
    def paid(k, account, amount):
        return (f"p{k}", payment(f"p{k}", amount, "GBP", "T", account, "BANK_RAILS_FOO"))

    book, top = f"{scratch}/book", 2**63 - 1
    rows = feed_rows("payment-topic", [paid(1, "a", top), paid(2, "a", top), paid(3, "", 1), paid(4, "a", -top), paid(5, None, 4), paid(6, "b", None)])
    write_settings(scratch)
    write_feed(scratch, "payment_feed", rows[:4])
    write_requests(scratch, [("balance", k, m) for k in ("a", "", "b", None) for m in (-1, 0, 3, 1440, 9000)])
    requests = feeds.store_requests(spark, scratch, PAYMENTS)
    assert {r["found"] for r in daybook.lookup_as_of(spark, requests, book).collect()} == {False}
    daybook.add_part(spark, scratch, PAYMENTS, book)
    first = bag(daybook.lookup_as_of(spark, requests, book))
    assert first == bag(payments.balance_lookup_as_of(spark, scratch))
    assert [r["distinct_keys"] for r in daybook.distinct_keys(spark, book).collect()] == [2.0]  # "a" and the empty key

    daybook.add_part(spark, scratch, PAYMENTS, book)  # nothing new
    spark.read.parquet(f"{book}/days").drop("part").write.parquet(f"{book}/days/part=7")  # a run that stopped half way
    assert bag(daybook.lookup_as_of(spark, requests, book)) == first

    late = rows[:1] + feed_rows("payment-topic", [paid(7, "a", -5)], partitions=1, start_seq=9)
    late[1]["feed_offset"] = 50
    late[1]["record_ts"] -= timedelta(days=3)
    os.mkdir(f"{scratch}/later")
    write_feed(f"{scratch}/later", "payment_feed", late + rows[1:])
    write_settings(f"{scratch}/later")
    write_requests(f"{scratch}/later", [("balance", k, m) for k in ("a", "", "b", None) for m in (-1, 0, 3, 1440, 9000)])
    daybook.add_part(spark, f"{scratch}/later", PAYMENTS, book)
    answered = daybook.lookup_as_of(spark, requests, book)
    assert bag(answered) == bag(payments.balance_lookup_as_of(spark, f"{scratch}/later")) != first
    answered.explain("formatted")
    assert re.search(r"PartitionFilters: \[[^\n]*day#\d+ IN|PartitionFilters: \[[^\n]*day#\d+ INSET", capsys.readouterr().out)
