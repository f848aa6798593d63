"""Streaming routing and totals: restarts neither lose nor repeat records."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from feedledger.plans import payments as P
from feedledger.plans import sales as S
from feedledger.specs import PAYMENTS
from feedledger.streaming import runs
from feedledger.streaming.feeds import FeedSource, kept_totals, routed_records, state_totals
from feedledger.streaming.runs import StreamFolders, route_until_caught_up, total_until_caught_up
from tests.conftest import data_dir
from tests.warehouse import feed_rows, payment, write_feed, write_settings

TOPICS = {
    "railsFooOutboundTopic": "rails-foo-topic",
    "railsBarOutboundTopic": "rails-bar-topic",
}


def _records(n, start):
    out = []
    for i in range(start, start + n):
        rails = ("BANK_RAILS_FOO", "BANK_RAILS_BAR", "BANK_RAILS_XXX")[i % 3]
        currency = ("GBP", "USD", "EUR", "GBP")[i % 4]
        out.append((f"p{i}", payment(f"p{i}", 100 + i, currency, "T", f"A{i % 5}", rails)))
    out.append(("bad", "{not json"))
    return out


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_routing_and_totals_survive_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    whole = os.path.join(scratch, "whole")
    os.makedirs(landing)
    os.makedirs(whole)
    first = feed_rows("payment-topic", _records(20, 0), start_seq=0)
    second = feed_rows("payment-topic", _records(20, 20), start_seq=100)
    second.append(dict(second[0]))  # an exact copy of a landed row
    routing = StreamFolders(os.path.join(scratch, "routing"))
    totals = StreamFolders(os.path.join(scratch, "totals"))
    source = FeedSource(landing)

    write_feed(landing, "part-1", first)
    counts = route_until_caught_up(spark, source, PAYMENTS, TOPICS, routing)
    # 20 records and one undecodable one landed; a third of them on unlisted rails.
    assert counts["inbound"] == 21 and counts["allow_listed"] == 14
    total_until_caught_up(spark, source, PAYMENTS, totals)
    # Restarting with nothing new lands nothing new.
    route_until_caught_up(spark, source, PAYMENTS, TOPICS, routing)
    write_feed(landing, "part-2", second)
    route_until_caught_up(spark, source, PAYMENTS, TOPICS, routing)
    total_until_caught_up(spark, source, PAYMENTS, totals)

    write_feed(whole, "payment_feed", first + second)
    write_settings(whole)
    assert bag(routed_records(spark, routing.routed)) == bag(P.payments_job(spark, whole))
    balances = bag(P.account_balances(spark, whole))
    assert bag(kept_totals(spark, totals.changelog, "account")) == balances
    assert bag(state_totals(spark, totals.checkpoint, "account")) == balances
    rejects = spark.read.parquet(routing.rejects).collect()
    assert sorted(r["reason"] for r in rejects) == ["undecodable", "undecodable"]


def test_kafka_delivery_shape(spark, scratch):
    from feedledger.operators import stages
    from feedledger.streaming.feeds import kafka_records

    write_feed(scratch, "payment_feed", feed_rows("payment-topic", _records(6, 0)))
    frame = stages.classify(spark.read.parquet(f"{scratch}/payment_feed.parquet"), PAYMENTS, TOPICS)
    records = kafka_records(stages.deliveries(frame, PAYMENTS))
    # The Kafka sink takes the destination from a topic column and writes key and value.
    assert records.columns == ["topic", "key", "value"]
    assert {r["topic"] for r in records.collect()} <= set(TOPICS.values())


def test_running_feed_streams_pick_up_new_files(spark, scratch):
    from feedledger.streaming.runs import start_feed

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    folders = StreamFolders(os.path.join(scratch, "live"))
    write_feed(landing, "part-1", feed_rows("payment-topic", _records(10, 0)))
    queries = start_feed(spark, FeedSource(landing), PAYMENTS, TOPICS, folders, interval="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        write_feed(landing, "part-2", feed_rows("payment-topic", _records(10, 10), start_seq=50))
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    whole = os.path.join(scratch, "whole")
    os.makedirs(whole)
    rows = feed_rows("payment-topic", _records(10, 0)) + feed_rows("payment-topic", _records(10, 10), start_seq=50)
    write_feed(whole, "payment_feed", rows)
    write_settings(whole)
    assert bag(routed_records(spark, folders.routed)) == bag(P.payments_job(spark, whole))
    assert bag(kept_totals(spark, folders.totals.changelog, "account")) == bag(P.account_balances(spark, whole))


def test_routed_destination_read_back_as_a_stream(spark, scratch):
    from feedledger.streaming.feeds import read_routed_stream

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    rows = feed_rows("payment-topic", _records(12, 0))
    write_feed(landing, "part-1", rows)
    folders = StreamFolders(os.path.join(scratch, "routing"))
    route_until_caught_up(spark, FeedSource(landing), PAYMENTS, TOPICS, folders)
    out = os.path.join(scratch, "consumer")
    query = (
        read_routed_stream(spark, folders.routed, "rails-foo-topic", PAYMENTS)
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(scratch, "consumer-checkpoint"))
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    whole = os.path.join(scratch, "whole")
    os.makedirs(whole)
    write_feed(whole, "payment_feed", rows)
    write_settings(whole)
    assert bag(spark.read.parquet(out)) == bag(P.payments_readback(spark, whole))


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_a_table_as_one_file_or_as_a_folder(spark, scratch, as_folder):
    source = data_dir("sf0.001")
    for name in ("payment_feed", "sales_feed", "stream_settings", "lookup_requests"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if as_folder:
            table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        else:
            os.symlink(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert bag(runs.payments_stream(spark, scratch)) == bag(P.payments_job(spark, scratch))
    assert bag(runs.sales_totals_stream(spark, scratch)) == bag(S.sales_totals(spark, scratch))
    answers = bag(runs.live_lookup(spark, scratch))
    assert answers == bag(P.balance_lookup(spark, scratch)) and any(found for _, _, found, _ in answers)
    assert bag(runs.live_sales_total_lookup(spark, scratch)) == bag(S.sales_total_lookup(spark, scratch))


def test_following_resumes_what_catch_up_runs_did(spark, scratch):
    landing, whole = os.path.join(scratch, "landing"), os.path.join(scratch, "whole")
    os.makedirs(landing)
    os.makedirs(whole)
    folders, source = StreamFolders(os.path.join(scratch, "state")), FeedSource(landing, max_files_per_trigger=1)
    files = [feed_rows("payment-topic", _records(5, 5 * k), start_seq=10 * k) for k in range(5)]
    for k, rows in enumerate(files[:4]):
        write_feed(landing, f"part-{k}", rows)
    # Four micro-batches, of which the query itself remembers the last two.
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        counts = route_until_caught_up(spark, source, PAYMENTS, TOPICS, folders)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert counts["inbound"] == 24
    total_until_caught_up(spark, source, PAYMENTS, folders.totals)

    write_feed(landing, "part-4", files[4])
    queries = runs.start_feed(spark, source, PAYMENTS, TOPICS, folders, interval="1 second")
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    write_feed(whole, "payment_feed", [row for rows in files for row in rows])
    write_settings(whole)
    assert bag(routed_records(spark, folders.routed)) == bag(P.payments_job(spark, whole))
    assert bag(kept_totals(spark, folders.totals.changelog, "account")) == bag(P.account_balances(spark, whole))
