"""Histories, stage counts and figures that streams keep over cuts, restarts and failures."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedledger.plans import payments, sales, shared
from feedledger.specs import PAYMENTS
from feedledger.streaming import batches, feeds, history, runs
from feedledger.streaming.batches import BatchTables
from feedledger.streaming.feeds import FeedSource, read_feed_stream, start_totals, state_totals
from tests.conftest import data_dir

TOPICS = {"railsFooOutboundTopic": "rails-foo-topic", "railsBarOutboundTopic": "rails-bar-topic"}


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def land(spark, landing, table, parts):
    """Copy a feed into ``landing`` in landing order, cut into parts, also between exact copies."""
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").orderBy("seq").toArrow()
    size = -(-rows.num_rows // parts)
    for k in range(parts):
        yield lambda k=k: pq.write_table(rows.slice(k * size, size), f"{landing}/part-{k}.parquet")


def test_history_is_the_same_for_any_cuts_restarts_and_failures(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "WHOLE_EVERY", 3)
    landing, tables = f"{scratch}/landing", BatchTables(f"{scratch}/tables")
    os.makedirs(landing)

    def run():
        stream = read_feed_stream(spark, FeedSource(landing, max_files_per_trigger=1))
        history.start_history(stream, PAYMENTS, tables, f"{scratch}/checkpoint").awaitTermination()

    for k, arrive in enumerate(land(spark, landing, "payment_feed", 7)):
        arrive()
        if k == 3:  # this batch fails after it has written its rows, before it counts
            with monkeypatch.context() as broken:
                broken.setattr(history.totals, "key_totals", lambda *a: 1 / 0)
                with pytest.raises(Exception, match="division"):
                    run()
        if k % 2 or k == 6:
            run()
    wanted = bag(payments.running_balances(spark, data_dir("sf0.001")))
    schema = history.history_schema(PAYMENTS)
    assert bag(tables.rows(spark, "history", schema)) == wanted
    assert bag(tables.latest(spark, "totals", history.totals_schema(PAYMENTS), "account")) == bag(payments.account_balances(spark, data_dir("sf0.001")))
    # a batch that runs again after it was logged adds nothing
    again = tables.extend(lambda batch, whole: iter([("history", batch)]))
    again(spark.createDataFrame([("x", 1, 1, 1)], schema), 0)
    assert bag(tables.rows(spark, "history", schema)) == wanted


def test_counts_and_records_of_restarted_routing_add_up(spark, scratch):
    landing, tables = f"{scratch}/landing", BatchTables(f"{scratch}/tables")
    os.makedirs(landing)
    root = data_dir("sf0.001")
    assert {r["records"] for r in history.stage_counts(spark, PAYMENTS, tables).collect()} == {0}
    for arrive in land(spark, landing, "payment_feed", 3):
        arrive()
        stream = read_feed_stream(spark, FeedSource(landing))
        history.start_counted_routing(stream, PAYMENTS, TOPICS, tables, f"{scratch}/checkpoint").awaitTermination()
    assert tables.rows(spark, "counts", history.COUNTS_SCHEMA).count() == 9
    assert bag(history.stage_counts(spark, PAYMENTS, tables)) == bag(shared.stage_audit(spark, root).where("feed = 'payments'"))
    assert bag(history.routed_so_far(spark, tables)) == bag(payments.payments_job(spark, root))
    assert bag(history.rejected_so_far(spark, tables)) == bag(payments.payments_quarantine(spark, root))
    assert {"topic=rails-foo-topic", "topic=rejected"} <= set(os.listdir(f"{scratch}/tables/records"))


def test_lookups_count_finished_batches_only(spark, scratch, monkeypatch):
    landing, checkpoint, seen = f"{scratch}/landing", f"{scratch}/checkpoint", []
    os.makedirs(landing)
    write = feeds._append_changes

    def watched(folder):
        def append(batch, batch_id):
            write(folder)(batch, batch_id)  # the batch has written its totals, but isn't finished
            seen.append(bag(state_totals(spark, checkpoint, "account")))

        return append

    monkeypatch.setattr(feeds, "_append_changes", watched)
    wanted = [Counter()]
    for arrive in land(spark, landing, "payment_feed", 2):
        arrive()
        start_totals(read_feed_stream(spark, FeedSource(landing)), PAYMENTS, f"{scratch}/changes", checkpoint).awaitTermination()
        wanted.append(bag(state_totals(spark, checkpoint, "account")))
    assert seen == wanted[:2] and wanted[2] == bag(payments.account_balances(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_hourly_sales_count_late_sales_in_their_own_hour(spark, tables):
    root = data_dir(tables)
    stamps = spark.read.parquet(f"{root}/sales_feed.parquet").select("seq", "record_ts").distinct()
    wanted = (
        sales.sales_merged(spark, root)
        .join(stamps, "seq")
        .groupBy(F.date_trunc("hour", "record_ts"), "dataStore", "salesType")
        .agg(F.count("*"), F.coalesce(F.sum("salesAmount"), F.lit(0)))
    )
    assert bag(runs.hourly_sales_stream(spark, root)) == bag(wanted)


def test_stage_audit_stream_equals_the_batch_audit(spark):
    assert bag(runs.stage_audit_stream(spark, data_dir("odd"))) == bag(shared.stage_audit(spark, data_dir("odd")))
