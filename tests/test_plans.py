"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from feedledger.plans import payments as P
from feedledger.plans import sales as S
from feedledger.plans import shared
from tests.conftest import data_dir

BATCH_QUERIES = [
    P.payments_dispositions, P.payments_supported, P.payments_by_currency, P.payments_converted,
    P.payments_merged, P.payments_routed, P.payments_rekeyed, P.payments_destination_totals,
    P.running_balances, P.payments_encode, P.balance_lookup, P.balance_lookup_as_of,
    P.repeated_payment_ids, P.usd_conversion_summary, P.payee_only_accounts, P.top_senders,
    P.distinct_senders_approx, P.balance_quantiles_approx, P.heavy_senders_approx,
    S.sales_dispositions, S.sales_net_of_fee, S.sales_routed, S.running_sales_totals,
    S.sales_total_lookup, S.sales_total_lookup_as_of, S.card_fee_ties, S.card_fees_collected,
    shared.stage_audit, shared.disposition_summary, shared.unknown_fields_report,
    shared.key_id_mismatches, shared.late_records, shared.rejects_by_reason, shared.consumer_lag,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_and_no_pairing(spark, root, query):
    plan = physical(query(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    if query is not shared.consumer_lag:
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_each_feed_read_is_parsed_once(spark, root, query):
    plan = physical(query(spark, root))
    feed_scans = len(re.findall(r"FileScan parquet \[[^\]]*\bvalue#", plan))
    assert plan.count("from_json(") <= feed_scans


def test_totals_aggregate_before_the_shuffle(spark, root):
    rows = P.payments_rekeyed(spark, root)
    plan = physical(rows.groupBy("account").sum("amount"))
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning")


def test_scan_reads_only_needed_columns(spark, root):
    plan = physical(P.payments_rekeyed(spark, root))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "value:binary" in schema
    for unused in ("key:", "record_ts:", "feed_offset:"):
        assert unused not in schema


def test_running_totals_split_hot_keys_by_chunk(spark, root):
    plan = physical(P.running_balances(spark, root))
    assert re.search(r"hashpartitioning\(account#\d+, _chunk#\d+", plan)
