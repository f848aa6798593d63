"""Every query runs on a warehouse whose feeds and logs are empty."""

from __future__ import annotations

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedledger.plans import payments, sales, shared
from tests.warehouse import write_feed, write_requests, write_settings

QUERIES = [
    fn
    for module in (payments, sales, shared)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_root(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-warehouse"))
    write_feed(root, "payment_feed", [])
    write_feed(root, "sales_feed", [])
    write_settings(root)
    write_requests(root, [])
    commits = pa.schema([
        ("commit_id", pa.int64()), ("group_id", pa.string()), ("topic", pa.string()),
        ("feed_partition", pa.int32()), ("committed_offset", pa.int64()),
        ("committed_at", pa.timestamp("us", tz="UTC")),
    ])
    pq.write_table(pa.Table.from_pylist([], schema=commits), f"{root}/offset_commits.parquet")
    changelog = pa.schema([
        ("seq", pa.int64()), ("store", pa.string()), ("feed_partition", pa.int32()),
        ("feed_offset", pa.int64()), ("record_ts", pa.timestamp("us", tz="UTC")),
        ("key", pa.string()), ("total", pa.int64()),
    ])
    pq.write_table(pa.Table.from_pylist([], schema=changelog), f"{root}/store_changelog.parquet")
    return root


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_query_runs_on_empty_tables(spark, empty_root, query):
    rows = query(spark, empty_root).collect()
    if query.__name__ == "settings_binding":
        assert len(rows) == 7
    elif query.__name__ in ("stage_audit", "payments_conservation_check", "sales_conservation_check"):
        assert all((r["records"] == 0) if "records" in r else r["ok"] for r in rows)
    else:
        assert rows == []


def test_streams_run_on_empty_feeds(spark, empty_root):
    from feedledger.specs import PAYMENTS, SALES
    from feedledger.streaming import runs

    for spec in (PAYMENTS, SALES):
        assert runs.routed_stream(spark, empty_root, spec).collect() == []
        assert runs.totals_stream(spark, empty_root, spec).collect() == []
    assert runs.live_lookup(spark, empty_root).collect() == []
