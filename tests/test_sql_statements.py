"""Queries with an SQL statement of their result, compared with that SQL run by DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from feedledger.plans import shared
from tests.conftest import data_dir

TABLES = ("payment_feed", "sales_feed", "store_changelog", "offset_commits", "stream_settings")
CASES = [
    (shared.store_restore, shared.RESTORED_TOTALS_SQL),
    (shared.changelog_compact, shared.COMPACTED_CHANGELOG_SQL),
    (shared.consumer_lag, shared.CONSUMER_LAG_SQL),
    (shared.settings_binding, shared.SETTINGS_BINDING_SQL),
    (shared.replayed_records, shared.REPLAYED_RECORDS_SQL),
]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_statement(spark, folder, query, sql):
    root = data_dir(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    got = Counter(tuple(_norm(v) for v in row) for row in query(spark, root).collect())
    assert got == want
