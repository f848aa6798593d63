"""The command line runs a job, a stream catch-up and a named query."""

from __future__ import annotations

import json
import os

from feedledger.__main__ import main
from tests.warehouse import feed_rows, payment, write_feed, write_settings


def _tables(folder):
    records = [
        ("a", payment("a", 100, "GBP", "T", "F", "BANK_RAILS_FOO")),
        ("b", payment("b", 1000, "USD", "T", "G", "BANK_RAILS_BAR")),
        ("c", "{broken"),
    ]
    write_feed(folder, "payment_feed", feed_rows("payment-topic", records))
    write_settings(folder)
    return records


def test_job_and_query(spark, scratch, capsys):
    _tables(scratch)
    main(["job", "payments", "--tables", scratch, "--out", f"{scratch}/run"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["stages"] == {"inbound": 3, "allow_listed": 2, "merged": 2}
    totals = {r["account"]: r["total"] for r in spark.read.parquet(report["totals"]).collect()}
    assert totals == {"F": 100, "G": 800}
    main(["query", "top_senders", "--tables", scratch, "--out", f"{scratch}/top"])
    ranked = [(r["rank"], r["account"]) for r in spark.read.parquet(f"{scratch}/top").orderBy("rank").collect()]
    assert ranked == [(1, "G"), (2, "F")]


def test_stream_catch_up(spark, scratch):
    _tables(scratch)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    write_feed(landing, "part-1", feed_rows("payment-topic", _tables(scratch)))
    state = os.path.join(scratch, "state")
    main(["stream", "payments", "--tables", scratch, "--source", landing, "--state", state])
    topics = sorted(r["topic"] for r in spark.read.parquet(f"{state}/routed").collect())
    assert topics == ["rails-bar-topic", "rails-foo-topic"]
    assert spark.read.parquet(f"{state}/rejects").count() == 1
