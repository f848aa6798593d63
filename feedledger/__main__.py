"""Command line: run a batch job, catch a stream up, or write a query result.

    python -m feedledger job payments --tables /data/feeds --out /data/runs/2026-06-08
    python -m feedledger stream sales --tables /data/feeds --source /data/landing/sales \\
        --state /data/streams/sales
    python -m feedledger query account_balances --tables /data/feeds --out /data/reports/balances

``--tables`` is the folder holding one Parquet dataset per table
(payment_feed.parquet, sales_feed.parquet, stream_settings.parquet, ...).
"""

from __future__ import annotations

import argparse
import json

from feedledger.plans import feeds, payments, sales, shared
from feedledger.session import build_session
from feedledger.specs import FEEDS
from feedledger.streaming.feeds import FeedSource
from feedledger.streaming.runs import (
    StreamFolders,
    route_until_caught_up,
    start_feed,
    total_until_caught_up,
)


def _queries() -> dict:
    found = {}
    for module in (payments, sales, shared):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedledger")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="batch run of one feed")
    job.add_argument("feed", choices=sorted(FEEDS))
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--profile", default="default")
    job.add_argument("--stop-on-invalid", action="store_true", help="fail on the first invalid record")

    stream = sub.add_parser("stream", help="route and total everything landed, then stop")
    stream.add_argument("feed", choices=sorted(FEEDS))
    stream.add_argument("--tables", required=True, help="folder holding stream_settings")
    stream.add_argument("--source", required=True, help="landing folder of the feed")
    stream.add_argument("--state", required=True, help="sink and checkpoint folder; reuse to resume")
    stream.add_argument("--profile", default="default")
    stream.add_argument("--follow", action="store_true", help="keep running on new files")

    query = sub.add_parser("query", help="write one query's result as Parquet")
    query.add_argument("name", choices=sorted(_queries()))
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "job":
        outputs = feeds.run_job(
            spark, args.tables, FEEDS[args.feed], args.out, args.profile, args.stop_on_invalid
        )
        print(json.dumps({"routed": outputs.routed, "totals": outputs.totals,
                          "rejects": outputs.rejects, "stages": outputs.stage_counts}))
    elif args.command == "stream":
        spec = FEEDS[args.feed]
        folders = StreamFolders(args.state)
        topics = feeds.topics_for(spark, args.tables, args.profile)
        if args.follow:
            running = start_feed(spark, FeedSource(args.source), spec, topics, folders)
            try:
                spark.streams.awaitAnyTermination()  # none ends by itself, so a failed one ends the run
            finally:
                for query in running:
                    query.stop()
        else:
            route_until_caught_up(spark, FeedSource(args.source), spec, topics, folders)
            total_until_caught_up(spark, FeedSource(args.source), spec, folders.totals)
    else:
        _queries()[args.name](spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
