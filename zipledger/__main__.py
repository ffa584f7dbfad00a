"""Command line: run the reports and jobs on a folder of Parquet tables.

    python -m zipledger all-reports --tables /data/sales --out /data/out
    python -m zipledger export --tables /data/sales --out /data/out/zip_report_csv
    python -m zipledger run report_oltp --tables /data/sales --out /data/out
    python -m zipledger stream stream_combined_report --tables /data/sales --every "5 minutes"
    python -m zipledger bucket --tables /data/sales --database sales --buckets 4096
"""

from __future__ import annotations

import argparse
import inspect
import sys

from zipledger.session import build_session


def _jobs():
    from zipledger.plans import (
        approximate,
        audits,
        baskets,
        breakdowns,
        details,
        identity,
        loading,
        lookups,
        models,
        prices,
        publish,
        quality,
        recommendations,
        reconcile,
        reports,
        upserts,
    )

    found = {}
    for module in (reports, details, breakdowns, lookups, reconcile, publish, upserts, loading, audits, quality,
                   approximate, identity, models, recommendations, baskets, prices):
        for name in dir(module):
            value = getattr(module, name)
            if (
                inspect.isfunction(value)
                and value.__module__ == module.__name__
                and not name.startswith("_")
                and list(inspect.signature(value).parameters)[:2] == ["spark", "source"]
            ):
                found.setdefault(name, value)
    found["product_hierarchy"] = lookups.product_hierarchy_table
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="zipledger", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    every = commands.add_parser("all-reports", help="write the four ZIP reports as tables")
    every.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    every.add_argument("--out", required=True, help="folder receiving one table per report")

    export = commands.add_parser("export", help="write the combined report as CSV and read it back")
    export.add_argument("--tables", required=True)
    export.add_argument("--out", required=True, help="target folder; earlier output is replaced")

    run = commands.add_parser("run", help="run one named job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)

    stream = commands.add_parser("stream", help="keep a streaming job running")
    stream.add_argument(
        "job",
        choices=["stream_combined_report", "stream_zip_daily_revenue", "stream_order_upsert", "late_shipment_alerts"],
    )
    stream.add_argument("--tables", required=True)
    stream.add_argument("--every", default="1 minute", help="micro-batch interval")

    bucket = commands.add_parser("bucket", help="store the tables bucketed by their large join keys")
    bucket.add_argument("--tables", required=True)
    bucket.add_argument("--database", default="zipledger")
    bucket.add_argument("--buckets", type=int, default=None)

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "all-reports":
        from zipledger.plans.publish import all_reports

        rows = all_reports(spark, args.tables, args.out).count()
        print(f"wrote 4 reports, {rows} rows, to {args.out}")
    elif args.command == "export":
        from zipledger.plans.publish import export_report

        rows = export_report(spark, args.tables, args.out).count()
        print(f"exported {rows} ZIP rows to {args.out}")
    elif args.command == "run":
        jobs = _jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job}; known: {', '.join(sorted(jobs))}")
        jobs[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    elif args.command == "bucket":
        from zipledger.sources.layout import bucket_tables

        bucket_tables(spark, args.tables, args.database, args.buckets)
        print(f"tables written to database {args.database}")
    else:
        from zipledger.streaming import jobs as streams
        from zipledger.streaming.shipments import late_shipment_query

        start = {
            "stream_combined_report": streams.combined_report_query,
            "stream_zip_daily_revenue": streams.zip_daily_revenue_query,
            "stream_order_upsert": streams.order_upsert_query,
            "late_shipment_alerts": late_shipment_query,
        }[args.job]
        query, output = start(spark, args.tables, trigger={"processingTime": args.every})
        print(f"{args.job} running; output in {output}")
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
