"""Command line: run a load job or write a report.

    python -m bondmart fetch       --landing L --day 2024-12-27
    python -m bondmart daily-load  --warehouse W --landing L --day 2024-12-27
    python -m bondmart backfill    --warehouse W --from 2024-08-26 --till 2024-12-17
    python -m bondmart incremental --warehouse W
    python -m bondmart marts-run   --warehouse W --landing L --run-id 1000900000003
    python -m bondmart report fact_drift --root R --out O

``--landing`` is a folder of ``<table>.parquet`` datasets holding the stored
list pages, history responses and run requests; ``--warehouse`` is the folder
the pipeline maintains (raw layer, operational table, dimension, fact).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import functions as F

from bondmart.jobs import marts as mart_jobs
from bondmart.jobs import raw as raw_jobs
from bondmart.jobs import responses as response_jobs
from bondmart.operators import listing
from bondmart.plans import fetch, load
from bondmart.session import build_session
from bondmart.sources.tables import read_table, table_path
from bondmart.streaming import incremental

REPORT_MODULES = (raw_jobs, mart_jobs, response_jobs)


def report_job(name: str):
    for module in REPORT_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bondmart")
    sub = parser.add_subparsers(dest="command", required=True)

    get = sub.add_parser("fetch")
    get.add_argument("--landing", required=True)
    get.add_argument("--day", required=True)

    daily = sub.add_parser("daily-load")
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--landing", required=True)
    daily.add_argument("--day", required=True)
    daily.add_argument("--limit", type=int, default=0, help="ids per day; 0 for all")

    back = sub.add_parser("backfill")
    back.add_argument("--warehouse", required=True)
    back.add_argument("--from", dest="start", required=True)
    back.add_argument("--till", dest="end", required=True)

    inc = sub.add_parser("incremental")
    inc.add_argument("--warehouse", required=True)
    inc.add_argument("--continuous", action="store_true")

    marts = sub.add_parser("marts-run")
    marts.add_argument("--warehouse", required=True)
    marts.add_argument("--landing", required=True)
    marts.add_argument("--run-id", type=int, required=True)

    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("--root", required=True)
    rep.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(app_name=f"bondmart-{args.command}")

    if args.command == "report":
        report_job(args.name)(spark, args.root).write.mode("overwrite").parquet(args.out)
        return
    if args.command == "fetch":
        pages = read_table(spark, args.landing, "list_responses").where(F.col("load_date") == F.lit(args.day).cast("date"))
        requests = listing.history_requests(listing.secid_extract(listing.securities_scan(pages)))
        made = fetch.fetch_missing(spark, requests, table_path(args.landing, "hist_responses"))
        logging.info("%s requests made for %s", made, args.day)
        return
    wh = load.Warehouse.under(args.warehouse)
    if args.command == "daily-load":
        pages = read_table(spark, args.landing, "list_responses")
        hist = read_table(spark, args.landing, "hist_responses")
        report = load.daily_load(spark, pages, hist, wh, args.day, n=args.limit or None)
    elif args.command == "backfill":
        report = load.backfill(spark, wh, args.start, args.end)
    elif args.command == "incremental":
        query = incremental.incremental_load(spark, wh, available_now=not args.continuous)
        query.awaitTermination()
        return
    else:
        runs = read_table(spark, args.landing, "run_requests")
        day = load.marts_run(spark, runs, wh, args.run_id)
        logging.info("marts refreshed for %s", day)
        return
    logging.info("load report: %s", report)


if __name__ == "__main__":
    main()
