"""Command line for the jobs.

    python -m vitrine.jobs.cli completion --period 1-3-2026 \\
        --source /data/listing_extract.parquet --history /data/history/completion
    python -m vitrine.jobs.cli reviews --period 1-3-2026 --source ... --history ...
    python -m vitrine.jobs.cli liaisons --period 1-3-2026 --source ... --history ...
    python -m vitrine.jobs.cli contract-status --period 1-3-2026 --source ... --history ...
    python -m vitrine.jobs.cli report --tables /data/tables --out /data/report \\
        --franchise Nidora2025 [--medium gmb] [--since 2026-01-01]

    python -m vitrine.jobs.cli close --period 1-3-2026 --tables /data/tables \\
        --histories /data/history --out /data/report

    python -m vitrine.jobs.cli run vitrine.plans.reviews:run_reply_latency_by_shop \
        --tables /data/tables --out /data/out/reply_latency [--format csv]

    python -m vitrine.jobs.cli compact reviews --store /data/reviews --out /data/reviews-2

The period is required and validated before anything is read or written.
``--replace`` swaps the period's partition instead of appending to it.
``run`` applies any ``run_*(spark, base_dir)`` query function to a folder of
source tables and writes its result as Parquet (default) or CSV.  ``--quarantine``
validates the extract and keeps rejected rows there.  ``compact`` writes a store that jobs
append to, without its outdated rows, to a new folder for the jobs to go on with.  ``close`` refreshes
all three histories for a period and reports every franchise; run it again if it was stopped.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from vitrine.functions.dates import parse_period
from vitrine.jobs import snapshot_jobs
from vitrine.jobs.monthly_close import close_month
from vitrine.jobs.report_job import report_job
from vitrine.jobs.review_analytics import review_analytics_job
from vitrine.jobs.review_store import read_current_reviews
from vitrine.jobs.traffic_analytics import traffic_analytics_job
from vitrine.session import build_session
from vitrine.sinks.csv import write_csv
from vitrine.sinks.history import create_files
from vitrine.streaming import ratings, reviews, traffic

SNAPSHOT_JOBS = {
    "completion": snapshot_jobs.completion_job,
    "reviews": snapshot_jobs.review_reply_job,
    "liaisons": snapshot_jobs.liaisons_job,
    "contract-status": snapshot_jobs.contract_status_job,
}


STORES = {  # what a store serves, in the columns it is stored in
    "reviews": read_current_reviews,
    "reply-states": reviews.read_reply_states,
    "ratings": ratings.read_latest,
    "traffic": traffic.read_rollup,
}


def _period(text: str) -> str:
    try:
        parse_period(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None
    return text


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="vitrine", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)
    for name in SNAPSHOT_JOBS:
        s = sub.add_parser(name)
        s.add_argument("--period", required=True, type=_period, help="day-month-year")
        s.add_argument("--source", required=True, help="extract (Parquet)")
        s.add_argument("--history", required=True, help="history table folder")
        s.add_argument("--replace", action="store_true", help="replace the period")
        if name in ("completion", "reviews"):
            s.add_argument("--quarantine", help="validate rows; table for the rejected ones")
    r = sub.add_parser("report")
    r.add_argument("--tables", required=True, help="folder of source tables")
    r.add_argument("--out", required=True, help="export folder")
    r.add_argument("--franchise", required=True)
    r.add_argument("--medium", default="gmb")
    r.add_argument("--since", default="2026-01-01")
    r.add_argument("--french-headers", action="store_true",
                   help="label KPI columns with the original French names")
    m = sub.add_parser("close")
    m.add_argument("--period", required=True, type=_period, help="day-month-year")
    m.add_argument("--tables", required=True, help="folder of extracts, lookups and feeds")
    m.add_argument("--histories", required=True, help="folder of the three histories")
    m.add_argument("--out", required=True, help="export folder")
    a = sub.add_parser("review-analytics")
    a.add_argument("--reviews", required=True, help="review feed (Parquet)")
    a.add_argument("--ratings", required=True, help="daily page ratings (Parquet)")
    a.add_argument("--out", required=True, help="output folder")
    a.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    tr = sub.add_parser("traffic-analytics")
    tr.add_argument("--traffic", required=True, help="daily traffic (Parquet)")
    tr.add_argument("--myspace", required=True, help="page lookup (Parquet)")
    tr.add_argument("--media-tools", required=True, help="franchise lookup (Parquet)")
    tr.add_argument("--out", required=True, help="output folder")
    tr.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    c = sub.add_parser("compact")
    c.add_argument("kind", choices=list(STORES))
    c.add_argument("--store", required=True, help="store to read")
    c.add_argument("--out", required=True, help="new folder")
    q = sub.add_parser("run")
    q.add_argument("query", help="module:function, e.g. vitrine.plans.report:run_period_kpis")
    q.add_argument("--tables", required=True, help="folder of source tables")
    q.add_argument("--out", required=True, help="output folder")
    q.add_argument("--overwrite", action="store_true", help="replace an existing output")
    q.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    return p


def _query_function(spec: str):
    module_name, _, function_name = spec.partition(":")
    if not module_name.startswith("vitrine.") or not function_name.startswith("run_"):
        raise SystemExit("query must be vitrine.<module>:run_<name>")
    return getattr(importlib.import_module(module_name), function_name)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(f"vitrine-{args.job}")
    if args.job == "run":
        result = _query_function(args.query)(spark, args.tables)
        if args.format == "csv":
            write_csv(result, args.out, overwrite=args.overwrite)
        else:
            result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
        print(f"{args.query}: written to {args.out}")
        return 0
    if args.job == "compact":
        rows = create_files(STORES[args.kind](spark, args.store), args.out)
        print(f"{args.kind}: {rows} rows written to {args.out}")
        return 0
    if args.job == "review-analytics":
        written = review_analytics_job(spark, args.reviews, args.ratings, args.out,
                                       args.overwrite)
        print("written: " + ", ".join(sorted(written)))
        return 0
    if args.job == "traffic-analytics":
        written = traffic_analytics_job(spark, args.traffic, args.myspace, args.media_tools,
                                        args.out, args.overwrite)
        print("written: " + ", ".join(sorted(written)))
        return 0
    if args.job == "report":
        kpis = report_job(spark, args.tables, args.out, args.franchise, args.medium, args.since,
                          args.french_headers)
        print(f"report written to {args.out}: {kpis.count()} periods")
        return 0
    if args.job == "close":
        kpis = close_month(spark, args.tables, args.histories, args.out, args.period)
        print(f"period {args.period} closed: {kpis.count()} franchises, report in {args.out}")
        return 0
    mode = "replace" if args.replace else "append"
    options = {"quarantine_path": args.quarantine} if getattr(args, "quarantine", None) else {}
    rows = SNAPSHOT_JOBS[args.job](spark, args.source, args.history, args.period, mode, **options)
    print(f"{args.job}: {rows} rows written to {args.history} ({mode})")
    return 0


if __name__ == "__main__":
    sys.exit(main())
