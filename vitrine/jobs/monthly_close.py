"""Closing a month for the whole network: three snapshots, then every franchise's KPIs.

The close replaces the period in the completion, reply and linked-page histories and then
reports on them.  Each finished step is recorded beside the histories.  A close that was
stopped goes on after its last finished step, as long as the extracts are still the same
files and the histories still hold what the finished steps wrote; else it starts anew.  So
the histories always show one state of the extracts, however often a close was stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions.dates import parse_period
from vitrine.jobs.report_job import KPI_SCHEMA, kpis_for_export
from vitrine.jobs.snapshot_jobs import completion_job, liaisons_job, read_history, review_reply_job
from vitrine.plans.report import DEFAULT_MEDIUM, DEFAULT_SINCE, franchise_period_kpis
from vitrine.session import read_stored
from vitrine.sinks.csv import read_csv, write_csv
from vitrine.sources.tables import SourceTables, table_path

#: Per step: the job, its extract, the history it fills and that history's schema and date column.
SNAPSHOT_STEPS: list[tuple[Callable, str, str, str, str]] = [
    (completion_job, "listing_extract", "completion_history", schemas.COMPLETION_HISTORY, "period"),
    (review_reply_job, "review_extract", "review_reply_history", schemas.REVIEW_REPLY_HISTORY, "date"),
    (liaisons_job, "liaison_extract", "liaison_history", schemas.LIAISON_HISTORY, "date"),
]
REPORT_STEP = "report"
STEPS_TABLE = "closing_steps"
_STEP_ROW = "period DATE, run STRING, step STRING, extracts BIGINT, row_count BIGINT, finished_at TIMESTAMP"


def extracts_state(spark: SparkSession, source_dir: str) -> int:
    """A number that changes when a file of an extract is added, removed or rewritten."""
    paths = [table_path(source_dir, extract) for _, extract, *_ in SNAPSHOT_STEPS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


def finished_steps(spark: SparkSession, history_dir: str, day: dt.date, extracts: int) -> tuple[str, set[str]]:
    """The run to go on with and its finished steps; a new run unless the last one was stopped."""
    steps = read_stored(spark, f"{history_dir}/{STEPS_TABLE}", _STEP_ROW).where(F.col("period") == F.lit(day))
    last = steps.orderBy(F.desc("finished_at")).first()
    if last is None or last.step == REPORT_STEP or last.extracts != extracts:
        return uuid.uuid4().hex, set()
    finished = {row.step: row.row_count for row in steps.where(F.col("run") == last.run).collect()}
    for _, _, history, ddl, column in SNAPSHOT_STEPS:
        if history in finished:
            stored = read_history(spark, f"{history_dir}/{history}", ddl)
            if stored.where(F.col(column) == F.lit(day)).count() != finished[history]:
                return uuid.uuid4().hex, set()
    return last.run, set(finished)


def close_month(spark: SparkSession, source_dir: str, history_dir: str, output_dir: str, period: str,
                medium: str = DEFAULT_MEDIUM, since=DEFAULT_SINCE) -> DataFrame:
    """Refresh the histories for ``period`` and export its KPIs per franchise; return them.

    ``source_dir`` has the extracts, lookups and feeds; ``history_dir`` the three histories,
    partitioned by their date columns.  Rows of other periods stay as they are.  The KPIs go
    to ``<output_dir>/franchise_kpis`` as CSV with a header.  A bad period is an error before
    anything is written.
    """
    day = parse_period(period)
    history_dir = history_dir.rstrip("/")
    extracts = extracts_state(spark, source_dir)
    run, finished = finished_steps(spark, history_dir, day, extracts)

    def record(step: str, rows: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        (spark.createDataFrame([(day, run, step, extracts, rows, now)], _STEP_ROW).coalesce(1)
         .write.mode("append").parquet(f"{history_dir}/{STEPS_TABLE}"))

    for job, extract, history, _, _ in SNAPSHOT_STEPS:
        if history not in finished:
            record(history, job(spark, table_path(source_dir, extract), f"{history_dir}/{history}", period, "replace"))

    histories = {history: read_history(spark, f"{history_dir}/{history}", ddl) for _, _, history, ddl, _ in SNAPSHOT_STEPS}
    tables = SourceTables(spark, source_dir).replaced(**histories)
    kpis = franchise_period_kpis(tables, medium, since).where(F.col("period") == F.lit(day))
    path = f"{output_dir.rstrip('/')}/franchise_kpis"
    write_csv(kpis_for_export(kpis), path, single_file=True, order_by=["franchise_label"])
    report = read_csv(spark, path, f"franchise_label STRING, {KPI_SCHEMA}")
    record(REPORT_STEP, report.count())
    return report
