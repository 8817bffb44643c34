"""Example runs of the jobs and sinks over a folder of source tables.

Each ``run_*`` function takes ``(spark, base_dir)``, writes into a fresh
folder under the session's shared scratch root and returns what the job
wrote, read back.  They show each job end to end on real inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions.dates import parse_period
from vitrine.functions.labels import with_label
from vitrine.jobs.report_job import report_job
from vitrine.jobs.review_store import merge_reviews, read_current_reviews
from vitrine.jobs.snapshot_jobs import (CONTRACT_STATUS_SNAPSHOT, completion_job,
                                        contract_status_job, liaisons_job, read_history,
                                        review_reply_job)
from vitrine.plans.quality import listing_validation
from vitrine.plans.report import DEFAULT_FRANCHISE
from vitrine.plans.reviews import review_validation
from vitrine.plans.snapshots import DEFAULT_PERIOD
from vitrine.session import new_scratch_path
from vitrine.sinks.csv import read_csv, write_csv
from vitrine.sinks.history import create_table
from vitrine.sources.tables import read_table, table_path


def _appended(spark, path, ddl, col, period):
    return read_history(spark, path, ddl).where(F.col(col) == F.lit(parse_period(period)))


def run_completion_job(spark: SparkSession, base_dir: str,
                       period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows appended by the completion job for ``period``."""
    path = new_scratch_path(spark, "completion_history")
    completion_job(spark, table_path(base_dir, "listing_extract"), path, period)
    return _appended(spark, path, schemas.COMPLETION_HISTORY, "period", period)


def run_review_reply_job(spark: SparkSession, base_dir: str,
                         period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows appended by the reply-rate job for ``period``."""
    path = new_scratch_path(spark, "review_reply_history")
    review_reply_job(spark, table_path(base_dir, "review_extract"), path, period)
    return _appended(spark, path, schemas.REVIEW_REPLY_HISTORY, "date", period)


def run_liaisons_job(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows appended by the linked-pages job for ``period``."""
    path = new_scratch_path(spark, "liaisons_history")
    liaisons_job(spark, table_path(base_dir, "liaison_extract"), path, period)
    return _appended(spark, path, schemas.LIAISONS_SNAPSHOT, "date", period)


def run_contract_status_job(spark: SparkSession, base_dir: str,
                            period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows appended by the contract-status job for ``period``."""
    path = new_scratch_path(spark, "contract_status_history")
    contract_status_job(spark, table_path(base_dir, "lookup_myspace"), path, period)
    return _appended(spark, path, CONTRACT_STATUS_SNAPSHOT, "date", period)


def run_report_job(spark: SparkSession, base_dir: str,
                   franchise: str = DEFAULT_FRANCHISE) -> DataFrame:
    """KPI table exported by the report job, read back from its CSV."""
    return report_job(spark, base_dir, new_scratch_path(spark, "report"), franchise)


def run_create_table_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new catalog table created from the completion history's schema, read back."""
    name = f"completion_history_{uuid.uuid4().hex[:12]}"
    create_table(read_table(spark, base_dir, "completion_history"), name,
                 path=new_scratch_path(spark, name))
    return spark.table(name)


def run_csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reply history exported twice to one CSV folder and read back."""
    history = read_table(spark, base_dir, "review_reply_history")
    path = new_scratch_path(spark, "reply_history_csv")
    write_csv(history, path)
    write_csv(history, path)
    return read_csv(spark, path, schemas.REVIEW_REPLY_HISTORY)


def run_typed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing extract read with declared types (zip codes stay text)."""
    return read_table(spark, base_dir, "listing_extract").select(
        "shop_id", "shop_label", "franchise_label", "shop_status", "completion_rate",
        "zip_code", "country_code")


def run_snapshot_scan(spark: SparkSession, base_dir: str,
                      franchise: str = DEFAULT_FRANCHISE) -> DataFrame:
    """Every period of one franchise's completion history (case and accents ignored)."""
    return with_label(read_table(spark, base_dir, "completion_history"), "franchise_label", franchise)


def run_review_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole review feed merged into a new current review table, read back."""
    path = new_scratch_path(spark, "current_reviews")
    merge_reviews(read_table(spark, base_dir, "review_extract"), path)
    return read_current_reviews(spark, path)


def run_review_reply_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly reply history rebuilt from the review feed, written and read back."""
    from vitrine.jobs.maintenance import BACKFILL_COLUMNS, backfill_reply_history

    path = new_scratch_path(spark, "reply_backfill")
    backfill_reply_history(spark, table_path(base_dir, "review_extract"), path)
    return read_history(spark, path, schemas.REVIEW_REPLY_HISTORY).select(*BACKFILL_COLUMNS)


def run_daily_ratings_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating feed without exact copies, written and read back."""
    from vitrine.jobs.maintenance import write_deduplicated_ratings

    path = new_scratch_path(spark, "ratings_dedup")
    write_deduplicated_ratings(spark, table_path(base_dir, "daily_pages_reviews"), path)
    return spark.read.schema(schemas.DAILY_PAGES_REVIEWS).parquet(path)


def run_listing_validation_quarantine(spark: SparkSession, base_dir: str,
                                      period: str = DEFAULT_PERIOD) -> DataFrame:
    """Every listing row with its reason; rejects go to quarantine, the rest to the completion history."""
    completion_job(spark, table_path(base_dir, "listing_extract"), new_scratch_path(spark, "completion_history"),
                   period, quarantine_path=new_scratch_path(spark, "listing_quarantine"))
    return listing_validation(read_table(spark, base_dir, "listing_extract")).select(
        "shop_id", "completion_rate", "shop_status", "reason", "accepted")


def run_review_validation_quarantine(spark: SparkSession, base_dir: str,
                                     period: str = DEFAULT_PERIOD) -> DataFrame:
    """Every feed row with its reason; rejects go to quarantine, the rest to the reply history."""
    review_reply_job(spark, table_path(base_dir, "review_extract"), new_scratch_path(spark, "review_reply_history"),
                     period, quarantine_path=new_scratch_path(spark, "review_quarantine"))
    return review_validation(read_table(spark, base_dir, "review_extract")).select(
        "review_id", "ingested_at", "reason", "accepted")
