"""Incremental page-month traffic rollup.

Each loaded batch is stored as its page-month sums, in a partition of its own; the rollup
adds them up when it is read.  A batch merged twice replaces its partition, so it counts
once, batches may arrive in any order, and no stored row is read again to merge one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.traffic import ROLLUP_MEASURES, ROLLUP_SCHEMA, traffic_monthly_all_pages
from vitrine.session import new_scratch_path
from vitrine.sinks.history import replace_partitions
from vitrine.sources.tables import read_table


def merge_traffic_batch(batch: DataFrame, batch_id: str, rollup_path: str) -> None:
    """Store the page-month sums of ``batch`` under ``batch_id`` (letters, digits, ``-`` and ``_``)."""
    sums = traffic_monthly_all_pages(batch).withColumn("batch_id", F.lit(batch_id))
    replace_partitions(sums, rollup_path, "batch_id", batch_id)


def read_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """Per page and month: loaded rows and the five measure sums over all batches."""
    stored = spark.read.schema(f"{ROLLUP_SCHEMA}, batch_id STRING").parquet(rollup_path)
    return stored.groupBy("page_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("days", *ROLLUP_MEASURES)])


def run_traffic_monthly_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole traffic table merged as one batch into a new rollup, read back."""
    rollup = new_scratch_path(spark, "traffic_rollup")
    merge_traffic_batch(read_table(spark, base_dir, "google_pages_performance_report"),
                        "full-load", rollup)
    return read_rollup(spark, rollup)
