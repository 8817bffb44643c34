"""Snapshot jobs: read an extract, build its dated snapshot, write it to history.

Every job validates the period text before it reads or writes anything.
``append`` mode adds the period (a re-run duplicates it, as an append-only
history does); ``replace`` mode swaps exactly that period's partition, so a
re-run or a resumed run leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions.dates import parse_period
from vitrine.functions.zones import status_label
from vitrine.plans.quality import listing_validation
from vitrine.plans.reviews import review_validation
from vitrine.plans.snapshots import (completion_snapshot, liaisons_snapshot,
                                     review_reply_snapshot, stamp_date)
from vitrine.sinks.history import append_partitioned, replace_partitions, split_quarantine


def _write(df: DataFrame, history_path: str, partition_col: str, mode: str, period: str) -> int:
    if mode == "append":
        return append_partitioned(df, history_path, partition_col)
    if mode == "replace":
        return replace_partitions(df, history_path, partition_col, parse_period(period))
    raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")


def completion_job(spark: SparkSession, listing_path: str, history_path: str, period: str,
                   mode: str = "append", quarantine_path: str | None = None) -> int:
    """Listing extract -> completion snapshot -> history partitioned by ``period``.

    With ``quarantine_path``, rows that fail validation go there, with the reason, and only
    accepted rows reach the history.
    """
    day = parse_period(period)
    listing = spark.read.schema(schemas.LISTING_EXTRACT).parquet(listing_path)
    if quarantine_path:
        listing = split_quarantine(listing_validation(listing), quarantine_path, day.isoformat())
    return _write(completion_snapshot(listing, period), history_path, "period", mode, period)


def review_reply_job(spark: SparkSession, reviews_path: str, history_path: str, period: str,
                     mode: str = "append", quarantine_path: str | None = None) -> int:
    """Review extract -> reply-rate snapshot -> history partitioned by ``date``.

    ``quarantine_path`` works as in ``completion_job``.
    """
    day = parse_period(period)
    reviews = spark.read.schema(schemas.REVIEW_EXTRACT).parquet(reviews_path)
    if quarantine_path:
        reviews = split_quarantine(review_validation(reviews), quarantine_path, day.isoformat())
    return _write(review_reply_snapshot(reviews, period), history_path, "date", mode, period)


def liaisons_job(spark: SparkSession, liaisons_path: str, history_path: str, period: str,
                 mode: str = "append") -> int:
    """Liaison extract -> linked-page snapshot -> history partitioned by ``date``."""
    parse_period(period)
    liaisons = spark.read.schema(schemas.LIAISON_EXTRACT).parquet(liaisons_path)
    return _write(liaisons_snapshot(liaisons, period), history_path, "date", mode, period)


CONTRACT_STATUS_SNAPSHOT = "date DATE, erp_shop_id STRING, contract_status STRING"


def contract_status_snapshot(myspace: DataFrame, period: str) -> DataFrame:
    """Dated contract status ('actif' / 'résilié') of every shop.

    A shop may have several pages, old ones among them: it is active while one of its
    pages is, and terminated once all are.
    """
    active_first = F.coalesce((F.col("inactive") != 0).cast("int"), F.lit(0))
    shops = myspace.groupBy("erp_shop_id").agg(F.min(active_first).alias("inactive"))
    return stamp_date(shops, period).select(
        "date", "erp_shop_id", status_label("inactive").alias("contract_status"))


def contract_status_job(spark: SparkSession, myspace_path: str, history_path: str,
                        period: str, mode: str = "append") -> int:
    """Page lookup -> dated contract status -> history partitioned by ``date``."""
    parse_period(period)
    myspace = spark.read.schema(schemas.LOOKUP_MYSPACE).parquet(myspace_path)
    return _write(contract_status_snapshot(myspace, period), history_path, "date", mode, period)


def read_history(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a partitioned history back with its declared schema and column order."""
    return spark.read.schema(ddl).parquet(path).select(*schemas.column_names(ddl))
