"""Maintenance jobs on stored histories and feeds.

* ``backfill_reply_history`` rebuilds monthly reply snapshots from the review feed and
  appends them to the reply history, in its own columns.
* ``write_deduplicated_ratings`` writes the daily rating feed without exact repeated rows.
* ``repair_reply_history`` leaves one row per shop and date in a stored reply history.  It
  rewrites only the dates that have repeats, so a run that was stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.jobs.snapshot_jobs import read_history
from vitrine.plans.history import daily_ratings_dedup, history_dedup
from vitrine.plans.reviews import review_reply_backfill
from vitrine.session import scratch_root
from vitrine.sinks.history import (append_partitioned, create_files, overwrite_table,
                                   replace_partitions)

BACKFILL_COLUMNS = ("erp_shop_id", "date", "total_reviews", "answered_reviews", "response_rate")


def shop_attributes(reviews: DataFrame) -> DataFrame:
    """Labels and status of every shop as its last loaded review has them: shop, attributes.

    ``shop`` is a struct, so reviews without a shop id form a group of their own.
    """
    last = F.max(F.struct("ingested_at", "shop_label", "franchise_label", "shop_status"))
    return reviews.groupBy(F.struct("erp_shop_id").alias("shop")).agg(last.alias("attributes"))


def backfill_reply_history(spark: SparkSession, reviews_path: str, history_path: str,
                           first_month="2025-02-01", last_month="2026-12-01") -> int:
    """Append the rebuilt monthly replies, one partition per period; return rows.

    Rows that the history has already stay: run ``repair_reply_history`` to settle repeats.
    """
    reviews = spark.read.schema(schemas.REVIEW_EXTRACT).parquet(reviews_path)
    counts = review_reply_backfill(reviews, first_month, last_month)
    rows = (counts.withColumn("shop", F.struct("erp_shop_id")).join(shop_attributes(reviews), "shop")
            .select("*", "attributes.shop_label", "attributes.franchise_label", "attributes.shop_status")
            .select(*schemas.column_names(schemas.REVIEW_REPLY_HISTORY)))
    return append_partitioned(rows, history_path, "date")


def write_deduplicated_ratings(spark: SparkSession, ratings_path: str, target_path: str,
                               overwrite: bool = False) -> int:
    """Write the rating feed without exact repeated rows; return rows written.

    An existing target is an error unless ``overwrite`` is set.
    """
    ratings = spark.read.schema(schemas.DAILY_PAGES_REVIEWS).parquet(ratings_path)
    deduplicated = daily_ratings_dedup(ratings)
    if overwrite:
        return overwrite_table(deduplicated, target_path)
    return create_files(deduplicated, target_path)


def repair_reply_history(spark: SparkSession, history_path: str) -> int:
    """Leave one row per shop and date in the history at ``history_path``, partitioned by date.

    Returns the rows written.  They are checkpointed to the shared folder first, so the
    overwrite never reads the files it replaces.
    """
    scratch_root(spark)
    history = read_history(spark, history_path, schemas.REVIEW_REPLY_HISTORY)
    repeated = (history.groupBy(F.struct("erp_shop_id", "date").alias("key")).count()
                .where("count > 1").select("key.date").distinct())
    repaired = history_dedup(history.join(repeated, "date", "left_semi")).checkpoint(eager=True)
    return replace_partitions(repaired, history_path, "date")
