"""Streaming monthly traffic totals per page.

A stateful streaming aggregation keeps the running totals of every
page-month in the state store; no watermark is set, because a row for a
month already reported must still update it.  Each micro-batch appends the
page-months it updated.  Totals only grow, so the one over the most days is
the latest, and reading keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions.dates import month_start
from vitrine.plans.traffic import ROLLUP_MEASURES, ROLLUP_SCHEMA
from vitrine.streaming.common import read_feed


def monthly_totals(feed: DataFrame) -> DataFrame:
    return (feed.groupBy("page_id", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), *[F.sum(m).alias(m) for m in ROLLUP_MEASURES]))


def start_traffic_monthly(spark: SparkSession, feed_path: str, rollup_path: str,
                          checkpoint_path: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    feed = read_feed(spark, feed_path, schemas.GOOGLE_PAGES_PERFORMANCE_REPORT,
                     max_files_per_trigger)
    writer = (monthly_totals(feed).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, _: df.write.mode("append").parquet(rollup_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    totals = F.max(F.struct("days", *ROLLUP_MEASURES)).alias("totals")
    return (spark.read.schema(ROLLUP_SCHEMA).parquet(rollup_path)
            .groupBy("page_id", "month").agg(totals).select("page_id", "month", "totals.*"))
