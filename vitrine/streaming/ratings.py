"""Streaming latest rating per page and medium.

The state per page and medium is two maxima over (date, value) pairs: the
greatest date with the smallest rating of that date (kept as the maximum
of date and negated rating) and the greatest date with the largest rating
count.  Each batch appends its own maxima and reading takes the maxima over all,
so a row older than the current latest can never replace it, and a batch
stored again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.streaming.common import read_feed

LATEST_RATINGS = ("page_id STRING, media STRING, rating_date DATE, rating DOUBLE, "
                  "rating_count BIGINT")


def latest_ratings(feed: DataFrame) -> DataFrame:
    """Per page and medium: its latest rated date, with that date's lowest rating and highest count."""
    rated = feed.where(F.col("rating").isNotNull())
    return (rated.groupBy("page_id", "media")
            .agg(F.max(F.struct("date", (-F.col("rating")).alias("neg"))).alias("_r"),
                 F.max(F.struct("date", "rating_count")).alias("_c"))
            .select("page_id", "media", F.col("_r.date").alias("rating_date"),
                    (-F.col("_r.neg")).alias("rating"),
                    F.col("_c.rating_count").alias("rating_count")))


def start_latest_ratings(spark: SparkSession, feed_path: str, served_path: str,
                         checkpoint_path: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    feed = read_feed(spark, feed_path, schemas.DAILY_PAGES_REVIEWS, max_files_per_trigger)
    writer = (feed.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, _: latest_ratings(df).write.mode("append").parquet(served_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest(spark: SparkSession, served_path: str) -> DataFrame:
    stored = spark.read.schema(LATEST_RATINGS).parquet(served_path)
    return latest_ratings(stored.withColumnRenamed("rating_date", "date"))
