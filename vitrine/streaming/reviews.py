"""Streaming jobs over the review feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions.dates import utc_date
from vitrine.functions.numbers import percent, round2
from vitrine.operators.versions import latest_versions
from vitrine.session import read_stored
from vitrine.streaming.common import read_feed

LANDED_REVIEWS = schemas.REVIEW_EXTRACT + ", created_day DATE"


def land_review_batch(batch: DataFrame, table_path: str) -> None:
    """Append the batch's rows that the table does not hold yet (exact copies dropped).

    Only the creation days the batch touches are compared, and the result
    depends only on the table and the batch, so replaying a micro-batch
    after a failure appends nothing twice.
    """
    rows = batch.withColumn("created_day", utc_date("created_at")).distinct()
    # Calendar days of one batch: a short list, and a filter that prunes partitions.
    days = [row[0] for row in rows.select("created_day").distinct().collect()]
    stored = read_stored(batch.sparkSession, table_path, LANDED_REVIEWS).where(
        F.col("created_day").isin(days) | F.col("created_day").isNull())
    rows = rows.subtract(stored.select(*rows.columns))
    # Group rows by creation day before writing (few files per day and batch);
    # the rebalance hint lets adaptive execution split an oversized day.
    (rows.hint("rebalance", "created_day").write.mode("append").partitionBy("created_day")
     .parquet(table_path))


def start_review_ingest(spark: SparkSession, feed_path: str, table_path: str,
                        checkpoint_path: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Land the review feed into a table partitioned by UTC creation day."""
    feed = read_feed(spark, feed_path, schemas.REVIEW_EXTRACT, max_files_per_trigger)
    writer = (feed.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, _: land_review_batch(df, table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_landed_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    return (spark.read.schema(LANDED_REVIEWS).parquet(table_path)
            .select(*schemas.column_names(LANDED_REVIEWS)))


REPLY_STATES = "review_id BIGINT, ingested_at TIMESTAMP, erp_shop_id BIGINT, answered BOOLEAN"


def store_reply_states(batch: DataFrame, states_path: str) -> None:
    """Append shop and answer state of the batch's reviews.

    Reading keeps the latest version of each review, so a batch stored again, by a replay or
    from a new checkpoint folder, changes no count.
    """
    (latest_versions(batch)
     .select("review_id", "ingested_at", "erp_shop_id", F.col("review_reply").isNotNull().alias("answered"))
     .write.mode("append").parquet(states_path))


def start_reply_counts(spark: SparkSession, feed_path: str, states_path: str,
                       checkpoint_path: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Keep per-shop review and reply counts current as review versions stream in."""
    feed = read_feed(spark, feed_path, schemas.REVIEW_EXTRACT, max_files_per_trigger)
    writer = (feed.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, _: store_reply_states(df, states_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_reply_states(spark: SparkSession, states_path: str) -> DataFrame:
    """The latest stored state of every review."""
    return latest_versions(spark.read.schema(REPLY_STATES).parquet(states_path))


def read_reply_counts(spark: SparkSession, states_path: str) -> DataFrame:
    """Served counts per shop; reviews without a shop id form a group of their own."""
    return (read_reply_states(spark, states_path).groupBy("erp_shop_id")
            .agg(F.count(F.lit(1)).alias("total_reviews"), F.count_if("answered").alias("answered_reviews"))
            .withColumn("response_rate", round2(percent("answered_reviews", "total_reviews"))))


SUMMARIES = ("review_id BIGINT, answered_in_time BOOLEAN, latest STRUCT<ingested_at: TIMESTAMP, "
             "erp_shop_id: BIGINT, created_at: TIMESTAMP>, created_day DATE")
ALERT_EVENTS = ("review_id BIGINT, erp_shop_id BIGINT, created_at TIMESTAMP, event STRING, "
                "step INT, created_day DATE")


def review_summaries(feed: DataFrame, hours: int = 48) -> DataFrame:
    """Streaming state per review: answered in time by any version, latest version, creation days."""
    in_time = (F.col("review_reply").isNotNull()
               & (F.col("replied_at").isNull()
                  | (F.unix_micros("replied_at") - F.unix_micros("created_at")
                     <= F.lit(hours * 3_600_000_000))))
    return (feed.where(F.col("review_id").isNotNull())
            .groupBy("review_id")
            .agg(F.bool_or(in_time).alias("answered_in_time"),
                 F.max(F.unix_micros("created_at")).alias("newest"),
                 F.max(F.struct("ingested_at", "erp_shop_id", "created_at")).alias("latest"),
                 F.collect_set(utc_date("created_at")).alias("days")))


def _utc_day(micros: int) -> dt.date:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date()


def update_alerts(batch: DataFrame, alerts_path: str, hours: int = 48) -> None:
    """Write the alerts that a batch of review summaries raises, corrects or withdraws.

    Time is the newest review's.  Only reviews in the batch, and those that fall due as time
    moves on, can change their alert; both are found by creation day, so other partitions
    stay unread.  What was written before is looked up first, so a replayed batch repeats
    nothing.
    """
    spark = batch.sparkSession
    summaries, events, clock = (f"{alerts_path}/{name}" for name in ("summaries", "events", "clock"))
    batch = batch.persist()
    try:
        by_day = batch.select(F.explode("days").alias("day"), "newest").groupBy("day").agg(F.max("newest"))
        batch_days = dict(by_day.collect())  # calendar days of one batch: a short list
        if not batch_days:
            return
        # Rows of a day are brought together before each write: few files per day and batch.
        (batch.select("review_id", "answered_in_time", "latest", F.explode("days").alias("created_day"))
         .repartition("created_day").write.mode("append").partitionBy("created_day").parquet(summaries))
        before = read_stored(spark, clock, "newest BIGINT").agg(F.max("newest")).first()[0]
        newest = max(batch_days.values()) if before is None else max(before, *batch_days.values())
        due_until = newest - hours * 3_600_000_000
        nearby, falls_due = F.col("created_day") <= _utc_day(due_until), F.lit(True)
        if before is not None:
            due_since = before - hours * 3_600_000_000
            nearby &= F.col("created_day") >= _utc_day(due_since)
            falls_due = F.unix_micros("latest.created_at") > due_since
        nearby |= F.col("created_day").isin(list(batch_days))

        known = (read_stored(spark, summaries, SUMMARIES).where(nearby).groupBy("review_id")
                 .agg(F.bool_or("answered_in_time").alias("answered"), F.max("latest").alias("latest")))
        last = (read_stored(spark, events, ALERT_EVENTS).where(nearby).groupBy("review_id")
                .agg(F.max(F.struct("step", "event", "erp_shop_id", "created_at")).alias("last")))
        in_batch = batch.select("review_id", F.lit(True).alias("in_batch"))
        due = ~F.col("answered") & (F.unix_micros("latest.created_at") <= due_until)
        raised = F.coalesce(F.col("last.event") != "withdrawn", F.lit(False))
        same = (F.struct("latest.erp_shop_id", "latest.created_at")
                .eqNullSafe(F.struct("last.erp_shop_id", "last.created_at")))
        event = (F.when(due & ~raised, "raised").when(~due & raised, "withdrawn")
                 .when(due & ~same, "corrected"))
        (known.join(in_batch, "review_id", "left").join(last, "review_id", "left")
         .where(F.col("in_batch").isNotNull() | falls_due)
         .select("review_id", "latest.erp_shop_id", "latest.created_at", event.alias("event"),
                 (F.coalesce("last.step", F.lit(0)) + 1).alias("step"),
                 utc_date("latest.created_at").alias("created_day"))
         .where(F.col("event").isNotNull())
         .repartition("created_day").write.mode("append").partitionBy("created_day").parquet(events))
        spark.range(1).select(F.lit(newest).alias("newest")).coalesce(1).write.mode("append").parquet(clock)
    finally:
        batch.unpersist()


def start_unanswered_alerts(spark: SparkSession, feed_path: str, alerts_path: str,
                            checkpoint_path: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Raise an alert once for each review not answered within 48 hours of being written.

    The state of every review lives in the checkpoint's state store, so a late version that
    shows a timely answer withdraws the alert.
    """
    feed = read_feed(spark, feed_path, schemas.REVIEW_EXTRACT, max_files_per_trigger)
    writer = (review_summaries(feed).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, _: update_alerts(df, alerts_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def alert_events(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Everything emitted: per review, alerts ``raised``, ``corrected`` or ``withdrawn`` by step."""
    return read_stored(spark, f"{alerts_path}/events", ALERT_EVENTS).drop("created_day")


def unanswered_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that stand: reviews whose last event isn't a withdrawal."""
    last = F.max(F.struct("step", "event", "erp_shop_id", "created_at")).alias("last")
    return (alert_events(spark, alerts_path).groupBy("review_id").agg(last)
            .where(F.col("last.event") != "withdrawn")
            .select("review_id", "last.erp_shop_id", "last.created_at"))
