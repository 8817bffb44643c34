"""Review feed analytics.

The raw feed holds one row per loaded version of a review: a review may
first arrive unanswered and later again with its reply, and some rows are
exact copies.  Most metrics therefore count each review once, by its latest
loaded version (``latest_versions``).  All time arithmetic is on UTC
microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date, hours_between, utc_month, utc_timestamp
from vitrine.functions.numbers import percent, round2, stable_mean
from vitrine.functions.zones import RATING_THRESHOLD, REVIEW_THRESHOLD
from vitrine.operators.lineage import materialized
from vitrine.operators.ranking import global_top_k
from vitrine.operators.selection import lower_median
from vitrine.operators.versions import latest_versions
from vitrine.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_extract")


def _latest(reviews: DataFrame, is_latest: bool) -> DataFrame:
    """The feed's latest versions, unless the caller already passes them."""
    return reviews if is_latest else latest_versions(reviews)


def timed_reviews(reviews: DataFrame, is_latest: bool = False) -> DataFrame:
    """Latest versions with a reply time at or after creation, with ``delay_hours``."""
    latest = _latest(reviews, is_latest)
    return (latest.where(F.col("review_reply").isNotNull() & F.col("replied_at").isNotNull()
                         & (F.col("replied_at") >= F.col("created_at")))
            .withColumn("delay_hours", hours_between("replied_at", "created_at"))
            .withColumn("delay_us", F.unix_micros("replied_at") - F.unix_micros("created_at")))


def reply_within_48h_rate(reviews: DataFrame, hours: int = 48,
                          is_latest: bool = False) -> DataFrame:
    """Per franchise label and creation month: reviews, answered within ``hours``, share."""
    latest = _latest(reviews, is_latest)
    delay = F.unix_micros("replied_at") - F.unix_micros("created_at")
    fast = (F.col("review_reply").isNotNull() & F.col("replied_at").isNotNull()
            & (delay >= 0) & (delay <= F.lit(hours * HOUR_MICROS)))
    return (latest.groupBy("franchise_label", utc_month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(fast).alias("fast"))
            .withColumn("share", round2(percent("fast", "reviews"))))


def reply_latency_by_shop(reviews: DataFrame, is_latest: bool = False) -> DataFrame:
    """Per shop: timed reviews, mean, lower median and maximum reply delay in hours."""
    timed = materialized(timed_reviews(reviews, is_latest)
                         .select("erp_shop_id", "delay_hours", "delay_us"))
    # The mean comes from the exact integer sum of microseconds, so it does
    # not depend on the order in which partitions are added up.
    mean = (F.sum("delay_us").cast("double") / F.count(F.lit(1)).cast("double")
            / F.lit(float(HOUR_MICROS)))
    stats = (timed.groupBy("erp_shop_id")
             .agg(F.count(F.lit(1)).alias("timed"), mean.alias("mean_hours"),
                  F.max("delay_hours").alias("max_hours"))
             .withColumn("_k", F.struct("erp_shop_id")))
    medians = lower_median(timed, ["erp_shop_id"], "delay_us").select(
        F.struct("erp_shop_id").alias("_k"),
        (F.col("value").cast("double") / F.lit(float(HOUR_MICROS))).alias("median_hours"))
    return (stats.join(medians, "_k", "inner")
            .select("erp_shop_id", "timed", "mean_hours", "median_hours", "max_hours"))


def approx_reply_latency_quantiles(reviews: DataFrame, accuracy: int = 10000,
                                   is_latest: bool = False) -> DataFrame:
    """Per franchise label and creation month: timed reviews and approximate p50/p90 delay.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error
    about 1/accuracy), combined map-side, so a large franchise costs no
    more memory than a small one.
    """
    timed = timed_reviews(reviews, is_latest)
    q = F.percentile_approx("delay_hours", [0.5, 0.9], accuracy)
    return (timed.groupBy("franchise_label", utc_month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("timed"), q.alias("_q"))
            .select("franchise_label", "month", "timed", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def unanswered_review_backlog(reviews: DataFrame, moment="2027-01-01T00:00:00Z",
                              age_days: int = 7) -> DataFrame:
    """Per shop: reviews known at ``moment`` still unanswered ``age_days`` after writing."""
    at = utc_timestamp(moment)
    known = latest_versions(reviews.where(F.col("ingested_at") < at))
    cutoff = F.timestamp_micros(F.unix_micros(at) - F.lit(age_days * 24 * HOUR_MICROS))
    return (known.where(F.col("review_reply").isNull() & (F.col("created_at") <= cutoff))
            .groupBy("erp_shop_id")
            .agg(F.count(F.lit(1)).alias("backlog"),
                 F.min("created_at").alias("oldest_created_at")))


def review_rating_distribution(reviews: DataFrame, is_latest: bool = False) -> DataFrame:
    """Per shop and star rating (null its own value): reviews and share of the shop's reviews."""
    per = (_latest(reviews, is_latest).groupBy("erp_shop_id", "rating")
           .agg(F.count(F.lit(1)).alias("reviews")))
    shop_total = F.sum("reviews").over(Window.partitionBy("erp_shop_id"))
    return per.withColumn("share", round2(percent("reviews", shop_total)))


def monthly_review_volume(reviews: DataFrame, is_latest: bool = False) -> DataFrame:
    """Per shop and creation month: new reviews, answered ones and mean stars."""
    return (_latest(reviews, is_latest)
            .groupBy("erp_shop_id", utc_month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_reviews"),
                 F.count("review_reply").alias("answered"),
                 round2(stable_mean("rating")).alias("avg_rating")))


def review_vs_page_rating(reviews: DataFrame, ratings: DataFrame,
                          is_latest: bool = False) -> DataFrame:
    """Per page and month: mean review stars against the page rating of the 1st."""
    monthly = (_latest(reviews, is_latest).where(F.col("page_id").isNotNull())
               .groupBy("page_id", utc_month("created_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("reviews"),
                    stable_mean("rating").alias("review_avg")))
    first_day = (ratings.where(F.col("rating").isNotNull()
                               & (F.dayofmonth("date") == 1))
                 .groupBy("page_id", F.col("date").alias("month"))
                 .agg(F.min("rating").alias("page_rating")))
    return (monthly.join(first_day, ["page_id", "month"], "inner")
            .withColumn("gap", F.col("page_rating") - F.col("review_avg"))
            .select("page_id", "month", "reviews", "review_avg", "page_rating", "gap"))


def reviews_to_green_zone(reviews: DataFrame, threshold: float = RATING_THRESHOLD, min_reviews: int = REVIEW_THRESHOLD,
                          is_latest: bool = False) -> DataFrame:
    """Per shop, the fewest further five-star reviews that bring it into the green zone.

    The shop then has ``min_reviews`` reviews and a mean of at least ``threshold``, compared
    in whole numbers: 4.2 is 42/10.  A threshold of 5 can be out of reach (null).
    """
    stars, per = Fraction(str(threshold)).as_integer_ratio()
    if not 0 <= stars <= 5 * per:
        raise ValueError(f"no mean of stars reaches {threshold}")
    narrow = reviews if is_latest else latest_versions(
        reviews.select("review_id", "ingested_at", "erp_shop_id", "rating"))
    shops = (narrow.where(F.col("erp_shop_id").isNotNull()).groupBy("erp_shop_id")
             .agg(F.count(F.lit(1)).alias("total_reviews"), F.count("rating").alias("rated_reviews"),
                  F.coalesce(F.sum("rating"), F.lit(0)).alias("_stars")))
    lacking = F.greatest(F.lit(stars) * F.col("rated_reviews") - F.lit(per) * F.col("_stars"), F.lit(0))
    gain = 5 * per - stars  # what each five-star review adds to the balance
    for_mean = F.ceil(lacking / gain) if gain else F.when(lacking == 0, F.lit(0))
    few = F.greatest(F.lit(min_reviews) - F.col("total_reviews"), F.lit(0))
    return shops.select(
        "erp_shop_id", "total_reviews", "rated_reviews",
        F.when(F.col("rated_reviews") > 0, F.col("_stars").cast("double") / F.col("rated_reviews")).alias("average_rating"),
        F.when(for_mean.isNotNull(), F.greatest(for_mean, few)).cast("bigint").alias("reviews_needed"))


def review_volume_hot_shops(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Shop ids holding the largest shares of review rows (ties kept)."""
    counts = reviews.groupBy("erp_shop_id").agg(F.count(F.lit(1)).alias("row_count"))
    total = reviews.select(F.count(F.lit(1))).scalar()
    ranked = global_top_k(counts, "row_count", k)
    return ranked.select("erp_shop_id", "row_count",
                         (F.col("row_count") / total * F.lit(100.0)).alias("share"), "rank")


def review_rules() -> list[tuple[str, F.Column]]:
    """Validation rules of the review feed, in the order they are checked."""
    return [
        ("null_shop", F.col("erp_shop_id").isNull()),
        ("bad_rating", F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)),
        ("reply_before_review", F.col("replied_at") < F.col("created_at")),
        ("loaded_before_created", F.col("ingested_at") < F.col("created_at")),
        ("reply_time_missing", F.col("review_reply").isNotNull() & F.col("replied_at").isNull()),
    ]


def first_failing_rule(rules) -> F.Column:
    """Name of the first rule whose condition is true, else null."""
    expr = None
    for name, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def review_validation(reviews: DataFrame) -> DataFrame:
    """Every feed row with the first failing rule as ``reason`` (null when valid)."""
    return (reviews.withColumn("reason", first_failing_rule(review_rules()))
            .withColumn("accepted", F.col("reason").isNull()))


def review_reply_backfill(reviews: DataFrame, first_month="2025-02-01",
                          last_month="2026-12-01") -> DataFrame:
    """Monthly reply history rebuilt from the feed, for each month start in a range.

    For period P a review counts when its latest version loaded before P was
    created before P; it is answered when that version has a reply dated
    before P (or undated).  Rather than pairing every review with every
    period, each version contributes +1 from the first period it covers to
    the last one (its successor's load time) as a pair of deltas; deltas are
    summed per shop and month, accumulated per shop in month order, and each
    month with a change stands for the months up to the shop's next change.
    """
    m1, mn = F.lit(as_date(first_month)), F.lit(as_date(last_month))
    w = Window.partitionBy("review_id").orderBy("ingested_at")
    versions = (reviews.where(F.col("review_id").isNotNull())
                .withColumn("_next", F.lead("ingested_at").over(w)))

    def month_after(ts) -> F.Column:
        # Smallest month start strictly after ts (the UTC month start of ts is <= ts).
        return F.add_months(utc_month(ts), 1)

    start = F.greatest(month_after(F.greatest("ingested_at", "created_at")), m1)
    end = F.when(F.col("_next").isNull(), mn).otherwise(F.least(utc_month("_next"), mn))
    answered_from = F.when(F.col("replied_at").isNull(), start).otherwise(
        F.greatest(start, month_after("replied_at")))
    spans = (versions.select("erp_shop_id", start.alias("s"), end.alias("e"),
                             F.when(F.col("review_reply").isNotNull(), answered_from)
                             .alias("a"))
             .where(F.col("s") <= F.col("e")))
    after_end = F.add_months("e", 1)
    deltas = spans.select("erp_shop_id", F.explode(F.array(
        F.struct(F.col("s").alias("m"), F.lit(1).alias("dt"), F.lit(0).alias("da")),
        F.struct(after_end.alias("m"), F.lit(-1).alias("dt"), F.lit(0).alias("da")),
        F.struct(F.col("a").alias("m"), F.lit(0).alias("dt"),
                 F.when(F.col("a") <= F.col("e"), 1).otherwise(0).alias("da")),
        F.struct(after_end.alias("m"), F.lit(0).alias("dt"),
                 F.when(F.col("a") <= F.col("e"), -1).otherwise(0).alias("da")),
    )).alias("d")).select("erp_shop_id", "d.*").where(F.col("m").isNotNull()
                                                       & (F.col("m") <= mn))
    per_month = (deltas.groupBy(F.struct("erp_shop_id").alias("_k"), "m")
                 .agg(F.sum("dt").alias("dt"), F.sum("da").alias("da")))
    # Running totals per shop at each month with a change; each such month
    # then stands for every month up to the shop's next change (or the last
    # period), so months without a change need no rows of their own.
    w = Window.partitionBy("_k").orderBy("m")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    totals = (per_month
              .withColumn("total_reviews", F.sum("dt").over(running).cast("long"))
              .withColumn("answered_reviews", F.sum("da").over(running).cast("long"))
              .withColumn("_until", F.coalesce(F.add_months(F.lead("m").over(w), -1), mn))
              .where(F.col("total_reviews") > 0))
    filled = totals.select("_k", F.explode(F.sequence("m", "_until", F.expr("interval 1 month")))
                           .alias("m"), "total_reviews", "answered_reviews")
    return filled.select(F.col("_k.erp_shop_id").alias("erp_shop_id"), F.col("m").alias("date"),
                         "total_reviews", "answered_reviews",
                         round2(percent("answered_reviews", "total_reviews"))
                         .alias("response_rate"))


def reply_rate_trend(backfilled: DataFrame) -> DataFrame:
    """Per shop and month of a rebuilt reply history: reply rate and change since last month.

    ``previous_rate`` is the shop's rate at the immediately preceding month
    (null when the shop had no counted review then); ``change`` is the
    difference in percentage points.
    """
    w = Window.partitionBy(F.struct("erp_shop_id")).orderBy("date")
    adjacent = F.lag("date").over(w) == F.add_months("date", -1)
    return (backfilled.withColumn("previous_rate", F.when(adjacent, F.lag("response_rate").over(w)))
            .select("erp_shop_id", "date", "total_reviews", "answered_reviews",
                    "response_rate", "previous_rate",
                    round2(F.col("response_rate") - F.col("previous_rate")).alias("change")))


def run_reply_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_rate_trend(review_reply_backfill(_reviews(spark, base_dir)))


def run_reply_within_48h_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_within_48h_rate(_reviews(spark, base_dir))


def run_reply_latency_by_shop(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_latency_by_shop(_reviews(spark, base_dir))


def run_approx_reply_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_reply_latency_quantiles(_reviews(spark, base_dir))


def run_unanswered_review_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return unanswered_review_backlog(_reviews(spark, base_dir))


def run_review_rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_rating_distribution(_reviews(spark, base_dir))


def run_monthly_review_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_review_volume(_reviews(spark, base_dir))


def run_review_vs_page_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_vs_page_rating(_reviews(spark, base_dir),
                                 read_table(spark, base_dir, "daily_pages_reviews"))


def run_review_volume_hot_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_volume_hot_shops(_reviews(spark, base_dir))


def run_review_reply_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_reply_backfill(_reviews(spark, base_dir))


def run_reviews_to_green_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews_to_green_zone(_reviews(spark, base_dir))
