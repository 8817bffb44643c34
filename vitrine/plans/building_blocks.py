"""The report's building blocks, each applied on its own to the source tables.

The report composes projections, filters, joins, aggregations, sorts and
scalar conversions.  Each function here runs one of them over the tables of
a folder, exactly as the report uses it, so every block can be checked and
timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import (as_date, format_month, month_start, parse_day,
                                     parse_month)
from vitrine.functions.flags import presence_flags, presence_indicators
from vitrine.functions.labels import with_label
from vitrine.functions.numbers import (guarded_percent, horizontal_sum, percent, round2,
                                       stable_mean, sum_or_zero, truncate_to_long)
from vitrine.functions.zones import ACTIVE, reputation_zone, status_label
from vitrine.plans.report import (DEFAULT_FRANCHISE, DEFAULT_MEDIUM, DEFAULT_SINCE,
                                  monthly_traffic_keyed, shop_period_detail)
from vitrine.plans.snapshots import latest_attributes
from vitrine.sources.tables import SourceTables, read_table

LINK_FLAG_INTS = ["has_facebook", "has_instagram", "has_linkedin", "has_pinterest", "has_x",
                  "has_logo", "has_cover"]


def _t(spark, base_dir) -> SourceTables:
    return SourceTables(spark, base_dir)


def run_project_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply history renamed to the report's keys (date -> period, erp_shop_id -> shop_id)."""
    return _t(spark, base_dir).review_reply_history.select(
        F.col("date").alias("period"), F.col("erp_shop_id").alias("shop_id"),
        "total_reviews", "answered_reviews", "response_rate")


def run_derive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail rows with the zone and per-row reply rate added, and measures as doubles."""
    detail = shop_period_detail(_t(spark, base_dir), DEFAULT_FRANCHISE)
    return detail.withColumns({
        "color_category": reputation_zone(),
        "reply_rate": round2(guarded_percent("answered_reviews", "total_reviews")),
        "impressions_total": F.col("impressions_total").cast("double"),
        "actions_total": F.col("actions_total").cast("double"),
        "call_clicks": F.col("call_clicks").cast("double"),
        "website_clicks": F.col("website_clicks").cast("double"),
    })


def run_filter_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion history rows that have a status (the report's spine)."""
    return _t(spark, base_dir).completion_history.where(F.col("shop_status").isNotNull())


def run_filter_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion history rows of active shops (exact, case-sensitive status)."""
    return _t(spark, base_dir).completion_history.where(F.col("shop_status") == F.lit(ACTIVE))


RATING_LOOKUP_COLUMNS = ["erp_shop_id", "shop_label", "page_id", "date", "rating",
                         "rating_count", "nb_replies", "media", "franchise_id",
                         "franchise_label"]


def _ratings_with_franchise(ratings: DataFrame, media_tools: DataFrame, how: str) -> DataFrame:
    lookup = media_tools.select(F.col("erp_shop_id").alias("_id"), "franchise_id", "franchise_label")
    return (ratings.join(lookup, ratings["erp_shop_id"] == lookup["_id"], how)
            .select(*RATING_LOOKUP_COLUMNS))


def run_lookup_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every daily rating with its franchise from the lookup (null when unknown)."""
    t = _t(spark, base_dir)
    return _ratings_with_franchise(t.daily_pages_reviews, t.lookup_media_tools, "left")


def run_filter_franchise_media(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings of one franchise on one medium, both matched ignoring case and accents."""
    t = _t(spark, base_dir)
    return _ratings_with_franchise(
        with_label(t.daily_pages_reviews, "media", DEFAULT_MEDIUM),
        with_label(t.lookup_media_tools, "franchise_label", DEFAULT_FRANCHISE), "inner")


def run_filter_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic rows dated on or after the report's start date."""
    return _t(spark, base_dir).google_pages_performance_report.where(
        F.col("date") >= F.lit(as_date(DEFAULT_SINCE)))


def run_presence_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows as 24 "is filled in" flags plus the two copied integer flags."""
    return read_table(spark, base_dir, "listing_extract").select("shop_id", *presence_flags())


def run_presence_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Liaison rows as five 0/1 linked-page indicators."""
    return read_table(spark, base_dir, "liaison_extract").select(
        "erp_shop_id", *presence_indicators())


def run_bridge_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic rows resolved page -> shop -> franchise through both lookups."""
    t = _t(spark, base_dir)
    links = t.lookup_myspace.select("erp_shop_id", F.col("gmb_page_id").alias("page_id"),
                                    "inactive")
    return (t.google_pages_performance_report.select("page_id", "date", "business_impressions")
            .join(links, "page_id", "inner")
            .join(t.lookup_media_tools.select("erp_shop_id", "franchise_id", "franchise_label"),
                  "erp_shop_id", "inner")
            .select("page_id", "date", "erp_shop_id", "inactive", "franchise_id",
                    "franchise_label", "business_impressions"))


def run_spine_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion spine (status known) with the reply history of the same period and shop."""
    t = _t(spark, base_dir)
    spine = t.completion_history.where(F.col("shop_status").isNotNull()).select(
        "period", "shop_id", "shop_label", "shop_status", "franchise_label", "completion_rate")
    replies = t.review_reply_history.select(
        F.col("date").alias("period"), F.col("erp_shop_id").alias("shop_id"),
        "total_reviews", "answered_reviews", "response_rate")
    return spine.join(replies, ["period", "shop_id"], "left")


def run_group_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shop of the review feed, its attributes taken together from its latest loaded row."""
    return latest_attributes(read_table(spark, base_dir, "review_extract"), "erp_shop_id",
                              ["shop_label", "franchise_label", "shop_status"], "ingested_at",
                              {"total_reviews": (F.count(F.lit(1)), F.sum)}).drop("total_reviews")


def run_group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows per shop id, nulls forming one group."""
    return (read_table(spark, base_dir, "review_extract").groupBy("erp_shop_id")
            .agg(F.count(F.lit(1)).alias("total_reviews")))


def run_group_count_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answered review rows (any non-null reply) per shop id."""
    return (read_table(spark, base_dir, "review_extract").groupBy("erp_shop_id")
            .agg(F.count("review_reply").alias("answered_reviews")))


def run_group_sum_by_expr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen traffic sums per shop, page, status and month, for every franchise."""
    t = _t(spark, base_dir)
    return monthly_traffic_keyed(t.google_pages_performance_report, t.lookup_myspace,
                                 t.lookup_media_tools, None, DEFAULT_SINCE).drop("_fkey")


def _zoned_detail(spark, base_dir) -> DataFrame:
    return shop_period_detail(_t(spark, base_dir), DEFAULT_FRANCHISE).withColumn(
        "color_category", reputation_zone())


def run_conditional_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period of the detail: active rows and rows in each zone."""
    zone = F.col("color_category")
    return _zoned_detail(spark, base_dir).groupBy("period").agg(
        F.count_if(F.col("shop_status") == ACTIVE).alias("active_rows"),
        *[F.count_if(zone == z).alias(f"{z}_count") for z in ("red", "orange", "grey", "green")])


def run_rounded_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period of the completion history: mean completion rate to two decimals."""
    return (read_table(spark, base_dir, "completion_history").groupBy("period")
            .agg(round2(stable_mean("completion_rate")).alias("avg_completion_rate")))


def run_sum_or_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period of the detail: traffic totals that are 0 when no value is known."""
    return _zoned_detail(spark, base_dir).groupBy("period").agg(
        sum_or_zero("impressions_total").alias("impressions_sum"),
        sum_or_zero("actions_total").alias("actions_sum"))


def run_sort_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ratings, newest first."""
    return read_table(spark, base_dir, "daily_pages_reviews").orderBy(F.col("date").desc())


def run_sort_multi_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly traffic of every franchise ordered by shop label, then month (as a date)."""
    return run_group_sum_by_expr(spark, base_dir).orderBy("shop_label", "date")


def run_parse_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating dates written as day-month-year text (no leading zeros) and parsed back."""
    ratings = read_table(spark, base_dir, "daily_pages_reviews")
    text = F.date_format("date", "d-M-yyyy")
    return ratings.select("page_id", "date", text.alias("date_text"),
                          parse_day(text).alias("parsed"))


def run_format_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic dates as MM-yyyy month text."""
    return read_table(spark, base_dir, "google_pages_performance_report").select(
        "page_id", "date", format_month("date").alias("month_text"))


def run_parse_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month text parsed to the first day of the month (same as truncating the date)."""
    return read_table(spark, base_dir, "google_pages_performance_report").select(
        "page_id", "date", parse_month(format_month("date")).alias("month"),
        month_start("date").alias("month_start"))


def run_cast_integer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion rates truncated toward zero (NaN and null give null)."""
    listing = read_table(spark, base_dir, "listing_extract")
    return listing.select("shop_id", "completion_rate",
                          truncate_to_long("completion_rate").alias("completion_rate_int"))


def run_cast_double(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply history counts as doubles, ready for averaging."""
    return read_table(spark, base_dir, "review_reply_history").select(
        "erp_shop_id", "date", F.col("total_reviews").cast("double").alias("total_reviews"),
        F.col("answered_reviews").cast("double").alias("answered_reviews"))


def run_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply history: answered / total * 100, unrounded (null when total is 0)."""
    h = read_table(spark, base_dir, "review_reply_history")
    return h.select("erp_shop_id", "date",
                    F.when(F.col("total_reviews") != 0,
                           percent("answered_reviews", "total_reviews")).alias("percent"))


def run_guarded_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply history: answered / total * 100 when total is positive, else 0."""
    h = read_table(spark, base_dir, "review_reply_history")
    return h.select("erp_shop_id", "date",
                    guarded_percent("answered_reviews", "total_reviews").alias("percent"))


def run_round_2dp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply history: the guarded percentage rounded to two decimals (half away from zero)."""
    h = read_table(spark, base_dir, "review_reply_history")
    return h.select("erp_shop_id", "date", "response_rate",
                    round2(guarded_percent("answered_reviews", "total_reviews")).alias("rounded"))


def run_horizontal_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows: the seven social/media integer flags added, null as 0."""
    listing = read_table(spark, base_dir, "listing_extract")
    return listing.select("shop_id", horizontal_sum(*LINK_FLAG_INTS).alias("flag_sum"))


def run_status_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract status of every page link: 'résilié' when inactive is non-zero."""
    return read_table(spark, base_dir, "lookup_myspace").select(
        "erp_shop_id", "gmb_page_id", "inactive", status_label("inactive").alias("status"))


