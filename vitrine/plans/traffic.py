"""Google profile traffic analytics.

Daily traffic rows are first reduced to page-months with map-side combine;
joins with the page and franchise lookups then run on the reduced rows.
One page reports every day and pages can be loaded twice, so nothing here
relies on a page-day being unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date, month_start
from vitrine.schemas import TRAFFIC_MEASURES
from vitrine.functions.numbers import percent, round2
from vitrine.operators.ranking import top_k_per_group
from vitrine.sources.tables import SourceTables, read_table

ROLLUP_MEASURES = ["business_impressions", "actions_total", "call_clicks", "website_clicks",
                   "clicks"]
ROLLUP_SCHEMA = ("page_id STRING, month DATE, days BIGINT, " +
                 ", ".join(f"{m} BIGINT" for m in ROLLUP_MEASURES))


def _traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "google_pages_performance_report")


PAGE_MONTH_SCHEMA = ("page_id STRING, month DATE, days BIGINT, first_date DATE, "
                     "last_date DATE, " + ", ".join(f"{m} BIGINT" for m in TRAFFIC_MEASURES))


def page_month_totals(traffic: DataFrame) -> DataFrame:
    """Per page and month: loaded rows, first and last day, and every measure summed.

    The base of the monthly traffic metrics: computed once (a partial
    aggregation of the daily rows), each metric then reads roughly a
    thirtieth of the rows.  Sums skip nulls and are null when all are null,
    so summing them again gives the same totals as summing the daily rows.
    """
    return (traffic.groupBy("page_id", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"), *[F.sum(m).alias(m) for m in TRAFFIC_MEASURES]))


def _page_months(traffic: DataFrame, is_page_months: bool) -> DataFrame:
    return traffic if is_page_months else page_month_totals(traffic)


def traffic_monthly_all_pages(traffic: DataFrame, is_page_months: bool = False) -> DataFrame:
    """Per page and month: loaded rows and the five measure sums (repeats count)."""
    return _page_months(traffic, is_page_months).select("page_id", "month", "days",
                                                        *ROLLUP_MEASURES)


def traffic_month_over_month(traffic: DataFrame, is_page_months: bool = False) -> DataFrame:
    """Per page-month, impressions against the immediately preceding calendar month.

    The previous value comes from a window over the page's months (one row
    per month), kept only when that row is the calendar month just before.
    """
    monthly = _page_months(traffic, is_page_months).select(
        "page_id", "month", F.col("business_impressions").alias("impressions"))
    w = Window.partitionBy("page_id").orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months("month", -1)
    previous = F.when(adjacent, F.lag("impressions").over(w))
    with_prev = monthly.withColumn("previous", previous)
    change = F.when(F.col("previous").isNull() | (F.col("previous") == 0), F.lit(None)).otherwise(
        round2((F.col("impressions") - F.col("previous")) / F.col("previous") * F.lit(100.0)))
    return with_prev.select("page_id", "month", "impressions", "previous",
                            change.alias("change_pct"))


def _page_month_sum(traffic: DataFrame, measure: str, is_page_months: bool = False) -> DataFrame:
    return _page_months(traffic, is_page_months).select("page_id", "month",
                                                        F.col(measure).alias("value"))


def _page_links(myspace: DataFrame, media_tools: DataFrame) -> DataFrame:
    """Page -> shop -> franchise pairs (repeats multiply, as in the report)."""
    return (myspace.select("erp_shop_id", F.col("gmb_page_id").alias("page_id"))
            .join(media_tools.select("erp_shop_id", "franchise_id"), "erp_shop_id", "inner"))


def top_shops_by_actions(traffic: DataFrame, myspace: DataFrame, media_tools: DataFrame,
                         k: int = 10, is_page_months: bool = False) -> DataFrame:
    """Per franchise and month, shops with the most profile actions (ties kept)."""
    per_page = _page_month_sum(traffic, "actions_total", is_page_months)
    actions = (per_page.join(_page_links(myspace, media_tools), "page_id", "inner")
               .groupBy("franchise_id", "month", "erp_shop_id")
               .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("actions")))
    return top_k_per_group(actions, ["franchise_id", "month"], "actions", k).select(
        "franchise_id", "month", "erp_shop_id", "actions", "rank")


def traffic_device_mix(traffic: DataFrame, is_page_months: bool = False) -> DataFrame:
    """Network-wide monthly impressions by device and surface, with the mobile share."""
    parts = {"desktop_maps": "business_impressions_desktop_maps",
             "desktop_search": "business_impressions_desktop_search",
             "mobile_maps": "business_impressions_mobile_maps",
             "mobile_search": "business_impressions_mobile_search"}
    out = _page_months(traffic, is_page_months).groupBy("month").agg(
        *[F.sum(src).alias(name) for name, src in parts.items()])
    total = sum((F.col(n) for n in parts), F.lit(0))
    mobile = F.col("mobile_maps") + F.col("mobile_search")
    return out.withColumn("mobile_pct", F.when(total == 0, F.lit(None))
                          .otherwise(round2(percent(mobile, total))))


def stale_traffic_pages(traffic: DataFrame, myspace: DataFrame, day="2026-12-31",
                        window_days: int = 30) -> DataFrame:
    """Active linked pages without any traffic row in the last ``window_days`` up to ``day``."""
    d = F.lit(as_date(day))
    candidates = (myspace.where((F.col("inactive") == 0) & F.col("gmb_page_id").isNotNull())
                  .select(F.col("gmb_page_id").alias("page_id")).distinct())
    recent = F.col("date") >= F.date_sub(d, window_days - 1)
    per_page = (traffic.where(F.col("date") <= d).groupBy("page_id")
                .agg(F.max("date").alias("last_date"), F.count_if(recent).alias("_recent")))
    return (candidates.join(per_page, "page_id", "left")
            .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select(F.col("page_id").alias("gmb_page_id"), "last_date"))


def traffic_duplicate_days(traffic: DataFrame) -> DataFrame:
    """Page-days loaded more than once: copies and distinct versions (nulls equal)."""
    versions = traffic.groupBy(*traffic.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("page_id", "date")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2))


def orphan_traffic_pages(traffic: DataFrame, myspace: DataFrame,
                         is_page_months: bool = False) -> DataFrame:
    """Pages with traffic that no page link names, with their row counts and dates."""
    per_page = (_page_months(traffic, is_page_months).groupBy("page_id")
                .agg(F.sum("days").alias("row_count"), F.min("first_date").alias("first_date"),
                     F.max("last_date").alias("last_date"),
                     F.sum("business_impressions").alias("impressions")))
    linked = myspace.select(F.col("gmb_page_id").alias("page_id"))
    return per_page.join(linked, "page_id", "left_anti")


def traffic_anomaly_days(traffic: DataFrame, lookback_days: int = 90, min_rows: int = 5,
                         factor: float = 3.0) -> DataFrame:
    """Rows whose impressions exceed ``factor`` times the page's recent lower median.

    The baseline of a row is the lower median of the page's rows dated in
    the ``lookback_days`` days before it.  A page has at most one row per
    calendar day and load, so each window is bounded by the look-back.
    """
    rows = traffic.where(F.col("business_impressions").isNotNull()).select(
        "page_id", "date", F.col("business_impressions").alias("impressions"),
        F.unix_date("date").alias("_day"))
    w = Window.partitionBy("page_id").orderBy("_day").rangeBetween(-lookback_days, -1)
    with_base = rows.withColumn("_prior", F.sort_array(F.collect_list("impressions").over(w)))
    n = F.size("_prior")
    baseline = F.element_at("_prior", F.ceil(n / F.lit(2.0)).cast("int"))
    return (with_base.where(n >= min_rows)
            .withColumn("baseline", baseline)
            .where((F.col("baseline") > 0) & (F.col("impressions") > F.col("baseline") * factor))
            .select("page_id", "date", "impressions", "baseline"))


def approx_active_pages(traffic: DataFrame, rsd: float = 0.01,
                        is_page_months: bool = False) -> DataFrame:
    """Per month: exact row count and an estimate (HyperLogLog++) of distinct pages."""
    if is_page_months:
        rows, month, count = traffic, F.col("month"), F.sum("days")
    else:
        rows, month, count = traffic, month_start("date").alias("month"), F.count(F.lit(1))
    return (rows.groupBy(month)
            .agg(count.cast("long").alias("row_count"),
                 F.approx_count_distinct("page_id", rsd).cast("double").alias("pages_estimate")))


def approx_impressions_quantiles(traffic: DataFrame, myspace: DataFrame,
                                 media_tools: DataFrame, accuracy: int = 10000,
                                 is_page_months: bool = False) -> DataFrame:
    """Per franchise and month: pages and approximate p50/p90/p99 of monthly impressions."""
    per_page = _page_month_sum(traffic, "business_impressions", is_page_months)
    values = (per_page.join(_page_links(myspace, media_tools), "page_id", "inner")
              .groupBy("franchise_id", "page_id", "month")
              .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("impressions")))
    q = F.percentile_approx("impressions", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("franchise_id", "month")
            .agg(F.count(F.lit(1)).alias("pages"), q.alias("_q"))
            .select("franchise_id", "month", "pages", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def run_traffic_monthly_all_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_monthly_all_pages(_traffic(spark, base_dir))


def run_traffic_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_month_over_month(_traffic(spark, base_dir))


def run_top_shops_by_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return top_shops_by_actions(t.google_pages_performance_report, t.lookup_myspace,
                                t.lookup_media_tools)


def run_traffic_device_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_device_mix(_traffic(spark, base_dir))


def run_stale_traffic_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return stale_traffic_pages(t.google_pages_performance_report, t.lookup_myspace)


def run_traffic_duplicate_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_duplicate_days(_traffic(spark, base_dir))


def run_orphan_traffic_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return orphan_traffic_pages(t.google_pages_performance_report, t.lookup_myspace)


def run_traffic_anomaly_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_anomaly_days(_traffic(spark, base_dir))


def run_approx_active_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_active_pages(_traffic(spark, base_dir))


def run_approx_impressions_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return approx_impressions_quantiles(t.google_pages_performance_report, t.lookup_myspace,
                                        t.lookup_media_tools)
