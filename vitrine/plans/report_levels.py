"""The franchise report at other levels: totals from shop to network, and what its joins found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.labels import label_key
from vitrine.functions.numbers import guarded_percent, round2
from vitrine.functions.zones import ACTIVE
from vitrine.plans.report import (DEFAULT_MEDIUM, DEFAULT_SINCE, KPI_COLUMNS, detail_keyed, kpi_finals, kpi_partials,
                                  with_zone)
from vitrine.sources.tables import SourceTables

LEVELS = ["shop", "franchise", "network"]  # by the number of keys left out


def report_totals(t: SourceTables, medium: str = DEFAULT_MEDIUM, since=DEFAULT_SINCE) -> DataFrame:
    """The report's KPIs per period for every shop, every franchise and the whole network.

    Means at each level are taken over the detail rows, not over lower means: a shop's rows
    are added up first, and its sums and counts then serve all three levels in one pass.
    Rows without a franchise label belong to no report and don't count.
    """
    rows = (with_zone(detail_keyed(t, None, medium, since))
            .where(F.col("franchise_label").isNotNull() & (F.col("shop_status") == F.lit(ACTIVE)))
            .withColumn("reply_rate", round2(guarded_percent("answered_reviews", "total_reviews"))))
    parts = kpi_partials(rows, ["period", "franchise_label", "shop_id"])
    sums = [F.sum(c).alias(c) for c in parts.columns[3:]]
    left_out = F.grouping("franchise_label").cast("int") + F.grouping("shop_id").cast("int")
    levels = parts.groupingSets(
        [["period", "franchise_label", "shop_id"], ["period", "franchise_label"], ["period"]],
        "period", "franchise_label", "shop_id").agg(left_out.alias("_left_out"), *sums)
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.col("_left_out") + 1)
    return kpi_finals(levels.withColumn("level", level), ["level", "franchise_label", "shop_id", "period"])


COVERAGE = {"with_reviews": "total_reviews", "with_rating": "rating", "with_traffic": "impressions_total"}


def report_join_coverage(t: SourceTables, medium: str = DEFAULT_MEDIUM, since=DEFAULT_SINCE) -> DataFrame:
    """Per franchise label and period: active detail rows, their shops, and how many found each feed.

    ``complete`` shops have one row with reviews, a rating and traffic; ``repeated_shops`` have
    several rows and so count several times in the report.  As in the report, labels that
    differ in case or accents only share their rows.
    """
    rows = detail_keyed(t, None, medium, since).where(F.col("shop_status") == F.lit(ACTIVE))
    found = {name: F.col(column).isNotNull() for name, column in COVERAGE.items()}
    found["complete"] = found["with_reviews"] & found["with_rating"] & found["with_traffic"]

    def per(frame: DataFrame, label: str) -> DataFrame:
        return frame.groupBy(label, "period", "shop_id").agg(
            F.sum("detail_rows").alias("detail_rows"), *[F.max(name).alias(name) for name in found])

    plain = rows.select("franchise_label", "period", "shop_id", F.lit(1).alias("detail_rows"),
                        *[column.alias(name) for name, column in found.items()])
    shops = per(per(plain, "franchise_label").withColumn("_fkey", label_key("franchise_label")), "_fkey")
    counts = shops.groupBy("_fkey", "period").agg(
        F.sum("detail_rows").alias("detail_rows"), F.count(F.lit(1)).alias("shops"),
        *[F.count_if(name).alias(name) for name in found],
        F.count_if(F.col("detail_rows") > 1).alias("repeated_shops"))
    labels = (t.completion_history.where(F.col("franchise_label").isNotNull())
              .select("franchise_label").distinct().withColumn("_fkey", label_key("franchise_label")))
    return labels.join(counts, "_fkey").drop("_fkey")


def run_report_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_totals(SourceTables(spark, base_dir))


def run_report_join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_join_coverage(SourceTables(spark, base_dir))
