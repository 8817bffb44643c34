"""Which profile fields pay: traffic before and after shops filled them in.

Traffic is summed up day by day for each page, so the sum of any span of days is the
difference of two running totals.  The days asked for take part in that running sum as rows
without traffic; nothing is joined on a range of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.schemas import BOOLEAN_FLAGS
from vitrine.sources.tables import SourceTables

SPAN_DAYS = 30


def missing_fields(completion: DataFrame) -> DataFrame:
    """Per shop and period, the fields missing at the shop's period before: field, filled (by now)."""
    flags = (completion.groupBy("shop_id", "period")
             .agg(F.array(*[F.coalesce(F.bool_or(flag), F.lit(False)) for flag in BOOLEAN_FLAGS]).alias("now")))
    before = F.lag("now").over(Window.partitionBy("shop_id").orderBy("period"))
    each = F.array(*[F.struct(F.lit(flag).alias("field"), F.col("now")[i].alias("filled"), F.col("before")[i].alias("was"))
                     for i, flag in enumerate(BOOLEAN_FLAGS)])
    return (flags.withColumn("before", before).where("before is not null")
            .select("shop_id", "period", F.filter(each, lambda field: ~field["was"]).alias("fields")))


def impressions_around(traffic: DataFrame, wanted: DataFrame, days: int = SPAN_DAYS) -> DataFrame:
    """Per page and period of ``wanted``: impressions in the ``days`` before it, and from it on."""
    def mark(offset: int, before: int, after: int) -> F.Column:
        return F.struct(F.date_add("period", offset).alias("day"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    marks = wanted.select("page_id", "period", F.inline(F.array(
        mark(-days - 1, -1, 0), mark(-1, 1, -1), mark(days - 1, 0, 1)))).withColumn("amount", F.lit(0).cast("bigint"))
    daily = (traffic.groupBy("page_id", F.col("date").alias("day"))
             .agg(F.coalesce(F.sum("business_impressions"), F.lit(0)).alias("amount")))
    upto = Window.partitionBy("page_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.unionByName(marks, allowMissingColumns=True).withColumn("total", F.sum("amount").over(upto))
    return (totals.where("period is not null").groupBy("page_id", "period")
            .agg(F.sum(F.col("total") * F.col("before")).alias("before"), F.sum(F.col("total") * F.col("after")).alias("after")))


def profile_field_traffic_lift(t: SourceTables, days: int = SPAN_DAYS) -> DataFrame:
    """Per profile field, traffic of shops that filled it in by a period and of shops that still lack it.

    A period counts if the traffic feed covers all its ``days`` before and after.
    """
    traffic = t.google_pages_performance_report
    first, last = traffic.agg(F.min("date"), F.max("date")).first()
    covered = (F.col("period") >= F.date_add(F.lit(first), days)) & (F.col("period") <= F.date_sub(F.lit(last), days - 1))
    shops = missing_fields(t.completion_history).where(covered)
    pages = (t.lookup_myspace.select(F.col("erp_shop_id").try_cast("bigint").alias("shop_id"), F.col("gmb_page_id").alias("page_id"))
             .where("shop_id is not null and page_id is not null").distinct())
    shop_pages = shops.select("shop_id", "period").join(pages, "shop_id")
    sums = (shop_pages.join(impressions_around(traffic, shop_pages.select("page_id", "period").distinct(), days),
                            ["page_id", "period"])
            .groupBy("shop_id", "period").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    change = (F.col("impressions_after") - F.col("impressions_before")) * 100 / F.col("impressions_before")
    return (shops.join(sums, ["shop_id", "period"], "left").select("before", "after", F.inline("fields"))
            .groupBy("field", "filled")
            .agg(F.count(F.lit(1)).alias("shop_periods"),
                 F.coalesce(F.sum("before"), F.lit(0)).alias("impressions_before"),
                 F.coalesce(F.sum("after"), F.lit(0)).alias("impressions_after"))
            .withColumn("change_percent", F.when(F.col("impressions_before") != 0, change)))


def run_profile_field_traffic_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_field_traffic_lift(SourceTables(spark, base_dir))
