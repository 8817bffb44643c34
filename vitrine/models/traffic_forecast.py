"""Daily impressions of every page for the next four weeks.

A page's usual level is the median of its recent values, freed of the week's rhythm; the
forecast is that level times the rhythm of the day.  A page's own rhythm is drawn towards that
of all pages, the more so the fewer values it has.  How far back "recent" goes is chosen by
forecasting the last four known weeks from the time before them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date
from vitrine.operators.lineage import materialized
from vitrine.sources.tables import read_table

DEFAULT_CUT = "2026-12-03"
HORIZON_DAYS = 28
MEMORY_DAYS = (56, 182, 728)
_WEIGHT = 20.0  # values that the common rhythm counts for


def daily_values(traffic: DataFrame) -> DataFrame:
    """Per page and day, the largest impressions reported; days without any are left out."""
    return (traffic.where(F.col("business_impressions").isNotNull()).groupBy("page_id", "date")
            .agg(F.max("business_impressions").alias("value")))


def fit(values: DataFrame, cut: dt.date) -> DataFrame:
    """Per page, from its values up to ``cut``: last_value, rhythm (of 7 days) and a level per memory."""
    known = values.where(F.col("date") <= F.lit(cut))
    mean = known.groupBy("page_id").agg(F.avg("value").alias("mean"))
    shares = (known.join(mean.where("mean > 0"), "page_id")
              .groupBy("page_id", F.weekday("date").alias("day"))
              .agg(F.sum(F.col("value") / F.col("mean")).alias("shares"), F.count(F.lit(1)).alias("days")))
    common = {row.day: row.share for row in shares.groupBy("day").agg(  # seven rows
        (F.sum("shares") / F.sum("days")).alias("share")).collect()}
    usual = F.array(*[F.lit(float(common.get(day) or 1.0)) for day in range(7)])

    def own(day: int) -> F.Column:
        shares_sum, days = (F.coalesce(F.sum(F.when(F.col("day") == day, F.col(c))), F.lit(0)) for c in ("shares", "days"))
        return (shares_sum + _WEIGHT * F.lit(float(common.get(day) or 1.0))) / (days + _WEIGHT)

    rhythm = shares.groupBy("page_id").agg(F.array(*map(own, range(7))).alias("rhythm"))
    level = F.col("value") / F.col("rhythm")[F.weekday("date")]
    recent = [F.median(F.when(F.col("date") > F.lit(cut - dt.timedelta(days)), level)) for days in MEMORY_DAYS]
    return (known.join(rhythm, "page_id", "left").withColumn("rhythm", F.coalesce("rhythm", usual))
            .groupBy("page_id").agg(F.max_by("value", "date").alias("last_value"), F.first("rhythm").alias("rhythm"),
                                    F.array(*recent, F.median(level)).alias("levels")))


def predicted(memory: int) -> F.Column:
    """Forecast for ``date`` by one memory; by the next longer one where a page has no values in it."""
    levels = [F.col("levels")[i] for i in range(memory, len(MEMORY_DAYS) + 1)]
    return F.coalesce(*levels) * F.col("rhythm")[F.weekday("date")]


def best_memory(values: DataFrame, cut: dt.date) -> int:
    """The memory that would have forecast the last known weeks best."""
    before = cut - dt.timedelta(HORIZON_DAYS)
    tried = values.where((F.col("date") > F.lit(before)) & (F.col("date") <= F.lit(cut))).join(fit(values, before), "page_id")
    errors = tried.agg(*[F.sum(F.abs(predicted(i) - F.col("value"))) for i in range(len(MEMORY_DAYS) + 1)]).first()
    return min(range(len(errors)), key=lambda i: (errors[i] or 0.0, -i))


def traffic_forecast(traffic: DataFrame, cut: dt.date | str = DEFAULT_CUT) -> DataFrame:
    """Per page with a value up to ``cut`` and day of the next four weeks: forecast, last_value, actual.

    Rows after ``cut`` show only in ``actual``, the value the page then had, if any.
    """
    cut = as_date(cut)
    values = materialized(daily_values(traffic))
    day = F.explode(F.sequence(F.lit(cut + dt.timedelta(1)), F.lit(cut + dt.timedelta(HORIZON_DAYS))))
    days = fit(values, cut).withColumn("date", day)
    actual = values.where(F.col("date") > F.lit(cut)).withColumnRenamed("value", "actual")
    return (days.withColumn("forecast", predicted(best_memory(values, cut)))
            .join(actual, ["page_id", "date"], "left").select("page_id", "date", "forecast", "last_value", "actual"))


def held_out_error(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast, and of taking the last value, over days with an actual."""
    return forecasts.where("actual is not null").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("last_value") - F.col("actual"))).alias("last_value_error"))


def run_traffic_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts for every page; their held-out error is printed beside that of the last value."""
    forecasts = materialized(traffic_forecast(read_table(spark, base_dir, "google_pages_performance_report")))
    print("traffic forecast, held-out error:", held_out_error(forecasts).first().asDict())
    return forecasts
