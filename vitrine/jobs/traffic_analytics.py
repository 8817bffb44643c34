"""Traffic analytics job: the monthly traffic metrics from one aggregation of the feed.

The daily feed is reduced once to page-month totals (rows, first and last
day, every measure), written to ``<out>/page_months``; the monthly rollup,
month-over-month change, device mix, top shops, impression quantiles,
active pages and orphan pages are all derived from that table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from vitrine import schemas
from vitrine.plans import traffic as metrics


def traffic_analytics_job(spark: SparkSession, traffic_path: str, myspace_path: str,
                          media_tools_path: str, out_dir: str,
                          overwrite: bool = False) -> dict[str, str]:
    """Write the monthly traffic metrics under ``out_dir``; return their paths.

    Existing outputs are an error unless ``overwrite`` is set.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    traffic = spark.read.schema(schemas.GOOGLE_PAGES_PERFORMANCE_REPORT).parquet(traffic_path)
    myspace = spark.read.schema(schemas.LOOKUP_MYSPACE).parquet(myspace_path)
    media_tools = spark.read.schema(schemas.LOOKUP_MEDIA_TOOLS).parquet(media_tools_path)
    base_path = f"{out_dir}/page_months"
    metrics.page_month_totals(traffic).write.mode(mode).parquet(base_path)
    pm = spark.read.schema(metrics.PAGE_MONTH_SCHEMA).parquet(base_path)
    outputs = {
        "traffic_monthly_all_pages": metrics.traffic_monthly_all_pages(pm, is_page_months=True),
        "traffic_month_over_month": metrics.traffic_month_over_month(pm, is_page_months=True),
        "traffic_device_mix": metrics.traffic_device_mix(pm, is_page_months=True),
        "top_shops_by_actions": metrics.top_shops_by_actions(pm, myspace, media_tools,
                                                             is_page_months=True),
        "approx_impressions_quantiles": metrics.approx_impressions_quantiles(
            pm, myspace, media_tools, is_page_months=True),
        "approx_active_pages": metrics.approx_active_pages(pm, is_page_months=True),
        "orphan_traffic_pages": metrics.orphan_traffic_pages(pm, myspace, is_page_months=True),
    }
    written = {"page_months": base_path}
    for name, frame in outputs.items():
        path = f"{out_dir}/{name}"
        frame.write.mode(mode).parquet(path)
        written[name] = path
    return written
