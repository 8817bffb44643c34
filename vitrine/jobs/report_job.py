"""The franchise report job: detail CSV and per-period KPI CSV.

The detail table feeds both exports, so it is persisted once (memory, then
disk); if an executor is lost its blocks are recomputed from the sources.
The detail export is written in parallel; the KPI table has one row per
period and is written as a single file ordered by period.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vitrine.plans.report import (DEFAULT_MEDIUM, DEFAULT_SINCE, KPI_COLUMNS, KPI_LABELS_FR,
                                  period_kpis, shop_period_detail)
from vitrine.sinks.csv import read_csv, write_csv
from vitrine.sources.tables import SourceTables

KPI_SCHEMA = "period DATE, " + ", ".join(
    f"{c} {'BIGINT' if c == 'active_shops' or c.endswith('_count') else 'DOUBLE'}"
    for c in KPI_COLUMNS)


def kpis_for_export(kpis: DataFrame, french_headers: bool = False) -> DataFrame:
    """KPI values as plain decimals (2 places) and, optionally, the original French headers.

    KPI means are rounded to two decimals and sums are whole numbers, so the
    decimal form is exact, and the file never shows ``2.2824876E7``.
    """
    cols = []
    for field in kpis.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, DoubleType):
            col = col.cast("decimal(38,2)")
        name = KPI_LABELS_FR.get(field.name, field.name) if french_headers else field.name
        cols.append(col.alias(name))
    return kpis.select(*cols)


def report_job(spark: SparkSession, source_dir: str, output_dir: str, franchise: str,
               medium: str = DEFAULT_MEDIUM, since=DEFAULT_SINCE,
               french_headers: bool = False) -> DataFrame:
    """Export ``<output_dir>/detail`` and ``<output_dir>/kpis``; return the KPIs read back.

    Re-running overwrites both exports.  The detail export holds every
    shop-period row before zones and the active filter apply.
    """
    detail = shop_period_detail(SourceTables(spark, source_dir), franchise, medium, since)
    detail = detail.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(detail, f"{output_dir}/detail")
        write_csv(kpis_for_export(period_kpis(detail), french_headers), f"{output_dir}/kpis",
                  single_file=True, order_by=["period"])
    finally:
        detail.unpersist()
    kpis = read_csv(spark, f"{output_dir}/kpis", KPI_SCHEMA)
    if french_headers:
        kpis = kpis.toDF(*["period", *KPI_COLUMNS])
    return kpis
