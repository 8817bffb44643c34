"""Properties of the report that must hold on any input."""

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from vitrine.plans import report, snapshots
from vitrine.sources.tables import SourceTables


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_zone_counts_add_up_to_active_shops(spark, base):
    kpis = report.run_franchise_period_kpis(spark, base)
    bad = kpis.where(F.col("red_count") + F.col("orange_count") + F.col("grey_count")
                     + F.col("green_count") != F.col("active_shops"))
    assert kpis.count() > 0 and bad.count() == 0


def test_answered_never_exceeds_total(spark, base):
    snap = snapshots.run_review_reply_snapshot(spark, base)
    assert snap.where(F.col("answered_reviews") > F.col("total_reviews")).count() == 0
    assert snap.where((F.col("response_rate") < 0) | (F.col("response_rate") > 100)).count() == 0


def test_detail_keeps_every_spine_row(spark, base):
    t = SourceTables(spark, base)
    spine = (t.completion_history.where(F.col("shop_status").isNotNull())
             .where(F.lower(F.col("franchise_label")) == "nidora2025"))
    detail = report.run_shop_period_detail(spark, base)
    assert detail.count() >= spine.count()
    missing = spine.select("period", "shop_id").subtract(detail.select("period", "shop_id"))
    assert missing.count() == 0


class Repartitioned(SourceTables):
    """The same tables, each spread over a different number of partitions."""

    def __init__(self, spark, base_dir, parts):
        super().__init__(spark, base_dir)
        self.parts = parts

    def __getattr__(self, name):
        frame = super().__getattr__(name)
        return frame.repartition(self.parts)


@pytest.mark.parametrize("parts", [1, 7, 29])
def test_repartitioning_changes_no_kpi(spark, sf001, parts):
    expected = normalized([tuple(r) for r in report.run_period_kpis(spark, sf001).collect()])
    detail = report.shop_period_detail(Repartitioned(spark, sf001, parts), "Nidora2025")
    got = normalized([tuple(r) for r in report.period_kpis(detail).collect()])
    assert got == expected


def test_ordered_outputs(spark, sf001):
    dates = [r.date for r in report.run_daily_ratings(spark, sf001).collect()]
    assert dates and dates == sorted(dates, reverse=True)
    keys = [(r.shop_label, r.date) for r in report.run_monthly_performance(spark, sf001).collect()]
    assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0] or "", k[1]))
    periods = [r.period for r in report.run_period_kpis(spark, sf001).collect()]
    assert periods == sorted(periods)
