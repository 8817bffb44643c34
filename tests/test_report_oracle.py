"""Snapshots and report queries agree with their reference SQL."""

import pytest

from tests.compare import assert_same_rows
from vitrine.plans import report, report_levels, report_sql, snapshots, snapshots_sql

CASES = [
    (snapshots.run_completion_snapshot, snapshots_sql.COMPLETION_SNAPSHOT_SQL),
    (snapshots.run_review_reply_snapshot, snapshots_sql.REVIEW_REPLY_SNAPSHOT_SQL),
    (snapshots.run_liaisons_snapshot, snapshots_sql.LIAISONS_SNAPSHOT_SQL),
    (snapshots.run_stamp_date, snapshots_sql.STAMP_DATE_SQL),
    (snapshots.run_custom_snapshot, snapshots_sql.CUSTOM_SNAPSHOT_SQL),
    (report.run_daily_ratings, report_sql.DAILY_RATINGS_SQL),
    (report.run_monthly_performance, report_sql.MONTHLY_PERFORMANCE_SQL),
    (report.run_shop_period_detail, report_sql.SHOP_PERIOD_DETAIL_SQL),
    (report.run_reputation_zone, report_sql.REPUTATION_ZONE_SQL),
    (report.run_period_kpis, report_sql.PERIOD_KPIS_SQL),
    (report.run_franchise_period_kpis, report_sql.FRANCHISE_PERIOD_KPIS_SQL),
    (report.run_shop_contract_status, report_sql.SHOP_CONTRACT_STATUS_SQL),
    (report.run_franchise_zone_counts, report_sql.FRANCHISE_ZONE_COUNTS_SQL),
    (report_levels.run_report_totals, report_sql.REPORT_TOTALS_SQL),
    (report_levels.run_report_join_coverage, report_sql.REPORT_JOIN_COVERAGE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.01" else odd_dir
    assert_same_rows(run(spark, base), base, sql)
