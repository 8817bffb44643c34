"""Review, traffic, history and quality queries agree with their reference SQL."""

import pytest

from tests.compare import assert_same_rows
from vitrine.jobs import runs
from vitrine.plans import (duplicates, history, history_sql, movements, profile_lift, quality, quality_sql,
                           reviews, reviews_sql, traffic, traffic_sql)

CASES = [
    (reviews.run_reply_within_48h_rate, reviews_sql.REPLY_WITHIN_48H_RATE_SQL),
    (reviews.run_reply_latency_by_shop, reviews_sql.REPLY_LATENCY_BY_SHOP_SQL),
    (reviews.run_unanswered_review_backlog, reviews_sql.UNANSWERED_REVIEW_BACKLOG_SQL),
    (reviews.run_review_rating_distribution, reviews_sql.REVIEW_RATING_DISTRIBUTION_SQL),
    (reviews.run_monthly_review_volume, reviews_sql.MONTHLY_REVIEW_VOLUME_SQL),
    (reviews.run_review_vs_page_rating, reviews_sql.REVIEW_VS_PAGE_RATING_SQL),
    (reviews.run_review_volume_hot_shops, reviews_sql.REVIEW_VOLUME_HOT_SHOPS_SQL),
    (runs.run_review_validation_quarantine, reviews_sql.REVIEW_VALIDATION_QUARANTINE_SQL),
    (reviews.run_review_reply_backfill, reviews_sql.REVIEW_REPLY_BACKFILL_SQL),
    (reviews.run_reviews_to_green_zone, reviews_sql.REVIEWS_TO_GREEN_ZONE_SQL),
    (movements.run_active_shop_movements, history_sql.ACTIVE_SHOP_MOVEMENTS_SQL),
    (profile_lift.run_profile_field_traffic_lift, traffic_sql.PROFILE_FIELD_TRAFFIC_LIFT_SQL),
    (reviews.run_reply_rate_trend, reviews_sql.REPLY_RATE_TREND_SQL),
    (traffic.run_traffic_monthly_all_pages, traffic_sql.TRAFFIC_MONTHLY_ALL_PAGES_SQL),
    (traffic.run_traffic_month_over_month, traffic_sql.TRAFFIC_MONTH_OVER_MONTH_SQL),
    (traffic.run_top_shops_by_actions, traffic_sql.TOP_SHOPS_BY_ACTIONS_SQL),
    (traffic.run_traffic_device_mix, traffic_sql.TRAFFIC_DEVICE_MIX_SQL),
    (traffic.run_stale_traffic_pages, traffic_sql.STALE_TRAFFIC_PAGES_SQL),
    (traffic.run_traffic_duplicate_days, traffic_sql.TRAFFIC_DUPLICATE_DAYS_SQL),
    (traffic.run_orphan_traffic_pages, traffic_sql.ORPHAN_TRAFFIC_PAGES_SQL),
    (traffic.run_traffic_anomaly_days, traffic_sql.TRAFFIC_ANOMALY_DAYS_SQL),
    (history.run_completion_flag_coverage, history_sql.COMPLETION_FLAG_COVERAGE_SQL),
    (history.run_completion_rate_change, history_sql.COMPLETION_RATE_CHANGE_SQL),
    (history.run_completion_field_changes, history_sql.COMPLETION_FIELD_CHANGES_SQL),
    (history.run_zone_transition_matrix, history_sql.ZONE_TRANSITION_MATRIX_SQL),
    (history.run_reply_rate_ranking, history_sql.REPLY_RATE_RANKING_SQL),
    (history.run_red_zone_streaks, history_sql.RED_ZONE_STREAKS_SQL),
    (history.run_history_duplicate_periods, history_sql.HISTORY_DUPLICATE_PERIODS_SQL),
    (history.run_history_dedup, history_sql.HISTORY_DEDUP_SQL),
    (history.run_rating_asof_period, history_sql.RATING_ASOF_PERIOD_SQL),
    (history.run_low_rating_alerts, history_sql.LOW_RATING_ALERTS_SQL),
    (history.run_page_rating_trend, history_sql.PAGE_RATING_TREND_SQL),
    (history.run_daily_ratings_dedup, history_sql.DAILY_RATINGS_DEDUP_SQL),
    (duplicates.run_listing_duplicate_shops, quality_sql.LISTING_DUPLICATE_SHOPS_SQL),
    (quality.run_listing_missing_fields, quality_sql.LISTING_MISSING_FIELDS_SQL),
    (runs.run_listing_validation_quarantine, quality_sql.LISTING_VALIDATION_QUARANTINE_SQL),
    (quality.run_status_disagreements, quality_sql.STATUS_DISAGREEMENTS_SQL),
    (quality.run_shops_without_gmb_link, quality_sql.SHOPS_WITHOUT_GMB_LINK_SQL),
    (quality.run_shop_source_coverage, quality_sql.SHOP_SOURCE_COVERAGE_SQL),
    (quality.run_franchise_label_variants, quality_sql.FRANCHISE_LABEL_VARIANTS_SQL),
    (quality.run_duplicate_key_audit, quality_sql.DUPLICATE_KEY_AUDIT_SQL),
    (quality.run_liaison_network_coverage, quality_sql.LIAISON_NETWORK_COVERAGE_SQL),
    (quality.run_shop_health_scorecard, quality_sql.SHOP_HEALTH_SCORECARD_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.01" else odd_dir
    assert_same_rows(run(spark, base), base, sql)
