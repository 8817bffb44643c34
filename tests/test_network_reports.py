"""Movements, targets and field effects, with expected values worked out by hand."""

import datetime as dt

import pytest

from vitrine import schemas
from vitrine.plans import movements, profile_lift, reviews


def history(spark, rows):
    """Completion rows from (period, shop, franchise, status, has_phone)."""
    frame = spark.createDataFrame(
        [(dt.date.fromisoformat(p), *rest) for p, *rest in rows],
        "period date, shop_id bigint, franchise_label string, shop_status string, has_phone boolean")
    return frame.selectExpr(*[c if c in frame.columns else f"null as {c}"
                              for c in schemas.column_names(schemas.COMPLETION_HISTORY)])


def test_movements_tell_every_change(spark):
    rows = [("2025-01-01", 1, "A", "actif", True), ("2025-02-01", 1, "A", "actif", True),  # then missing until May
            ("2025-05-01", 1, "A", "actif", True), ("2025-05-01", 1, "A", "actif", True),
            ("2025-01-01", 2, "A", "actif", True), ("2025-02-01", 2, "A", "actif", True),
            ("2025-02-17", 2, "A", "résilié", True),  # the latest period of the month counts
            ("2025-05-01", 3, "A", "Actif", True), ("2025-05-01", 4, "A", None, True),
            ("2025-03-01", 5, None, "actif", True)]
    got = movements.active_shop_movements(history(spark, rows)).collect()
    assert {(r.franchise_label, r.month.month): tuple(r)[2:] for r in got} == {
        # opening, joined, resumed, stopped, missing, closing
        ("A", 1): (0, 2, 0, 0, 0, 2), ("A", 2): (2, 0, 0, 1, 0, 1), ("A", 3): (1, 0, 0, 0, 1, 0),
        ("A", 4): (0, 0, 0, 0, 0, 0), ("A", 5): (0, 0, 1, 0, 0, 1), (None, 3): (0, 1, 0, 0, 0, 1)}
    assert movements.active_shop_movements(history(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("threshold, least, stars, needed", [
    (4.2, 5, [5, 4, 4, 4, 4], 0),  # a mean of exactly 4.2 is enough
    (4.2, 5, [4, 4, 4, 4, 4], 2),
    (4.2, 50, [5, None], 48),
    (4.2, 0, [1], 4),
    (5, 0, [5, 5], 0),
    (5, 0, [5, 4], None),
])
def test_reviews_to_the_green_zone(spark, threshold, least, stars, needed):
    now = dt.datetime(2026, 1, 1)
    rows = [(i, 7, s, now) for i, s in enumerate(stars)]
    rows += [(0, 7, 1, now - dt.timedelta(1)), (99, None, 1, now)]  # an earlier version, and no shop
    feed = spark.createDataFrame(rows, "review_id bigint, erp_shop_id bigint, rating int, ingested_at timestamp")
    got = reviews.reviews_to_green_zone(feed, threshold, least).collect()
    assert [(r.erp_shop_id, r.total_reviews, r.reviews_needed) for r in got] == [(7, len(stars), needed)]


def test_field_lift_compares_the_days_around_a_period(spark):
    class Tables:
        completion_history = history(spark, [
            ("2026-03-01", 1, "A", "actif", False), ("2026-04-01", 1, "A", "actif", True),
            ("2026-03-01", 2, "A", "actif", None), ("2026-04-01", 2, "A", "actif", False),
            ("2026-05-20", 2, "A", "actif", True)])  # too close to the end of the feed
        lookup_myspace = spark.createDataFrame(
            [("01", "p"), ("1", "p"), ("1", "q"), ("2", None), ("x", "p")], "erp_shop_id string, gmb_page_id string")
        google_pages_performance_report = spark.createDataFrame(
            [("p", dt.date(2026, 3, 1), 1000), ("p", dt.date(2026, 3, 2), 3), ("p", dt.date(2026, 3, 31), 1),
             ("p", dt.date(2026, 4, 1), 5), ("p", dt.date(2026, 4, 1), 5), ("q", dt.date(2026, 4, 30), 2),
             ("q", dt.date(2026, 5, 1), 1000), ("z", dt.date(2026, 2, 1), None), ("z", dt.date(2026, 6, 1), 1)],
            "page_id string, date date, business_impressions bigint")

    got = {(r.field, r.filled): tuple(r)[2:] for r in profile_lift.profile_field_traffic_lift(Tables).collect()}
    assert got[("has_phone", True)] == (1, 4, 12, 200.0)
    assert got[("has_phone", False)] == (1, 0, 0, None)
    assert got[("has_city", False)] == (2, 4, 12, 200.0)
    assert len(got) == 25
