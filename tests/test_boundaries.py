"""Boundary cases of the time rules; all rows are made up for the tests."""

import datetime as dt

from vitrine import schemas
from vitrine.plans import history, reviews, traffic

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 10, 12, 0, tzinfo=UTC)


def reviews_frame(spark, rows):
    cols = schemas.column_names(schemas.REVIEW_EXTRACT)
    full = []
    for i, r in enumerate(rows):
        base = {"review_id": i + 1, "erp_shop_id": 1, "franchise_label": "F",
                "created_at": T0, "ingested_at": T0 + dt.timedelta(days=1)}
        base.update(r)
        full.append(tuple(base.get(c) for c in cols))
    return spark.createDataFrame(full, schemas.REVIEW_EXTRACT)


def test_reply_within_48_hours_is_inclusive(spark):
    h48 = dt.timedelta(hours=48)
    df = reviews_frame(spark, [
        {"review_reply": "ok", "replied_at": T0 + h48},                          # fast
        {"review_reply": "ok", "replied_at": T0 + h48 + dt.timedelta(microseconds=1)},
        {"review_reply": "ok", "replied_at": T0 - dt.timedelta(seconds=1)},      # before
        {"review_reply": "", "replied_at": T0},                                  # fast
        {"review_reply": "ok", "replied_at": None},
    ])
    row = reviews.reply_within_48h_rate(df).first()
    assert (row.reviews, row.fast, row.share) == (5, 2, 40.0)


def test_latency_counts_zero_delay_and_skips_replies_before_creation(spark):
    df = reviews_frame(spark, [
        {"review_reply": "ok", "replied_at": T0},
        {"review_reply": "ok", "replied_at": T0 + dt.timedelta(hours=3)},
        {"review_reply": "ok", "replied_at": T0 + dt.timedelta(hours=10)},
        {"review_reply": "ok", "replied_at": T0 - dt.timedelta(hours=1)},
        {"review_reply": None, "replied_at": T0 + dt.timedelta(hours=1)},
    ])
    row = reviews.reply_latency_by_shop(df).first()
    assert (row.timed, row.median_hours, row.max_hours) == (3, 3.0, 10.0)
    assert abs(row.mean_hours - 13 / 3) < 1e-9


def test_backlog_age_and_knowledge_cutoff(spark):
    moment = dt.datetime(2027, 1, 1, tzinfo=UTC)
    week = dt.timedelta(days=7)
    df = reviews_frame(spark, [
        {"created_at": moment - week, "ingested_at": moment - week},             # in
        {"created_at": moment - week + dt.timedelta(seconds=1),
         "ingested_at": moment - week},                                          # too young
        {"created_at": moment - 2 * week, "ingested_at": moment},                # not known
        {"created_at": moment - 2 * week, "ingested_at": moment - week,
         "review_reply": "ok"},                                                  # answered
    ])
    row = reviews.unanswered_review_backlog(df, moment).first()
    assert (row.backlog, row.oldest_created_at) == (1, (moment - week).replace(tzinfo=None))


def test_backfill_period_edges_are_strict(spark):
    p = dt.datetime(2026, 4, 1, tzinfo=UTC)
    df = reviews_frame(spark, [
        {"created_at": p, "ingested_at": p},                                     # not before P
        {"created_at": p - dt.timedelta(days=1), "ingested_at": p,
         "review_reply": "ok", "replied_at": p},                                 # loaded at P
        {"review_id": 10, "created_at": p - dt.timedelta(days=2),
         "ingested_at": p - dt.timedelta(days=2)},                               # counted
        {"review_id": 10, "created_at": p - dt.timedelta(days=2),
         "ingested_at": p - dt.timedelta(hours=1), "review_reply": "ok",
         "replied_at": p - dt.timedelta(hours=2)},                               # answered
    ])
    got = {r.date: (r.total_reviews, r.answered_reviews)
           for r in reviews.review_reply_backfill(df, "2026-04-01", "2026-05-01").collect()}
    assert got[dt.date(2026, 4, 1)] == (1, 1)
    assert got[dt.date(2026, 5, 1)] == (3, 2)


def test_rating_on_the_snapshot_day_counts_as_of(spark):
    comp_cols = schemas.column_names(schemas.COMPLETION_HISTORY)
    comp = spark.createDataFrame(
        [tuple({"period": dt.date(2026, 3, 1), "shop_id": 7}.get(c) for c in comp_cols)],
        schemas.COMPLETION_HISTORY)
    rate_cols = schemas.column_names(schemas.DAILY_PAGES_REVIEWS)
    rows = [{"erp_shop_id": "7", "page_id": "p", "date": dt.date(2026, 3, 1), "rating": 4.4,
             "media": "gmb"},
            {"erp_shop_id": "7", "page_id": "q", "date": dt.date(2026, 3, 1), "rating": 4.1,
             "media": "gmb"},
            {"erp_shop_id": "7", "page_id": "p", "date": dt.date(2026, 3, 2), "rating": 1.0,
             "media": "gmb"},
            {"erp_shop_id": "007", "page_id": "p", "date": dt.date(2026, 2, 1), "rating": 2.0,
             "media": "gmb"}]
    ratings = spark.createDataFrame([tuple(r.get(c) for c in rate_cols) for r in rows],
                                    schemas.DAILY_PAGES_REVIEWS)
    row = history.rating_asof_period(comp, ratings).first()
    assert (row.rating_date, row.rating, row.age_days) == (dt.date(2026, 3, 1), 4.1, 0)


def test_anomaly_needs_strictly_more_than_three_times_baseline(spark):
    cols = schemas.column_names(schemas.GOOGLE_PAGES_PERFORMANCE_REPORT)
    day = dt.date(2026, 6, 1)
    rows = [{"page_id": "p", "date": day - dt.timedelta(days=i), "business_impressions": 10}
            for i in range(1, 6)]
    rows += [{"page_id": "p", "date": day, "business_impressions": 30},
             {"page_id": "p", "date": day + dt.timedelta(days=1), "business_impressions": 31},
             {"page_id": "p", "date": day - dt.timedelta(days=200), "business_impressions": 99}]
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                               schemas.GOOGLE_PAGES_PERFORMANCE_REPORT)
    got = [(r.date, r.impressions, r.baseline) for r in traffic.traffic_anomaly_days(df).collect()]
    assert got == [(day + dt.timedelta(days=1), 31, 10)]


def test_red_zone_streaks_by_hand(spark):
    months = [dt.date(2026, m, 1) for m in range(1, 8)]
    zones = ["red", "red", "green", "red", "red", "red", "orange"]
    rows = [(m, 1, None, None, z) for m, z in zip(months, zones)]
    rows += [(months[0], 2, None, None, "green"), (months[1], 2, None, None, "red"),
             (months[1], 2, None, None, "grey")]
    df = spark.createDataFrame(rows, "period DATE, shop_id BIGINT, rating DOUBLE, "
                                     "total_reviews BIGINT, color_category STRING")
    got = {r.shop_id: (r.longest_streak, r.current_streak, r.last_period)
           for r in history.red_zone_streaks(df).collect()}
    assert got == {1: (3, 0, months[6]), 2: (1, 1, months[1])}
