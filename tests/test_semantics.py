"""Hand-sized cases for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions.dates import parse_period
from vitrine.functions.zones import status_label
from vitrine.plans import report, snapshots


def listing_rows(spark, rows):
    cols = schemas.column_names(schemas.LISTING_EXTRACT)
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.LISTING_EXTRACT)


@pytest.mark.parametrize("text,expected", [
    ("01-03-2026", dt.date(2026, 3, 1)), ("1-3-2026", dt.date(2026, 3, 1)),
    ("31-12-2025", dt.date(2025, 12, 31))])
def test_parse_period(text, expected):
    assert parse_period(text) == expected


@pytest.mark.parametrize("text", ["31-02-2026", "your_date", "", "2026-03-01", "1-3-26"])
def test_bad_period_is_rejected(text):
    with pytest.raises(ValueError):
        parse_period(text)


def test_completion_snapshot_rules(spark):
    df = listing_rows(spark, [
        {"shop_id": 1, "completion_rate": 87.9, "phone": "", "city": None, "has_logo": 0,
         "has_service_description": None},
        {"shop_id": 2, "completion_rate": float("nan")},
        {"shop_id": None, "completion_rate": 50.0},
        {"shop_id": 3, "completion_rate": -0.5},
    ])
    out = {r.shop_id: r for r in snapshots.completion_snapshot(df, "1-3-2026").collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].completion_rate == 87 and out[2].completion_rate is None
    assert out[3].completion_rate == 0
    assert out[1].has_phone is True and out[1].has_city is False
    assert out[1].has_logo is True and out[1].has_service_description is None
    assert out[1].period == dt.date(2026, 3, 1)


def test_stamp_date_rejects_bad_text(spark):
    df = spark.createDataFrame([(1,)], "x INT")
    with pytest.raises(ValueError):
        snapshots.stamp_date(df, "31-02-2026")
    assert snapshots.stamp_date(df, "1-3-2026").first().date == dt.date(2026, 3, 1)


def review_rows(spark, rows):
    cols = schemas.column_names(schemas.REVIEW_EXTRACT)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    full = []
    for i, r in enumerate(rows):
        base = {"review_id": i, "created_at": t0, "ingested_at": t0 + dt.timedelta(hours=i)}
        base.update(r)
        full.append(tuple(base.get(c) for c in cols))
    return spark.createDataFrame(full, schemas.REVIEW_EXTRACT)


def test_reply_rate_counts_empty_reply_and_rounds_half_up(spark):
    rows = ([{"erp_shop_id": 1, "review_reply": "ok"}, {"erp_shop_id": 1, "review_reply": ""},
             {"erp_shop_id": 1, "review_reply": None}]
            + [{"erp_shop_id": 2, "review_reply": "merci" if i == 0 else None} for i in range(32)]
            + [{"erp_shop_id": None}, {"erp_shop_id": None}])
    out = {r.erp_shop_id: r for r in
           snapshots.review_reply_snapshot(review_rows(spark, rows), "1-3-2026").collect()}
    assert (out[1].total_reviews, out[1].answered_reviews, out[1].response_rate) == (3, 2, 66.67)
    assert out[2].response_rate == 3.13
    assert out[None].total_reviews == 2


def test_reply_snapshot_attributes_come_from_one_row(spark):
    rows = [{"erp_shop_id": 1, "shop_status": None, "shop_label": "a"},
            {"erp_shop_id": 1, "shop_status": "actif", "shop_label": "b"}]
    r = snapshots.review_reply_snapshot(review_rows(spark, rows), "1-3-2026").first()
    assert (r.shop_label, r.shop_status) == ("b", "actif")


def test_liaisons_total_page_leaves_out_gmb(spark):
    cols = schemas.column_names(schemas.LIAISON_EXTRACT)
    rows = [(1, "s", 7, "actif", "f", "g", "i", "o", "p"),
            (2, "s", 7, "actif", None, "g", None, None, None),
            (3, "s", None, "actif", "f", "g", "i", "o", "p")]
    df = spark.createDataFrame(rows, schemas.LIAISON_EXTRACT)
    out = {r.erp_shop_id: r.total_page for r in
           snapshots.liaisons_snapshot(df, "1-3-2026").collect()}
    assert out == {1: 4, 2: 0}
    assert len(cols) == 9


def test_status_label(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (2,)], "inactive INT")
    got = [r.s for r in df.select(status_label("inactive").alias("s")).collect()]
    assert got == ["actif", "actif", "résilié", "résilié"]


def write_tables(spark, folder, tables):
    for name, (ddl, rows) in tables.items():
        cols = schemas.column_names(ddl)
        full = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(full, ddl).write.parquet(os.path.join(folder, f"{name}.parquet"))


def d(text):
    return dt.date.fromisoformat(text)


def test_report_end_to_end(spark):
    """A small franchise: repeats, zero sums, boundaries and a day-off rating."""
    folder = tempfile.mkdtemp(prefix="report-case-")
    comp = [(d("2026-02-01"), 1, "Acme2025", "actif", 60)] + [
        (d("2026-03-01"), s, f, st, c) for s, f, st, c in [
            (1, "Acme2025", "actif", 80), (2, "Acme2025", "actif", 90),
            (3, "Acme2025", "actif", 70), (4, "Acme2025", "actif", 100),
            (5, "Acme2025", "actif", 40), (6, "Acme2025", "résilié", 10),
            (7, "Acme2025", None, 10), (8, "Other", "actif", 10)]]
    replies = [(d("2026-02-01"), 1, 10, 5, 50.0), (d("2026-03-01"), 1, 49, 7, 14.29),
               (d("2026-03-01"), 2, 50, 25, 50.0), (d("2026-03-01"), 3, 32, 1, 3.13),
               (d("2026-03-01"), 4, 50, 50, 100.0)]
    ratings = [(d("2026-02-01"), "1", "p1", "gmb", 4.0), (d("2026-02-01"), "1", "p1b", "gmb", 4.6),
               (d("2026-03-01"), "1", "p1", "gmb", 4.1), (d("2026-03-01"), "1", "f1", "facebook", 1.0),
               (d("2026-03-01"), "2", "p2", "gmb", 4.1), (d("2026-03-01"), "3", "p3", "gmb", 4.2),
               (d("2026-03-01"), "4", "p4", "gmb", 4.2), (d("2026-03-02"), "5", "p5", "gmb", 2.0)]
    traffic = [(d("2025-12-31"), "p1", 999, 999, 999, 999), (d("2026-03-01"), "p1", 100, 10, 2, 3),
               (d("2026-03-15"), "p1", 50, 5, 1, 1), (d("2026-03-10"), "p2", 25, 4, 0, 2),
               (d("2026-03-10"), "p9", 777, 777, 777, 777)]
    write_tables(spark, folder, {
        "completion_history": (schemas.COMPLETION_HISTORY, [
            dict(period=p, shop_id=s, franchise_label=f, shop_status=st, completion_rate=c)
            for p, s, f, st, c in comp]),
        "review_reply_history": (schemas.REVIEW_REPLY_HISTORY, [
            dict(date=p, erp_shop_id=s, franchise_label="Acme2025", total_reviews=t,
                 answered_reviews=a, response_rate=r) for p, s, t, a, r in replies]),
        "daily_pages_reviews": (schemas.DAILY_PAGES_REVIEWS, [
            dict(date=p, erp_shop_id=s, page_id=pg, media=m, rating=r)
            for p, s, pg, m, r in ratings]),
        "lookup_media_tools": (schemas.LOOKUP_MEDIA_TOOLS, [
            dict(erp_shop_id=str(i), franchise_label="acme2025") for i in range(1, 6)]),
        "lookup_myspace": (schemas.LOOKUP_MYSPACE, [
            dict(erp_shop_id="1", gmb_page_id="p1", inactive=0),
            dict(erp_shop_id="2", gmb_page_id="p2", inactive=None)]),
        "google_pages_performance_report": (schemas.GOOGLE_PAGES_PERFORMANCE_REPORT, [
            dict(date=p, page_id=pg, business_impressions=i, actions_total=a, call_clicks=c,
                 website_clicks=w) for p, pg, i, a, c, w in traffic]),
    })
    detail = report.run_shop_period_detail(spark, folder, franchise="acme2025")
    assert detail.count() == 8
    kpis = {r.period: r for r in report.run_period_kpis(spark, folder, franchise="acme2025").collect()}
    feb, mar = kpis[d("2026-02-01")], kpis[d("2026-03-01")]
    assert (feb.active_shops, feb.avg_completion_rate, feb.avg_reviews, feb.avg_rating) == (2, 60.0, 10.0, 4.3)
    assert (feb.avg_response_rate, feb.red_count, feb.orange_count, feb.grey_count, feb.green_count) == (50.0, 0, 1, 1, 0)
    assert (feb.impressions_sum, feb.impressions_avg, feb.call_clicks_sum) == (0.0, None, 0.0)
    assert (mar.active_shops, mar.avg_completion_rate, mar.avg_reviews, mar.avg_rating) == (5, 76.0, 45.25, 4.15)
    assert (mar.avg_response_rate, mar.red_count, mar.orange_count, mar.grey_count, mar.green_count) == (33.48, 1, 1, 1, 2)
    assert (mar.impressions_sum, mar.impressions_avg, mar.actions_sum, mar.actions_avg) == (175.0, 87.5, 19.0, 9.5)
    assert (mar.website_clicks_sum, mar.website_clicks_avg, mar.call_clicks_sum, mar.call_clicks_avg) == (6.0, 3.0, 3.0, 1.5)
    every = report.run_franchise_period_kpis(spark, folder).where(F.col("franchise_label") == "Acme2025")
    assert every.count() == 2


def test_zone_boundaries(spark):
    from vitrine.functions.zones import reputation_zone
    rows = [(4.19, 49), (4.19, 50), (4.2, 49), (4.2, 50), (None, 10), (3.0, None)]
    df = spark.createDataFrame(rows, "rating DOUBLE, total_reviews BIGINT")
    got = [r.z for r in df.select(reputation_zone().alias("z")).collect()]
    assert got == ["orange", "red", "grey", "green", "green", "green"]


@pytest.mark.parametrize("text", ["01-03-2026\n", " 1-3-2026", "1-3-2026 ", "٣-٣-٢٠٢٦"])
def test_period_text_must_be_exact(text):
    with pytest.raises(ValueError):
        parse_period(text)


def test_pages_and_franchise_rows_multiply_and_spellings_meet(spark):
    """One shop with two pages and two lookup rows, under two spellings of its franchise."""
    def frame(ddl, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in schemas.column_names(ddl)) for r in rows], ddl)

    traffic = frame(schemas.GOOGLE_PAGES_PERFORMANCE_REPORT, [
        {"page_id": page, "date": d(day), "business_impressions": n}
        for page, day, n in [("p", "2026-01-03", 10), ("p", "2026-01-04", 5), ("q", "2026-01-05", 100),
                             ("p", "2025-12-31", 1000), ("other", "2026-01-05", 7)]])
    links = frame(schemas.LOOKUP_MYSPACE, [
        {"erp_shop_id": "1", "gmb_page_id": "p", "inactive": 0}, {"erp_shop_id": "1", "gmb_page_id": "p", "inactive": 0},
        {"erp_shop_id": "1", "gmb_page_id": "q", "inactive": 1}, {"erp_shop_id": "2", "gmb_page_id": "other"}])
    lookup = frame(schemas.LOOKUP_MEDIA_TOOLS, [
        {"erp_shop_id": "1", "shop_label": "Shop", "franchise_label": label} for label in ("Café", "Café", "CAFE")]
        + [{"erp_shop_id": "2", "shop_label": "Other", "franchise_label": "Cafe "}])
    got = report.monthly_performance(traffic, links, lookup, "cafe").collect()
    # Page p: 15 impressions, two links, and two lookup rows of one spelling but one of the other.
    assert sorted((r.page_id, r.franchise_label, r.impressions_total) for r in got) == [
        ("p", "CAFE", 30), ("p", "Café", 60), ("q", "CAFE", 100), ("q", "Café", 200)]
    ratings = frame(schemas.DAILY_PAGES_REVIEWS, [
        {"erp_shop_id": shop, "page_id": "p", "date": d(day), "rating": 4.0, "media": media}
        for shop, day, media in [("1", "2026-01-01", "gmb"), ("1", "2026-01-02", "GMB"), ("1", "2026-01-03", "fb"),
                                 ("2", "2026-01-04", "gmb")]])
    days = [r.date for r in report.daily_ratings(ratings, lookup, "CAFÉ").collect()]
    assert days == [d("2026-01-02")] * 3 + [d("2026-01-01")] * 3
