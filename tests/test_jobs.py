"""Laws of the jobs, sinks and operators: idempotence, order-freedom, exactness."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from vitrine import schemas
from vitrine.jobs import review_store, snapshot_jobs, traffic_rollup
from vitrine.operators.graph import bipartite_components
from vitrine.operators.selection import lower_median
from vitrine.plans.traffic import traffic_monthly_all_pages
from vitrine.sinks.csv import read_csv, write_csv
from vitrine.sinks.history import create_table
from vitrine.sources.tables import read_table, table_path


def rows_of(df):
    return normalized([tuple(r) for r in df.collect()])


def test_replace_period_twice_equals_once(spark, sf001):
    folder = tempfile.mkdtemp(prefix="replace-")
    hist = os.path.join(folder, "completion")
    read_table(spark, sf001, "completion_history").write.partitionBy("period").parquet(hist)
    listing = table_path(sf001, "listing_extract")
    snapshot_jobs.completion_job(spark, listing, hist, "1-3-2026", mode="replace")
    once = rows_of(snapshot_jobs.read_history(spark, hist, schemas.COMPLETION_HISTORY))
    snapshot_jobs.completion_job(spark, listing, hist, "1-3-2026", mode="replace")
    twice = rows_of(snapshot_jobs.read_history(spark, hist, schemas.COMPLETION_HISTORY))
    assert once == twice
    others = read_table(spark, sf001, "completion_history").where(
        F.col("period") != F.lit(__import__("datetime").date(2026, 3, 1))).count()
    assert len(once) == others + 244


def test_append_reports_rows_and_bad_period_writes_nothing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="append-")
    hist = os.path.join(folder, "liaisons")
    src = table_path(sf001, "liaison_extract")
    n = snapshot_jobs.liaisons_job(spark, src, hist, "1-3-2026")
    assert n == spark.read.parquet(hist).count()
    assert snapshot_jobs.liaisons_job(spark, src, hist, "01-03-2026") == n
    assert spark.read.parquet(hist).count() == 2 * n
    with pytest.raises(ValueError):
        snapshot_jobs.liaisons_job(spark, src, os.path.join(folder, "other"), "31-02-2026")
    assert not os.path.exists(os.path.join(folder, "other"))


def test_create_table_fails_when_name_taken(spark, sf0001):
    df = read_table(spark, sf0001, "completion_history")
    folder = tempfile.mkdtemp(prefix="create-")
    create_table(df, "vitrine_test_history", path=os.path.join(folder, "t1"))
    before = spark.table("vitrine_test_history").count()
    with pytest.raises(Exception):
        create_table(df, "vitrine_test_history", path=os.path.join(folder, "t2"))
    assert spark.table("vitrine_test_history").count() == before
    assert spark.table("vitrine_test_history").schema == df.schema


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up labels with separators, quotes, line breaks and outer spaces.
    rows = [(1, "", "a,b"), (2, None, 'say "hi"'), (3, "  lead and trail  ", "l1\nl2"),
            (4, "é", None), (5, '"', ",")]
    df = spark.createDataFrame(rows, "id BIGINT, a STRING, b STRING")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    write_csv(df, path)
    assert rows_of(read_csv(spark, path, "id BIGINT, a STRING, b STRING")) == rows_of(df)


def test_review_upsert_any_split_any_order(spark, sf0001):
    feed = read_table(spark, sf0001, "review_extract")
    whole = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "all")
    review_store.merge_reviews(feed, whole)
    expected = rows_of(review_store.read_current_reviews(spark, whole))
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=7)
    split = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "split")
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        review_store.merge_reviews(part, split)
    assert rows_of(review_store.read_current_reviews(spark, split)) == expected


def test_traffic_rollup_any_order_and_replay(spark, sf0001):
    feed = read_table(spark, sf0001, "google_pages_performance_report")
    expected = rows_of(traffic_monthly_all_pages(feed))
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=3)
    base = tempfile.mkdtemp(prefix="rollup-")
    rollup = os.path.join(base, "rollup")
    for i in [2, 0, 1, 0]:
        traffic_rollup.merge_traffic_batch(parts[i], f"b{i}", rollup)
    assert rows_of(traffic_rollup.read_rollup(spark, rollup)) == expected


def test_lower_median_matches_sorting_across_rounds(spark):
    rnd = random.Random(5)
    rows = [(None if i % 7 == 0 else i % 3, rnd.choice([rnd.randrange(2**62), 5, 8191, 8192]))
            for i in range(3000)]
    df = spark.createDataFrame(rows + [(9, None), (8, 0)], "g BIGINT, v BIGINT")
    rows.append((8, 0))
    got = {r.g: r.value for r in lower_median(df, ["g"], "v").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        expected[g] = vals[(len(vals) + 1) // 2 - 1]
    assert got == expected


def test_components_match_union_find(spark):
    # Made-up shop-page links: a chain, a star and isolated pairs.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"), (7, "d"),
             (8, None), (None, "e"), (9, "f"), (3, "g"), (10, "g")]
    df = spark.createDataFrame(edges, "shop_id BIGINT, page_id STRING")
    got = {r.shop_id: (r.component, r.component_shops, r.component_pages)
           for r in bipartite_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    valid = [(s, p) for s, p in edges if s is not None and p is not None]
    for s, p in valid:
        parent[find(("s", s))] = find(("p", p))
    groups = {}
    for s, p in valid:
        groups.setdefault(find(("s", s)), set()).update({("s", s), ("p", p)})
    expected = {}
    for members in groups.values():
        shops = sorted(m[1] for m in members if m[0] == "s")
        pages = [m for m in members if m[0] == "p"]
        for s in shops:
            expected[s] = (shops[0], len(shops), len(pages))
    assert got == expected


def test_review_analytics_job_matches_each_metric(spark, sf001):
    from vitrine.jobs.review_analytics import review_analytics_job
    from vitrine.plans import reviews

    out = tempfile.mkdtemp(prefix="review-analytics-")
    written = review_analytics_job(spark, table_path(sf001, "review_extract"),
                                   table_path(sf001, "daily_pages_reviews"), out)
    exact = ["reply_within_48h_rate", "reply_latency_by_shop", "review_rating_distribution",
             "monthly_review_volume", "review_vs_page_rating"]
    for name in exact:
        expected = getattr(reviews, f"run_{name}")(spark, sf001)
        assert rows_of(spark.read.parquet(written[name])) == rows_of(expected), name
    assert spark.read.parquet(written["approx_reply_latency_quantiles"]).count() > 0


def test_traffic_analytics_job_matches_each_metric(spark, sf001):
    from vitrine.jobs.traffic_analytics import traffic_analytics_job
    from vitrine.plans import traffic

    out = tempfile.mkdtemp(prefix="traffic-analytics-")
    written = traffic_analytics_job(
        spark, table_path(sf001, "google_pages_performance_report"),
        table_path(sf001, "lookup_myspace"), table_path(sf001, "lookup_media_tools"), out)
    for name in ["traffic_monthly_all_pages", "traffic_month_over_month", "traffic_device_mix",
                 "top_shops_by_actions", "orphan_traffic_pages"]:
        expected = getattr(traffic, f"run_{name}")(spark, sf001)
        assert rows_of(spark.read.parquet(written[name])) == rows_of(expected), name
    exact_pages = rows_of(spark.read.parquet(written["approx_active_pages"]).select(
        "month", "row_count"))
    assert exact_pages == rows_of(traffic.run_approx_active_pages(spark, sf001).select(
        "month", "row_count"))


def test_report_export_is_plain_decimal_and_ordered(spark, sf001):
    import glob

    from vitrine.jobs.report_job import report_job

    out = tempfile.mkdtemp(prefix="report-")
    kpis = report_job(spark, sf001, out, "Nidora2025", french_headers=True)
    files = glob.glob(os.path.join(out, "kpis", "part-*.csv"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert "E7" not in text and "E6" not in text
    header = text.splitlines()[0]
    assert header.startswith("period,Nombre de shops actifs,taux de complétion moyen")
    periods = [line.split(",")[0] for line in text.splitlines()[1:]]
    assert periods == sorted(periods)
    from vitrine.plans import report
    assert rows_of(kpis) == rows_of(report.run_period_kpis(spark, sf001))
