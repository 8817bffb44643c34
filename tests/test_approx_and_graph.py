"""Approximate queries stay within their stated error; components match a brute force."""

import math

from pyspark.sql import functions as F

from vitrine.plans import quality, reviews, traffic
from vitrine.sources.tables import SourceTables


def test_active_pages_estimate_within_5_percent(spark, sf001):
    t = SourceTables(spark, sf001)
    exact = {r.month: r.n for r in t.google_pages_performance_report
             .groupBy(F.trunc("date", "month").alias("month"))
             .agg(F.countDistinct("page_id").alias("n")).collect()}
    for r in traffic.run_approx_active_pages(spark, sf001).collect():
        assert abs(r.pages_estimate - exact[r.month]) <= 0.05 * exact[r.month]


def _rank_ok(values, estimate, q):
    """The estimate's rank range (ties share it) comes within 0.01 n of q n.

    One extra rank of slack covers q n falling between two integer ranks.
    """
    n = len(values)
    lo = sum(1 for v in values if v < estimate) + 1
    hi = sum(1 for v in values if v <= estimate)
    if hi < lo:
        return False
    nearest = min(max(q * n, lo), hi)
    return abs(nearest - q * n) <= 0.01 * n + 1


def test_reply_latency_quantiles_rank_error(spark, sf001):
    timed = reviews.timed_reviews(SourceTables(spark, sf001).review_extract)
    groups = {}
    for r in timed.select("franchise_label", reviews.utc_month("created_at").alias("m"),
                          "delay_hours").collect():
        groups.setdefault((r.franchise_label, r.m), []).append(r.delay_hours)
    out = reviews.run_approx_reply_latency_quantiles(spark, sf001).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.franchise_label, r.month)]
        assert r.timed == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_impressions_quantiles_rank_error(spark, sf001):
    out = traffic.run_approx_impressions_quantiles(spark, sf001).collect()
    t = SourceTables(spark, sf001)
    per_page = traffic._page_month_sum(t.google_pages_performance_report, "business_impressions")
    values = (per_page.join(traffic._page_links(t.lookup_myspace, t.lookup_media_tools), "page_id")
              .groupBy("franchise_id", "page_id", "month")
              .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("v")).collect())
    groups = {}
    for r in values:
        groups.setdefault((r.franchise_id, r.month), []).append(r.v)
    for r in out:
        vals = groups[(r.franchise_id, r.month)]
        assert r.pages == len(vals)
        for est, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(vals, est, q)


def test_components_match_union_find_on_tables(spark, sf001):
    t = SourceTables(spark, sf001)
    edges = [(r.shop_id, r.page_id) for r in
             quality.shop_page_edges(t.lookup_myspace, t.liaison_extract).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, p in edges:
        a, b = find(("s", s)), find(("p", p))
        if a != b:
            parent[a] = b
    members = {}
    for s, p in edges:
        members.setdefault(find(("s", s)), set()).update({("s", s), ("p", p)})
    expected = {}
    for group in members.values():
        shops = sorted(m[1] for m in group if m[0] == "s")
        pages = sum(1 for m in group if m[0] == "p")
        for s in shops:
            expected[s] = (shops[0], len(shops), pages)
    got = {r.shop_id: (r.component, r.component_shops, r.component_pages)
           for r in quality.run_shop_page_components(spark, sf001).collect()}
    assert got == expected
    assert not math.isnan(len(got))
