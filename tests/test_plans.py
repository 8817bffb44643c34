"""Plan shapes: narrow snapshots do not shuffle, report plans run no Python,
filters and column selections reach the Parquet scans."""

from vitrine.plans import building_blocks, quality, report, reviews, snapshots, traffic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_snapshots_do_not_shuffle(spark, sf001):
    for run in (snapshots.run_completion_snapshot, snapshots.run_liaisons_snapshot,
                snapshots.run_stamp_date):
        assert "Exchange" not in plan_of(run(spark, sf001)), run.__name__


def test_reply_snapshot_combines_map_side(spark, sf001):
    plan = plan_of(snapshots.run_review_reply_snapshot(spark, sf001))
    assert "partial_count" in plan


def test_no_python_in_report_plans(spark, sf001):
    for run in (report.run_period_kpis, report.run_franchise_period_kpis,
                reviews.run_reply_latency_by_shop, traffic.run_top_shops_by_actions):
        plan = plan_of(run(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, run.__name__


def test_only_the_label_normaliser_uses_python(spark, sf001):
    plan = plan_of(quality.run_franchise_label_variants(spark, sf001))
    assert "ArrowEvalPython" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(building_blocks.run_filter_since(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-01-01)]" in plan
    kpis = plan_of(report.run_period_kpis(spark, sf001))
    # The active-status filter is pushed through the left joins into the history scan,
    # and only the needed history columns are read.
    assert "EqualTo(shop_status,actif)" in kpis
    # So is the franchise label, as plain text, and the medium of the ratings.
    assert "EqualTo(franchise_label,Nidora2025)" in kpis
    assert "In(media, [" in kpis
    assert "collate(" not in kpis
    assert "ReadSchema: struct<period:date,shop_id:bigint,franchise_label:string," \
           "shop_status:string,completion_rate:bigint>" in kpis


def test_traffic_is_aggregated_before_the_lookup_join(spark, sf001):
    plan = plan_of(report.run_monthly_performance(spark, sf001))
    first_agg = plan.rfind("partial_sum(business_impressions")
    join = plan.find("HashJoin")
    assert first_agg > join > 0  # the partial aggregate sits below (after, in the text) the join


def test_one_franchise_report_aggregates_its_own_pages_only(spark, sf001):
    plan = plan_of(report.run_monthly_performance(spark, sf001))
    assert 0 < plan.rfind("partial_sum(business_impressions") < plan.rfind("LeftSemi")


def test_top_lists_are_cut_before_the_shuffle(spark, sf001):
    plan = plan_of(traffic.run_top_shops_by_actions(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bucketed_histories_join_without_shuffle(spark, sf001):
    import os
    import tempfile

    from vitrine.sinks.history import create_table
    from vitrine.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="bucketed-")
    spark.sql("CREATE DATABASE IF NOT EXISTS vitrine_bucketed")
    comp = read_table(spark, sf001, "completion_history")
    reply = read_table(spark, sf001, "review_reply_history")
    create_table(comp, "vitrine_bucketed.completion_history",
                 path=os.path.join(folder, "c"), bucket_by=(["period", "shop_id"], 8))
    create_table(reply, "vitrine_bucketed.reply_by_shop", path=os.path.join(folder, "r"),
                 bucket_by=(["date", "erp_shop_id"], 8))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a = spark.table("vitrine_bucketed.completion_history")
        b = spark.table("vitrine_bucketed.reply_by_shop")
        joined = a.join(b, (a.shop_id == b.erp_shop_id) & (a.period == b.date), "left")
        plan = plan_of(joined)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() >= a.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_cross_joins_in_any_plan(spark, sf001):
    import importlib

    for module in ("snapshots", "report", "reviews", "traffic", "history", "quality",
                   "building_blocks"):
        mod = importlib.import_module(f"vitrine.plans.{module}")
        for name in dir(mod):
            if not name.startswith("run_") or name == "run_shop_page_components":
                continue
            plan = plan_of(getattr(mod, name)(spark, sf001))
            assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name


def test_fact_tables_are_scanned_once(spark, sf001):
    import importlib
    import re

    facts = ("review_extract", "daily_pages_reviews", "google_pages_performance_report")
    for module in ("snapshots", "report", "reviews", "traffic", "history", "quality",
                   "building_blocks"):
        mod = importlib.import_module(f"vitrine.plans.{module}")
        for name in dir(mod):
            if not name.startswith("run_") or name == "run_shop_page_components":
                continue
            scans = re.findall(r"/(\w+)\.parquet", plan_of(getattr(mod, name)(spark, sf001)))
            for table in facts:
                assert scans.count(table) <= 1, (name, table)
