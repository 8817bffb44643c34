"""Stored histories keep every row they should.  All shops are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from vitrine import schemas
from vitrine.jobs import cli
from vitrine.jobs.maintenance import backfill_reply_history, repair_reply_history
from vitrine.jobs.review_store import merge_reviews, read_current_reviews
from vitrine.jobs.snapshot_jobs import completion_job, contract_status_snapshot, read_history
from vitrine.operators.graph import connected_components
from vitrine.plans.history import page_link_changes
from vitrine.sinks.history import append_partitioned, replace_partitions

JAN, FEB, MAR = (dt.date(2026, m, 1) for m in (1, 2, 3))


def stored(spark, rows):
    path = tempfile.mkdtemp(prefix="history-") + "/replies"
    append_partitioned(spark.createDataFrame(rows, schemas.REVIEW_REPLY_HISTORY), path, "date")
    return path


def kept(spark, path):
    return sorted((tuple(r) for r in read_history(spark, path, schemas.REVIEW_REPLY_HISTORY).collect()), key=str)


def reply(shop, date, total, answered=0):
    return (shop, date, "Shop", "Label", "actif", total, answered, 0.0)


def test_repair_keeps_partitions_and_later_appends(spark):
    path = stored(spark, [reply(1, JAN, 3), reply(1, JAN, 5), reply(None, JAN, 1), reply(None, JAN, 2), reply(1, FEB, 7)])
    repair_reply_history(spark, path)
    expected = [reply(1, JAN, 5), reply(None, JAN, 2), reply(1, FEB, 7)]
    assert kept(spark, path) == sorted(expected, key=str)
    append_partitioned(spark.createDataFrame([reply(2, MAR, 1)], schemas.REVIEW_REPLY_HISTORY), path, "date")
    assert repair_reply_history(spark, path) == 0
    assert kept(spark, path) == sorted([*expected, reply(2, MAR, 1)], key=str)


def test_an_empty_snapshot_clears_its_period(spark):
    path = stored(spark, [reply(1, JAN, 3), reply(1, FEB, 7)])
    nothing = spark.createDataFrame([], schemas.REVIEW_REPLY_HISTORY)
    assert replace_partitions(nothing, path, "date", FEB) == 0
    assert kept(spark, path) == [reply(1, JAN, 3)]
    replace_partitions(spark.createDataFrame([reply(4, FEB, 1)], schemas.REVIEW_REPLY_HISTORY), path, "date", FEB)
    assert kept(spark, path) == [reply(1, JAN, 3), reply(4, FEB, 1)]


def test_backfill_appends_whole_rows(spark):
    def review(number, shop, label, day, answered):
        at = dt.datetime(2026, 1, day)
        return {"review_id": number, "erp_shop_id": shop, "shop_label": f"Shop {shop}", "franchise_label": label,
                "shop_status": "actif", "created_at": at, "ingested_at": at, "review_reply": "Merci" if answered else None}

    path = stored(spark, [reply(1, FEB, 9)])
    feed = tempfile.mkdtemp(prefix="feed-") + "/reviews"
    spark.createDataFrame([review(1, 1, "Old", 2, True), review(2, 1, "New", 9, False), review(3, None, None, 4, True)],
                          schemas.REVIEW_EXTRACT).write.parquet(feed)
    assert backfill_reply_history(spark, feed, path, "2026-02-01", "2026-02-01") == 2
    assert kept(spark, path) == sorted([
        reply(1, FEB, 9), (1, FEB, "Shop 1", "New", "actif", 2, 1, 50.0),
        (None, FEB, "Shop None", None, "actif", 1, 1, 100.0)], key=str)


def test_one_status_per_shop(spark):
    links = [("1", "old", 1), ("1", "new", 0), ("2", "a", 1), ("2", "b", 3), ("3", "c", None)]
    got = contract_status_snapshot(
        spark.createDataFrame(links, "erp_shop_id string, gmb_page_id string, inactive int"), "1-3-2026")
    assert sorted(map(tuple, got.collect())) == [(MAR, "1", "actif"), (MAR, "2", "résilié"), (MAR, "3", "actif")]


def test_a_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(1000)] + [(5000, 5001), (7, 7), (8000, None)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(1001)} | {(5000, 5000), (5001, 5000)}


def test_page_links_gained_and_lost(spark):
    def row(date, **on):
        return {"date": date, "erp_shop_id": 1, **{c: on.get(c, 0) for c in (
            "has_fb", "has_gmb", "has_insta", "has_lkdin_page", "has_lkdin_profil")}}

    rows = [row(JAN, has_fb=1), row(JAN, has_gmb=1), row(FEB, has_gmb=1, has_insta=1), row(MAR, has_gmb=1, has_insta=1)]
    got = page_link_changes(spark.createDataFrame(rows, schemas.LIAISON_HISTORY)).collect()
    assert [tuple(r) for r in got] == [(1, FEB, JAN, ["has_insta"], ["has_fb"])]


def test_rejected_listings_stay_in_quarantine_once(spark, tmp_path):
    rows = [{"shop_id": i, "completion_rate": rate, "shop_status": "actif"}
            for i, rate in [(1, 50.0), (2, 101.0), (3, 80.0), (3, 81.0), (None, 5.0)]]
    source, history, quarantine = (str(tmp_path / n) for n in ("listing", "history", "quarantine"))
    columns = schemas.column_names(schemas.LISTING_EXTRACT)
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows],
                          schemas.LISTING_EXTRACT).write.parquet(source)
    for _ in range(2):
        assert completion_job(spark, source, history, "1-3-2026", "replace", quarantine) == 1
    assert [r.shop_id for r in spark.read.parquet(history).collect()] == [1]
    rejected = spark.read.parquet(quarantine).select("shop_id", "reason").collect()
    assert sorted(map(tuple, rejected), key=str) == [
        (2, "bad_completion_rate"), (3, "duplicate_shop_id"), (3, "duplicate_shop_id"), (None, "null_shop_id")]


def test_a_compacted_store_serves_the_same_reviews(spark, sf0001, tmp_path):
    feed = spark.read.schema(schemas.REVIEW_EXTRACT).parquet(f"{sf0001}/review_extract.parquet")
    store, compacted = str(tmp_path / "store"), str(tmp_path / "compacted")
    for _ in range(2):
        merge_reviews(feed, store)
    assert cli.main(["compact", "reviews", "--store", store, "--out", compacted]) == 0
    before, after = (read_current_reviews(spark, p) for p in (store, compacted))
    assert spark.read.parquet(compacted).count() == before.count() == spark.read.parquet(store).count() / 2
    assert not before.exceptAll(after).count()
