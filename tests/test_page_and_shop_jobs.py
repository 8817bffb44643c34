"""Duplicate shops, page reach, silence alerts and traffic forecasts; all rows are made up for the tests."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from vitrine import schemas
from vitrine.functions.text import plain_text
from vitrine.models import traffic_forecast
from vitrine.operators.lineage import materialized
from vitrine.plans import duplicates
from vitrine.plans.duplicates import listing_duplicate_shops


def test_plain_text(spark):
    texts = ["  Été\t ﬁn ", "İé", " \n", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in frame.select(plain_text("t")).collect()] == ["ete fin", "ie", None, None]


def listing(spark, rows):
    return spark.createDataFrame(rows, "shop_id bigint, shop_label string, street string, zip_code string, "
                                       "email_address string, phone string")


def test_planted_duplicates_are_found(spark):
    """A head office's number stands at every shop; a tenth of the shops has a copy with a typing error."""
    rng = random.Random(4)
    rows, planted = [], set()
    for i in range(600):
        name = "Agence " + "".join(rng.choice("abcdefghij") for _ in range(12))
        rows.append((i, name, f"{i} rue Haute", "01000", None, "+33 1 00"))
        if i % 10 == 0:
            at = rng.randrange(7, len(name))
            rows.append((1000 + i, name[:at].upper() + "é" + name[at + 1:] + rng.choice(["", "x"]), None, None, None, "33100"))
            planted.add((i, 1000 + i))
    got = listing_duplicate_shops(listing(spark, rows))
    assert {(r.shop_id, r.other_shop_id) for r in got.collect()} == planted  # precision and recall of 1
    assert {tuple(r.shared) for r in got.collect()} == {("phone",)}


def test_duplicates_by_any_row_of_a_shop(spark):
    rows = [(1, "Nord", "1 Rue  Haute", "01", "a@x.fr", "12"), (1, "Sud", None, "01", None, None),
            (2, "sudé", "1 rue haute", "01 ", "A@X.FR", ""), (3, "Nord", "2 rue haute", "01", None, None),
            (4, "Est", None, None, "a@x.fr", None), (None, "Nord", "1 rue haute", "01", None, "12"), (5, None, None, None, "a@x.fr", None)]
    got = sorted(map(tuple, listing_duplicate_shops(listing(spark, rows + rows[:2])).collect()))
    assert got == [(1, 2, 1, ["address", "email"])]  # "Est" is three edits from "Sud"


def test_forms_of_names_are_made_in_many_tasks(spark, monkeypatch):
    """The names are small, but their forms are not: no single task makes them all."""
    made = []
    monkeypatch.setattr(duplicates, "TASK_FORMS", 2000)
    monkeypatch.setattr(duplicates, "materialized", lambda df: made.append(materialized(df)) or made[-1])
    rows = [(i, f"Agence {i:04}", None, None, None, "33100") for i in range(0, 4000, 50)]
    rows += [(10_000 + i, name, *rest) for i, name, *rest in rows]
    got = listing_duplicate_shops(listing(spark, rows)).where("name_distance = 0")
    assert {(r.shop_id, r.other_shop_id) for r in got.collect()} == {(i, 10_000 + i) for i in range(0, 4000, 50)}
    forms = next(df for df in made if "form" in df.columns)
    per_task = forms.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[0] < per_task[1] / 3
    assert forms.count() == forms.distinct().count()  # equal names are taken once, so nothing is left to merge


def feed(spark, rows):
    frame = spark.createDataFrame([(p, d, v) for p, d, v in rows], "page_id string, date date, business_impressions bigint")
    return frame.selectExpr(*[c if c in frame.columns else f"cast(null as bigint) as {c}"
                              for c in schemas.column_names(schemas.GOOGLE_PAGES_PERFORMANCE_REPORT)])


def test_forecast_learns_only_from_the_past(spark):
    """Pages with a weekly rhythm: the forecast follows it, the last value doesn't."""
    rng, cut = random.Random(2), dt.date(2026, 6, 30)
    rows = []
    for page in range(12):
        for n in range(-200, 28):
            date = cut + dt.timedelta(n)
            if rng.random() < 0.7:
                rows.append((f"p{page}", date, int((page + 1) * (300 if date.weekday() > 4 else 100) * rng.uniform(0.9, 1.1))))
    rows += [("zero", cut, 0), ("null", cut, None), ("late", cut + dt.timedelta(3), 9)]
    got = traffic_forecast.traffic_forecast(feed(spark, rows), cut).cache()
    assert got.count() == 13 * 28 and got.where("not forecast >= 0 or forecast = double('inf')").count() == 0
    error = traffic_forecast.held_out_error(got).first()
    assert error.forecast_error < 0.2 * error.last_value_error
    past = [r for r in rows if r[1] <= cut]
    again = traffic_forecast.traffic_forecast(feed(spark, past + past[:50]), cut)
    same = got.select("page_id", "date", F.round("forecast", 6), "last_value").exceptAll(
        again.select("page_id", "date", F.round("forecast", 6), "last_value"))
    assert same.count() == 0 and again.where("actual is not null").count() == 0
