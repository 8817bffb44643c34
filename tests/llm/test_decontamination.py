"""Benchmark windows in documents against a plain search; the texts are made up."""

import hashlib
import random
import re

import pytest

from vitrine.llm import decontamination
from vitrine.llm.decontamination import drop_contaminated, find_benchmark_text


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items):
    mine, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(10, len(theirs))
        for window in {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if theirs else ():
            for i in range(len(mine) - size + 1):
                if tuple(mine[i:i + size]) == window:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return (len(mine), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))


@pytest.mark.parametrize("broadcast_up_to, stretch", [(10**6, 1000), (10**6, 7), (0, 1)])
def test_equals_a_plain_search(spark, monkeypatch, broadcast_up_to, stretch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_GRAMS", broadcast_up_to)
    monkeypatch.setattr(decontamination, "STRETCH", stretch)
    rng = random.Random(6)
    vocabulary = ["a", "B", "É", "é", "x1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 7, 9, 10, 11, 14, 30])))) for i in range(25)]
    items += [(25, None), (26, " - "), (9, items[3][1]), (27, items[3][1])]
    rows = []
    for i in range(150):
        parts = rng.choices(vocabulary, k=rng.randrange(25))
        for _ in range(rng.randrange(3)):
            item = (items[rng.randrange(25)][1]).split()
            cut = rng.randrange(len(item))
            parts += item[cut:] + rng.choices(vocabulary, k=rng.randrange(4)) + item[:cut]
        rows.append((i, ", ".join(parts), 0))
    rows += [(900, None, 1), (901, "", 1), (902, "a b " * 3000, None), (902, "a b " * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, place int")
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r[0]: tuple(r)[1:] for r in find_benchmark_text(docs, tests).collect()}
    assert got == {i: plain_search(t, items) for i, t, _ in rows}
    clean = {r["doc_id"] for r in drop_contaminated(docs, tests).collect()}
    assert clean == {i for i, r in got.items() if not r[-1]}


def test_rows_are_judged_one_by_one(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, item), (None, "x"), (1, item), (1, "y"), (1, "y")], "doc_id bigint, text string")
    left = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == [(1, "y"), (1, "y"), (None, "x")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    tests = spark.createDataFrame([], "item_id bigint, text string")
    assert tuple(find_benchmark_text(docs, tests).first())[1:4] == (3, 0, 0)
    assert find_benchmark_text(docs.limit(0), tests).count() == 0
