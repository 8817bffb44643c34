"""Near-copy groups against all pairs of sets; the texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from corpus_pipeline import keep_one_copy
from vitrine.llm import near_copies
from vitrine.llm.near_copies import group_near_copies, keep_one_of_each


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}


def by_all_pairs(rows):
    sets = {i: shingle_set(t) for i, t, *_ in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up(rng, groups, copies):
    rows = []
    for _ in range(groups):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 3, 6, 20, 60, 150]))]
        for _ in range(rng.randrange(1, copies)):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(["NEW", "x", "É", "é"])
            rows.append((len(rows), " ".join(words), None))
    return rows


@pytest.mark.parametrize("crowd, block, groups, copies", [(96, 1200, 40, 12), (4, 15, 12, 60)])
def test_equals_all_pairs(spark, monkeypatch, crowd, block, groups, copies):
    monkeypatch.setattr(near_copies, "BLOCK_CLASSES", block)
    monkeypatch.setattr(near_copies, "CROWD", crowd)
    rows = made_up(random.Random(groups), groups, copies)
    rows += [(9000, None, 1), (9001, "", 1), (9002, "a b c d e " * 4000, 1), (9003, "A b c d e " * 4000, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int").repartition(3)
    expected = by_all_pairs(rows)
    got = {r[0]: (r[1], r[2]) for r in group_near_copies(docs).collect()}
    assert got == expected
    if groups == 12:
        assert {r[0] for r in keep_one_of_each(docs).select("doc_id").collect()} == {
            i for i, (_, c) in expected.items() if i == c}


def test_one_row_of_a_group_stays(spark, tmp_path):
    a, b = "one two three four five six seven", "a b c d e f g h"
    rows = [(1, a), (1, a), (None, a), (3, a), (3, b), (None, "x y z"), (None, "x y z"), (4, None), (4, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    for kept in (keep_one_of_each(docs), keep_one_copy(spark, docs, "")):
        assert sorted(map(tuple, kept.collect()), key=str) == sorted(
            [(1, a), (3, b), (None, "x y z"), (4, None), (4, None)], key=str)


def test_nothing_to_compare(spark):
    docs = spark.createDataFrame([(1, None), (2, "a"), (2, "a"), (None, "a")], "doc_id bigint, text string")
    assert sorted(map(tuple, group_near_copies(docs).collect()), key=str) == [
        (1, 0, 1), (2, 1, 2), (2, 1, 2), (None, 1, 2)]
    assert group_near_copies(docs.limit(0)).count() == 0


def test_a_common_passage_makes_no_pairs(spark):
    """The sketch is as coarse here as in a very large corpus: it can't tell common n-grams from rare ones."""
    passage = " ".join(f"common{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(k, " ".join([passage, *(f"own{k}x{i}" for i in range(60))])) for k in range(300)], "doc_id bigint, text string").repartition(3)
    table, order = near_copies.describe_sets(docs)
    coarse = order._replace(rank=np.zeros_like(order.rank))

    def pairs(order):
        return near_copies.candidates(near_copies.first_fragments(docs, order, 4, 85), 85, near_copies.CROWD).count()

    assert pairs(coarse) >= 299
    assert pairs(near_copies.mark_shared(docs, table, coarse, 4, 85)) == 0


def test_sets_too_small_for_a_link_make_no_pairs(spark):
    """With five or fewer n-grams only an equal set is close enough, and equal sets are one class anyway."""
    docs = spark.createDataFrame([(k, " ".join(["a", "b", "c", "d", "e", "f", "g"][:3 + k % 5] + [f"own{k}", "x"]))
                                  for k in range(40)], "doc_id bigint, text string")
    table, order = near_copies.describe_sets(docs)
    sizes = {r.set_id: r.n for r in table.collect()}
    compared = {r.set_id for r in near_copies.first_fragments(docs, order, 4, 85).collect()}
    assert compared == {s for s, n in sizes.items() if n > 5} != set(sizes)
