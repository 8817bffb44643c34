"""Quality rules, quality classifier and toxicity tagger.  All texts and labels are made up."""

import math
import random
import re

import numpy as np
import pytest

from vitrine.llm.discriminant import keep_good, score_quality
from vitrine.llm.quality_rules import judge_quality, rate_is_below
from vitrine.llm.stats import text_stats
from vitrine.llm.toxicity import score_toxicity
from vitrine.llm.words import text_buffer

ODD = [None, "", " \n ", "word", "a b " * 20000]


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeilnorstu", k=rng.randrange(1, 9))) for _ in range(n))


def test_counts_follow_their_definition():
    import pyarrow as pa

    rng = random.Random(1)
    texts = [*ODD[:4], *("".join(rng.choices(["a", "b ", "a b c", "\n", " ", "#", "é", "\t", "!", "\u2003"],
                                             k=rng.randrange(40))) for _ in range(800))]
    got = text_stats(*text_buffer(pa.array(texts)))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = text.split("\n")
        triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, t in enumerate(triples) if triples.count(t) > 1 for j in range(3)}
        expected = {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:k] for k, x in enumerate(lines)),
            "n_repeat_words": len(again), "n_distinct": len(set(words))}
        assert {k: got[k][i] for k in expected} == expected, text


def test_exact_binomial_test():
    for rejected, total, rate in [(0, 100, 0.05), (2, 100, 0.1), (7, 60, 0.2), (5, 10, 0.4)]:
        tail = sum(math.comb(total, k) * rate**k * (1 - rate)**(total - k) for k in range(rejected + 1))
        if rejected < rate * total:
            assert rate_is_below(rejected, total, rate, tail * 1.001)
        assert not rate_is_below(rejected, total, rate, tail * 0.999)


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose is good; shouted prose is bad; two insults and a stem are toxic."""
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(3000):
        bad, toxic = i % 5 == 0, i % 7 == 0
        text = prose(rng, rng.randrange(60, 120))
        if bad:
            text = text.upper().replace(" ", "!! ")
        if toxic:
            words = text.split()
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["dolt", "oaf", "schuft" + prose(rng, 1)]))
            text = " ".join(words)
        docs.append((i, text, 0.5))
        labels.append((i, int(not bad), int(toxic)))
    docs += [(10_000 + i, t, None) for i, t in enumerate(ODD)] + [(10_000, None, None)]
    labels += [(10_003, None, None), (77_777, 1, 1)]
    return (spark.createDataFrame(docs, "doc_id bigint, text string, score double"),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))


def accuracy(scored, label):
    rows = [r for r in scored.collect() if r["held_out"] and r["doc_id"] < 10_000]
    return np.mean([r["predicted"] == label(r["doc_id"]) for r in rows])


def test_held_out_accuracy(corpus):
    docs, labels = corpus
    assert accuracy(score_quality(docs, labels), lambda i: i % 5 != 0) > 0.98
    tagged = score_toxicity(docs, labels)
    assert accuracy(tagged, lambda i: i % 7 == 0) > 0.97
    texts = dict(docs.select("doc_id", "text").collect())
    found = [texts[r["doc_id"]][s["start"]:s["end"]].lower() for r in tagged.collect() for s in r["spans"]]
    assert np.mean([f in ("dolt", "oaf") or f.startswith("schuft") for f in found]) > 0.97


def test_rules_spare_good_texts(corpus):
    docs, labels = corpus
    rows = [r for r in judge_quality(docs, labels).collect() if r["doc_id"] < 10_000]
    assert np.mean([r["kept"] for r in rows if r["doc_id"] % 5]) > 0.98
    assert np.mean([r["kept"] for r in rows if r["doc_id"] % 5 == 0]) < 0.05


def test_odd_rows_and_missing_labels(corpus):
    docs, labels = corpus
    odd = docs.where("doc_id >= 10000")
    for run in (score_quality, score_toxicity, judge_quality):
        assert run(docs, labels).count() == docs.count()
        assert run(odd, labels.limit(0)).count() == len(ODD) + 1
        assert run(odd.limit(0), labels).count() == 0
    assert all(0 <= r["score"] <= 1 for r in score_toxicity(docs, labels).where("doc_id >= 10000").collect())
    assert keep_good(docs, labels).columns == docs.columns
