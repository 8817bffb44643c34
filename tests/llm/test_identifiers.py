"""Personal identifiers.  All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import pytest

from vitrine.llm.identifiers import (KINDS, find_disguised, find_identifiers, locate_identifiers,
                                     mask_identifiers)

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]")


def by_definition(text):
    def valid(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == 1:
            return all(int(p) <= 255 for p in found.split("."))
        if kind == 2:
            total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10))
                        for k, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS)
                  for m in re.finditer(p, text) if valid(k, m[0]))


def test_plain_identifiers_follow_their_definition():
    rng = random.Random(4)
    pieces = ["a.b@c.de", "@x.y", "a@b", "12.3.4.255", "1.2.3.256", "4111 1111 1111 1111",
              "5500-0000-0000-0004", "+1 (555) 010-9999", "+49", "0", "7", ".", "-", " ", "é", "@", "+", "x"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert find_identifiers(text) == by_definition(text), text


@pytest.mark.parametrize("text, kind, found", [
    ("mail jo [at] site [dot] org now", "email", "jo [at] site [dot] org"),
    ("é mail jo at site dot org now", "email", "jo at site dot org"),
    ("write jо@site.org", "email", "jо@site.org"),
    ("call +one five five five oh one oh nine nine nine nine please", "phone",
     "+one five five five oh one oh nine nine nine nine"),
    ("card ４１１１１１１１１１１１１１１１!", "card", "４１１１１１１１１１１１１１１１"),
])
def test_disguises_map_back_to_the_source(text, kind, found):
    spans = find_disguised(text, find_identifiers(text))
    assert (KINDS.index(kind), found) in [(k, text[a:b]) for a, k, b in spans]


def found_and_masked(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = {r["doc_id"]: r["spans"] for r in locate_identifiers(docs).collect()}
    masked = {r["doc_id"]: r["text"] for r in mask_identifiers(docs).collect()}
    return [(spans[i], masked[i]) for i in range(len(texts))]


def test_every_disguise_is_found_in_tables(spark):
    texts = ["write to jo [at] site.org", "write to jo ( AT ) site.org", "jo@site\u00a0dot\u00a0org",
             "we met at noon [again]"]
    assert found_and_masked(spark, texts) == [
        ("email:9:25", "write to [email]"), ("email:9:27", "write to [email]"), ("email:0:15", "[email]"),
        ("", texts[3])]


def test_partly_disguised_identifiers_are_masked_whole(spark):
    texts = ["ask maria.g\u0430rcia@site.org now", "ask jo@mail.site dot org now", "ask jo@site.org, one two"]
    assert found_and_masked(spark, texts) == [
        ("email:4:25,email:12:25", "ask [email] now"), ("email:4:16,email:4:24", "ask [email] now"),
        ("email:4:15", "ask [email], one two")]


def test_ordinary_words_are_no_disguise():
    for text in ("we met at noon", "a dot on the map", "one two three", "at the dot com boom"):
        assert find_disguised(text, []) == []


def test_odd_rows(spark):
    rows = [(1, "x a@b.cd", "k"), (1, "x a@b.cd", "k"), (2, None, None), (3, "", "k"), (None, "1.2.3.4", "k")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    got = sorted(locate_identifiers(docs).select("doc_id", "n_email", "n_ip", "spans", "base_sha256")
                 .collect(), key=str)
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r)[:4] for r in got] == sorted(
        [(1, 1, 0, "email:2:8"), (1, 1, 0, "email:2:8"), (2, 0, 0, ""), (3, 0, 0, ""), (None, 0, 1, "ip:0:7")], key=str)
    assert [r["base_sha256"] for r in got if r["doc_id"] in (2, 3)] == [empty, empty]
    masked = {r["doc_id"]: r["text"] for r in mask_identifiers(docs).collect()}
    assert masked == {1: "x [email]", 2: None, 3: "", None: "[ip]"}
    assert locate_identifiers(docs.limit(0)).count() == 0
