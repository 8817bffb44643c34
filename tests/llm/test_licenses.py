"""License phrases and notices against a plain search; the texts are made up for the tests."""

import random
import re

from vitrine.llm.licenses import PHRASES, find_licenses


def plain_search(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    bits = ["CC", "by", "cc-BY", "general", "public", "License", "all", "rights", "reserved", "é", "the", ".", "É", "x_y"]
    rows = [(i, " ".join(rng.choices(bits, k=rng.randrange(30))), None) for i in range(400)]
    rows += [(1000, None, "a"), (1001, "", "a"), (1002, "cc by " * 5000, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    got = {r[0]: tuple(r)[1:6] for r in find_licenses(docs).collect()}
    assert got == {i: plain_search(t) for i, t, _ in rows}
    assert find_licenses(docs.limit(0)).count() == 0


def test_changed_notices(spark):
    texts = ["Text. Licensed under the Apache License, Version 2.0.", "licensed under the new apache license version 2.0",
             "Redistribution and use in source and binary forms, with or without any modification, are permitted "
             "provided that the conditions below are met", "of the apache, under the license of any version",
             "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in find_licenses(docs).collect()}
    assert got[0] == ("apache-2.0", 1.0) and got[1][0] == "apache-2.0"
    assert got[2][0] == "bsd" and 0.7 < got[2][1] < 1
    assert got[3] == ("", 0.0)
    assert got[4] == ("cc-by,cc-by-nc", 1.0)


def test_names_and_versions_decide(spark):
    texts = {
        "licensed under the GNU General Public License, version 2": "gpl",
        "It is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "licensed under the GNU Lesser General Public License, version 3": "gpl",
        "Licensed under CC BY-SA 3.0": "cc-by,cc-by-sa", "Shared under CC BY-SA": "cc-by,cc-by-sa",
        "Licensed under the Apache Licence, Version 2.0": "apache-2.0",
        "Licensed under the Apache License 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "",
        "Distributed under the MIT License": "mit", "Released under the MIT licence": "mit",
        "Released under the BSD License": "",
        "Released under the new rules. " * 40 + "Released under an MIT License": "mit"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["labels"] for r in find_licenses(docs).collect()}
    assert {t: got[i] for i, t in enumerate(texts)} == texts
