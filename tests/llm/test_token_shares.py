"""Token counts of sections."""

import random

import numpy as np

from vitrine.llm.token_shares import (allocate, count_section_tokens, encode_whole, load_encoding,
                                      read_ranks)


def test_crossing_tokens_follow_the_rule():
    assert allocate(np.array([3, 6, 8]), np.array([4, 8])).tolist() == [1, 2]
    assert allocate(np.array([4, 8]), np.array([2, 8])).tolist() == [1, 1]  # a tie: the earlier one
    assert allocate(np.array([10]), np.array([2, 7, 10])).tolist() == [0, 1, 0]


def test_counts_add_up_to_the_whole_text(spark):
    rng = random.Random(5)
    bits = ["\n", "\n\n", " ", "word", "Été", "漢", "12", "  ", "\r", "\t"]
    rows = [(i, "".join(rng.choices(bits, k=rng.randrange(40))), i) for i in range(200)]
    rows += [(900, None, 1), (901, "", None), (902, "long " * 30000, 1), (902, "long " * 30000, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, section int")
    got = {}
    for r in sorted(count_section_tokens(docs, read_ranks()).collect()):
        got.setdefault(r["doc_id"], []).append(r)
    encoding, _ = load_encoding(read_ranks())
    for i, text, _ in rows:
        copies = 2 if i == 902 else 1
        assert sum(r["n_tokens"] for r in got[i]) == copies * len(encoding.encode_ordinary(text or ""))
        if copies == 1:
            assert "".join((text or "")[r["start"]:r["end"]] for r in got[i]) == (text or "")
            assert all((text or "")[r["start"]:r["end"]].count("\n") <= 1 for r in got[i])
    assert count_section_tokens(docs.limit(0), read_ranks()).count() == 0


def test_very_long_white_space():
    """Short of what the pattern can't take, both ways give the same ids."""
    encoding, _ = load_encoding(read_ranks())
    for text in ("a" + " " * 5000 + "b", "\n " * 3000, "x \n" + "\n" * 4000 + " y" + "\u3000" * 2500 + "1", " " * 2000):
        assert encode_whole(encoding, text) == encoding.encode_ordinary(text)
    assert len(encode_whole(encoding, "a" + " " * 3_000_000 + "b")) > 10
