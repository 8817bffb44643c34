"""The vectorised encoder against the sentencepiece library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from vitrine.llm.pieces import decode, digest_pieces, encode_column, load_vocabulary, model_path


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(model_path())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def odd_texts():
    rng = random.Random(1)
    pieces = [" ", "  ", " " * 15, " " * 16, " " * 33, "\n", "\t", "the", "The", "ing", "tion", "é", "ß", "漢字",
              "😀", "▁", "\x00", "a" * 40, "<s>", "</s>", "<0x41>", "1234", "==", "====", "é", ".", " "]
    fixed = ["", " ", "a", " a", "a ", *(" " * n for n in range(1, 70)), *(" " * n + "x" for n in range(1, 70)),
             "ab" * 3000, "=" * 500, "x" * 5000]
    return fixed + ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(1500)]


def test_same_ids_and_round_trip_as_the_library(vocabulary, library):
    texts = odd_texts()
    batch = pa.record_batch({"_text": pa.array(texts)})
    got, back = [], []
    for _, ids, offsets in encode_column(vocabulary, batch):
        got += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
        back += decode(vocabulary, ids, offsets)
    for text, mine, mine_back in zip(texts, got, back, strict=True):
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert mine == ids, text
        assert mine_back.decode() == library.decode(ids), text


def test_decodes_any_ids_like_the_library(vocabulary, library):
    rng = random.Random(2)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(3, 259), 0, 1, 2, 259, 28705])
               for _ in range(rng.randrange(1, 9))]
        mine, = decode(vocabulary, np.array(ids), np.array([0, len(ids)]))
        assert mine.decode() == library.decode(ids), ids


def test_odd_rows(spark, library):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "a b", 9), (3, "a b", None)],
                                 "doc_id bigint, text string, n_tokens int")
    rows = sorted(digest_pieces(docs, model_path()).collect())
    assert [(r[0], r[1]) for r in rows] == [(1, 2), (2, 2), (3, 4), (3, 4)]
    assert rows[3]["decoded_sha256"] == hashlib.sha256(b"a b").hexdigest()
    ids = np.array(library.encode("a b", add_bos=True, add_eos=True), "<u4")
    assert rows[2]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
    assert digest_pieces(docs.limit(0), model_path()).count() == 0
