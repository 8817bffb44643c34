"""Packing against the tokenizer itself and a plain best-fit loop; the texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitrine.llm import packing
from vitrine.llm.packing import cut_documents, join_sequences, place_pieces, plan_sequences
from vitrine.llm.word_ids import VOCABULARY, read_vocabulary

TEXTS = [None, "", " \t\n", "One two, three's 1234 ́x é İ <|endoftext|>z", "　  a b",
         "word " * 700, "Été 東京都に行く。 " * 90, "x" * 5000, "same text", "same text"]


def best_fit(lengths, capacity):
    """Room left in every sequence after a loop over single pieces."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(12))
def test_plan_equals_a_loop_over_pieces(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 30, 100])
    histogram = {n: rng.choice([1, 2, 5, 40]) for n in range(1, capacity + 1) if rng.random() < 0.5}
    filled = defaultdict(list)
    taken = Counter()
    for slots in plan_sequences(histogram, capacity):
        for rank in range(slots.first, slots.last):
            assert rank == taken[slots.length]
            taken[slots.length] += 1
            step, place = divmod(rank - slots.first, slots.each)
            filled[slots.sequence_id + step].append((slots.offset + place * slots.length, slots.length))
    assert taken == histogram
    for parts in filled.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert sorted(capacity - sum(n for _, n in parts) for parts in filled.values()) == best_fit(
        Counter(histogram).elements(), capacity)


def test_sequences_hold_every_document(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "_GROUPS", 3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, length int, offset int").repartition(3)
    placed = place_pieces(cut_documents(docs, read_vocabulary(), capacity=512), capacity=512)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in join_sequences(placed).collect()}
    found = defaultdict(list)
    for row in sorted(placed.collect()):
        piece = sequences[row.sequence_id][row.offset:row.offset + row.length]
        assert row.start == len(found[row.doc_id]) and np.frombuffer(row.ids, "<u4").tolist() == piece
        assert row.length == 512 or row.start + row.length == len(ids[row.doc_id])
        found[row.doc_id] += piece
    assert found == dict(enumerate(ids))
    assert sum(map(len, sequences.values())) == sum(map(len, ids)) and max(map(len, sequences.values())) <= 512
    lengths = [min(512, len(x) - at) for x in ids for at in range(0, len(x), 512)]
    assert len(sequences) == len(best_fit(lengths, 512))


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b")] * 3 + [(None, None)], "doc_id bigint, text string")
    placed = place_pieces(cut_documents(docs, read_vocabulary())).collect()
    assert sorted((r.length, r.offset, r.sequence_id) for r in placed) == [(1, 9, 0), (3, 0, 0), (3, 3, 0), (3, 6, 0)]
    assert place_pieces(cut_documents(docs.limit(0), read_vocabulary())).count() == 0
