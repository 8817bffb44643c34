"""The prefix tree against a plain dictionary of prefixes; all turns are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from vitrine.llm import prefix_tree as module
from vitrine.llm.parentheses import Parentheses
from vitrine.llm.prefix_tree import prefix_tree


def by_dictionary(rows):
    original = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            original[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    original = {c: [t[2:] for t in sorted(turns)] for c, turns in original.items()}
    rebuilt = {}
    for c, turns in original.items():
        head = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(original.get(c - c % 5, [])[:head] + turns[head:])
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:depth]].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((inside[0], len(node), members[node[:-1]][0] if node else -1, len(inside), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(str(c) for c in inside if rebuilt[c] == node).encode()).hexdigest())
                  for node, inside in members.items())


def made_up(seed, conversations, longest):
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        if rng.random() < 0.1:
            continue  # some families lack their first conversation
        same = rng.random() < 0.3
        for turn in range(5 if same else rng.randrange(1, longest)):
            text = "hello" if same or turn < 2 else rng.choice(["yes", "no", "é", None])
            rows.append((c, turn or None, ("user", "assistant")[turn % 2], text, "x"))
    rows += [(conversations + 7, turn, "user", f"long {turn}", "x") for turn in range(300)]
    return rows + [(None, 0, "user", "no conversation", "x")]


@pytest.mark.parametrize("run_turns, longest", [(module.RUN_TURNS, 12), (60, 12), (1, 4)])
def test_equals_a_dictionary_of_prefixes(spark, monkeypatch, run_turns, longest):
    monkeypatch.setattr(module, "RUN_TURNS", run_turns)
    monkeypatch.setattr(module, "_ID_BITS", 3)
    rows = made_up(run_turns, 400, longest)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path string").repartition(7)
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_tree(turns).collect())
    assert got == by_dictionary(rows)


def test_few_or_no_conversations(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    turns = spark.createDataFrame([(1, None, None, None), (1, None, None, None)], schema)
    assert [tuple(r)[:2] for r in prefix_tree(turns).collect()][0] == (1, 0)
    assert prefix_tree(turns.limit(0)).count() == 0


@pytest.mark.parametrize("nodes", [1, 63, 64, 1000, 5000])
def test_matching_parentheses(nodes):
    rng, opening, depth = random.Random(nodes), [], 0
    while len(opening) < 2 * nodes:
        opens = sum(opening)
        opening.append(opens < nodes and (depth < 2 or rng.random() < (0.9 if opens % 700 < 300 else 0.4)))
        depth += 1 if opening[-1] else -1
    stack, close = [], {}
    for at, is_open in enumerate(opening):
        if is_open:
            stack.append(at)
        else:
            close[stack.pop()] = at
    tree = Parentheses(np.array(opening))
    assert dict(zip(tree.open.tolist(), tree.close.tolist())) == close
