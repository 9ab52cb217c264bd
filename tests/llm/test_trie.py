"""The trie of small conversations against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from pricetide.llm import trie
from pricetide.llm.trie import build_trie, conversation_trie


def all_nodes(conversations):
    """Every node of {id: tuple of (role, text)}, found by listing all beginnings."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, below = defaultdict(int), defaultdict(list)
    for node in members:
        children[node[:-1]] += len(node) > 0
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n)
        yield (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
            sum(not children[n] for n in below[node]), saved, sha256(ends.encode()).hexdigest(),
        )


def rows_of(conversations):
    # Made-up turns, with further columns whose names the trie might use itself.
    return [(c, k * 2, r, x, "z", 7) for c, turns in conversations.items() for k, (r, x) in enumerate(turns)]


COLUMNS = "conv_id long, turn long, role string, text string, key string, depth long"


@pytest.mark.parametrize("shard_turns", [20, 1_000_000])
def test_nodes(spark, monkeypatch, shard_turns):
    """A hot beginning, copies, conversations that end inside others, and one long one, in one shard or many."""
    monkeypatch.setattr(trie, "LEAST_SHARD_TURNS", shard_turns)
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(trie, "ID_RANGE", 7)
    rng, words = random.Random(3), ["a", "bb", "ccc", "", "é€"]
    found = {}
    for conv_id in range(-20, 280):
        start = (("user", "hot"), ("assistant", "start")) if rng.random() < 0.5 else ()
        found[conv_id] = start + tuple((rng.choice(["user", "assistant"]), rng.choice(words)) for _ in range(rng.randrange(5)))
    found |= {k: (("user", "copy"),) * 4 for k in range(1000, 1100)} | {5000: tuple(("user", str(k)) for k in range(300))}
    turns = spark.createDataFrame(rows_of(found), COLUMNS).repartition(7)
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    assert sorted(map(tuple, conversation_trie(turns, ids).collect()), key=str) == sorted(all_nodes(found), key=str)


def test_odd_rows(spark):
    rows = [(1, 3, None, None, "", 0), (1, None, "user", "first", "", 0), (2, 0, "user", "first", "", 0), (2, 1, "", "", "", 0), (None, 1, "user", "x", "", 0)]
    same = (("user", "first"), ("", ""))
    found = conversation_trie(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(all_nodes({1: same, 2: same}), key=str)
    assert conversation_trie(spark.createDataFrame([], COLUMNS)).count() == 0


def test_double_array_knows_its_sequences_only():
    rng = random.Random(1)
    given = sorted({tuple(rng.randrange(50) for _ in range(rng.randrange(1, 6))) for _ in range(3000)})
    built = build_trie(np.array([c for s in given for c in s]), np.cumsum([0, *map(len, given)]), 50)
    known = {s[:k] for s in given for k in range(len(s) + 1)}

    def walk(sequence):
        node = 0
        for code in sequence:
            node = int(built.step(np.array(node), np.array(code)))
            if node < 0:
                break
        return node

    assert len({walk(s) for s in known}) == len(known) and min(walk(s) for s in known) == 0
    others = {tuple(rng.randrange(50) for _ in range(3)) for _ in range(3000)} - known
    assert {walk(s) for s in others} == {-1}
    assert built.size < 3 * len(known)
