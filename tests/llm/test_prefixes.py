"""The prefix trie against one built turn by turn. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tillhub.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, top int"


def plain_trie(rows, more=()) -> set[tuple]:
    turns = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members = defaultdict(list)
    for conv, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    out = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [x for x in below if not any(y[: len(x)] == x and len(y) > len(x) for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _trie(spark, rows, more=None):
    ids = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    return {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()}


def test_equals_a_trie_built_turn_by_turn(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(60):
        length = rng.choice([1, 2, 3, 7, 8, 9, 33])
        rows += [(conv - 5, t, rng.choice(["user", "user", "tool"]), "so " * rng.choice([1, 1, 1, t]), "x", 1) for t in range(length)]
    rng.shuffle(rows)
    assert _trie(spark, rows, [2, 900, -40]) == plain_trie(rows, [900, -40])


def test_missing_values_repeated_turns_and_missing_conversations(spark):
    rows = [
        (1, None, None, None, "x", 1), (1, 0, "user", "hello there", "x", 1), (1, 0, "user", "hello there", "x", 1),
        (2, 3, "", "", "x", 1), (2, 9, "user", "hello there", "x", 1), (None, 0, "user", "lost", "x", 1),
    ]
    assert _trie(spark, rows) == plain_trie(rows)
    assert _trie(spark, []) == set()
    assert _trie(spark, [], [7, 4]) == plain_trie([], [7, 4])
