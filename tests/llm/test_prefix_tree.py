import hashlib
from collections import defaultdict

import numpy as np
import pytest

from riskfold.llm.prefix_tree import SlotTable, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, size string"


def brute_force(rows, silent=()):
    """The tree by plain dictionaries: node -> the values of its row."""
    convs = {c: [] for c in silent}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in convs.items():
        said = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(said) + 1):
            members[said[:depth]].append((conv, len(said)))
    out = []
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        ends = ",".join(str(c) for c, n in sorted(of) if n == len(node))
        out.append((min(of)[0], len(node), min(members[node[:-1]])[0] if node else None, len(of), len(children), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


# Made-up chats: many share their first turns, some are equal, one has a null turn number, role and text.
CHATS = [(c, t, "user" if t % 2 else "assistant", f"words {min(c % 7, t)} é" * (t + 1), "x")
         for c in range(60) for t in range(c % 5 + 1)]
CHATS += [(100, None, None, None, "x"), (100, 0, "user", "hello", "x"), (101, 0, "user", "hello", "x"), (None, 0, "user", "nobody", "x")]


@pytest.mark.parametrize("shard_nodes", [1, 1 << 14])
def test_tree_equals_brute_force(spark, shard_nodes):
    turns = spark.createDataFrame(CHATS, SCHEMA)
    silent = spark.createDataFrame([(500,), (501,), (3,), (None,)], "conv_id long")
    got = prefix_tree(turns, silent, shard_nodes=shard_nodes).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(CHATS, [500, 501])


def test_deep_and_hot_conversations(spark):
    """Made-up chats: one very long, and forty that say the same for twenty turns."""
    rows = [(1, t, "user", f"line {t}", "") for t in range(300)]
    rows += [(c, t, "user", "same" if t < 20 else f"{c}", "") for c in range(2, 42) for t in range(22)]
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(5).integers(0, 2**64, (2, 5000), np.uint64)
    table = SlotTable(*keys)
    assert sorted(table.find(*keys)) == list(range(5000))
    assert (table.find(keys[0], keys[1] + np.uint64(1)) == -1).all()
    assert (SlotTable(*keys[:, :0]).find(*keys) == -1).all()
