"""The conversation trie against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from sitepulse.llm import prefix_trie as tries

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth string"


def brute_force(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, *_ in rows:
        turns[1 << 63 if conv is None else conv].append((-1 if turn is None else turn, role or "", text or ""))
    members = defaultdict(list)
    for conv, own in sorted(turns.items()):
        own = tuple(x[1:] for x in sorted(own))
        for d in range(len(own) + 1):
            members[own[:d]].append((conv, len(own)))
    name = lambda conv: None if conv == 1 << 63 else conv
    out = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(name(c)) for c, size in own if size == len(path))
        out.append((len(path), name(own[0][0]), name(members[path[:-1]][0][0]) if path else None, len(own), sum(len(p) == len(path) + 1 for p in below),
                    sum(all(size == len(p) for _, size in members[p]) for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(out, key=str)


def built(turns, ids=None, **sizes):
    nodes, ends = tries.prefix_trie(turns, ids, **sizes)
    rows = nodes.join(tries.end_digests(ends), "node", "left")
    return sorted([tuple(r) for r in rows.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()], key=str)


def made_up_turns():
    """Made-up chat turns with shared beginnings, copies, nulls, equal turn numbers and one long conversation."""
    rng = random.Random(5)
    rows = [(None, 0, "user", "a", 1, "x"), (None, 1, None, None, 1, "x"), (9, None, "user", "é\U0001f600", 1, None), (9, None, "user", "é\U0001f600", 1, None)]
    for conv in range(20, 60):
        rows += [(conv, t, rng.choice(["user", "assistant"]), rng.choice(["hello", "", "how are you", None]), t, "y") for t in range(rng.randint(0, 5))]
    for conv in range(-3, 8):
        rows += [(conv, t, "user", f"turn {t}", 0, "z") for t in range(6)]
    return rows + [(700, t, "user", "hello", 0, "z") for t in range(40)]


def test_equals_brute_force(spark):
    rows, ids = made_up_turns(), [9, 20, 1000, 1001]
    for sizes in ({}, {"band": 3, "shard_rows": 10}):
        extra = spark.createDataFrame([(i,) for i in ids + ids], "conv_id long")
        assert built(spark.createDataFrame(rows, SCHEMA).repartition(3), extra, **sizes) == brute_force(rows, ids)


def test_empty_table(spark):
    assert built(spark.createDataFrame([], SCHEMA)) == []


def test_slots_are_dense_and_tell_digests_apart():
    rng = np.random.default_rng(1)
    low, high = rng.integers(0, 50, 4000).astype(np.uint64), rng.integers(0, 50, 4000).astype(np.uint64)
    slots, count = tries.node_slots(high, low)
    assert count == len(set(zip(high, low))) == len(set(zip(high, low, slots))) and set(slots) == set(range(count))
