"""Repeated byte strings against a brute-force search."""

import random
from collections import Counter

import numpy as np

from sitepulse.llm.repeated_bytes import long_common_prefixes, suffix_order, without_repeated_bytes


def brute_force(rows, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    times = Counter(t[i:i + size] for _, t in texts for i in range(len(t) - size + 1))
    out = []
    for doc_id, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - size + 1):
            if times[t[i:i + size]] > 1:
                gone[i:i + size] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + (gone[0] if len(t) else 0))
        out.append((doc_id, len(t), int(gone[:len(t)].sum()), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    """Made-up texts with shared passages, near copies, copies, repeats inside one text and nulls."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    passage = text(500)
    rows = [(None, None), (None, ""), (1, "short"), (2, passage), (2, passage), (2, text(300)), (3, "ab" * 300), (4, passage[:250] + "X" + passage[251:])]
    for i in range(5, 60):
        own = text(rng.randint(0, 500))
        if i % 3 == 0:
            a = rng.randint(0, 250)
            own += passage[a:a + rng.randint(150, 300)] + text(rng.randint(0, 60))
        rows.append((i, own))
    for size in (200, 30):
        df = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), size)
        got = sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()], key=str)
        assert got == brute_force(rows, size)


def test_common_prefixes_of_neighbours():
    rng = random.Random(1)
    strings = [rng.choices((1, 2), k=40) for _ in range(20)]
    symbols = np.array([x for s in strings for x in (*s, 0)], np.int16)
    for depth in (1, 3, 8, 20):
        order = suffix_order(symbols, depth)
        suffix = [tuple(symbols[i:].tolist()) for i in order]
        cut = [s[:depth] if 0 not in s[:depth] else None for s in suffix]
        assert [s[:depth] for s in suffix if 0 not in s[:depth]] == sorted(s[:depth] for s in suffix if 0 not in s[:depth])
        assert long_common_prefixes(symbols, order, depth).tolist() == [i > 0 and cut[i] is not None and cut[i] == cut[i - 1] for i in range(len(cut))]
