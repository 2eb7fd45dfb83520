"""Repeated passages of words against a brute-force search."""

import hashlib
import random
import re
import string
import tracemalloc

import numpy as np

from sitepulse.llm.repeated_words import _later_windows, without_repeated_words

SCHEMA = "doc_id long, text string, spans string"


def brute_force(rows, size):
    first, words = {}, [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in rows]
    order = [doc if doc is not None else 1 << 63 for doc, *_ in rows]
    for doc, own in zip(order, words):
        for i in range(len(own) - size + 1):
            key = tuple(own[i:i + size])
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    out = []
    for (doc_id, text, _), doc, own in zip(rows, order, words):
        gone = set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i:i + size])] < (doc, i):
                gone |= set(range(i, i + size))
        out.append((doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out, key=str)


def made_up_rows():
    """Random words with shared passages, copies, repeats inside one text, nulls and odd white space."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(1, 4)))
    passage = [word() for _ in range(40)]
    rows = [(None, None, "a"), (1, "", "b"), (2, " \n\t", None), (3, "one two", "x"), (None, " ".join(passage), "y")]
    for i in range(4, 60):
        own = [word() for _ in range(rng.randint(0, 60))]
        if i % 3 == 0:
            a = rng.randint(0, 20)
            own[len(own) // 2:len(own) // 2] = passage[a:a + rng.randint(15, 40)]
        if i % 10 == 0:
            own = own + own
        rows.append((i, rng.choice([" ", "\n", " \x0b "]).join(own), "z"))
    rows += [rows[10], rows[12], (rows[10][0], rows[12][1], "w"), (500, rows[10][1], None), (600, "a " * 90, "r"), (601, "a " * 45, "r")]
    return rows


def test_equals_brute_force(spark):
    for size in (20, 5):
        rows = made_up_rows()
        df = without_repeated_words(spark.createDataFrame(rows, SCHEMA).repartition(5), size)
        assert df.columns == ["doc_id", "text", "spans", "n_words", "n_removed", "kept"]
        got = sorted([(r.doc_id, r.n_words, r.n_removed, r.kept) for r in df.collect()], key=str)
        assert got == brute_force(rows, size)
        assert hashlib.sha256(got[0][3].encode()).hexdigest()


def test_empty_table(spark):
    assert without_repeated_words(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bucket_takes_little_memory():
    """A bucket of 16 MB of made-up words: a few runs are searched at a time, and copies still meet."""
    rng = np.random.default_rng(5)
    letters = rng.integers(97, 123, (20_000, 100, 8), np.uint8)
    letters[:, :-1, 7] = 32
    letters[15_000:] = letters[:5_000]
    anchors = rng.integers(0, 1 << 31, 20_000).astype(np.uint32)
    anchors[15_000:] = anchors[:5_000]
    found = {"texts": letters.ravel(), "sizes": np.full(20_000, 800, np.int32), "docs": np.arange(20_000), "starts": np.zeros(20_000, np.int32), "anchors": anchors}
    tracemalloc.start()
    run, start, end = _later_windows(found, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(run.tolist()) == list(range(15_000, 20_000))
    assert (start == 0).all() and (end == 100).all()
    assert peak < 4 * len(found["texts"])
