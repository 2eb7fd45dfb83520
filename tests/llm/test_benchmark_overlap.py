"""Benchmark passages in documents against a brute-force search."""

import random
import re

from sitepulse.llm.benchmark_overlap import with_benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        own, hit, names = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(13, len(item))
            for i in range(len(own) - n + 1 if n and item_id is not None else 0):
                if any(own[i:i + n] == item[j:j + n] for j in range(len(item) - n + 1)):
                    hit |= set(range(i, i + n))
                    names.add(item_id)
        out.append((doc_id, len(own), len(hit), sorted(names)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    """Made-up items of every length, whole and in part in made-up documents."""
    rng = random.Random(5)
    some = lambda n: [rng.choice(["Da", "é", "x1", "Fo", "gé", "h", "ii", "J"]) + rng.choice("abcdefgh") for _ in range(n)]
    items = [(f"i{n}", " ".join(some(n))) for n in range(2, 45)] + [("i3", "?!"), ("i4", None), (None, "a b"), ("i9", " ".join(some(20)))]
    docs = [(None, None), (1, ""), (1, "..."), (2, items[20][1]), (2, items[3][1].upper())]
    for i in range(3, 80):
        own = some(rng.randint(0, 50))
        item = (rng.choice(items)[1] or "").split()
        a = rng.randint(0, 5)
        own[5:5] = item[a:a + rng.randint(5, 30)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(own)))
    got = with_benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id string, text string"))
    found = sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()], key=str)
    assert found == brute_force(docs, items)
    assert sum(r[2] > 0 for r in found) > 20


def test_empty_tables(spark):
    none, some = (spark.createDataFrame(x, "doc_id long, item_id string, text string") for x in ([], [(1, "a", "b c")]))
    assert with_benchmark_hits(none, some).count() == 0
    assert with_benchmark_hits(some, none).select("n_words", "n_hit").first() == (2, 0)
