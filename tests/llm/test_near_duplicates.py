"""Groups of near duplicates against all pairs."""

import random
import re

from sitepulse.llm.near_duplicates import duplicate_groups_of, without_near_duplicates


def brute_force(rows, size):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    order = [1 << 63 if d is None else d for d, _ in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i in range(len(rows)):
        least[top(i)] = min(least.get(top(i), 1 << 63), order[i])
    return sorted([(d, len(sets[i]), None if least[top(i)] == 1 << 63 else least[top(i)]) for i, (d, _) in enumerate(rows)], key=str)


def made_up_rows():
    """Made-up texts: copies, families of edited copies, a passage in many texts, short texts, nulls."""
    rng = random.Random(11)
    some = lambda n: [rng.choice("abcdefghij") + rng.choice("klmnopqrs") + str(rng.randint(0, 99)) for _ in range(n)]
    rows = [(None, None), (900, ""), (901, " \n"), (902, "One"), (903, "one"), (904, "a b c d e f g h"), (905, "a b c d e f g h i"), (None, "a b"), (None, "A\tb")]
    passage = some(50)
    for i in range(60):
        rows.append((i, " ".join(some(rng.randint(0, 60)) + passage + some(rng.randint(20, 60)))))
    for family in range(12):
        base = some(rng.randint(5, 200))
        for copy in range(rng.choice([1, 3, 25])):
            own = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                own[rng.randrange(len(own))] = some(1)[0]
            rows.append((1000 - 40 * family - copy, " ".join(own)))
    return [*rows, rows[20], (5, rows[30][1])]


def test_equals_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted([tuple(r) for r in duplicate_groups_of(docs, 4).collect()], key=str)
    assert got == brute_force(rows, 4)
    assert len({r[2] for r in got}) < len(rows) - 40


def test_one_of_each_group_stays(spark):
    rows = [(3, "x y z", "a"), (2, "x y z", "b"), (2, "x y z", "b"), (4, None, "c"), (5, "other", None)]
    got = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, leads string")).collect()
    assert sorted(map(tuple, got)) == [(2, "x y z", "b"), (4, None, "c"), (5, "other", None)]


def test_empty_table(spark):
    assert duplicate_groups_of(spark.createDataFrame([], "doc_id long, text string")).count() == 0
