"""Shared lines against a brute-force version, and the levels of sorted runs."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from sitepulse.llm.repeated_lines import LineRuns, repeated_lines, without_repeated_lines

SCHEMA = "doc_id long, text string, gone string, line int"
WHITE = " \t\n\x0b\x0c\r"


def brute_force(rows, min_docs=3, min_chars=20):
    place = [1 << 63 if doc is None else doc for doc, *_ in rows]
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    holders = defaultdict(list)
    for doc, (_, text, *_) in zip(place, rows):
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(doc)
    out = []
    for doc, (doc_id, text, *_) in zip(place, rows):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or doc == max(holders[key(x)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(3)
    lines = ["", " ", "Short line", "Subscribe to our newsletter", "ÉÉÉÉÉÉÉÉÉÉ eight more", "É" * 19, "x" * 20, "\x0bAll rights reserved, 2024\r", "a\x00b" * 9]
    lines += [f"Line number {i} of the shared ones" for i in range(12)]
    vary = lambda x: rng.choice([x, f"  {x}\t", x.upper() if x.isascii() else x, x])
    rows = [(None, None, "a", 1), (None, "\n".join(lines), "b", 2), (5, "", None, 3), (6, "\n", "c", None), (7, "\n".join([lines[3]] * 5), "d", 1)]
    rows += [(i, "\n".join(vary(rng.choice(lines)) for _ in range(rng.randint(1, 12))), "e", i) for i in range(-20, 60, 3)]
    return rows + [rows[8], rows[8], (rows[9][0], rows[8][1], "f", 0), (900, "\n".join(f"Only here, line {i} of it" for i in range(3000)), "g", 0)]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    for batches in (1, 4, 11):
        df = without_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(5), batches=batches)
        assert df.columns == ["doc_id", "text", "gone", "line", "n_lines", "n_dropped", "kept"]
        assert sorted([(r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in df.collect()], key=str) == brute_force(rows)


def test_digest_of_whole_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted([tuple(r) for r in repeated_lines(spark, sf0001).collect()], key=str)
    assert got == sorted([(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in brute_force(rows)], key=str)
    assert sum(r[2] for r in got)


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_merge_by_level(spark):
    counted = LineRuns(spark, enough=3, fan=2)
    for batch in range(5):
        counted.add(spark.range(batch, 20, 2).select(F.lit(100 - batch).alias("doc"), (F.col("id") % 7).cast("string").cast("binary").alias("key")))
    assert [len(level) for level in counted.levels] == [1, 0, 1]
    got = {r.key.decode(): (min(r.docs, 3), r.last) for r in counted.counts().collect()}
    assert got == {str(k): (3, 100) for k in range(7)}
    assert spark.table(counted.levels[0][0]).count() == 0  # the merged run says all about the last batch's lines
    names = counted._names()
    counted.drop()
    assert not any(spark.catalog.tableExists(name) for name in names)
