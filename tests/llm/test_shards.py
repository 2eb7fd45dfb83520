"""Shards of equal bytes."""

from collections import defaultdict

from sitepulse.llm.shards import in_equal_shards


def test_equal_bytes_and_gapless_slots(spark):
    """Made-up rows with a group of copies larger than a shard, nulls and repeated ids."""
    rows = [(i, "x" * (i % 50)) for i in range(3000)] + [(i, "copy" * 10) for i in range(1500)] + [(None, None), (None, "é"), (7, "x")]
    got = in_equal_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 16).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(rows, key=str)
    assert all(r.size == len((r.text or "").encode()) + 1 for r in got)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 110


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert sorted(r.slot for r in in_equal_shards(few).collect()) == [0, 0]
    assert in_equal_shards(few.limit(0)).count() == 0
