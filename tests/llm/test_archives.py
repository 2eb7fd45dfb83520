"""Archives read back as they were written."""

import glob
import hashlib

from sitepulse.llm.archives import read_archives, seek_table, write_archives


def test_round_trip(spark, tmp_path):
    """Made-up pages with equal payloads, nulls, a repeated row and odd addresses."""
    long = "<p>é</p>" * 40
    rows = [(5, "http://a/", long), (3, "http://b/ x\r\ny", long), (9, None, long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (None, None, long),
            (7, "u", ""), (6, "u", "x" * 100), (8, "u", "x" * 100), (3, "http://b/ x\r\ny", long), (10, "big", "z\r\n\r\n" * 500_000)]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"file:{tmp_path}/out")
    got = read_archives(index, f"file:{tmp_path}/out").collect()
    assert len(got) == len(rows)
    first = {long: 3, "x" * 100: 6}
    wanted = sorted(((i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), first[h] if h in first and i != first[h] else None) for i, _, h in rows), key=str)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got), key=str) == wanted
    assert all((r.record_type == "revisit") == (r.refers_to is not None) == (r.payload is None) for r in got)
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in got if r.payload is not None)
    for name in glob.glob(f"{tmp_path}/out/*.warc.zst"):
        data = open(name, "rb").read()
        frames = seek_table(data)
        assert sum(a for a, _ in frames) + 8 + 8 * len(frames) + 9 == len(data)


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, str(tmp_path)), str(tmp_path)).count() == 0
