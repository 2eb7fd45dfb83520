"""How rows reach Python."""

from sitepulse.llm import tables


def test_small_batches_keep_all_rows(spark):
    """Rows of 1 KB and one of 100 KB, sent in batches of at most about 10 KB."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    tables.send_little(spark, "10k")
    try:
        rows = spark.range(0, 200, numPartitions=1).selectExpr("id", "repeat('x', IF(id = 50, 100000, 1000)) AS text")

        def sizes(batches):
            import pyarrow as pa
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

        found = [r.n for r in rows.mapInArrow(sizes, "n long").collect()]
    finally:
        spark.conf.set(limit, before)
    assert sum(found) == 200 and max(found) < 20
