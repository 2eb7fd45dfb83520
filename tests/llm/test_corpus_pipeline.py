"""The stages one after another on small tables."""

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path, sf0001):
    """Given documents with a made-up copy, near copy, repeated passage, benchmark text and texts without words."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    long = docs.where("length(text) > 3000 and lang = 'en'").orderBy("doc_id").limit(3).collect()
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    words = [r.text.split() for r in long]
    added = [(9001, long[0].text), (9002, " ".join([*words[0][:200], "other", *words[0][201:]])), (9003, " ".join(words[1][-80:] + words[2][::-1][:60])), (9004, item), (9005, "1234 ?!"), (9006, None)]
    rows = docs.union(spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in added], docs.schema))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, docs = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.names == before.schema.names
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {9005, 9006} & set(left["language"]) and {9001, 9002, 9003, 9004} <= set(left["language"])
    assert not {9001, 9002} & set(left["near duplicates"]) and {9003, 9004, long[0].doc_id} <= set(left["near duplicates"])
    assert left["repeated passages"][9003] == " ".join(words[2][::-1][:60])
    assert 9004 not in left["benchmarks"] and 9003 in left["benchmarks"]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left["benchmarks"])
