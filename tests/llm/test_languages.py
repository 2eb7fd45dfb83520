"""Language identification: accuracy on texts the model hasn't seen, origin, odd rows."""

from pyspark.sql import functions as F

from sitepulse.llm.languages import fitted, with_language


def test_accuracy_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "text", "lang", "source")
    held_out = F.col("doc_id") % 4 == 0
    model = fitted(docs.where(~held_out).select("text", F.col("lang").alias("language")))
    got = with_language(docs.where(held_out), model, F.col("text"), F.lit(None).cast("string"), F.col("source")).collect()
    assert len(got) > 200
    assert sum(r.language == r.lang for r in got) >= 0.97 * len(got)
    assert sum(r.recognised for r in got) >= 0.99 * len(got)


def test_origin_decides_where_letters_do_not(spark):
    """Made-up languages that share half of their words."""
    texts = [(f"{a} gamma", a_language) for a, a_language in (("alpha", "aa"), ("beta", "bb")) for _ in range(40)]
    model = fitted(spark.createDataFrame(texts, "text string, language string"))
    rows = [(i, "alpha gamma alpha", "a.example.aa", "aa") for i in range(30)] + [(100 + i, "beta gamma beta", "b.example.bb", "bb") for i in range(30)]
    rows += [(200, "gamma", "a.example.aa", None), (201, "gamma", "b.example.bb", None), (202, "gamma", "new.org", "bb"), (203, None, None, None), (204, "12 ?", "a.example.aa", "aa"), (205, "你好世界你好世界", None, "zh")]
    got = {r.id: r for r in with_language(spark.createDataFrame(rows, "id long, text string, host string, declared string"), model, F.col("text"), F.col("declared"), F.col("host")).collect()}
    assert [got[i].language for i in range(200, 206)] == ["aa", "bb", "bb", "und", "und", "und"]
    assert [got[i].recognised for i in range(200, 206)] == [True, True, True, False, False, False]


def test_a_single_letter_is_a_letter(spark):
    """Made-up texts of one or two letters: their origin decides."""
    model = fitted(spark.createDataFrame([("alpha gamma", "aa"), ("beta gamma", "bb")] * 20, "text string, language string"))
    rows = [(i, "alpha gamma alpha", "aa") for i in range(30)] + [(100 + i, "beta gamma beta", "bb") for i in range(30)]
    rows += [(200, "A.", "aa"), (201, "g", "bb"), (202, "", "aa"), (203, "Qx", "bb"), (204, "1.", "aa")]
    got = {r.id: r for r in with_language(spark.createDataFrame(rows, "id long, text string, declared string"), model, F.col("text"), F.col("declared"), F.lit("a.example")).collect()}
    assert [got[i].language for i in range(200, 205)] == ["aa", "bb", "und", "bb", "und"]


def test_rare_languages_are_in_the_model(spark):
    """Made-up texts: one language has three of 60,003, another one text 30,000 times."""
    many = spark.range(30000).selectExpr("concat('common words ', id) text", "'aa' language")
    copies = spark.range(30000).selectExpr("'copied again' text", "'bb' language")
    rare = spark.createDataFrame([(f"żółty {x} źdźbło", "cc") for x in ("jeden", "dwa", "trzy")], "text string, language string")
    model = fitted(many.union(copies).union(rare))
    assert model.languages == ["aa", "bb", "cc", "und"]
    rows = spark.createDataFrame([("źdźbło żółty",)], "text string")
    assert [r.language for r in with_language(rows, model, F.col("text"), F.lit("cc"), F.lit(None).cast("string")).collect()] == ["cc"]


def test_empty_table(spark):
    model = fitted(spark.createDataFrame([("one", "en")], "text string, language string"))
    none = spark.createDataFrame([], "text string")
    assert with_language(none, model, F.col("text"), F.col("text"), F.col("text")).count() == 0
