"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import tables
from sitepulse.llm.benchmark_overlap import contaminated, with_benchmark_hits
from sitepulse.llm.languages import fitted, with_language
from sitepulse.llm.near_duplicates import without_near_duplicates
from sitepulse.llm.packing import packed_documents
from sitepulse.llm.repeated_words import without_repeated_words
from sitepulse.sources.raw import read_table


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that documents declare."""
    tables.send_little(spark)
    model = fitted(docs.select("text", F.col("lang").alias("language")))
    found = with_language(docs, model, F.col("text"), F.col("lang"), F.col("source"))
    return found.where("recognised").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    tables.send_little(spark)
    return without_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has; a document with nothing else goes."""
    tables.send_little(spark)
    found = without_repeated_words(docs, 50)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    found = found.where("n_removed = 0 or kept != ''").withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    tables.send_little(spark)
    return with_benchmark_hits(docs, read_table(spark, sf_dir, "benchmark")).where(~contaminated()).select(docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4096 tokens."""
    tables.send_little(spark)
    return packed_documents(docs)


STAGES = [
    ("language", in_known_languages),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
