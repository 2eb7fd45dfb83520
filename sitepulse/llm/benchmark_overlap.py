"""Finding benchmark passages in a corpus by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import arrays, runs
from sitepulse.sources.raw import read_table

#: Entries of the table that tells tasks which fingerprints the benchmark may have. Its size is
#: fixed: a larger benchmark fills it up, and more fingerprints then reach the join.
_MAYBE = 1 << 20


def _words(column) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all lower-cased words, and each text's first word."""
    data, offsets = arrays.flat_text(column)
    data = arrays.LOWER[data]
    starts, ends, first = arrays.word_spans(data, offsets, arrays.PLAIN)
    return arrays.span_hashes(arrays.byte_units(data), starts, ends), first


def _fingerprints(words: np.ndarray, first: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and value of the smallest gram hash in every ``span`` consecutive words."""
    gram = min(gram, span)
    least = arrays.sliding_min(arrays.gram_hashes(words, gram), span - gram + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[:len(least)] == text[span - 1:] if len(least) else np.empty(0, bool)
    least, text = least[whole], text[:len(whole)][whole]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    return text[new], arrays.mixed(least[new] + np.uint64(span)).view(np.int64)


def with_benchmark_hits(docs: DataFrame, items: DataFrame, span: int = 13, gram: int = 5) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` (sorted ids of items found) to documents.

    Words are runs of digits, letters a-z (A-Z count as these) and non-ASCII
    characters. An item is found where ``span`` consecutive words of it occur; an
    item with fewer words, where all of them do. ``n_hit`` counts the words that
    such an occurrence covers.

    The smallest hash of ``gram`` words in every window of ``span`` words is kept
    on both sides, so every shared span leaves a fingerprint in common. The pairs
    that share one are then compared word by word.

    Null and empty texts have no words and no hits. Items without words or
    without an id find nothing. Items may repeat, also with different texts.
    Without items nothing is hit; without documents the result is empty. All
    other columns are kept; documents must not already have the new ones.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("item")).where("item_id is not null and item is not null")

    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = _words(batch.column("item"))
            spans = np.minimum(np.diff(first), span)
            for n in np.unique(spans[spans > 0]):
                text, value = _fingerprints(words, first, int(n), gram)
                own = spans[text] == n
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(text[own])), batch.column("item").take(pa.array(text[own])), pa.array(np.full(own.sum(), n)),
                                                  pa.array(value[own])], ["item_id", "item", "span", "value"])

    marks = items.mapInArrow(of_items, "item_id string, item string, span long, value long").distinct()
    lengths = [r.span for r in marks.select("span").distinct().collect()]
    maybe = np.zeros(_MAYBE, bool)
    maybe[[r.slot for r in marks.select(F.col("value").bitwiseAND(F.lit(_MAYBE - 1)).alias("slot")).distinct().collect()]] = True

    def of_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                words, first = _words(part.column("text"))
                for n in lengths:
                    text, value = _fingerprints(words, first, n, gram)
                    hit = maybe[value & (_MAYBE - 1)]
                    at = pa.array(text[hit])
                    yield pa.RecordBatch.from_arrays([part.column("doc").take(at), part.column("twin").take(at), pa.array(value[hit])], ["doc", "twin", "value"])

    near = (runs.keyed(docs).mapInArrow(of_docs, "doc long, twin long, value long").distinct().join(marks, "value")
            .groupBy("doc", "twin").agg(F.collect_set(F.struct("item_id", "item")).alias("near")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[c.alias(f"own_{n}") for n, c in runs.key_columns().items()])
    rows = rows.join(near, (F.col("own_doc") == F.col("doc")) & (F.col("own_twin") == F.col("twin")), "left").select("row", "near")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table([batch.column("row"), batch.column("row").field("text"), batch.column("near")], ["row", "text", "near"])
            for part in arrays.slices(table, "text"):
                words, first = _words(part.column("text"))
                hits, names = np.zeros(part.num_rows, np.int64), [[] for _ in range(part.num_rows)]
                for i in np.flatnonzero(part.column("near").is_valid().to_numpy()):
                    own = words[first[i]:first[i + 1]]
                    covered = np.zeros(len(own) + 1, np.int32)
                    for item in part.column("near")[int(i)].as_py():
                        wanted, _ = _words(pa.array([item["item"]]))
                        n = min(span, len(wanted))
                        at = np.flatnonzero(np.isin(arrays.gram_hashes(own, n), arrays.gram_hashes(wanted, n)))
                        if len(at):
                            names[i].append(item["item_id"])
                            covered[at] += 1
                            covered[at + n] -= 1  # each start occurs once
                    hits[i] = (np.cumsum(covered[:-1]) > 0).sum()
                yield pa.RecordBatch.from_arrays([part.column("row").combine_chunks(), pa.array(np.diff(first)), pa.array(hits), pa.array([sorted(set(x)) for x in names], pa.list_(pa.string()))],
                                                 ["row", "n_words", "n_hit", "items"])

    return rows.mapInArrow(compare, runs.extended(docs, "n_words long, n_hit long, items array<string>")).select("row.*", "n_words", "n_hit", "items")


def contaminated(one_in: int = 20) -> Column:
    """Whether at least one in so many words of a document is a benchmark's."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words found in benchmark items, those items, and whether it is contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
