"""Dropping lines that many documents share, counted batch by batch in levels of sorted runs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sitepulse.llm import arrays, runs, tables
from sitepulse.session import new_run_id
from sitepulse.sources.raw import read_table

LINES = "doc long, twin long, line int, key binary, first boolean"


class LineRuns:
    """Per line hash, the number of documents that hold it and the largest of their ids.

    Each batch becomes a sorted run: a table bucketed and sorted by the hash, so
    that joining it moves nothing but the newer side. Once a level has ``fan``
    runs, they are merged into one run of the next level. A line is so rewritten
    once per level, and the number of runs stays at ``fan`` times the levels,
    however many batches there are.

    A batch leaves out lines about which a run already says all there is to know:
    that ``enough`` documents hold them, one of them with an id as large. The
    counts below ``enough`` and the ids are exact whatever the order of batches.
    """

    def __init__(self, spark: SparkSession, enough: int, fan: int = 2):
        self.spark, self.enough, self.fan = spark, enough, fan
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (key, doc), one row for each document that holds a line."""
        batch = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc").alias("last"))
        for name in self._names():
            known = self.spark.table(name).where(F.col("docs") >= self.enough).select(F.col("key").alias("known"), F.col("last").alias("known_last"))
            batch = batch.join(known, (F.col("key") == F.col("known")) & (F.col("last") <= F.col("known_last")), "left_anti")
        self._write(batch, 0)

    def counts(self) -> DataFrame:
        """All lines with ``docs`` and ``last``."""
        return self._merged(self._names())

    def drop(self) -> None:
        """Remove the runs; counts that were read before must be stored by then."""
        for name in self._names():
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = [[]]

    def _names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _merged(self, names: list[str]) -> DataFrame:
        def merge(one: DataFrame, other: DataFrame) -> DataFrame:
            other = other.select("key", F.col("docs").alias("more"), F.col("last").alias("later"))
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
            return one.join(other, "key", "full").select("key", docs.alias("docs"), F.greatest("last", "later").alias("last"))

        return reduce(merge, map(self.spark.table, names))

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{new_run_id()}"
        rows.write.format("parquet").bucketBy(self.buckets, "key").sortBy("key").saveAsTable(name)
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fan:
            old, self.levels[level] = self.levels[level], []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self._write(self._merged(old), level + 1)
            for name in old:
                self.spark.sql(f"DROP TABLE {name}")


def _line_keys(part: pa.RecordBatch, min_chars: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Text, number in it and hash of every line that has ``min_chars`` characters after stripping."""
    data, offsets = arrays.flat_text(part.column("text"))
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    solid = np.append(np.flatnonzero(arrays.SPACED[data]), len(data))
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = np.flatnonzero(high > low)
    low, high = solid[low[filled]], solid[high[filled] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = chars[high] - chars[low] >= min_chars
    filled, low, high = filled[long], low[long], high[long]
    lowered = arrays.LOWER[data].tobytes()
    return row[filled], filled - first[row[filled]], [xxh3_128_digest(lowered[a:b]) for a, b in zip(low.tolist(), high.tolist(), strict=True)]


def line_keys(texts: DataFrame, min_chars: int) -> DataFrame:
    """The lines of texts (doc, twin, text) by hash; ``first``: the text has no such line before."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                row, line, keys = _line_keys(part, min_chars)
                seen, first = set(), []
                for own in zip(row.tolist(), keys, strict=True):
                    first.append(own not in seen)
                    seen.add(own)
                yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(row)), part.column("twin").take(pa.array(row)), pa.array(line.astype(np.int32)),
                                                  pa.array(keys, pa.binary()), pa.array(first, pa.bool_())], ["doc", "twin", "line", "key", "first"])

    return texts.mapInArrow(cut, LINES)


def without_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept`` (remaining lines) to documents.

    Lines are what line feeds separate. They are equal if they are so after
    stripping white space and lower-casing A-Z. A line of ``min_chars``
    characters or more that ``min_docs`` documents hold is dropped from all but
    the one with the largest id, where it stays as often as it occurs.

    Lines are counted in ``batches`` batches, largest ids first, so that one
    batch's lines at a time are sorted; the result doesn't depend on it. Null
    and empty texts are one empty line. Every row counts as a document; null ids
    are larger than all others, and rows that share the largest id all keep
    their lines. An empty table gives an empty result. All columns are kept;
    documents must not already have the new ones.
    """
    spark = docs.sparkSession
    low, high = docs.agg(F.min("doc_id").cast("long"), F.max("doc_id").cast("long")).first()
    width = ((high or 0) - (low or 0)) // batches + 1
    order = F.when(F.col("doc") > (high or 0), 0).otherwise(((high or 0) - F.col("doc")) / width).cast("int")
    lines = tables.stored(line_keys(runs.keyed(docs), min_chars).withColumn("batch", order), "batch")
    counted = LineRuns(spark, min_docs)
    for batch in range(batches):
        counted.add(lines.where((F.col("batch") == batch) & F.col("first")).select("key", "doc"))
    shared = counted.counts().where(F.col("docs") >= min_docs).select("key", "last")
    gone = tables.stored(lines.join(shared, "key").where("doc < last").groupBy("doc", "twin").agg(F.collect_set("line").alias("gone")))
    counted.drop()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, kept = [], [], []
            for text, gone in zip(batch.column("row").field("text").to_pylist(), batch.column("gone").to_pylist(), strict=True):
                text, gone = text or "", set(gone or ())
                counts.append(text.count("\n") + 1)
                dropped.append(len(gone))
                kept.append("\n".join([x for i, x in enumerate(text.split("\n")) if i not in gone]) if gone else text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                                             ["row", "n_lines", "n_dropped", "kept"])

    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[c.alias(f"own_{n}") for n, c in runs.key_columns().items()])
    rows = own.join(gone, (F.col("own_doc") == F.col("doc")) & (F.col("own_twin") == F.col("twin")), "left").select("row", "gone")
    return rows.mapInArrow(cut, runs.extended(docs, "n_lines long, n_dropped long, kept string")).select("row.*", "n_lines", "n_dropped", "kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them other documents share, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
