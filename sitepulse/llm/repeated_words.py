"""Removing passages of words that an earlier text, or an earlier place of the same text, already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import arrays, runs
from sitepulse.sources.raw import read_table

#: Text bytes whose windows are compared at a time; each byte takes about ten in memory.
_PART_BYTES = 3 << 20


def _later_windows(found: dict, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of one bucket that also start earlier: run, first word and end within the run.

    Equal windows have equal anchors, so the runs of some anchors are searched at a
    time and the others wait as plain text.
    """
    stop = np.cumsum(found["sizes"], dtype=np.int64)
    parts = np.uint64(len(found["texts"]) // _PART_BYTES + 1)
    part, spans = arrays.mixed(found["anchors"].astype(np.uint64)) % parts, []
    for k in range(int(parts)):
        own = np.flatnonzero(part == k)
        texts = arrays.pieces(found["texts"], stop[own] - found["sizes"][own], stop[own])
        run, start, end = _later_in_part({"texts": texts} | {x: found[x][own] for x in ("sizes", "docs", "starts")}, size)
        spans.append((own[run], start, end))
    return tuple(np.concatenate(x) for x in zip(*spans, strict=True))


def _later_in_part(found: dict, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_later_windows`` of runs that are searched together.

    Words get exact codes, so equal codes are equal words. Windows are sorted by
    a hash of their codes, then by place; codes of neighbours are compared.
    """
    words = pc.ascii_split_whitespace(arrays.as_texts(found["texts"], np.concatenate([[0], np.cumsum(found["sizes"], dtype=np.int64)]), pa.large_string()))
    first = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(), dtype=np.int64)])
    codes = words.flatten().dictionary_encode().indices.to_numpy()
    count = np.diff(first) - size + 1
    run = np.repeat(np.arange(len(count)), count)
    at = arrays.ranges(first[:-1], count)
    key = arrays.span_hashes(arrays.mixed(codes.astype(np.uint64) + np.uint64(1)), at, at + size)
    order = np.argsort(key, kind="stable")
    near = np.zeros(len(order), bool)
    near[1:] = key[order][1:] == key[order][:-1]
    near[:-1] |= near[1:]
    order = order[near]  # the others occur once
    run, at, key = run[order], at[order], key[order]
    start = at - first[run]
    doc, place = found["docs"][run], found["starts"][run] + start
    order = np.lexsort((place, doc, key))
    run, at, start, key, doc, place = (x[order] for x in (run, at, start, key, doc, place))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    differ = np.zeros(len(key), bool)
    for k in range(size):
        differ[1:] |= codes[at[1:] + k] != codes[at[:-1] + k]
    if (differ & ~new).any():  # one hash for two different windows: order by the words themselves
        words = np.stack([codes[at + k] for k in range(size)])
        order = np.lexsort((place, doc, *words))
        run, at, start, doc, place, words = run[order], at[order], start[order], doc[order], place[order], words[:, order]
        new[1:] = (words[:, 1:] != words[:, :-1]).any(0)
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (doc != doc[head]) | (place != place[head])
    run, start = run[later], start[later]
    order = np.lexsort((start, run))
    return joined(run[order], start[order], size)


def joined(run: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join sorted windows that start side by side in a run into spans."""
    if not len(run):
        return run, start, start
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (start[1:] != start[:-1] + 1)
    last = np.append(np.flatnonzero(new)[1:], len(run)) - 1
    return run[new], start[new], start[last] + size


def without_repeated_words(docs: DataFrame, size: int = 20) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` (remaining words joined by one space) to documents.

    Words are runs of anything but space, tab, line breaks and the like. A word
    goes if a window of ``size`` consecutive words covers it whose words also
    start earlier: in a document of smaller id, or earlier in the same one.
    Windows are judged on the input. All other columns are kept.

    Null texts have no words. Texts shorter than a window lose nothing. Null ids
    come after all others. Rows that repeat whole count as one place, so they
    lose nothing to each other; rows of one id with different texts are ordered
    by where the window starts, and at equal starts both keep it. An empty table
    gives an empty result. Documents must not already have the three new columns.
    """
    windows = runs.Windows(size, min(4, size), words=True)
    texts = runs.keyed(docs)
    spans = runs.gathered(texts, windows, runs.bucket_count(texts), runs.common_grams(texts, windows), True, lambda found: _later_windows(found, size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table([batch.column("row"), batch.column("row").field("text"), batch.column("spans")], ["row", "text", "spans"])
            for part in arrays.slices(table, "text"):
                data, offsets = arrays.flat_text(part.column("text"))
                start, end, first = arrays.word_spans(data, offsets, arrays.SPACED)
                gone = runs.covered(part.column("spans"), np.diff(first))
                left = np.concatenate([[0], np.cumsum(~gone)])[first]
                kept = kept_words(data, offsets, start[~gone], end[~gone], left)
                yield pa.RecordBatch.from_arrays([part.column("row").combine_chunks(), pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(left)), kept],
                                                 ["row", "n_words", "n_removed", "kept"])

    return runs.with_spans(docs, spans).mapInArrow(cut, runs.extended(docs, "n_words long, n_removed long, kept string")).select("row.*", "n_words", "n_removed", "kept")


def kept_words(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts made of the given words with one space between; ``first``: each text's first word, len + 1 entries."""
    text, steps = data.copy(), np.zeros(len(data) + 2, np.int8)
    last = np.zeros(len(start), bool)
    last[first[1:][first[1:] > first[:-1]] - 1] = True
    text[end[~last]] = 32  # white space followed every word but a text's last
    steps[start] += 1
    steps[end + ~last] -= 1
    stays = np.cumsum(steps[:-2], dtype=np.int8).astype(bool)
    return arrays.as_texts(text[stays], np.concatenate([[0], np.cumsum(stays)])[offsets], pa.large_string()).cast(pa.string())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many a repeated 20-word window covers, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
