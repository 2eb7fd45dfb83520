"""Bringing equal windows of many texts together without sending every window.

A window (so many consecutive words or bytes) is known by its anchor: the gram
inside it with the smallest hash. Neighbouring windows mostly share their
anchor, so each maximal run of them travels once, as one piece of text, to the
bucket its anchor names. Equal windows have equal anchors and always meet in
one bucket.

Two things keep a passage that a third of all texts repeat from flooding a
bucket. Grams that occur in many texts rank behind all others as anchors, so
windows at the edge of such a passage are known by their own text; and equal
runs within a slice of texts are sent once, their other places being settled on
the spot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.llm import arrays

#: Text bytes that one bucket gathers, before runs overlap (about three times as much after).
BUCKET_BYTES = 6 << 20
#: At most so many grams rank last; a longer list would only balance the buckets better.
MOST_COMMON_GRAMS = 4096
SPANS = "doc long, twin long, start int, stop int"
_RUNS = f"bucket long, texts binary, sizes binary, docs binary, twins binary, starts binary, anchors binary, {SPANS}"
_NO_RUN = {k: None for k in ("texts", "sizes", "docs", "twins", "starts", "anchors")}


@dataclass(frozen=True)
class Windows:
    """``size`` consecutive units (words or bytes), anchored by grams of ``gram`` units."""

    size: int
    gram: int
    words: bool

    def read(self, column: pa.Array):
        """Flat bytes, unit codes, first unit of each text, and the bytes where units start and end."""
        data, offsets = arrays.flat_text(column)
        if not self.words:
            return data, arrays.byte_units(data), offsets, None, None
        starts, ends, first = arrays.word_spans(data, offsets, arrays.SPACED)
        units = np.empty(len(starts), np.uint64)
        for a in range(0, len(starts), 1 << 16):  # equal words have equal hashes, whatever they are hashed with
            low, high = starts[a:a + (1 << 16)], ends[a:a + (1 << 16)]
            units[a:a + (1 << 16)] = arrays.span_hashes(arrays.byte_units(data[low[0]:high[-1]]), low - low[0], high - low[0])
        return data, units, first, starts, ends

    def slice_bytes(self) -> int:
        """Text handled at a time: a code for each byte takes more room than one for each word."""
        return arrays.SLICE_BYTES if self.words else arrays.SLICE_BYTES // 2

    def low(self) -> np.uint64:
        """Nearly every window holds a gram whose hash is below this."""
        return np.uint64((1 << 64) * 12 // max(13, self.size - self.gram + 1))


def key_columns() -> dict[str, Column]:
    """doc: the id, null ids last; twin: tells rows of one id apart by their text."""
    return {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "twin": F.xxhash64("text")}


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(*[c.alias(n) for n, c in key_columns().items()], "text")


def common_grams(texts: DataFrame, windows: Windows) -> np.ndarray:
    """The grams that occur most often over all texts, sorted; they only balance the work.

    Every text is counted. A task reports the grams that at least 1 in 50 of its
    texts repeats, so the sums stay small.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.release()
        for batch in batches:
            for part in arrays.slices(batch, "text", windows.slice_bytes()):
                _, units, *_ = windows.read(part.column("text"))
                grams = arrays.gram_hashes(units, windows.gram)
                grams, times = np.unique(grams[grams < windows.low()], return_counts=True)
                often = times >= max(8, part.num_rows // 50)
                yield pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(times[often])], ["gram", "times"])

    rows = (texts.select("text").mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
            .orderBy(F.desc("times"), "gram").limit(MOST_COMMON_GRAMS).collect())
    return np.sort(np.array([r.gram for r in rows], np.int64).view(np.uint64))


def _runs_of(part, windows: Windows, common: np.ndarray):
    """Runs of windows in a slice: text row, first unit, units, anchor, whether it recurs in the run, and their bytes."""
    data, units, first, starts, ends = windows.read(part.column("text"))
    grams = arrays.gram_hashes(units, windows.gram)
    if len(common):
        at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        late = common[at] == grams
        grams >>= np.uint64(1)
        grams[late] |= np.uint64(1 << 63)
    anchors = arrays.sliding_min(grams, windows.size - windows.gram + 1)
    n = len(anchors)
    row = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    whole = row[:n] == row[windows.size - 1:] if n else np.empty(0, bool)
    new = np.ones(n, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:n] != row[:n - 1]) | (whole[1:] != whole[:-1])
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, n))
    begin, count = begin[whole[begin]], count[whole[begin]]
    stop = begin + count + windows.size - 1
    again = np.zeros(len(begin), bool)
    if not windows.words and n:
        # Grams that are some window's anchor; a run that holds its own more than once may repeat itself.
        width = windows.size - windows.gram + 1
        edge = np.zeros(width - 1, np.uint64)
        most = ~arrays.sliding_min(~np.concatenate([edge, anchors, edge]), width)
        places = np.flatnonzero(grams == most)
        low, high = np.searchsorted(places, begin), np.searchsorted(places, stop - windows.gram + 1)
        equal = grams[places[arrays.ranges(low, high - low)]] == np.repeat(anchors[begin], high - low)
        again = np.bincount(np.repeat(np.arange(len(begin)), high - low), equal, len(begin)) > 1
    low, high = (begin, stop) if starts is None else (starts[begin], ends[stop - 1])
    return data, row[begin], begin - first[row[begin]], stop - begin, anchors[begin], again, low, high - low


def gathered(texts: DataFrame, windows: Windows, buckets: int, common: np.ndarray, first_stays: bool,
             solve: Callable[[dict], tuple[np.ndarray, ...]]) -> DataFrame:
    """Spans of units (doc, twin, start, stop) that windows found elsewhere cover.

    ``first_stays``: a window's first place (smallest doc, then start) isn't
    covered. ``solve`` gets the runs of one bucket and returns the spans found there.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.release()
        schema = pa.schema([("bucket", pa.int64()), *((k, pa.binary()) for k in _NO_RUN),
                            ("doc", pa.int64()), ("twin", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
        for batch in batches:
            for part in arrays.slices(batch, "text", windows.slice_bytes()):
                data, row, start, length, anchor, again, low, size = _runs_of(part, windows, common)
                if not len(row):
                    continue
                doc, twin = (part.column(k).to_numpy(zero_copy_only=False) for k in ("doc", "twin"))
                doc, twin = doc[row], twin[row]
                text = arrays.pieces(data, low, low + size)
                same = arrays.as_texts(text, np.concatenate([[0], np.cumsum(size)])).dictionary_encode().indices.to_numpy()
                order = np.lexsort((start, doc, same))
                lead = np.ones(len(order), bool)
                lead[1:] = same[order][1:] != same[order][:-1]
                settled = ~lead
                if not first_stays:
                    settled[:-1] |= settled[1:]
                elif len(order) > 1:  # equal places of rows that repeat whole are one place
                    head = order[np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
                    settled &= (doc[order] != doc[head]) | (start[order] != start[head])
                done, sent = order[settled], order[lead]
                if len(done):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.mod(doc[done], buckets)), *[pa.nulls(len(done), pa.binary())] * len(_NO_RUN), pa.array(doc[done]), pa.array(twin[done]),
                         pa.array(start[done].astype(np.int32)), pa.array((start + length)[done].astype(np.int32))], schema=schema)
                home = (arrays.mixed(anchor[sent]) % np.uint64(buckets)).astype(np.int64)
                by = np.argsort(home, kind="stable")
                sent, home = sent[by], home[by]
                cuts = np.flatnonzero(np.diff(home)) + 1
                text = arrays.pieces(data, low[sent], (low + size)[sent])
                at = np.concatenate([[0], np.cumsum(size[sent])])
                rows = []
                for a, b in zip([0, *cuts], [*cuts, len(sent)], strict=True):
                    own = sent[a:b]
                    rows.append({"bucket": int(home[a]), "texts": arrays.packed(text[at[a]:at[b]], 6), "sizes": arrays.packed(size[own].astype(np.int32)),
                                 "docs": arrays.packed(np.diff(doc[own], prepend=0)), "twins": arrays.packed(twin[own]), "starts": arrays.packed(start[own].astype(np.int32)),
                                 "anchors": arrays.packed((anchor[own] >> np.uint64(20)).astype(np.uint32) << np.uint32(1) | again[own])})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def settle(table: pa.Table) -> pa.Table:
        arrays.release()
        known = table.filter(table.column("texts").is_null()).select(["doc", "twin", "start", "stop"])
        table = table.filter(table.column("texts").is_valid())
        if not table.num_rows:
            return known
        runs = {k: arrays.unpacked(table.column(k), kind) for k, kind in (("texts", np.uint8), ("sizes", np.int32), ("twins", np.int64), ("starts", np.int32), ("anchors", np.uint32))}
        runs["docs"] = np.concatenate([np.cumsum(arrays.unpacked(table.column("docs").slice(i, 1), np.int64)) for i in range(table.num_rows)])
        which, start, stop = solve(runs)
        found = pa.table([pa.array(runs["docs"][which]), pa.array(runs["twins"][which]), pa.array((runs["starts"][which] + start).astype(np.int32)),
                          pa.array((runs["starts"][which] + stop).astype(np.int32))], schema=known.schema)
        return pa.concat_tables([known, found])

    return texts.mapInArrow(send, _RUNS).groupBy("bucket").applyInArrow(settle, SPANS)


def bucket_count(texts: DataFrame) -> int:
    """Buckets for all the text there is."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(total // BUCKET_BYTES) + 1


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``row`` (a document as it is) and ``spans`` (its spans, or null)."""
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[c.alias(f"own_{n}") for n, c in key_columns().items()])
    found = spans.groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))  # no longer than its text
    return own.join(found, (F.col("own_doc") == F.col("doc")) & (F.col("own_twin") == F.col("twin")), "left").select("row", "spans")


def extended(docs: DataFrame, fields: str) -> T.StructType:
    """Schema of ``row`` followed by new fields."""
    return T.StructType([T.StructField("row", T.StructType(docs.schema.fields)), *T._parse_datatype_string(fields).fields])


def covered(spans, lengths: np.ndarray) -> np.ndarray:
    """Which units of a slice of texts the spans cover; ``lengths``: units of each text."""
    first = np.cumsum(lengths) - lengths
    steps = np.zeros(int(lengths.sum()) + 1, np.int32)
    flat = spans.combine_chunks() if isinstance(spans, pa.ChunkedArray) else spans
    counts = flat.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    pairs = flat.flatten()
    base = np.repeat(first, counts)
    np.add.at(steps, base + pairs.field("start").to_numpy(zero_copy_only=False), 1)
    np.add.at(steps, base + pairs.field("stop").to_numpy(zero_copy_only=False), -1)
    return np.cumsum(steps[:-1]) > 0
