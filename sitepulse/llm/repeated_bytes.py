"""Removing byte strings that occur more than once in a corpus, found by suffix order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import arrays, runs
from sitepulse.llm.repeated_words import joined
from sitepulse.sources.raw import read_table

#: Bytes that one sort key takes in: 9 bits each in 63.
_KEY = 7
#: Suffixes in an interval from which on it is extended by looking up each symbol.
_WIDE = 400


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts in order of their first ``depth`` symbols at least (prefix doubling)."""
    n = len(symbols)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(_KEY, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(_KEY):
        key = (key << 9) | padded[k:k + n]
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.zeros(n + depth * 2, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    known = _KEY
    while known < depth:
        alone = new & np.append(new[1:], True)
        at = np.flatnonzero(~alone)  # places in the order that equal keys share
        if not len(at):
            break
        own = order[at]
        key = rank[own] * (n + 2) + rank[own + known]
        by = np.argsort(key, kind="stable")
        order[at], key = own[by], key[by]
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        new[at] = fresh
        rank[order[at]] = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))] + 1
        known *= 2
    return order


def long_common_prefixes(symbols: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Which suffixes share ``depth`` symbols at least with the one before them in ``order``.

    Symbol 0 ends a string and equals nothing. The interval of every string w in
    the order is extended backward through the Burrows-Wheeler transform to those
    of cw, all strings of one length before the next. The first interval to end
    at a place fixes the common prefix there, so prefixes come by increasing
    length; the search stops at ``depth`` and what it hasn't reached is longer.
    """
    n = len(symbols)
    before = symbols[order - 1].astype(np.int64)  # the transform; strings lie one after the other, each with its end
    places = np.argsort(before, kind="stable")
    initial, known = before[places], np.flatnonzero(np.bincount(before))
    known = known[known > 0]
    moved = np.empty(n, np.int64)  # where the suffix one symbol longer lies
    moved[places] = np.arange(n)
    places += initial * (n + 1)
    reached = np.zeros(n + 1, bool)
    ends = int((symbols == 0).sum())
    counts = np.bincount(symbols, minlength=2)
    stop = np.cumsum(counts)[1:][counts[1:] > 0]
    low = np.concatenate([np.arange(ends), stop - counts[1:][counts[1:] > 0]])
    high = np.concatenate([np.arange(ends) + 1, stop])
    reached[high] = True
    reached[0] = True
    for _ in range(1, depth):
        if not len(low):
            break
        size = high - low
        single, wide = size == 1, size > _WIDE
        one = moved[low[single]]
        # Suffixes of a narrow interval sort by their new place, which keeps those of one symbol together.
        narrow = ~single & ~wide
        count = size[narrow]
        source = np.repeat(np.arange(len(count)), count)
        new = np.sort(source * n + moved[arrays.ranges(low[narrow], count)]) - source * n
        cut = np.ones(len(new) + 1, bool)
        cut[1:-1] = (source[1:] != source[:-1]) | (initial[new[1:]] != initial[new[:-1]])
        cut = np.flatnonzero(cut)
        # A wide one holds nearly every symbol: look each of them up.
        ends = [np.searchsorted(places, (known[:, None] * (n + 1) + x[wide]).ravel()) for x in (low, high)]
        low, high = (np.concatenate(x) for x in ((one, new[cut[:-1]], ends[0]), (one + 1, new[cut[1:] - 1] + 1, ends[1])))
        extends = (high > low) & (initial[np.minimum(low, n - 1)] > 0)
        low, high = low[extends], high[extends]
        fresh = ~reached[high]
        low, high = low[fresh], high[fresh]
        reached[high] = True
    return ~reached[:n]


def _repeats(found: dict, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of one bucket that occur elsewhere: run, first byte and end within the run."""
    length = found["sizes"].astype(np.int64)
    texts = arrays.as_texts(found["texts"], np.concatenate([[0], np.cumsum(length)]))
    coded = texts.dictionary_encode()
    code = coded.indices.to_numpy()
    often = np.bincount(code) > 1
    whole = np.flatnonzero(often[code])
    spans = [(whole, np.zeros(len(whole), np.int64), length[whole])]
    # Only runs that share their anchor with a different one, or hold it twice, can share a window.
    _, one = np.unique(code, return_index=True)
    _, anchor, times = np.unique(found["anchors"][one] >> np.uint32(1), return_inverse=True, return_counts=True)
    one = one[(times[anchor] > 1) | (found["anchors"][one] & np.uint32(1) == 1)]
    if len(one):
        stop = np.cumsum(length)
        text = arrays.pieces(found["texts"], stop[one] - length[one], stop[one])
        first = np.cumsum(length[one] + 1) - length[one] - 1
        symbols = np.zeros(len(text) + len(one), np.int16)
        symbols[np.arange(len(text)) + np.repeat(np.arange(len(one)), length[one])] = text.astype(np.int16) + 1
        order = suffix_order(symbols, size)
        shared = long_common_prefixes(symbols, order, size)
        shared[:-1] |= shared[1:]
        at = np.sort(order[shared])
        run = np.searchsorted(first, at, "right") - 1
        single = ~often[code[one[run]]]
        run, at = run[single], at[single]
        spans.append(joined(one[run], at - first[run], size))
    return tuple(np.concatenate(x) for x in zip(*spans, strict=True))


def without_repeated_bytes(docs: DataFrame, size: int = 200) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) to documents.

    A byte of the UTF-8 text goes if a string of ``size`` bytes covers it that
    also starts anywhere else, in another document or the same one, overlapping
    or not; every copy goes, the first too. Strings are judged on the input and
    never cross documents. ``n_spans`` counts maximal removed stretches.
    All other columns are kept.

    Null texts are empty. Shorter texts lose nothing. Ids may be null or repeat:
    every row is a text of its own. An empty table gives an empty result.
    Documents must not already have the four new columns.
    """
    windows = runs.Windows(size, min(24, size), words=False)
    texts = runs.keyed(docs)
    spans = runs.gathered(texts, windows, runs.bucket_count(texts), runs.common_grams(texts, windows), False, lambda found: _repeats(found, size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table([batch.column("row"), batch.column("row").field("text"), batch.column("spans")], ["row", "text", "spans"])
            for part in arrays.slices(table, "text"):
                data, offsets = arrays.flat_text(part.column("text"))
                gone = runs.covered(part.column("spans"), np.diff(offsets))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = offsets[:-1][offsets[:-1] < len(gone)]
                begins[inner] = gone[inner]
                left, spans_before = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (~gone, begins))
                kept = arrays.as_texts(data[~gone], left).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("row").combine_chunks(), *map(pa.array, (np.diff(offsets), np.diff(offsets) - np.diff(left), np.diff(spans_before))), kept],
                                                 ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = runs.extended(docs, "n_bytes long, n_removed long, n_spans long, kept binary")
    return runs.with_spans(docs, spans).mapInArrow(cut, schema).select("row.*", "n_bytes", "n_removed", "n_spans", "kept")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many a repeated 200-byte string covers, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
