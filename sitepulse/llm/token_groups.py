"""Lining up the tokens that two tokenizers cut the same texts into.

Both tokenizers cover a text's bytes without gaps. Wherever both end a token, a
group ends: the smallest runs of tokens that cover the same bytes. Two tokens are
linked if their bytes overlap.

A long text is read in chunks by different tasks. A chunk is a fragment: tokens
before the first place where both end (they belong to a group that an earlier
chunk began), closed groups, and tokens after the last such place. Fragments
combine associatively: the open end of one and the open start of the next make a
group as soon as both end. So they are combined in a tree, and only open ends
travel.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sitepulse.llm import arrays, runs, tables
from sitepulse.llm.piece_ids import Encoded, PieceIds
from sitepulse.sources.raw import read_table

#: Fragments that one step of the tree combines.
_FAN = 16
#: Stands for tokens that don't spell their text; ids are below it.
_WRONG = 65535
_ID = ["doc", "twin", "copy"]
_KEYS = "doc long, twin long, copy int"
#: Some runs of groups in one row, each column a packed array.
_SLICE = {"doc": np.int64, "twin": np.int64, "copy": np.int32, "place": np.int32, "a_sizes": np.int32, "b_sizes": np.int32, "a": np.uint16, "b": np.uint16}
_FRAGMENT = f"{_KEYS}, part int, place int, open boolean, closes boolean, a binary, b binary, a_tail binary, b_tail binary"
_SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Tokenizers:
    """A byte-level tokenizer (A), whose texts get a space in front, and one that puts it there itself (B)."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        # Byte-level tokens are spelled with one character per byte: itself if it is printable, else the next one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(plain)))}
        self.a_bytes, self.b_bytes = [b""] * (_WRONG + 1), [b""] * (_WRONG + 1)
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(byte.get(c, 0) for c in token)
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes[i] = bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
        self.sizes = [np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes)]
        self.pieces = PieceIds(self._learn)

    def a_ids(self, text: str) -> list[int]:
        ids = self.a.encode(text, add_special_tokens=False).ids
        return ids if b"".join(map(self.a_bytes.__getitem__, ids)) == text.encode() else [_WRONG]

    def b_ids(self, text: str) -> list[int]:
        """Ids of a text that starts with a space."""
        ids = self.b.encode(text[1:])
        return ids if b"".join(map(self.b_bytes.__getitem__, ids)) == text.encode() else [_WRONG]

    def _learn(self, pieces: list[str]) -> Encoded:
        """Ids of pieces that start with a space; those that don't end with white space are encoded many at a time."""
        found = []
        for encode, lengths in ((self.a_ids, self.sizes[0]), (self.b_ids, self.sizes[1])):
            parts, sizes = [], np.zeros(len(pieces), np.int64)
            solid = [i for i, x in enumerate(pieces) if not x[-1].isspace()]
            alone = [i for i, x in enumerate(pieces) if x[-1].isspace()]
            for n in range(0, len(solid), 1000):
                group = solid[n:n + 1000]
                ids = np.array(encode("".join([pieces[i] for i in group])))
                ends = np.cumsum(lengths[ids])
                stops = np.cumsum([len(pieces[i].encode()) for i in group])
                last = np.searchsorted(ends, stops)
                if ids[0] == _WRONG or (ends[last] != stops).any():
                    alone += group
                else:
                    sizes[group] = np.diff(last + 1, prepend=0)
                    parts.append((group, ids))
            for i in alone:
                ids = np.array(encode(pieces[i]))
                sizes[i] = len(ids)
                parts.append(([i], ids))
            flat, first = np.empty(int(sizes.sum()), np.int64), np.cumsum(sizes) - sizes
            for group, ids in parts:
                flat[arrays.ranges(first[group], sizes[group])] = ids
            found.append((flat, sizes))
        return found

    def encode(self, texts: pa.Array) -> Encoded:
        """Ids of whole texts with a space in front; none for texts that one tokenizer doesn't spell as they are."""
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        spaced = pc.binary_join_element_wise(space, pc.fill_null(texts, "").cast(pa.large_string()), nothing)
        data, offsets = arrays.flat_text(spaced)
        first = np.concatenate([offsets[:-1], _word_starts(data, offsets[1:])])
        first = np.unique(np.append(first, len(data)))
        owner = np.searchsorted(offsets, first[:-1], "right") - 1
        encoded = self.pieces.of(arrays.as_texts(data, first, pa.large_string()))
        wrong = np.zeros(len(texts), bool)
        for ids, sizes in encoded:
            wrong[np.repeat(owner, sizes)[ids == _WRONG]] = True
        out = []
        for ids, sizes in encoded:
            out.append((ids[~np.repeat(wrong[owner], sizes)], np.where(wrong, 0, np.bincount(owner, sizes, len(texts)).astype(np.int64))))
        return out


def _word_starts(data: np.ndarray, ends: np.ndarray | list[int]) -> np.ndarray:
    """Spaces after something that surely isn't white space: neither tokenizer has a token across such a place.

    A text's last byte is none, as B would take a space alone for an empty text.
    """
    solid = data[1:] == 32
    solid[np.asarray(ends)[np.asarray(ends) > 1] - 2] = False
    at = np.flatnonzero(solid) + 1
    before, second, third = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    blank = (before <= 32) | (second == 0xC2) & (before >= 0x80) | (before >= 0x80) & np.isin(third, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x80, 0x81, 0x9A))
    return at[~blank]


def _letters_end(data: np.ndarray) -> np.ndarray:
    """Places between an ASCII letter and another ASCII character: A never has a token across one."""
    letter = (data | 32 >= 97) & (data | 32 <= 122) & (data < 128)
    return np.flatnonzero(letter[:-1] & ~letter[1:] & (data[1:] < 128)) + 1


def _raw(ids: np.ndarray) -> bytes:
    return np.asarray(ids).astype(np.uint16).tobytes()


def _slice_schema() -> str:
    return f"slice long, {', '.join(f'{k} binary' for k in _SLICE)}"


def _slice(columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row of packed arrays, named by a hash of their contents."""
    columns = [arrays.packed(x.astype(kind)) for x, kind in zip(columns, _SLICE.values(), strict=True)]
    name = xxh3_64_intdigest(b"".join(columns)) >> 1
    return pa.RecordBatch.from_pylist([{"slice": name, **dict(zip(_SLICE, columns, strict=True))}], schema=pa.schema([("slice", pa.int64()), *((k, pa.binary()) for k in _SLICE)]))


def _short(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Closed groups of texts that are read in one piece."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = None
        for batch in batches:
            tokenizers = tokenizers or Tokenizers(*paths)
            for part in arrays.slices(batch, "text"):
                (a, a_sizes), (b, b_sizes) = tokenizers.encode(part.column("text"))
                doc, twin = (part.column(k).to_numpy() for k in ("doc", "twin"))
                yield _slice([doc, twin, np.zeros(len(doc)), np.zeros(len(doc)), a_sizes, b_sizes, a, b])

    return docs.mapInArrow(align, _slice_schema())


def _fragments(docs: DataFrame, paths: tuple[str, str], chunk: int) -> DataFrame:
    """Texts read in chunks by all tasks; each tokenizer's chunks start where it can start anew."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(b" " + row["text"].encode(), np.uint8)
                nominal = np.arange(0, len(data), chunk)
                bounds = []
                for safe in (_letters_end(data), _word_starts(data, [len(data)])):
                    safe = np.append(safe, len(data))
                    bounds.append([0, *safe[np.searchsorted(safe, nominal[1:])].tolist(), len(data)])
                for part, (a, a_end, b, b_end) in enumerate(zip(bounds[0], bounds[0][1:], bounds[1], bounds[1][1:])):
                    yield pa.RecordBatch.from_pylist([{**{k: row[k] for k in ("doc", "twin", "copy")}, "part": part, "a_at": a, "b_at": b,
                                                       "a": data[a:a_end].tobytes().decode(), "b": data[b:b_end].tobytes().decode()}], schema=chunk_schema)

    chunk_schema = pa.schema([("doc", pa.int64()), ("twin", pa.int64()), ("copy", pa.int32()), ("part", pa.int32()), ("a_at", pa.int64()), ("b_at", pa.int64()), ("a", pa.string()), ("b", pa.string())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = None
        for batch in batches:
            tokenizers = tokenizers or Tokenizers(*paths)
            for row in batch.to_pylist():
                a, b = np.array(tokenizers.a_ids(row["a"]) if row["a"] else [], np.int64), np.array(tokenizers.b_ids(row["b"]) if row["b"] else [], np.int64)
                a_ends, b_ends = row["a_at"] + np.cumsum(tokenizers.sizes[0][a]), row["b_at"] + np.cumsum(tokenizers.sizes[1][b])
                both = np.intersect1d(a_ends, b_ends)
                own = {k: row[k] for k in ("doc", "twin", "copy", "part")}
                if not len(both) or _WRONG in a or _WRONG in b:
                    yield fragment({**own, "open": True, "closes": False, "a": _raw(a), "b": _raw(b)})
                    continue
                (a0, a1), (b0, b1) = np.searchsorted(a_ends, both[[0, -1]]) + 1, np.searchsorted(b_ends, both[[0, -1]]) + 1
                own["place"] = 2 * row["part"]  # what an earlier chunk began comes before the chunk's own groups
                yield fragment({**own, "place": own["place"] + 1, "open": False, "closes": True, "a": _raw(a[a0:a1]), "b": _raw(b[b0:b1])})
                yield fragment({**own, "open": True, "closes": True, "a": _raw(a[:a0]), "b": _raw(b[:b0]), "a_tail": _raw(a[a1:]), "b_tail": _raw(b[b1:])})

    pieces = docs.mapInArrow(cut, f"{_KEYS}, part int, a_at long, b_at long, a string, b string")
    return pieces.repartition("doc", "twin", "copy", "part").mapInArrow(align, _FRAGMENT)


def fragment(row: dict) -> pa.RecordBatch:
    """Rows of closed groups (``open`` is false), and the open start (a, b) and end of a chunk, or all of it if nothing closes."""
    kinds = {"doc": pa.int64(), "twin": pa.int64(), "copy": pa.int32(), "part": pa.int32(), "place": pa.int32(), "open": pa.bool_(), "closes": pa.bool_()}
    return pa.RecordBatch.from_pylist([row], schema=pa.schema([*kinds.items(), *((k, pa.binary()) for k in ("a", "b", "a_tail", "b_tail"))]))


def combined(fragments: pa.Table) -> pa.Table:
    """Combine neighbouring fragments of one text; what closes between them comes out as rows of their own."""
    whole, *rows = sorted(fragments.to_pylist(), key=lambda r: r["part"])
    out = []
    for row in rows:
        if not whole["closes"]:
            whole = {**row, "part": whole["part"], "a": whole["a"] + row["a"], "b": whole["b"] + row["b"]}
        elif not row["closes"]:
            whole = {**whole, "a_tail": whole["a_tail"] + row["a"], "b_tail": whole["b_tail"] + row["b"]}
        else:
            out.append({**row, "open": False, "a": whole["a_tail"] + row["a"], "b": whole["b_tail"] + row["b"], "a_tail": None, "b_tail": None})
            whole = {**whole, "a_tail": row["a_tail"], "b_tail": row["b_tail"]}
    return pa.Table.from_pylist([*out, whole], schema=fragments.schema)


def _long(docs: DataFrame, paths: tuple[str, str], chunk: int) -> DataFrame | None:
    """Closed groups of texts that are read in chunks, or None if there are no such texts."""
    found = tables.stored(_fragments(docs, paths, chunk))
    parts = found.agg(F.max("part")).first()[0]
    if parts is None:
        return None
    unspelled = found.where("a = X'FFFF' or b = X'FFFF'").select(*_ID).distinct()
    closed, ends, width = [found.where("not open")], found.where("open"), 1
    while width <= parts:
        width *= _FAN
        near = ends.withColumn("near", F.floor(F.col("part") / width))
        step = tables.stored(near.groupBy(*_ID, "near").applyInArrow(lambda t: combined(t.drop_columns("near")), _FRAGMENT))
        closed.append(step.where("not open"))
        ends = step.where("open")
    start = F.struct(F.coalesce("place", F.lit(0)).alias("place"), "a", "b")
    end = F.struct(F.lit((1 << 31) - 1).alias("place"), F.col("a_tail").alias("a"), F.col("b_tail").alias("b"))
    closed.append(ends.select(*_ID, F.explode(F.array(start, end)).alias("run")).select(*_ID, "run.*"))
    rows = reduce(DataFrame.unionByName, [x.select(*_ID, "place", "a", "b") for x in closed]).where("a is not null")
    rows = rows.join(unspelled, _ID, "left_anti").unionByName(unspelled.select(*_ID, F.lit(0).alias("place"), F.lit(b"").alias("a"), F.lit(b"").alias("b")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "a"):
                (a, a_first), (b, b_first) = (arrays.flat_text(part.column(k)) for k in ("a", "b"))
                yield _slice([*(part.column(k).to_numpy() for k in (*_ID, "place")), np.diff(a_first) // 2, np.diff(b_first) // 2, a.view(np.uint16), b.view(np.uint16)])

    return rows.select(*_ID, "place", "a", "b").mapInArrow(pack, _slice_schema())


def closed_groups(docs: DataFrame, paths: tuple[str, str], chunk: int) -> DataFrame:
    """Runs of whole groups of all texts, many to a row; ``place`` orders those of one text.

    Texts of up to ``chunk`` bytes are one run, with ``copy`` 0. Longer ones are read
    in chunks; their repeated rows are told apart by ``copy``.
    """
    texts = runs.keyed(docs)
    long = F.octet_length("text") > chunk
    copies = texts.where(long).groupBy("doc", "twin").agg(F.first("text").alias("text"), F.count("*").alias("n"))
    longer = _long(copies.select("doc", "twin", "text", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy")), paths, chunk)
    rows = _short(texts.where(~F.coalesce(long, F.lit(False))), paths)
    return tables.stored(rows if longer is None else rows.unionByName(longer))


class Lined:
    """The tokens of slices lined up by the bytes they cover: links, groups, and the runs they belong to."""

    def __init__(self, slices: pa.Table | pa.RecordBatch, sizes: list[np.ndarray]):
        self.runs = {k: arrays.unpacked(slices.column(k), kind) for k, kind in _SLICE.items()}
        self.a, self.b = self.runs["a"], self.runs["b"]
        a_first, b_first = (np.concatenate([[0], np.cumsum(self.runs[k], dtype=np.int64)]) for k in ("a_sizes", "b_sizes"))
        a_ends, b_ends = np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b])
        total = int(a_ends[-1]) if len(a_ends) else 0
        marks = np.zeros((2, total + 1), bool)
        marks[0, a_ends], marks[1, b_ends] = True, True
        ends = np.flatnonzero(marks[0] | marks[1])
        a_end, b_end = marks[0, ends], marks[1, ends]
        # Between two neighbouring ends lies the overlap of exactly one pair of tokens.
        self.pairs = self.a[np.cumsum(a_end) - a_end].astype(np.int64) << 16 | self.b[np.cumsum(b_end) - b_end]
        self.closes = marks[0] & marks[1]
        self.a_closes, self.b_closes = self.closes[a_ends], self.closes[b_ends]
        self.n_a, self.n_b = np.diff(a_first), np.diff(b_first)
        bytes_before = np.concatenate([[0], a_ends])[a_first]
        self.link_first = np.searchsorted(ends, bytes_before, "right")
        self.link_first[bytes_before == 0] = 0
        self.n_groups = np.diff(np.concatenate([[0], np.cumsum(self.a_closes)])[a_first])
        self.a_first, self.b_first = a_first, b_first

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per link over each run."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.link_first])

    def spelled(self) -> list[str]:
        """Each run's groups as text: ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = (np.cumsum(x) - x for x in (self.a_closes, self.b_closes))
        b_before = np.concatenate([[0], np.flatnonzero(self.b_closes) + 1])
        a_through = np.flatnonzero(self.a_closes) + 1
        code = np.empty(len(self.a) + len(self.b), np.int64)
        code[np.arange(len(self.a)) + b_before[a_group]] = self.a.astype(np.int64) * 3 + self.a_closes
        code[np.arange(len(self.b)) + a_through[b_group]] = self.b.astype(np.int64) * 3 + 2 * self.b_closes
        known, at = np.unique(code, return_inverse=True)
        parts = np.array([f"{x // 3}{',|;'[x % 3]}" for x in known.tolist()], object)[at]
        return ["".join(parts[i:j])[:-1] for i, j in pairwise((self.a_first + self.b_first).tolist())]


def token_groups(docs: DataFrame, a_path: str, b_path: str, chunk: int = 1 << 16) -> DataFrame:
    """The groups of all texts as text (doc_id, place, groups); long texts have several rows, in order of ``place``."""
    sizes = Tokenizers(a_path, b_path).sizes

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lined = Lined(batch.slice(i, 1), sizes)
                yield pa.RecordBatch.from_arrays([*(pa.array(lined.runs[k]) for k in ("doc", "place")), pa.array(lined.spelled(), pa.string())], ["doc", "place", "groups"])

    rows = closed_groups(docs, (a_path, b_path), chunk).mapInArrow(spell, "doc long, place int, groups string")
    return rows.select(_doc_id(), "place", "groups")


def _doc_id():
    return F.nullif(F.col("doc"), F.lit((1 << 63) - 1)).alias("doc_id")


def token_links(docs: DataFrame, a_path: str, b_path: str, chunk: int = 1 << 16) -> DataFrame:
    """How the tokens of two tokenizers correspond, per document and against the whole corpus.

    ``a_path`` is a byte-level tokenizer file, which gets each text with a space in
    front; ``b_path`` a sentence-piece model that adds the space itself. Two tokens
    are linked if their bytes overlap, and a pair of ids counts as often as it is
    linked in all texts. Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent of its B id, ties included),
    ``count_sum`` (of the pairs of all links) and ``groups_sha256``, the digest of the
    groups as ``token_groups`` spells them.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: their
    numbers are 0 and the digest is empty. Every row counts, repeated ones too; null
    ids stay null. An empty table gives an empty result. Other columns are ignored.
    Texts of more than ``chunk`` bytes are read in chunks by several tasks.
    """
    closed, sizes = closed_groups(docs, (a_path, b_path), chunk), Tokenizers(a_path, b_path).sizes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pairs, times = np.unique(Lined(batch.slice(i, 1), sizes).pairs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), batch.column("slice")[i].as_py())), pa.array(pairs), pa.array(times)], ["slice", "pair", "times"])

    own = tables.stored(closed.mapInArrow(count, "slice long, pair long, times long"))
    counts = tables.stored(own.groupBy("pair").agg(F.sum("times").alias("n")))
    b_id = F.col("pair").bitwiseAND(_WRONG).alias("b_id")
    most = counts.groupBy(b_id).agg(F.max("n").alias("most"))  # a row per token of B's vocabulary
    ranked = counts.withColumn("b_id", b_id).join(F.broadcast(most), "b_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = own.select("slice", "pair").join(ranked, "pair")

    def measure(rows: pa.Table, known: pa.Table) -> pa.Table:
        pair, n, best = (known.column(k).to_numpy() for k in ("pair", "n", "best"))
        order = np.argsort(pair)
        lined = Lined(rows, sizes)
        at = order[np.searchsorted(pair, lined.pairs, sorter=order)]
        numbers = [lined.n_a, lined.n_b, lined.n_groups, lined.sums(np.ones(len(at), np.int64)), lined.sums(best[at].astype(np.int64)), lined.sums(n[at])]
        groups, copy = lined.spelled(), lined.runs["copy"].tolist()
        digests = [None if c else x and hashlib.sha256(x.encode()).hexdigest() for x, c in zip(groups, copy, strict=True)]
        return pa.table([*(pa.array(lined.runs[k]) for k in (*_ID, "place")), *map(pa.array, numbers), pa.array(digests, pa.string()), pa.array([x if c else None for x, c in zip(groups, copy, strict=True)], pa.string())],
                        names=[*_ID, "place", *_SUMS, "groups_sha256", "groups"])

    schema = f"{_KEYS}, place int, {', '.join(f'{x} long' for x in _SUMS)}, groups_sha256 string, groups string"
    rows = tables.stored(closed.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(measure, schema))
    columns = [_doc_id(), *_SUMS, "groups_sha256"]
    long = rows.where("copy > 0")
    whole = long.groupBy(*_ID).agg(*[F.sum(x).alias(x) for x in _SUMS]).join(_digests(long), _ID)
    return rows.where("copy = 0").select(columns).unionByName(whole.select(columns))


def _digests(rows: DataFrame) -> DataFrame:
    """Digest of the groups of texts with several rows, which stream through the hash in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        result = lambda: pa.RecordBatch.from_pylist([dict(zip([*_ID, "groups_sha256"], (*last, state.hexdigest() if state else ""), strict=True))], schema=schema)
        for batch in batches:
            for *own, groups in zip(*(batch.column(k).to_pylist() for k in (*_ID, "groups")), strict=True):
                if own != last:
                    if last:
                        yield result()
                    last, state = own, None
                if groups:
                    if state:
                        state.update(b";")
                    state = state or hashlib.sha256()
                    state.update(groups.encode())
        if last:
            yield result()

    schema = pa.schema([("doc", pa.int64()), ("twin", pa.int64()), ("copy", pa.int32()), ("groups_sha256", pa.string())])
    return rows.select(*_ID, "place", "groups").repartition(*_ID).sortWithinPartitions(*_ID, "place").mapInArrow(digest, f"{_KEYS}, groups_sha256 string")


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer's tokens correspond in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_links(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
