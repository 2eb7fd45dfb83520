"""Packing tokenised documents into training sequences of one length with little padding."""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm import arrays
from sitepulse.llm.piece_ids import Encoded, PieceIds
from sitepulse.session import cut_lineage
from sitepulse.sources.raw import read_table

#: Pieces of one length that are numbered together.
_GROUP_ROWS = 1_000_000
#: Signs that often end a word.
_SIGNS = ",.;:!?"
#: Bytes by kind: 1 for a-z, 2 for A-Z, 3 for the signs.
_KINDS = np.zeros(256, np.uint8)
_KINDS[97:123], _KINDS[65:91], _KINDS[[*_SIGNS.encode()]] = 1, 2, 3
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_workers: dict[str, WordIds] = {}
arrays.kept.append(_workers)


class WordIds:
    """Token ids of texts, asking the tokenizer once for each word that white space separates.

    For tokenizers that drop white space and end every word piece with a marked
    token, so a text's ids are those of its words one after the other. If the
    tokenizer also lower-cases texts and parts letters from signs, "The" and
    "the," need no ids of their own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.plain = self._reads_plainly()
        self.letters = Tokenizer(self.tokenizer.model)  # the same model for words that no other step changes
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.words = PieceIds(self.learn, 400_000)

    def _reads_plainly(self) -> bool:
        """Whether the steps before the model only lower-case A-Z and part letters from signs after them."""
        steps, low = self.tokenizer, string.ascii_lowercase
        if not steps.normalizer or not steps.pre_tokenizer or any(x.content[:1].isalpha() for x in steps.get_added_tokens_decoder().values()):
            return False
        return (steps.normalizer.normalize_str(string.ascii_uppercase + low) == low + low
                and all([x for x, _ in steps.pre_tokenizer.pre_tokenize_str(low + sign)] == [low, sign] for sign in _SIGNS))

    def learn(self, words: list[str]) -> Encoded:
        """Ids of words; those of letters alone are encoded many at a time."""
        sizes, parts = np.zeros(len(words), np.int64), []
        left = np.array([len(w) for w in words]) > 0  # white space alone leaves an empty word
        letters = np.array([w.isalpha() for w in words], bool)
        simple = letters & self.plain & np.array([w.isascii() and w.islower() for w in words], bool)
        for tokenizer, chosen in ((self.letters, simple), (self.tokenizer, letters & ~simple)):
            chosen = np.flatnonzero(chosen)
            groups = [chosen[i:i + 2000] for i in range(0, len(chosen), 2000)]
            for part, found in zip(groups, tokenizer.encode_batch_fast([" ".join([words[k] for k in part.tolist()]) for part in groups], add_special_tokens=False), strict=True):
                ids = np.array(found.ids, np.int64)
                ends = np.flatnonzero(self.closes[ids]) + 1
                if len(ends) == len(part):  # one marked token for each word
                    sizes[part], left[part] = np.diff(ends, prepend=0), False
                    parts.append((part, ids))
        rest = np.flatnonzero(left).tolist()
        if rest:
            ids = [x.ids for x in self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
            sizes[rest] = [len(x) for x in ids]
            parts.append((rest, np.array([i for x in ids for i in x], np.int64)))
        flat, first = np.empty(int(sizes.sum()), np.int64), np.cumsum(sizes) - sizes
        for part, ids in parts:
            flat[arrays.ranges(first[part], sizes[part])] = ids
        return [(flat, sizes)]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``end`` after each text, and each text's first place (len + 1)."""
        words = pc.ascii_split_whitespace(_simplified(texts) if self.plain else pc.fill_null(texts, ""))
        [(ids, sizes)] = self.words.of(words.flatten())
        stops = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(words.value_lengths().to_numpy(), dtype=np.int64)]
        return np.insert(ids, stops, end), np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])


def _simplified(texts: pa.Array) -> pa.Array:
    """Texts with a small letter for the capital that begins a word, and a space before a sign that ends one.

    Only capitals before a small letter a-z change, and only signs after a letter
    A-Z or a-z are moved: there neither accents nor other signs can join them.
    """
    data, offsets = arrays.flat_text(texts)
    edge = np.zeros(len(data) + 1, bool)  # where a text or white space ends, and where one begins
    edge[offsets] = True
    gap = np.append(~arrays.SPACED[data], True)
    begins, ends = edge.copy(), edge[1:] | gap[1:]
    begins[1:] |= gap[:-1]
    kind = _KINDS[data]
    capital = np.flatnonzero((kind[:-1] == 2) & (kind[1:] == 1) & begins[:-2] & ~edge[1:-1])
    data = data.copy()
    data[capital] += 32
    sign = np.flatnonzero((kind[1:] == 3) & ((kind[:-1] == 1) | (kind[:-1] == 2)) & ends[1:] & ~edge[1:-1]) + 1
    return arrays.as_texts(np.insert(data, sign, 32), offsets + np.searchsorted(sign, offsets), pa.large_string())


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 2) -> DataFrame:
    """Tokenise whole texts and cut them every ``length`` ids; only a text's last piece is shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _workers:
            _workers[tokenizer] = WordIds(tokenizer)
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                ids, first = _workers[tokenizer].encode(part.column("text"), end)
                total = np.diff(first)
                count = -(-total // length)
                row = np.repeat(np.arange(len(total)), count)
                start = arrays.ranges(np.zeros(len(count), np.int64), count) * length
                size = np.minimum(length, total[row] - start)
                own = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(own[4 * a:4 * b]) for a, b in zip((first[row] + start).tolist(), (first[row] + start + size).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), *map(pa.array, (start, size, np.array(crc, np.int64), total[row]))],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def _fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths whose sum comes closest to ``room`` without passing it.

    Bit s of ``sums`` says that lengths seen so far can add up to s. The sums
    before each step are kept, to find the counts backward.
    """
    sums, steps, limit = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, chunk = min(counts[length], room // length), 1
        while left:
            chunk = min(chunk, left)
            steps.append((length, chunk, sums))
            sums |= sums << (length * chunk) & limit
            left, chunk = left - chunk, chunk * 2
        if sums >> room & 1:
            break
    at, taken = sums.bit_length() - 1, {}
    for length, chunk, before in reversed(steps):
        if not before >> at & 1:
            at -= length * chunk
            taken[length] = taken.get(length, 0) + chunk
    return taken


def sequence_plan(counts: dict[int, int], length: int) -> list[tuple[int, dict[int, int]]]:
    """How often to fill a sequence with which lengths, until none are left.

    Each sequence starts with the longest piece left; the rest is what leaves the
    least room. The same filling is used as often as the counts allow, so the plan
    is no longer than a few steps a length, however many pieces there are.
    """
    counts, plan = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        filling = _fullest({k: v for k, v in rest.items() if v}, length - longest)
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in filling.items())
        plan.append((times, filling))
        counts = {k: left for k, v in counts.items() if (left := v - times * filling.get(k, 0))}
    return plan


def in_sequences(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    Only the number of pieces of each length comes to the driver, at most
    ``length`` numbers. Pieces of one length are interchangeable: they are
    numbered in groups, and a piece's number says which place of the plan it takes.
    """
    pieces = cut_lineage(pieces)
    groups = int(pieces.count() // _GROUP_ROWS) + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    sizes = pieces.groupBy("length", "part").count()
    before = sizes.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places: dict[int, list[tuple[int, ...]]] = {}
    used, sequence = dict.fromkeys(counts, 0), 0
    for times, filling in sequence_plan(counts, length):
        offset = 0
        for size, n in sorted(filling.items(), reverse=True):
            places.setdefault(size, []).append((used[size], sequence, n, offset))
            used[size] += times * n
            offset += size * n
        sequence += times
    places = {k: np.array(v, np.int64) for k, v in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(k).to_numpy() for k in ("length", "number"))
            found = np.zeros((2, len(size)), np.int64)
            for k in np.unique(size):
                at = np.flatnonzero(size == k)
                first, start, n, offset = places[int(k)][np.searchsorted(places[int(k)][:, 0], number[at], "right") - 1].T
                found[:, at] = start + (number[at] - first) // n, offset + (number[at] - first) % n * k
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")) - 1
    rows = pieces.withColumn("number", number.cast("long")).join(before, ["length", "part"])
    return rows.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("number") + F.col("before")).alias("number")).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096) -> DataFrame:
    """Tokenise and pack documents: one row per piece with its place in a sequence.

    Every text's ids, with an end id after them, are cut only where they exceed a
    whole sequence; the last pieces are combined so that sequences are full or
    nearly so. Null and empty texts are one end id. Null ids and repeated rows are
    packed like any others. An empty table gives an empty result. Columns other
    than doc_id and text are ignored. ``tokenizer`` is the path of a tokenizer
    file (by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names).
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return in_sequences(token_pieces(docs, tokenizer, length), length)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))
