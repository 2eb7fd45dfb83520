"""Groups of near-duplicate documents from the smallest hashes of their shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import arrays, runs, tables
from sitepulse.sources.raw import read_table

#: Smallest hashes that a sketch retains (their upper 32 bits); for most texts that is the whole set.
SKETCH = 256
#: Hashes of a sketch that lists are made of. Two sets as similar as asked for share three in a row of
#: them but for one pair in many millions; sets no larger than this always do (two in a row below 6).
_LISTED = 48
#: Texts of one group that a task compares at a time.
_BLOCK = 256
#: Entries of the fixed-size table that lets tasks skip texts no pair needs.
_NEEDED = 1 << 20


#: Bytes of text whose shingles a task computes at a time; each takes some 40 bytes of memory meanwhile.
_SHINGLED_BYTES = 1 << 20


def _shingles(column, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    data, offsets = arrays.flat_text(column)
    data = arrays.LOWER[data]
    starts, ends, first = arrays.word_spans(data, offsets, arrays.SPACED)
    words = arrays.span_hashes(arrays.byte_units(data), starts, ends)
    grams = arrays.gram_hashes(words, size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        yield np.unique(grams[a:b - size + 1]) if b - a >= size else arrays.gram_hashes(words[a:b], max(1, b - a))


def _sketch(hashes: np.ndarray) -> bytes:
    upper = (hashes[:SKETCH] >> np.uint64(32)).astype(np.uint32)
    return upper[np.diff(upper, prepend=upper[:1] + np.uint32(1)) != 0].tobytes()


def _signatures(texts: DataFrame, size: int) -> DataFrame:
    """Set size, digest of the whole set and sketch of every text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.release()
        for batch in batches:
            for part in arrays.slices(batch, "text", _SHINGLED_BYTES):
                sets = list(_shingles(part.column("text"), size))
                digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("twin"), pa.array([len(x) for x in sets], pa.int64()), pa.array(digests), pa.array([_sketch(x) for x in sets], pa.binary())],
                    ["doc", "twin", "n", "digest", "sketch"])

    return texts.mapInArrow(sign, "doc long, twin long, n long, digest binary, sketch binary")


def _lists(classes: DataFrame) -> DataFrame:
    """(key, id) for every three hashes in a row at the start of a sketch; two for sets below 6."""
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.flat_text(batch.column("sketch"))
            values, first = data.view(np.uint32).astype(np.uint64), offsets // 4
            listed = np.minimum(np.diff(first), _LISTED)
            for n, own in ((3, listed > 3), (2, (listed > 1) & (listed < 6))):
                count = np.where(own, listed - n + 1, 0)
                at = arrays.ranges(first[:-1], count)
                keys = arrays.span_hashes(values, at, at + n).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("id").take(pa.array(np.repeat(np.arange(len(count)), count)))], ["key", "id"])

    return classes.select("id", "sketch").mapInArrow(key, "key long, id long")


def _similar(left: pa.StructArray, right: pa.StructArray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs whose similarity may reach ``least``, by the smallest hashes of their union.

    It's estimated on all hashes up to the end of the shorter-reaching sketch: at
    least ``SKETCH`` of the union, or the union itself if both sketches are whole sets.
    """
    sides = []
    for texts in (left, right):
        data, offsets = arrays.flat_text(texts.field("sketch"))
        values, first = data.view(np.uint32), offsets // 4
        cut = texts.field("n").to_numpy(zero_copy_only=False) > SKETCH
        sides.append((values, first, cut, np.where(cut, values[first[1:] - 1], np.uint32((1 << 32) - 1))))
    both = np.intersect1d(sides[0][0], sides[1][0])
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(both), 4096):
        part, marks = both[low:low + 4096], []
        for values, first, _, _ in sides:
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            marks.append(np.zeros((len(first) - 1, len(part)), np.float32))
            marks[-1][np.repeat(np.arange(len(first) - 1), np.diff(first))[hit], at[hit]] = 1
        common += marks[0] @ marks[1].T
    within = [np.stack([np.searchsorted(values[a:b], reach, "right") for a, b in zip(first[:-1], first[1:], strict=True)])
              for (values, first, _, _), reach in zip(sides, (sides[1][3], sides[0][3]), strict=True)]
    margin = np.where(sides[0][2][:, None] | sides[1][2], 4 * (least * (1 - least) / SKETCH) ** 0.5, 0.01)
    keep = common >= (least - margin) * (within[0] + within[1].T - common)
    components = [texts.field("component").to_numpy(zero_copy_only=False) for texts in (left, right)]
    return np.nonzero(keep & (components[0][:, None] != components[1]))


def _likely(members: DataFrame, blocks: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be similar enough, of different components.

    ``members``: each group's texts (head, block, id, component); ``blocks``: which of a group's blocks to compare (head, one, two).
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64),) * 2]
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                a, b = _similar(left.values, right.values, percent / 100)
                found.append((left.values.field("id").to_numpy()[a], right.values.field("id").to_numpy()[b]))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    packs = members.join(classes.select("id", "n", "sketch"), "id").groupBy("head", "block").agg(F.collect_list(F.struct("id", "component", "n", "sketch")).alias("texts"))
    for block, side in (("one", "left"), ("two", "right")):
        blocks = blocks.join(packs.select("head", F.col("block").alias(block), F.col("texts").alias(side)), ["head", block])
    return blocks.select("left", "right").mapInArrow(compare, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, leads: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough. ``leads``: the text (doc, twin) that stands for each class id."""
    slot = F.pmod(F.xxhash64("doc", "twin"), F.lit(_NEEDED))
    wanted = tables.stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(leads, "id"))
    needed = np.zeros(_NEEDED, bool)
    needed[[r.slot for r in wanted.select(slot.alias("slot")).distinct().collect()]] = True
    needed = np.packbits(needed)

    @F.arrow_udf("boolean")
    def picked(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy()
        return pa.array(needed[at >> 3] >> (7 - (at & 7)) & 1 == 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for part in arrays.slices(table, "text_b", _SHINGLED_BYTES):
                last, own, keep = None, None, []
                for a, text, b in zip(part.column("a").to_pylist(), part.column("text_a"), _shingles(part.column("text_b"), size), strict=True):
                    if a != last:
                        last, own = a, next(_shingles(pa.array([text.as_py()]), size))
                    common = len(np.intersect1d(own, b, assume_unique=True))
                    keep.append(100 * common >= percent * (len(own) + len(b) - common))
                yield from part.select(["a", "b"]).filter(pa.array(keep, pa.bool_())).to_batches()

    texts = texts.where(picked(slot)).dropDuplicates(["doc", "twin"])
    texts = tables.stored(texts.join(wanted, ["doc", "twin"]).select("id", "text"))
    for side in "ba":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id: the smallest id that links lead to."""
    both = tables.stored(links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a")).distinct())
    labels = tables.stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")))
    while True:
        near = both.join(labels.select(F.col("id").alias("other"), "component"), "other").groupBy("id").agg(F.min("component").alias("near"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("far"))
        after = tables.stored(labels.join(near, "id").join(jump, "component").select("id", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("component")).alias("moved")))
        labels = after.drop("moved")
        if after.where("moved").isEmpty():
            return labels


def _links(classes: DataFrame, texts: DataFrame, leads: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join every two similar classes, directly or over others.

    The head of a list is its most central member, the one whose keys most others
    share. Lists with one head have much the same members and become one group.
    First each group is compared with its head: copies made from one text find it
    there. Then those that aren't linked with the head are compared with all
    others of the group, a block of texts against a block, spread over tasks.
    """
    def blocked(count):
        return F.ceil(F.col(count) / _BLOCK).cast("int")

    lists = _lists(classes)
    shared = tables.stored(lists.join(lists.groupBy("key").count().where("count > 1"), "key"))
    central = shared.groupBy("id").agg(F.sum(F.log2("count")).alias("weight"))
    heads = shared.join(central, "id").groupBy("key").agg(F.max(F.struct("weight", "id"))["id"].alias("head"))
    groups = tables.stored(shared.join(heads, "key").where("id != head").select("head", "id").distinct())

    sizes = groups.groupBy("head").agg(F.count("*").alias("members")).select("head", blocked("members").alias("blocks"))
    around = groups.join(sizes, "head").select("head", F.pmod(F.hash("id"), "blocks").alias("block"), "id")
    around = around.union(sizes.select("head", F.lit(-1), "head")).withColumn("component", F.col("id"))
    pairs = sizes.select("head", F.lit(-1).alias("one"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("two"))
    near = tables.stored(_confirmed(tables.stored(_likely(around, pairs, classes, percent)), texts, leads, size, percent))

    linked = components(near)
    found = groups.join(linked, "id", "left").join(linked.select(F.col("id").alias("head"), F.col("component").alias("own")), "head", "left").select(
        "head", "id", F.coalesce("component", "id").alias("component"), F.coalesce("component", "id").eqNullSafe(F.coalesce("own", "head")).alias("close"))
    sizes = found.groupBy("head").agg(F.count_if(~F.col("close")).alias("apart"), F.count_if("close").alias("close")).where("apart > 0 and apart + close > 1").select(
        "head", blocked("apart").alias("apart"), blocked("close").alias("beside"))
    rest = found.join(sizes, "head").select("head", F.when(F.col("close"), F.col("apart") + F.pmod(F.hash("id"), "beside")).otherwise(F.pmod(F.hash("id"), "apart")).alias("block"), "id", "component")
    pairs = sizes.select("head", (F.col("apart") + F.col("beside") - 1).alias("last"), F.explode(F.sequence(F.lit(0), F.col("apart") - 1)).alias("one"))
    pairs = pairs.select("head", "one", F.explode(F.sequence("one", "last")).alias("two"))
    return near.union(_confirmed(tables.stored(_likely(rest, pairs, classes, percent)), texts, leads, size, percent))


def groups_of_texts(texts: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Doc, twin, ``n_shingles``, the smallest ``group`` doc and whether the text ``leads`` its group, a row for each of ``texts``."""
    signed = tables.stored(_signatures(texts, size))
    classes = (signed.where("n > 0").groupBy("digest").agg(F.min(F.struct("doc", "twin")).alias("lead"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
               .withColumn("id", F.monotonically_increasing_id()))
    classes = tables.stored(classes)  # ids are fixed from here on
    links = _links(classes, texts, classes.select("id", "lead.doc", "lead.twin"), size, percent)
    grouped = classes.select("id", "digest", "lead").join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    heads = grouped.groupBy("component").agg(F.min("lead").alias("head"))
    heads = tables.stored(grouped.join(heads, "component").select("digest", "head"))
    alone = F.coalesce("head", F.struct("doc", "twin"))
    return signed.select("doc", "twin", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(heads, "digest", "left").select(
        "doc", "twin", F.col("n").alias("n_shingles"), alone["doc"].alias("group"), (alone == F.struct("doc", "twin")).alias("leads"))


def duplicate_groups_of(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct shingles of ``size`` words (a shorter text
    is one shingle). Documents are linked if the shared part of two sets is at
    least ``percent`` % of their union; ``component_id`` is the smallest doc_id that
    links lead to, the document's own included. Words are what white space
    separates, with A-Z lower-cased. Links are confirmed on full sets.

    Null and blank texts have no shingles and are linked with nothing. Null ids
    come after all others and stay null as components. Rows that repeat an id are
    texts of their own with that id. An empty table gives an empty result.
    Columns other than doc_id and text are ignored.
    """
    found = groups_of_texts(runs.keyed(docs), size, percent)
    null_id = F.lit((1 << 63) - 1)
    return found.select(F.nullif("doc", null_id).alias("doc_id"), "n_shingles", F.nullif("group", null_id).alias("component_id"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Documents with one row left of each group of near duplicates: that of the smallest doc_id.

    All columns are kept. Groups and odd rows are as in ``duplicate_groups_of``;
    of rows that repeat whole one stays.
    """
    leads = groups_of_texts(runs.keyed(docs), size, percent).where("leads").select("doc", "twin").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[c.alias(n) for n, c in runs.key_columns().items()])
    return rows.join(leads, ["doc", "twin"]).groupBy("doc", "twin").agg(F.first("row").alias("row")).select("row.*")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its shingles, its group of near duplicates, and whether it is the one to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return duplicate_groups_of(docs, size=4).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
