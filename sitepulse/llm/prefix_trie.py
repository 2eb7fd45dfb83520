"""The trie of conversation beginnings: which conversations share their first turns, and what sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sitepulse.llm import arrays, tables

_ROOT = bytes(16)
_NO_ID = (1 << 63) - 1
_PATHS = "conv long, depth int, node binary, parent binary, chars long, through long, more boolean"
_PARTIAL = "node binary, parent binary, depth int, conv long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, the root included, each with the digest of all turns up to there.

    ``chars`` belongs to the turn itself, ``through`` to all up to it; ``more``: the conversation goes on.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    conv = F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv")
    own = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(conv, F.col("turn").cast("long").alias("turn"), own.alias("own"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv).distinct(), allowMissingColumns=True)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv", pa.int64()), ("depth", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()), ("chars", pa.int64()), ("through", pa.int64()), ("more", pa.bool_())])
        last = None  # the newest row waits until it is known whether its conversation goes on
        for batch in batches:
            out = []
            for conv, own, chars in zip(*(batch.column(k).to_pylist() for k in ("conv", "own", "chars")), strict=True):
                if last is None or last[0] != conv:
                    if last:
                        out.append((*last, False))
                    last = (conv, 0, _ROOT, None, 0, 0)
                if own is not None:
                    out.append((*last, True))
                    last = (conv, last[1] + 1, xxh3_128_digest(last[2] + own), last[2], chars, last[5] + chars)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema, strict=True)], schema=schema)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((*last, False), schema, strict=True)], schema=schema)

    return rows.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "own").mapInArrow(chain, _PATHS)


def node_slots(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the distinct 128-bit digests 0, 1, ... without gaps: each row's number, and how many there are.

    Every digest hashes to a place; one that finds another digest there (they are
    compared in full) tries again with the next hash function among those left.
    """
    slots, rest, count, level = np.empty(len(low), np.int64), np.arange(len(low)), 0, 0
    while len(rest):
        place = (arrays.mixed(low[rest] + np.uint64(level)) % np.uint64(len(rest))).astype(np.int64)
        holder = np.full(len(rest), -1)
        holder[place] = rest
        held = (low[holder[place]] == low[rest]) & (high[holder[place]] == high[rest])
        used = holder >= 0
        slots[rest[held]] = count + (np.cumsum(used) - 1)[place[held]]
        count, rest, level = count + int(used.sum()), rest[~held], level + 1
    return slots, count


def _node_table(rows: pa.Table, band: int) -> pa.RecordBatch:
    """Sums over the conversations of one shard, per node, from flat arrays with one place per node.

    What a conversation brings is added where its path ends, and passed on from
    each node to its parent, deepest nodes first. Paths also end at each band's
    last depth, with all that comes below it.
    """
    conv, depth, chars, through, owned_from, shared = (rows.column(k).to_numpy() for k in ("conv", "depth", "chars", "through", "owned_from", "shared"))
    more, leaf = (rows.column(k).to_numpy().astype(bool) for k in ("more", "leaf"))
    digests = np.frombuffer(b"".join(rows.column("node").to_pylist()), np.uint64).reshape(-1, 2)
    slot, count = node_slots(digests[:, 0], digests[:, 1])
    top = (depth == 0) | (depth % band == 1)
    bottom = np.append(top[1:], True)
    parent, level, row = np.full(count, -1), np.zeros(count, np.int64), np.zeros(count, np.int64)
    parent[slot[~top]] = slot[np.flatnonzero(~top) - 1]
    level[slot], row[slot] = depth, np.arange(len(slot))
    first = np.full(count, _NO_ID)
    np.minimum.at(first, slot, conv)
    children = np.bincount(slot[more & (depth + 1 >= owned_from)], minlength=count)
    sums = np.zeros((3, count), np.int64)  # conversations, leaves, characters
    np.add.at(sums[0], slot[bottom], 1)
    np.add.at(sums[1], slot[bottom & leaf], 1)
    np.add.at(sums[2], slot[bottom], np.maximum(shared - through, 0)[bottom])
    np.add.at(sums[2], slot[depth < owned_from], chars[depth < owned_from])
    order = np.argsort(-level, kind="stable")
    order = order[parent[order] >= 0]
    for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        for values in sums:
            np.add.at(values, parent[nodes], values[nodes])
    kept = rows.select(["node", "parent"]).take(pa.array(row)).combine_chunks()
    columns = [pa.array(level.astype(np.int32)), *map(pa.array, (first, sums[0], children, sums[1], sums[2]))]
    return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in kept.columns), *columns], ["node", "parent", "depth", "conv", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def _folded(batches: Iterator[pa.RecordBatch], shard_rows: int, band: int) -> Iterator[pa.RecordBatch]:
    """Node tables of about ``shard_rows`` rows each, cut where a path begins."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= shard_rows:
            rows = pa.Table.from_batches(waiting)
            depth = rows.column("depth").to_numpy()
            cut = int(np.flatnonzero((depth == 0) | (depth % band == 1))[-1])
            if cut:
                yield _node_table(rows.slice(0, cut), band)
                waiting, count = rows.slice(cut).to_batches(), rows.num_rows - cut
    if count:
        yield _node_table(pa.Table.from_batches(waiting), band)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = 500_000, band: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """The trie of conversations (conv_id, turn, role, text), and where in it each one ends.

    A node stands for the conversations that begin with the same turns (role and
    text); the root, at depth 0, for all. Nodes have ``node`` (a digest of their
    turns), ``depth``, ``conv_id`` (smallest member), ``parent`` and
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in
    the subtree) and ``saved_tokens``: characters that needn't be read again if
    every shared turn in the subtree is read once. The second table has each
    ``conv_id`` and the ``node`` of its last turn.

    Turns are ordered by number, null first; turns of equal number keep one order
    wherever they are equal. Null roles and texts are empty. Repeated rows are
    repeated turns. A null conv_id is a conversation like any other, larger than
    the rest. ``conversations`` (conv_id) names some that may have no turns.
    Empty tables give empty results; other columns are ignored.

    A task puts about ``shard_rows`` turns into one node table. Depths are cut into
    bands of ``band``, so that no conversation is too long for one.
    """
    paths = tables.stored(_paths(turns, conversations))
    nodes = paths.groupBy("node").agg(F.min("conv").alias("conv"), F.max("depth").alias("depth"), F.max(F.col("through") - F.col("chars")).alias("before"), F.max("more").alias("more"))
    owners = nodes.groupBy("conv").agg(F.min("depth").alias("owned_from"), F.min("before").alias("shared"), F.max(~F.col("more")).alias("leaf"))
    ends = paths.where(~F.col("more")).select("conv", "node", F.col("through").alias("whole"))
    known = ends.join(owners, "conv", "left").select("conv", F.coalesce("owned_from", F.lit((1 << 31) - 1)).alias("owned_from"), F.coalesce("shared", "whole").alias("shared"),
                                                     F.coalesce("leaf", F.lit(False)).alias("leaf"))
    partial = paths.join(known, "conv").sortWithinPartitions("conv", "depth").mapInArrow(lambda batches: _folded(batches, shard_rows, band), _PARTIAL)
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    trie = tables.stored(partial.groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv").alias("conv"), *[F.sum(c).alias(c) for c in sums]))
    above = trie.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    own_id = lambda c: F.nullif(F.col(c), F.lit(_NO_ID))
    return (trie.join(above, "parent", "left").select("node", "depth", own_id("conv").alias("conv_id"), "parent", own_id("parent_conv").alias("parent_conv_id"), *sums),
            ends.select(own_id("conv").alias("conv_id"), "node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids: ascending, in decimals, joined by commas.

    Ids stream through the hash in order, so a node's list is never held as a whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if own != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", F.asc_nulls_last("conv_id")).mapInArrow(digest, "node binary, ends_sha256 string")
