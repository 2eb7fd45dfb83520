"""Splitting a corpus into shards of equal bytes by counting below candidate boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.session import cut_lineage
from sitepulse.sources.raw import read_table

#: Keys have 62 bits: 40 of the text's hash, then 22 of the row's own. Each round looks at 8 more.
_KEY_BITS, _ROUND_BITS = 62, 8
#: Bytes of text that one group of rows holds while its rows are numbered.
_BIN_BYTES = 64 << 20


def _splitters(keys: DataFrame, shards: int, tolerance: float) -> tuple[list[int], int]:
    """Keys at which the next shard begins, and the bytes of all rows.

    Each round cuts the ranges still in question into 256 cells and sums the
    bytes of each; only these sums come to the driver.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    aims = [total * i // shards for i in range(1, shards)]
    open_at = {i: (0, 0) for i in range(shards - 1)}  # range start and the bytes below it
    found = [0] * (shards - 1)
    for bits in range(_KEY_BITS - _ROUND_BITS, -_ROUND_BITS, -_ROUND_BITS):
        bits = max(bits, 0)
        if not open_at:
            break
        width = 1 << min(bits + _ROUND_BITS, _KEY_BITS)
        starts = sorted({start for start, _ in open_at.values()})
        inside = F.shiftright("key", width.bit_length() - 1).isin([s // width for s in starts])
        cells = keys.where(inside).groupBy(F.shiftright("key", bits).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        cells = sorted((c.cell << bits, c.size, c.n) for c in cells)
        for i, (start, below) in list(open_at.items()):
            for cell, size, n in cells:
                if cell < start or cell >= start + width:
                    continue
                if below + size > aims[i]:
                    near = min((abs(below - aims[i]), cell), (abs(below + size - aims[i]), cell + (1 << bits)))
                    found[i] = near[1]
                    if near[0] <= tolerance * total / shards or n == 1 or bits == 0:
                        del open_at[i]
                    else:
                        open_at[i] = (cell, below)
                    break
                below += size
            else:
                found[i] = start + width
                del open_at[i]
    return found, total


def in_equal_shards(docs: DataFrame, shards: int = 16, tolerance: float = 0.002) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to documents.

    Every shard holds nearly the same bytes; a row's size is that of its UTF-8
    text plus 1. Rows are ordered by a hash of the text, then one of the id, so
    equal texts lie side by side and share a shard unless a boundary has to cut
    their group to keep the sizes within ``tolerance`` (a share of one shard).
    Boundaries come from exact sums; rows are exchanged once, when they are known.

    Null texts have size 1. Null and repeated ids are allowed. With fewer rows
    than shards some shards are empty. An empty table gives an empty result.
    All other columns are kept; documents must not already have the new ones.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    own = F.xxhash64("doc_id", F.lit(1))
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 24), 22).bitwiseOR(F.shiftrightunsigned(own, 42))
    keys = cut_lineage(docs.select(key.alias("key"), own.alias("own"), size.alias("size")))
    splitters, total = _splitters(keys, shards, tolerance)
    bins = int(total // shards // _BIN_BYTES) + 1

    def shard(key: Column) -> Column:
        return sum((F.when(key >= s, 1).otherwise(0) for s in splitters), F.lit(0))

    place = F.pmod("own", F.lit(bins))
    before = (keys.groupBy(shard(F.col("key")).alias("shard"), place.alias("bin")).count()
              .select("shard", "bin", (F.sum("count").over(Window.partitionBy("shard").orderBy("bin")) - F.col("count")).alias("before")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), size.alias("size"), key.alias("key"), own.alias("own"))
    rows = rows.withColumns({"shard": shard(F.col("key")), "bin": place}).join(before, ["shard", "bin"])
    number = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("key", "own"))
    return rows.select("row.*", "size", "shard", (F.col("before") + number - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 16 shards of equal bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return in_equal_shards(docs).select("doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
