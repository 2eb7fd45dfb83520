"""Cleaned feed tables, built once per version of their raw input.

Validating and de-duplicating a raw feed costs a full shuffle of it, so the
reports read the cleaned feed from a warehouse table instead of rebuilding
it in every plan -- the load-once, query-many shape of a warehouse. A table
is keyed by the raw input's path and a fingerprint of its files (total
bytes, file and folder counts, the path's modification time), so added,
removed or resized input files produce a new table; feed files are written
once and not rewritten in place. The write is committed
with Spark's ``_SUCCESS`` marker into a new version folder; a folder
without it is ignored. The table's schema is kept beside it, so reading it
needs no footer scan.
"""

from __future__ import annotations

import hashlib
import json
import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitepulse.session import new_run_id, warehouse_root

STORE_CONF = "spark.sitepulse.feedStore.enabled"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of the input under ``path``: total bytes, file and folder
    counts (one content summary, computed by the file system) and the
    modification time of the path itself, which changes when files are added
    or removed. Two calls whatever the number of files."""
    p, fs = _fs(spark, path)
    summary = fs.getContentSummary(p)
    changed = fs.getFileStatus(p).getModificationTime()
    return (f"{summary.getLength()}:{summary.getFileCount()}:{summary.getDirectoryCount()}:"
            f"{changed}")


def enabled(spark: SparkSession) -> bool:
    return spark.conf.get(STORE_CONF, "true").lower() == "true"


def _complete_version(fs, jvm, root: str) -> str | None:
    """A fully written version folder under ``root`` (has ``_SUCCESS`` and
    the schema file), or None."""
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return None
    for status in fs.listStatus(base):
        if status.isDirectory():
            folder = status.getPath().toString()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")) and \
                    fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/_schema.json")):
                return folder
    return None


def stored(spark: SparkSession, source_path: str, name: str,
           build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` derived from ``source_path``: read it when it was
    built from the current input files, else build, write and read it.

    Every build writes a new version folder and nothing is overwritten, so
    concurrent builders or readers never see files vanish.
    """
    if not enabled(spark):
        return build()
    key = hashlib.sha1(f"{source_path}|{fingerprint(spark, source_path)}".encode()).hexdigest()[:20]
    root = f"{warehouse_root(spark)}/feeds/{name}/{key}"
    jvm = spark.sparkContext._jvm
    _, fs = _fs(spark, root)
    folder = _complete_version(fs, jvm, root)
    if folder is None:
        df = build()
        folder = f"{root}/{new_run_id()}"
        try:
            df.write.mode("errorifexists").parquet(folder)
            out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/_schema.json"), False)
            out.writeUTF(df.schema.json())
            out.close()
        except Exception as exc:  # the warehouse is not writable: answer from the raw feed
            warnings.warn(f"cannot store {name} under {folder}: {exc}", stacklevel=2)
            return df
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{folder}/_schema.json"))
    schema = StructType.fromJson(json.loads(stream.readUTF()))
    stream.close()
    return spark.read.schema(schema).parquet(folder)
