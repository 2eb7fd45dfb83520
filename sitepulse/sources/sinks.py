"""Writing warehouse tables: partitioned overwrite, append, quarantine.

Tables live under :func:`sitepulse.session.warehouse_root`. Full loads
write a new version beside the old one and switch to it when it is complete, so
a failed run leaves the previous table in place. Every
table folder these writers create gets a marker file beside it
(``<table>.sitepulse``); a folder without one was not made by this library
and is never replaced or appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from sitepulse.session import new_run_id


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


MARKER_SUFFIX = ".sitepulse"


class ForeignPathError(RuntimeError):
    """A write would replace a folder this library did not create."""


def _claim(spark: SparkSession, path: str) -> None:
    """Make sure ``path`` is a table folder of this library (create the marker
    for a new folder); raise for an existing folder without the marker."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + MARKER_SUFFIX)
    if fs.exists(folder) and not fs.exists(marker):
        raise ForeignPathError(f"{path} exists and was not written by sitepulse; not replacing it")
    if not fs.exists(marker):
        fs.create(marker, True).close()


def table_folder(spark: SparkSession, root: str, name: str) -> str:
    """Folder of a table's rows: the version its marker names, else the table folder itself."""
    path = table_location(root, name)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path + MARKER_SUFFIX)
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(marker) or not fs.getFileStatus(marker).getLen():
        return path
    stream = fs.open(marker)
    try:
        return f"{path}/{stream.readLine()}"
    finally:
        stream.close()


def replace_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace a whole table at once.

    The rows go to a version folder of their own. Only when they are complete does
    the marker name it, in one rename; a write that stops midway leaves the old
    table as it was, and partitions missing from ``df`` are gone from the new one.
    """
    spark = df.sparkSession
    path, version = table_location(root, name), f"version-{new_run_id()}"
    _claim(spark, path)
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{path}/{version}")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    marker, draft = (jvm.org.apache.hadoop.fs.Path(path + x) for x in (MARKER_SUFFIX, f"-{version}{MARKER_SUFFIX}"))
    stream = draft.getFileSystem(conf).create(draft, False)
    stream.writeBytes(version)
    stream.close()
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(marker.toUri(), conf).rename(draft, marker, options)
    return f"{path}/{version}"


def overwrite_table(df: DataFrame, root: str, name: str,
                    partition_by: list[str] | None = None) -> str:
    """Replace a table: the partitions present in ``df``, or all of it when not partitioned."""
    if not partition_by:
        return replace_table(df, root, name)
    _claim(df.sparkSession, table_location(root, name))
    path = table_folder(df.sparkSession, root, name)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    return path


def append_table(df: DataFrame, root: str, name: str,
                 partition_by: list[str] | None = None) -> str:
    """Append rows to a table."""
    _claim(df.sparkSession, table_location(root, name))
    path = table_folder(df.sparkSession, root, name)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_existing(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table if it exists, else None."""
    try:
        return spark.read.parquet(table_folder(spark, root, name))
    except AnalysisException:
        return None


def export(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = False) -> str:
    """Write a result for people or other tools: CSV with a header, JSON
    lines or Parquet, into a folder that must not exist yet (nothing at a
    given path is replaced). ``single_file`` gathers the rows into one file,
    meant for small report results only."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
    return path
