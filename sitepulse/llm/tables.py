"""Intermediate tables in the folder that all executors share, and how much of a table goes to Python at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.session import checkpoint_root, new_run_id


def stored(df: DataFrame, *by: str) -> DataFrame:
    """Write a result beside the checkpoints, in one folder per value of ``by``, and read it again.

    Unlike after a checkpoint, Spark knows the size of what it reads and picks
    joins by it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{new_run_id()}"
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_little(spark: SparkSession, size: str = "4m") -> None:
    """Let Spark send rows to Python in batches of at most ``size``, from now on in this session.

    An executor holds several copies of a batch for each running task, outside its
    heap. With long texts Spark's own, much larger limit costs hundreds of megabytes.
    A single row above ``size`` is still sent whole.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
