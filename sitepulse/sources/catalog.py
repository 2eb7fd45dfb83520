"""SQL access to the cleaned feeds and the reports.

``register_feeds`` names the cleaned feeds as temporary views so analysts can
query them with ``spark.sql``; ``register_report`` does the same for any
report function, and ``run_sql`` runs a parametrised statement (named
parameters are bound by Spark, never pasted into the text).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FEED_VIEWS = ("sessions", "events", "requests", "crawls")


def register_feeds(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register the cleaned sessions, events, requests and latest crawls of
    ``data_dir`` as temporary views; returns the view names."""
    from sitepulse.plans import feeds

    frames = {"sessions": feeds.sessions, "events": feeds.events, "requests": feeds.requests,
              "crawls": feeds.crawls}
    names = []
    for name in FEED_VIEWS:
        frames[name](spark, data_dir).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def register_report(spark: SparkSession, data_dir: str, name: str,
                    report: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """Register the result of ``report`` over ``data_dir`` as view ``name``."""
    df = report(spark, data_dir)
    df.createOrReplaceTempView(name)
    return df


def view_columns(spark: SparkSession, name: str) -> list[str]:
    """Column names of a registered view."""
    return spark.table(name).columns


def run_sql(spark: SparkSession, statement: str, **params) -> DataFrame:
    """Run ``statement`` with named parameters (``:start``) bound by Spark."""
    return spark.sql(statement, args=params or None)
