"""Scalar helpers and filter builders on small hand-built rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sitepulse.functions.calendar import parse_timestamp
from sitepulse.functions.metrics import bytes_to_kb, conversion_rate, return_on_ad_spend, revenue_per_session
from sitepulse.functions.urls import is_valid_ip
from sitepulse.sources.sinks import export, read_existing


def test_ip_validation(spark):
    # made-up addresses, valid and broken
    cases = [("10.0.0.1", True), ("255.255.255.255", True), ("256.1.1.1", False), ("-", False),
             ("2001:db8::1", True), ("::1", True), ("1:2:3", True), ("2001:::1", False), (None, False),
             (" 10.250.0.7 ", True), ("10.0.0", False)]
    got = [r.ok for r in spark.createDataFrame([(c,) for c, _ in cases], "ip string").select(
        is_valid_ip(F.col("ip")).alias("ok")).collect()]
    assert got == [ok for _, ok in cases]


def test_conversion_math_and_units(spark):
    df = spark.createDataFrame([(30, 1000, 520.0, 100.0, 2048), (10, 0, 0.0, 0.0, 1536), (5, 2, 9.0, -1.0, None)],
                               "c int, s int, r double, cost double, b bigint")
    got = df.select(conversion_rate(F.col("c"), F.col("s")).alias("cvr"),
                    revenue_per_session(F.col("r"), F.col("s")).alias("rps"),
                    return_on_ad_spend(F.col("r"), F.col("cost")).alias("roas"),
                    bytes_to_kb(F.col("b")).alias("kb")).collect()
    assert [g.cvr for g in got] == [0.03, 0.0, 1.0]
    assert [g.rps for g in got] == [0.52, 0.0, 4.5]
    assert [g.roas for g in got] == [5.2, 0.0, 0.0]
    assert [g.kb for g in got] == [2.0, 1.5, None]


def test_timestamp_parsing_is_tolerant(spark):
    df = spark.createDataFrame([("2025-03-01 10:00:00",), ("not a time",), (None,)], "t string")
    got = [r.ts for r in df.select(parse_timestamp(F.col("t")).alias("ts")).collect()]
    assert got[0] == dt.datetime(2025, 3, 1, 10, 0) and got[1] is None and got[2] is None


def test_export_formats(spark):
    folder = tempfile.mkdtemp(prefix="run-export-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    path = export(df, os.path.join(folder, "out_csv"), "csv", single_file=True)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text.splitlines()[0] == "n,s" and len(text.splitlines()) == 3
    assert spark.read.json(export(df, os.path.join(folder, "out_json"), "json")).count() == 2


def test_writers_never_replace_foreign_folders(spark):
    import pytest

    from sitepulse.sources.sinks import ForeignPathError, overwrite_table, read_existing
    root = tempfile.mkdtemp(prefix="run-sinks-")
    foreign = os.path.join(root, "notes")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as f:
        f.write("made up for the test")
    df = spark.createDataFrame([(1,)], "n int")
    with pytest.raises(ForeignPathError):
        overwrite_table(df, root, "notes")
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    overwrite_table(df, root, "mine")
    overwrite_table(df, root, "mine")
    assert read_existing(spark, root, "mine").count() == 1
    with pytest.raises(Exception):
        export(df, foreign)
