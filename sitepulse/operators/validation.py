"""Row-rule engine: named fail predicates, error lists, quarantine split, summary.

A rule is a name and a Column that is true when a row FAILS it. Rules are
evaluated in a fixed order; each row gets ``_errors``, the failed rule names
joined by ", " (empty string when it passes). Everything stays one narrow
projection over the input, so validation adds no shuffle; the per-rule summary
is one global aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERRORS = "_errors"


@dataclass(frozen=True)
class Rule:
    """A named row check; ``fails`` (a Column or a SQL predicate) is true for
    rows that break it. A null result counts as passing."""

    name: str
    fails: Column | str

    def failed(self) -> Column:
        return F.expr(self.failed_sql()) if isinstance(self.fails, str) \
            else F.coalesce(self.fails, F.lit(False))

    def failed_sql(self) -> str:
        if not isinstance(self.fails, str):
            raise TypeError(f"rule {self.name} has no SQL form")
        return f"coalesce(({self.fails}), false)"


class SchemaError(ValueError):
    """The input lacks a column the job needs."""


def check_schema(df: DataFrame, expected: list[str], source: str) -> list[str]:
    """Fail on a missing expected column; warn on extra ones.

    Returns the extra column names.
    """
    present = set(df.columns)
    missing = [c for c in expected if c not in present]
    if missing:
        raise SchemaError(f"{source}: missing expected columns {missing}")
    extra = [c for c in df.columns if c not in set(expected)]
    if extra:
        warnings.warn(f"{source}: unexpected extra columns {extra}", stacklevel=2)
    return extra


def _all_sql(rules: list[Rule]) -> bool:
    return all(isinstance(r.fails, str) for r in rules)


def with_errors(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``_errors``: failed rule names in rule order, joined by ', '."""
    if _all_sql(rules):
        flags = ", ".join(f"CASE WHEN {r.failed_sql()} THEN '{r.name}' END" for r in rules)
        return df.withColumn(ERRORS, F.expr(
            f"array_join(filter(array({flags}), x -> x IS NOT NULL), ', ')"))
    flags = F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules])
    return df.withColumn(ERRORS, F.array_join(F.filter(flags, lambda x: x.isNotNull()), ", "))


def passing(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows that fail no rule (no error column is added)."""
    if _all_sql(rules):
        return df.where(" AND ".join(f"NOT {r.failed_sql()}" for r in rules))
    ok = reduce(lambda a, b: a & b, [~r.failed() for r in rules], F.lit(True))
    return df.where(ok)


def quarantine(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows failing at least one rule, with their ``_errors`` list."""
    return with_errors(df, rules).where(F.col(ERRORS) != "")


def rule_summary(df: DataFrame, rules: list[Rule], source: str) -> DataFrame:
    """One row per rule plus 'all': rows checked, passed and failed.

    Computed in one pass: a single global aggregate of conditional counts,
    then unpivoted with ``stack`` (no per-rule scans).
    """
    any_fail = reduce(lambda a, b: a | b, [r.failed() for r in rules], F.lit(False))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs.append(F.count_if(any_fail).alias("f_all"))
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.failed()).alias(f"f_{i}"))
    counts = df.agg(*aggs)
    names = ["all"] + [r.name for r in rules]
    cols = ["f_all"] + [f"f_{i}" for i in range(len(rules))]
    stack = "stack({}, {})".format(
        len(names), ", ".join(f"'{n}', {c}" for n, c in zip(names, cols)))
    out = counts.select(F.col("n"), F.expr(stack).alias("rule", "rows_failed"))
    return out.select(
        F.lit(source).alias("source"),
        F.col("rule"),
        F.col("n").cast("long").alias("rows_checked"),
        (F.col("n") - F.col("rows_failed")).cast("long").alias("rows_passed"),
        F.col("rows_failed").cast("long").alias("rows_failed"),
    )


def trim_strings(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Trim every string column (others unchanged), keeping column order."""
    return df.selectExpr(*[
        f"trim(`{f.name}`) AS `{f.name}`"
        if isinstance(f.dataType, T.StringType) and f.name not in exclude else f"`{f.name}`"
        for f in df.schema.fields
    ])
