"""Column-level operators: projection with calculated columns, select/drop/rename, result
normalisation, and calendar arithmetic columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from farelens.functions.temporal import add_months_ts, whole_days_between


def project(df: DataFrame, columns: list) -> DataFrame:
    """Raw rows of physical columns, calculated columns (``(label, Column)``) and ad-hoc
    SQL expressions (``(label, "sql text")``)."""
    out = []
    for c in columns:
        if isinstance(c, tuple):
            label, expr = c
            out.append((F.expr(expr) if isinstance(expr, str) else expr).alias(label))
        else:
            out.append(F.col(c) if isinstance(c, str) else c)
    return df.select(*out)


def select_columns(df: DataFrame, columns: list[str] | None = None, exclude: list[str] | None = None,
                   rename: dict[str, str] | None = None) -> DataFrame:
    """Select, then drop, then rename. A rename whose every new label already exists (and
    that renames nothing else) is refused, since it would only duplicate names."""
    out = df.select(*columns) if columns else df
    if exclude:
        out = out.drop(*exclude)
    if rename:
        if all(new in out.columns for new in rename.values()) and not any(old in out.columns for old in rename):
            raise ValueError("all new labels already exist and no listed column is present")
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    return out


def normalize_result(df: DataFrame) -> DataFrame:
    """Result clean-up before display or export: infinities and NaN become null, repeated
    column names get ``__1``, ``__2`` suffixes, and nested values become JSON text."""
    seen: Counter = Counter()
    names = []
    for name in df.columns:
        n = seen[name]
        names.append(name if n == 0 else f"{name}__{n}")
        seen[name] += 1
    renamed = df.toDF(*names)
    cols = []
    for f in renamed.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c)
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return renamed.select(*cols)


def calendar_columns(df: DataFrame, col: str, specs: dict[str, tuple]) -> DataFrame:
    """Calendar arithmetic per row. Specs: ``("add", n, unit)``, ``("trunc", unit)``,
    ``("diff_days", end)``, ``("diff_years", end)`` or ``("last_day", "month"|"year"|"week")``
    (a week ends on Sunday)."""
    t = F.col(col)
    out = df
    for name, spec in specs.items():
        kind = spec[0]
        if kind == "add":
            n, unit = spec[1], spec[2].upper()
            expr = add_months_ts(t, n * 12) if unit == "YEAR" else (
                add_months_ts(t, n) if unit == "MONTH" else F.timestamp_add(unit, F.lit(n), t))
        elif kind == "trunc":
            expr = F.date_trunc(spec[1], t)
        elif kind == "diff_days":
            expr = whole_days_between(t, F.lit(spec[1]))
        elif kind == "diff_years":
            expr = F.year(F.lit(spec[1])) - F.year(t)
        elif kind == "last_day":
            unit = spec[1]
            expr = F.last_day(t) if unit == "month" else (
                F.make_date(F.year(t), F.lit(12), F.lit(31)) if unit == "year"
                else F.date_add(F.to_date(F.date_trunc("week", t)), 6))
        else:
            raise ValueError(f"unknown calendar spec {spec!r}")
        out = out.withColumn(name, expr)
    return out
