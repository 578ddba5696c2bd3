"""Ordering, paging and series order.

Paging is a top-k: ``orderBy().offset().limit()`` plans as a bounded take-ordered, so
no task sorts the whole input; positions are numbered on the returned page only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort(df: DataFrame, by: list[Column | str], ascending: list[bool] | bool = True) -> DataFrame:
    """Sort on several keys with nulls last in either direction."""
    cols = [F.col(b) if isinstance(b, str) else b for b in by]
    asc = ascending if isinstance(ascending, list) else [ascending] * len(cols)
    return df.orderBy(*[c.asc_nulls_last() if a else c.desc_nulls_last() for c, a in zip(cols, asc)])


def top_rows(df: DataFrame, order: list[Column], limit: int, offset: int = 0,
             position: str = "position") -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of an ordering, numbered from ``offset + 1``."""
    page = df.orderBy(*order).offset(offset).limit(limit)
    return page.withColumn(position, (F.row_number().over(Window.orderBy(*order)) + offset).cast("int"))


def order_series(df: DataFrame, key: str, metric: Column, name: str) -> DataFrame:
    """Each series with its metric, ranked by the metric (descending, nulls last, ties by
    key) and by lower-cased name. The windows run over one row per series."""
    totals = df.groupBy(key).agg(metric.alias(name))
    by_total = Window.orderBy(F.col(name).desc_nulls_last(), F.col(key).asc())
    by_name = Window.orderBy(F.lower(F.col(key)).asc(), F.col(key).asc())
    return totals.select(key, name, F.row_number().over(by_total).cast("int").alias(f"rank_by_{name}"),
                         F.row_number().over(by_name).cast("int").alias("rank_by_name"))
