"""Profiling the columns of a table before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, nulls, exact distinct values and the count of the most frequent value;
    for text columns also that value (the smallest of several), blank rows and the longest length in characters.

    Values are counted before columns are compared, so a value that fills a column costs one row per task.
    A table without rows still has a row for each column."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    # Adding zero makes -0.0 and 0.0, which are equal numbers, the same text.
    values = df.select(*[(F.col(f"`{f.name}`") + F.lit(0.0).cast(f.dataType) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                          else F.col(f"`{f.name}`")).cast("string").alias(f.name) for f in df.schema.fields])
    counts = values.unpivot([], [f"`{c}`" for c in df.columns], "column_name", "value").groupBy("column_name", "value") \
        .agg(F.count(F.lit(1)).alias("n"))
    every = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n long")
    is_text, known = F.col("column_name").isin(text), F.col("value").isNotNull()
    out = counts.unionByName(every).groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
        F.sum(F.when(F.trim("value") == "", F.col("n")).otherwise(0)).alias("blank_count"),
        F.max(F.char_length("value")).cast("long").alias("max_length"))
    return out.select("column_name", "row_count", "null_count", "distinct_count", F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"),
                      F.when(is_text, F.col("top.value")).alias("top_value"),
                      *[F.when(is_text, F.col(c)).alias(c) for c in ("blank_count", "max_length")])
