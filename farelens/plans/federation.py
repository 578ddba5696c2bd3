"""Joins across stores: warehouse tables kept as Parquet folders, app events landed as
JSON lines, and reference tables kept as CSV, each read by its own reader and joined by
Spark on shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelens.sources.files import join_sources


def read_store(spark: SparkSession, kind: str, location: str, schema: StructType | None = None,
               options: dict | None = None) -> DataFrame:
    """One table from a store: ``parquet`` folders, ``json`` lines,
    header ``csv`` or a ``jdbc`` table (``location`` is then ``url|table``)."""
    opts = dict(options or {})
    if kind == "jdbc":
        url, table = location.split("|", 1)
        return spark.read.jdbc(url, table, properties=opts)
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    if kind == "parquet":
        return reader.parquet(location)
    if kind == "json":
        return reader.json(location)
    if kind == "csv":
        return reader.option("header", True).csv(location)
    raise ValueError(f"unknown store kind {kind!r}")


def region_activity(warehouse: dict[str, DataFrame], events: DataFrame, areas: DataFrame) -> DataFrame:
    """Sales facts per region from the warehouse next to app activity per region from the
    event files, with the area's country code from the reference table. Each side is
    aggregated in its own store's data before the join, so only one row per region
    crosses between them."""
    facts = warehouse["fact_sale"].join(warehouse["dim_location"], "RegionID") \
        .groupBy(F.col("Region").alias("region")) \
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("SaleVND").alias("sale_vnd"))
    activity = events.filter(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("app_events"), F.count_distinct("session_id").alias("app_sessions"))
    codes = areas.filter(F.col("area_level") == "region").select(
        F.col("area_name").alias("region"), F.col("country_code"))
    joined = join_sources({"facts": facts, "activity": activity}, ["region"], "full")
    return joined.join(codes, "region", "left").select(
        "region", "country_code", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), "sale_vnd",
        F.coalesce("app_events", F.lit(0)).alias("app_events"),
        F.coalesce("app_sessions", F.lit(0)).alias("app_sessions"))
