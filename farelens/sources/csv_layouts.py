"""Reading one table from CSV files of several senders, each with a layout of its own."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CsvLayout:
    """How a sender writes values: the delimiter, the decimal sign, the pattern of times and the texts that stand
    for null (an empty field always does)."""

    delimiter: str = ","
    decimal: str = "."
    times: str = "yyyy-MM-dd HH:mm:ss"
    nulls: tuple[str, ...] = ()


def read_layouts(spark: SparkSession, path: str, layouts: list[CsvLayout], types: dict[str, str]) -> DataFrame:
    """The columns named in ``types`` from every CSV file under ``path``, typed.

    A file's header is its first or second line (below a title) and must name all wanted columns, in any order and
    among others; the first layout whose delimiter separates them is the file's. A file without such a header
    stops the read, so that no file is left out unseen. Quoted fields may hold delimiters, doubled quotes and line
    breaks. Text is kept as it is; a value that its type can't hold becomes null."""
    frames = []
    for layout, header, files in _files_by_header(spark, path, layouts, list(types)):
        names = [n.strip('"') for n in header.split(layout.delimiter)]
        places = {c: f"_{names.index(c)}" for c in types}
        # Spark skips the first line of each file. Below a title that leaves the header, a row made of the column names.
        rows = spark.read.csv(files, schema=", ".join(f"_{i} string" for i in range(len(names))), sep=layout.delimiter, header=True,
                              enforceSchema=True, multiLine=True, lineSep="\n", quote='"', escape='"')
        is_header = reduce(Column.__and__, [F.col(place).eqNullSafe(F.lit(c)) for c, place in places.items()])
        frames.append(rows.filter(~is_header).select(*[_typed(F.col(places[c]), kind, layout).alias(c) for c, kind in types.items()]))
    if not frames:
        return spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in types.items()))
    return reduce(DataFrame.unionByName, frames)


def _typed(value: Column, kind: str, layout: CsvLayout) -> Column:
    value = F.when(~value.isin("", *layout.nulls), value)
    if kind == "timestamp":
        return F.try_to_timestamp(value, F.lit(layout.times))
    if kind == "string":
        return value
    return F.replace(value, F.lit(layout.decimal), F.lit(".")).try_cast(kind)


def _files_by_header(spark: SparkSession, path: str, layouts: list[CsvLayout], columns: list[str]) -> list[tuple[CsvLayout, str, list[str]]]:
    """The files under ``path``, grouped by layout and header line."""
    line = F.regexp_replace("value", "\r$", "")
    layout = F.coalesce(*[F.when(F.size(F.array_except(F.array(*map(F.lit, columns)), F.transform(
        F.split(line, F.lit(f"\\Q{one.delimiter}\\E")), lambda name: F.trim(name, F.lit('"'))))) == 0, F.lit(i)) for i, one in enumerate(layouts)])
    found = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), layout.alias("layout"), line.alias("header")) \
        .filter("block = 0").groupBy("file").agg(
            F.min("place").alias("first"), F.min(F.when(F.col("layout").isNotNull(), F.struct("place", "layout", "header"))).alias("top")) \
        .withColumn("known", F.coalesce(F.col("top.place") - F.col("first") < 2, F.lit(False)))
    groups = found.groupBy("known", "top.layout", "top.header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    for group in groups:
        if not group.known:
            raise ValueError(f"no known header in {unquote(group.files[0])}")
    return [(layouts[g.layout], g.header, [unquote(f) for f in g.files]) for g in groups]
