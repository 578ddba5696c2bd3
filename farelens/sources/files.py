"""File and catalog sources: typed CSV reads, table loads with fail/replace/append,
partition selection, saved parameterised queries, and JDBC tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def read_csv(spark: SparkSession, paths, delimiter: str = ",", header: bool = True,
             null_values: list[str] | None = None, types: dict[str, str] | None = None,
             dates: dict[str, str] | None = None, decimal: str = ".", columns: list[str] | None = None,
             skip_rows: int = 0) -> DataFrame:
    """A header CSV read as text, then typed with ``try_cast`` so bad values become null
    instead of failing the read. Custom null markers replace the default one; ``dates``
    maps columns to Spark datetime patterns (for example ``dd/MM/yyyy`` for day-first);
    ``decimal`` is the decimal separator of numeric columns; ``skip_rows`` drops that many
    lines at the top of every file before its header line. Columns are matched by name, wherever
    they stand: one that a file lacks is null there, one that only some files have is kept."""
    if skip_rows:
        df = _read_csv_skipping(spark, paths, delimiter, skip_rows)
    else:
        df = None
        for files in _by_header(spark, paths) if header else [paths]:
            part = spark.read.option("header", header).option("sep", delimiter).option("inferSchema", False) \
                .option("ignoreLeadingWhiteSpace", True).csv(files)
            df = part if df is None else df.unionByName(part, allowMissingColumns=True)
    if columns:
        df = df.select(*columns)
    for marker in null_values or []:
        df = df.select(*[F.when(F.col(c) == marker, F.lit(None)).otherwise(F.col(c)).alias(c) for c in df.columns])
    for c, t in (types or {}).items():
        text = F.regexp_replace(F.col(c), F.lit(decimal), F.lit(".")) if decimal != "." else F.col(c)
        df = df.withColumn(c, text.try_cast(t))
    for c, fmt in (dates or {}).items():
        df = df.withColumn(c, F.to_date(F.try_to_timestamp(F.col(c), F.lit(fmt))))
    return df


def _by_header(spark: SparkSession, paths) -> list:
    """The files under ``paths``, grouped by their first line. Spark takes column names from one file
    and reads all others by position, so files with another header need a read of their own."""
    lines = spark.read.text(paths)
    if len(lines.inputFiles()) < 2:
        return [paths]
    first = lines.select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place")) \
        .filter(F.col("_metadata.file_block_start") == 0).groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    return [[unquote(f) for f in r.files] for r in sorted(groups, key=lambda r: r.files)]


def _read_csv_skipping(spark: SparkSession, paths, delimiter: str, skip_rows: int) -> DataFrame:
    """Header CSV files whose header sits below ``skip_rows`` leading lines, all values as
    text. Each file is decoded by one task (line positions are per file). Columns are matched
    by name: one that a file lacks is null there, one that only some files have is kept."""
    import io

    import pandas as pd
    from pyspark.sql.types import StringType, StructField, StructType

    from farelens.sources.workbooks import header_labels

    files = spark.read.format("binaryFile").load(paths).select("path", "content")

    def table(blob: bytes, rows: int | None = None) -> pd.DataFrame:
        text = pd.read_csv(io.BytesIO(blob), sep=delimiter, skiprows=skip_rows, header=None, dtype=str,
                           keep_default_na=False, skipinitialspace=True, nrows=rows)
        return text.iloc[1:].set_axis(header_labels([h.strip() for h in text.iloc[0]]), axis=1)

    def headers(batches):
        for pdf in batches:
            found = {(i, name) for blob in pdf["content"] for i, name in enumerate(table(blob, 1).columns)}
            yield pd.DataFrame(sorted(found), columns=["place", "name"])

    known = files.mapInPandas(headers, "place int, name string").groupBy("name").agg(F.min("place").alias("place"))
    names = [r.name for r in known.orderBy("place", "name").collect()]
    schema = StructType([StructField(n, StringType()) for n in names])

    def decode(batches):
        for pdf in batches:
            for blob in pdf["content"]:
                part = table(blob).reindex(columns=names).astype(object)
                yield part.where(part.notna() & (part != ""), None)

    return files.repartition(F.col("path")).mapInPandas(decode, schema)


def load_table(df: DataFrame, name: str, if_exists: str = "fail", location: str | None = None) -> None:
    """Load rows into a named table: ``fail`` (the default) raises when the table exists and
    writes nothing, ``replace`` overwrites it, ``append`` adds rows."""
    if if_exists not in LOAD_MODES:
        raise ValueError(f"if_exists must be one of {list(LOAD_MODES)}")
    spark = df.sparkSession
    if if_exists == "fail" and spark.catalog.tableExists(name):
        raise FileExistsError(f"table {name} already exists")
    writer = df.write.mode(LOAD_MODES[if_exists])
    if location:
        writer = writer.option("path", location)
    writer.format("parquet").saveAsTable(name)


def latest_partition(df: DataFrame, column: str, fixed: dict | None = None) -> DataFrame:
    """Rows of the newest value of a partition column, optionally with other partition
    columns fixed first. The maximum is a scalar subquery, so a partitioned table is
    pruned to one partition at run time."""
    for c, v in (fixed or {}).items():
        df = df.filter(F.col(c) == v)
    return df.filter(F.col(column) == df.agg(F.max(column)).scalar())


def virtual_dataset(spark: SparkSession, sql: str, params: dict | None = None,
                    frames: dict[str, DataFrame] | None = None, name: str | None = None) -> DataFrame:
    """A read-only SELECT used as a dataset: named parameters are bound (lists become
    arrays, tested with ``array_contains``) and other DataFrames are inputs. With a
    ``name`` it is also registered as a view for later SQL. Statements that change something are refused
    before they run, as they can't stand inside a query."""
    args = {k: (F.array(*[F.lit(x) for x in v]) if isinstance(v, (list, tuple)) else v)
            for k, v in (params or {}).items()}
    df = spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)", args=args, **(frames or {}))
    if name:
        df.createOrReplaceTempView(name)
    return df


def create_as_select(spark: SparkSession, sql: str, name: str, kind: str = "view", location: str | None = None) -> DataFrame:
    """Save a SELECT as a view or as a table."""
    df = spark.sql(sql)
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        load_table(df, name, "replace", location)
    else:
        raise ValueError("kind must be 'view' or 'table'")
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Scan a database table, in parallel ranges of a numeric column when given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Overwrite (truncating, so the table definition survives) or append a table."""
    props = dict(properties or {})
    df.write.option("truncate", mode == "overwrite").option("batchsize", batch_size) \
        .jdbc(url, table, mode=mode, properties=props)


def read_parquet(spark: SparkSession, paths: list[str] | str, columns: list[str] | None = None) -> DataFrame:
    """Parquet files or folders, pruned to ``columns``; ZIP archives of Parquet files are
    opened on executors and their members concatenated. Mixed suffixes are refused."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    zips = [p for p in paths if p.lower().endswith(".zip")]
    if zips and len(zips) != len(paths):
        raise ValueError("give either Parquet paths or ZIP archives, not both")
    if not zips:
        df = spark.read.parquet(*paths)
        return df.select(*columns) if columns else df
    import io
    import zipfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    first = spark.read.format("binaryFile").load(zips[0]).select("content").first()[0]
    with zipfile.ZipFile(io.BytesIO(first)) as z:
        member = next(n for n in z.namelist() if n.lower().endswith(".parquet"))
        schema = pq.read_schema(io.BytesIO(z.read(member)))
    if columns:
        schema = pa.schema([schema.field(c) for c in columns])

    def members(batches):
        for batch in batches:
            for blob in batch.column("content").to_pylist():
                with zipfile.ZipFile(io.BytesIO(blob)) as z:
                    for name in sorted(z.namelist()):
                        if name.lower().endswith(".parquet"):
                            table = pq.read_table(io.BytesIO(z.read(name)), columns=columns)
                            yield from table.cast(schema).to_batches()

    from pyspark.sql.pandas.types import from_arrow_schema
    return spark.read.format("binaryFile").load(zips).select("content").mapInArrow(members, from_arrow_schema(schema))


def join_sources(frames: dict[str, DataFrame], on: list[str], how: str = "inner") -> DataFrame:
    """Join tables read from different stores (database tables through ``read_jdbc``, file
    tables through any reader) on shared key columns, left to right."""
    names = list(frames)
    out = frames[names[0]]
    for n in names[1:]:
        out = out.join(frames[n], on, how)
    return out
