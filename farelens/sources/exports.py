"""Sinks: CSV with header, spreadsheet-safe CSV, newline-delimited JSON records, and
spreadsheet workbooks written by executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farelens.functions.text import spreadsheet_safe, spreadsheet_safe_text

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV files."""
    df.write.mode("overwrite").option("header", True).csv(path)


def safe_csv_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    """Text columns escaped against formula injection; headers escaped the same way."""
    out = []
    for c in columns:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, StringType):
            col = spreadsheet_safe(col)
        out.append(col.alias(spreadsheet_safe_text(c)))
    return df.select(*out)


def export_safe_csv(df: DataFrame, columns: list[str], path: str) -> DataFrame:
    frame = safe_csv_frame(df, columns)
    write_csv(frame, path)
    return frame


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row with every column in order; nulls written as JSON null and
    timestamps as ISO-8601 UTC text."""
    rec = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                    {"ignoreNullFields": "false", "timestampFormat": ISO_UTC, "timeZone": "UTC"})
    return df.select(rec.alias("record"))


def write_json_lines(records: DataFrame, path: str) -> None:
    """Newline-delimited JSON: one record per line."""
    records.write.mode("overwrite").text(path)
