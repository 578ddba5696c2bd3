"""Nested values: JSON text fields to columns, struct fields to dotted columns and arrays
to extra rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def json_fields(df: DataFrame, col: str, fields: list[str], prefix: str = "") -> DataFrame:
    """Text of the named top-level fields of a JSON object column. A field is null when
    the text is null, is not valid JSON, is not an object, or lacks the field; rows are
    never dropped. Parsing is fully validating (variant), so malformed text yields nothing."""
    v = F.try_parse_json(F.col(col))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    out = df
    for name in fields:
        out = out.withColumn(f"{prefix}{name}",
                             F.when(is_object, F.try_variant_get(v, f"$.{name}", "string")))
    return out


def expand_nested(df: DataFrame) -> DataFrame:
    """Struct fields become dotted columns; array elements become extra rows with their
    position, parent values repeated. Repeats until no struct or array column is left."""
    out = df
    while True:
        changed = False
        cols = []
        exploded = None
        for f in out.schema.fields:
            if isinstance(f.dataType, StructType):
                cols += [F.col(f"`{f.name}`.`{c.name}`").alias(f"{f.name}.{c.name}") for c in f.dataType.fields]
                changed = True
            elif isinstance(f.dataType, ArrayType) and exploded is None:
                exploded = f.name
                cols.append(F.col(f"`{f.name}`"))
            else:
                cols.append(F.col(f"`{f.name}`"))
        out = out.select(*cols)
        if exploded is not None:
            others = [F.col(f"`{c}`") for c in out.columns if c != exploded]
            out = out.select(*others, F.posexplode_outer(F.col(f"`{exploded}`")).alias(f"{exploded}.pos", exploded))
            changed = True
        if not changed:
            return out
