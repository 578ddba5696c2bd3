"""Alert rules over query results, and the grace-period rule for repeated alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD_OPS = [">=", ">", "<=", "<", "==", "!="]


@dataclass
class AlertRule:
    """A named single-value query and its test: a threshold comparison (a null or empty
    value counts as 0) or ``not null`` (fires on a non-null, non-zero value)."""
    name: str
    value: DataFrame
    op: str
    threshold: float | None = None


def rule_fires(value, op: str, threshold) -> F.Column:
    v = F.col("value")
    if op == "not null":
        return v.isNotNull() & (v != 0)
    if op not in THRESHOLD_OPS:
        raise ValueError(f"unknown alert operator {op!r}")
    x = F.coalesce(v, F.lit(0.0))
    return {">=": x >= threshold, ">": x > threshold, "<=": x <= threshold, "<": x < threshold,
            "==": x == threshold, "!=": x != threshold}[op]


def evaluate_alerts(rules: list[AlertRule]) -> DataFrame:
    """One row per rule: its value (a single value; null stays null) and whether it fires."""
    parts = []
    for r in rules:
        one = r.value.select(F.col(r.value.columns[0]).cast("double").alias("value"))
        parts.append(one.select(F.lit(r.name).alias("rule"), "value",
                                F.coalesce(rule_fires(None, r.op, r.threshold), F.lit(False)).alias("triggered")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_grace(candidates: list[tuple], grace_seconds: float, last_fired=None) -> tuple[list[tuple], object]:
    """Walk candidate windows ``(start, value)`` in time order: a candidate fires unless it
    starts less than ``grace_seconds`` after the start of the last fired window."""
    fired = []
    for start, val in sorted(candidates, key=lambda c: c[0]):
        if last_fired is None or (start - last_fired).total_seconds() >= grace_seconds:
            fired.append((start, val))
            last_fired = start
    return fired, last_fired
