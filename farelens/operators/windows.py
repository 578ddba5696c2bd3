"""Row-window operators for series in long form ``(keys, order, values)``: rolling
statistics, running totals, differences, percentile ranks, contributions, heat-map
scaling, funnels and waterfalls.

Frames count rows, not time. Windows partition by the series keys and run over
aggregated series (one row per key and time bucket), never over raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLLING_TYPES = ["count", "sum", "mean", "median", "min", "max", "std", "var", "skew", "kurt",
                 "quantile", "corr", "cov"]


def window_weights(win_type: str, n: int) -> list[float]:
    """Weights of a window shape over ``n`` points (symmetric): triangular, Bartlett,
    Hamming, Hann or Blackman, by their standard formulas."""
    import math
    k = range(n)
    if n == 1:
        return [1.0]
    if win_type == "triang":
        width = n + 1 if n % 2 else n
        return [1 - abs(2 * i - (n - 1)) / width for i in k]
    if win_type == "bartlett":
        return [1 - abs(2 * i / (n - 1) - 1) for i in k]
    if win_type == "hamming":
        return [0.54 - 0.46 * math.cos(2 * math.pi * i / (n - 1)) for i in k]
    if win_type == "hann":
        return [0.5 - 0.5 * math.cos(2 * math.pi * i / (n - 1)) for i in k]
    if win_type == "blackman":
        return [0.42 - 0.5 * math.cos(2 * math.pi * i / (n - 1)) + 0.08 * math.cos(4 * math.pi * i / (n - 1)) for i in k]
    raise ValueError(f"unknown window type {win_type!r}")


def weighted_rolling(df: DataFrame, columns: dict[str, str], window: int, keys: list[str],
                     order: list[str | Column], win_type: str, rolling_type: str = "mean") -> DataFrame:
    """Weighted rolling sum or mean over the last ``window`` rows (a full window is
    required), written as a weighted sum of lagged values."""
    weights = window_weights(win_type, window)
    w = _w(keys, order)
    out = df
    for src, dst in columns.items():
        terms = [F.lag(F.col(src).cast("double"), window - 1 - i).over(w) * F.lit(weights[i]) for i in range(window)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out = out.withColumn(dst, total / F.lit(sum(weights)) if rolling_type == "mean" else total)
    first = out.withColumn("__rn", F.row_number().over(w))
    return first.filter(F.col("__rn") >= window).drop("__rn")


def _w(keys: list[str], order: list[str | Column]) -> Window:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*order)


def rolling(df: DataFrame, columns: dict[str, str], rolling_type: str, window: int,
            keys: list[str], order: list[str | Column], min_periods: int | None = None,
            center: bool = False, quantile: float = 0.5, other: str | None = None,
            trim: bool = True) -> DataFrame:
    """Rolling statistic over ``window`` rows per series (``columns`` maps source to
    output). Rows before ``min_periods`` values are available are dropped (``trim``; pass
    False when chaining several statistics and trim on the last); an unset
    ``min_periods`` means a full window."""
    if min_periods is None:
        min_periods = window
    base = _w(keys, order)
    frame = base.rowsBetween(-(window // 2), (window - 1) // 2) if center else base.rowsBetween(1 - window, 0)
    out = df
    for src, dst in columns.items():
        x = F.col(src).cast("double")
        n = F.count(x).over(frame)
        if rolling_type == "count":
            val = n.cast("double")
        elif rolling_type == "sum":
            val = F.sum(x).over(frame)
        elif rolling_type == "mean":
            val = F.avg(x).over(frame)
        elif rolling_type == "median":
            val = F.percentile(x, 0.5).over(frame)
        elif rolling_type == "quantile":
            val = F.percentile(x, quantile).over(frame)
        elif rolling_type == "min":
            val = F.min(x).over(frame)
        elif rolling_type == "max":
            val = F.max(x).over(frame)
        elif rolling_type == "std":
            val = F.stddev_samp(x).over(frame)
        elif rolling_type == "var":
            val = F.var_samp(x).over(frame)
        elif rolling_type == "skew":
            g1 = F.skewness(x).over(frame)
            val = F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))
        elif rolling_type == "kurt":
            g2 = F.kurtosis(x).over(frame)
            val = F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
        elif rolling_type == "corr":
            val = F.corr(x, F.col(other).cast("double")).over(frame)
        elif rolling_type == "cov":
            val = F.covar_samp(x, F.col(other).cast("double")).over(frame)
        else:
            raise ValueError(f"unknown rolling type {rolling_type!r}; expected {ROLLING_TYPES}")
        out = out.withColumn(dst, F.when(n >= min_periods, val))
    if not trim:
        return out
    rn = F.row_number().over(base)
    return out.withColumn("__rn", rn).filter(F.col("__rn") >= min_periods).drop("__rn")


def cumulative(df: DataFrame, columns: dict[str, str], operator: str, keys: list[str],
               order: list[str | Column]) -> DataFrame:
    """Running sum, product, min or max per series; nulls count as 0 first."""
    frame = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    fn = {"sum": F.sum, "prod": F.product, "min": F.min, "max": F.max}[operator]
    out = df
    for src, dst in columns.items():
        out = out.withColumn(dst, fn(F.coalesce(F.col(src), F.lit(0))).over(frame))
    return out


def diff(df: DataFrame, columns: dict[str, str], periods: int, keys: list[str],
         order: list[str | Column]) -> DataFrame:
    """Difference from the row ``periods`` back (negative: ahead) within each series."""
    w = _w(keys, order)
    out = df
    for src, dst in columns.items():
        other = F.lag(src, periods).over(w) if periods >= 0 else F.lead(src, -periods).over(w)
        out = out.withColumn(dst, F.col(src) - other)
    return out


def diff_columns(df: DataFrame, columns: list[str], periods: int = 1) -> DataFrame:
    """Each of ``columns`` less the one ``periods`` places before it (negative: after it), null where there is none."""
    other = {c: columns[i - periods] if 0 <= i - periods < len(columns) else None for i, c in enumerate(columns)}
    return df.withColumns({c: F.col(c) - (F.col(o) if o else F.lit(None)) for c, o in other.items()})


def rank_pct(df: DataFrame, metric: str, group_by: list[str], name: str = "rank_pct") -> DataFrame:
    """Average rank of ties divided by the count of non-null values in the group (nulls get
    null). Ranks come from range-partitioned runs, so a large group is not sorted in one
    task (see ``farelens.operators.ranking``)."""
    from farelens.operators.ranking import percent_rank_average
    return percent_rank_average(df, group_by, metric, name)


def contribution(df: DataFrame, columns: dict[str, str], partition: list[str], null_as_zero: bool = True) -> DataFrame:
    """Each value as a share of its partition's total. Down a column (``null_as_zero``) a
    null counts as 0 and gets share 0; across a row it stays null."""
    out = df
    for src, dst in columns.items():
        v = F.coalesce(F.col(src), F.lit(0)) if null_as_zero else F.col(src)
        total = F.sum(F.coalesce(F.col(src), F.lit(0))).over(Window.partitionBy(*partition))
        out = out.withColumn(dst, F.try_divide(v.cast("double"), total.cast("double")))
    return out


def heatmap(df: DataFrame, metric: str, partition: list[str] | None = None) -> DataFrame:
    """Min-max scaled value and percentile rank within a partition (overall by default)."""
    part = partition or []
    w = Window.partitionBy(*part)
    lo, hi = F.min(metric).over(w), F.max(metric).over(w)
    scaled = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(metric) - lo).cast("double") / (hi - lo))
    return rank_pct(df.withColumn("scaled", scaled), metric, part)


def funnel(stages: DataFrame, stage_order: str, value: str) -> DataFrame:
    """Each stage as a share of the first, of the previous (1 for the first; null when
    the divisor is 0) and of the total. ``stages`` holds one aggregated row per stage."""
    w = Window.orderBy(stage_order)
    v = F.col(value).cast("double")
    first = F.first(value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag(value).over(w)
    total = F.sum(value).over(Window.partitionBy())
    return stages.select(
        "*",
        F.try_divide(v, first.cast("double")).alias("pct_of_first"),
        F.when(prev.isNull(), F.lit(1.0)).otherwise(F.try_divide(v, prev.cast("double"))).alias("pct_of_prev"),
        F.try_divide(v, total.cast("double")).alias("pct_of_total"))


def _typed_like(series: DataFrame, value: str, steps: DataFrame) -> DataFrame:
    """Decimal amounts and their running total in the type of the given series; sums widen it."""
    kind = series.schema[value].dataType
    return steps.withColumns({c: F.col(c).cast(kind) for c in (value, "running_total")}) if kind.typeName() == "decimal" else steps


def waterfall(series: DataFrame, x: str, value: str, total_label: str = "Total",
              breakdown: str | None = None) -> DataFrame:
    """Increases, decreases and running total of an ordered series. Without ``breakdown``
    the series holds one aggregated row per ``x`` and a closing total row is added; with
    it, one row per (``x``, category), ordered by x then category, and a subtotal row per
    x (category ``total_label``) carrying that x's sum and the running total so far."""
    v = F.col(value)
    if breakdown is None:
        w = Window.orderBy(x).rowsBetween(Window.unboundedPreceding, 0)
        steps = series.select(x, value, F.when(v >= 0, v).alias("increase"), F.when(v < 0, -v).alias("decrease"),
                              F.sum(value).over(w).alias("running_total"))
        total = series.agg(F.sum(value).alias(value)).select(
            F.lit(total_label).alias(x), value, F.lit(None).cast(steps.schema["increase"].dataType).alias("increase"),
            F.lit(None).cast(steps.schema["decrease"].dataType).alias("decrease"), F.col(value).alias("running_total"))
        return _typed_like(series, value, steps.unionByName(total))
    w = Window.orderBy(x, breakdown).rowsBetween(Window.unboundedPreceding, 0)
    steps = series.select(x, breakdown, value, F.when(v >= 0, v).alias("increase"), F.when(v < 0, -v).alias("decrease"),
                          F.sum(value).over(w).alias("running_total"))
    per_x = series.groupBy(x).agg(F.sum(value).alias(value))
    upto = Window.orderBy(x).rowsBetween(Window.unboundedPreceding, 0)
    totals = per_x.select(x, F.lit(total_label).alias(breakdown), value,
                          F.lit(None).cast(steps.schema["increase"].dataType).alias("increase"),
                          F.lit(None).cast(steps.schema["decrease"].dataType).alias("decrease"),
                          F.sum(value).over(upto).alias("running_total"))
    return _typed_like(series, value, steps.unionByName(totals))
