"""Time-series operators in long form: grids, resampling (fill, interpolate, reduce),
column comparisons, period-over-period, KPI, time tables, overlays, rebasing and
calendar heat maps.

Grids are generated from the observed bounds with ``sequence`` + ``explode``; they grow
with the time span and the number of series, not with the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.temporal import time_bucket
from farelens.session import written


def complete_grid(df: DataFrame, time: str, key: str, fill: dict) -> DataFrame:
    """Every observed time by every observed series key; missing cells get ``fill``.
    The key list is gathered as one array (one entry per distinct series key)."""
    keys = df.agg(F.collect_set(key)).scalar()
    grid = df.select(time).distinct().select(time, F.explode(keys).alias(key))
    return grid.join(df, [time, key], "left").fillna(fill)


def _series_grid(obs: DataFrame, time: str, step_days: int, keys: list[str]) -> DataFrame:
    """Every step from each series' first to last observation (one series without keys).
    The grid grows with the time span and the number of series, not with the rows."""
    step = F.make_dt_interval(F.lit(step_days))
    bounds = obs.groupBy(*keys).agg(F.min(time).alias("__lo"), F.max(time).alias("__hi"))
    return bounds.select(*keys, F.explode(F.sequence("__lo", "__hi", step)).alias(time))


def _join_grid(grid: DataFrame, obs: DataFrame, time: str, keys: list[str], cols: list) -> DataFrame:
    o = obs.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col(time).alias("__t"), *cols)
    return grid.join(o, [grid[time] == o["__t"]] + [grid[k].eqNullSafe(o[f"__k_{k}"]) for k in keys], "left") \
        .drop("__t", *[f"__k_{k}" for k in keys])


def resample_fill(obs: DataFrame, time: str, value: str, step_days: int = 1, keys: list[str] | None = None) -> DataFrame:
    """Observations on a regular grid from the first to the last observed time of each
    series, with the observed value (null off-grid), forward fill, back fill and zero fill.
    Windows partition by the series keys and run over grid rows only."""
    keys = keys or []
    grid = _series_grid(obs, time, step_days, keys)
    joined = _join_grid(grid, obs, time, keys, [F.col(value).alias("observed")])
    part = Window.partitionBy(*keys)
    ffill = F.last("observed", ignorenulls=True).over(part.orderBy(time).rowsBetween(Window.unboundedPreceding, 0))
    bfill = F.last("observed", ignorenulls=True).over(part.orderBy(F.col(time).desc())
                                                      .rowsBetween(Window.unboundedPreceding, 0))
    return joined.select(*keys, time, "observed", ffill.alias("ffill"), bfill.alias("bfill"),
                         F.coalesce("observed", F.lit(0)).alias("zero_fill"))


def resample_linear(obs: DataFrame, time: str, value: str, step_days: int = 1, keys: list[str] | None = None) -> DataFrame:
    """Observations on a regular grid, linearly interpolated by elapsed time between the
    neighbouring observations of the same series."""
    keys = keys or []
    grid = _series_grid(obs, time, step_days, keys)
    j = _join_grid(grid, obs, time, keys, [F.col(value).cast("double").alias("__v")]) \
        .withColumn("__s", F.unix_micros(F.col(time)).cast("double"))
    obs_t = F.when(F.col("__v").isNotNull(), F.col("__s"))
    part = Window.partitionBy(*keys)
    back = part.orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    ahead = part.orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    pv, pt = F.last("__v", True).over(back), F.last(obs_t, True).over(back)
    nv, nt = F.last("__v", True).over(ahead), F.last(obs_t, True).over(ahead)
    interp = F.when(F.col("__v").isNotNull(), F.col("__v")) \
        .when(nt == pt, pv).otherwise(pv + (nv - pv) * (F.col("__s") - pt) / (nt - pt))
    return j.select(*keys, time, interp.alias("value"))


def resample_reduce(obs: DataFrame, time: str, value: str, grain: str, step_days: int,
                    keys: list[str] | None = None) -> DataFrame:
    """Downsample to a grain with sum (0 for an empty bucket), mean, count and exact median, on a
    complete grid of buckets from each series' first to last observed bucket."""
    keys = keys or []
    b = obs.withColumn("bucket", time_bucket(time, grain))
    sums = b.groupBy(*keys, "bucket").agg(F.sum(value).alias("sum"), F.avg(value).alias("mean"),
                                          F.count(F.lit(1)).alias("count"), F.median(value).alias("median"))
    grid = _series_grid(sums, "bucket", step_days, keys)
    out = _join_grid(grid, sums, "bucket", keys, [F.col("sum"), F.col("mean"), F.col("count"), F.col("median")])
    return out.select(*keys, "bucket", F.coalesce("sum", F.lit(0.0)).alias("sum"), "mean",
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"), "median")


def compare(df: DataFrame, source: str, other: str, kind: str, precision: int = 4) -> DataFrame:
    """``difference`` (s - c), ``percentage`` ((s - c) / c) or ``ratio`` (s / c), named
    ``kind__s__c``; the last two are rounded half to even and null for a zero divisor."""
    s, c = F.col(source), F.col(other)
    if kind == "difference":
        val = s - c
    elif kind == "percentage":
        val = F.bround(F.try_divide((s - c).cast("double"), F.when(c != 0, c.cast("double"))), precision)
    elif kind == "ratio":
        val = F.bround(F.try_divide(s.cast("double"), F.when(c != 0, c.cast("double"))), precision)
    else:
        raise ValueError(f"unknown comparison {kind!r}")
    return df.withColumn(f"{kind}__{source}__{other}", val)


def change_ratio(current: Column, previous: Column) -> Column:
    """``(a - b) / abs(b)``; 0 when both are 0, 1 when only b is, -1 when only a is."""
    a, b = current.cast("double"), previous.cast("double")
    return F.when((a == 0) & (b == 0), F.lit(0.0)).when(b == 0, F.lit(1.0)) \
        .when(a == 0, F.lit(-1.0)).otherwise((a - b) / F.abs(b))


def rebase(df: DataFrame, value: str, keys: list[str], order: str, name: str) -> DataFrame:
    """Each value relative to the series' first value, ``v / v0 - 1``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    first = F.first(value).over(w)
    return df.withColumn(name, F.col(value).cast("double") / first - 1)


def calendar_heatmap(df: DataFrame, time: str, metrics: dict[str, Column], start: dt.datetime,
                     end: dt.datetime, domain: str, subdomain: str) -> DataFrame:
    """Metrics per small calendar unit (``subdomain``) inside a larger one (``domain``)."""
    rows = df.filter((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end)))
    return rows.groupBy(time_bucket(time, domain).alias("domain_start"),
                        time_bucket(time, subdomain).alias("sub_start")) \
        .agg(*[c.alias(n) for n, c in metrics.items()])


def latest_kpi(series: DataFrame, keys: list[str], time: str, value: str, lag: int) -> DataFrame:
    """Per series: the last row's time and value, the value ``lag`` rows before it, and the
    change over its absolute value (0 when the base is 0, null without a base)."""
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    ranked = series.withColumn("__rn", F.row_number().over(w))
    latest = ranked.filter(F.col("__rn") == 1).select(*keys, F.col(time).alias("latest_day"),
                                                      F.col(value).alias("latest_value"))
    base = ranked.filter(F.col("__rn") == lag + 1).select(*keys, F.col(value).alias("base_value"))
    out = latest.join(base, keys, "left")
    lv, bv = F.col("latest_value").cast("double"), F.col("base_value").cast("double")
    return out.withColumn("change", F.when(bv == 0, F.lit(0.0)).otherwise((lv - bv) / F.abs(bv)))


def comparison_ranges(start: dt.datetime, end: dt.datetime, kinds: list[str]) -> dict[str, tuple[dt.datetime, dt.datetime]]:
    """Earlier ranges to compare ``[start, end)`` with: ``year``, ``month`` or ``week``
    back, or ``inherit`` (the range of the same length just before)."""
    from farelens.operators.filters import _add_months
    out = {}
    for k in kinds:
        if k == "year":
            out[k] = (_add_months(start, -12), _add_months(end, -12))
        elif k == "month":
            out[k] = (_add_months(start, -1), _add_months(end, -1))
        elif k == "week":
            out[k] = (start - dt.timedelta(weeks=1), end - dt.timedelta(weeks=1))
        elif k == "inherit":
            out[k] = (start - (end - start), start)
        else:
            raise ValueError(f"unknown comparison {k!r}")
    return out


def period_over_period(df: DataFrame, time: str, metric: str, start: dt.datetime, end: dt.datetime,
                       kinds: list[str], result_type: str = "decimal(30,2)") -> DataFrame:
    """The metric's sum over ``[start, end)`` against each comparison range, with the change
    ``(a - b) / |b|`` (0 when both are 0, 1 when only b is, -1 when only a is). All sums come
    from one pass with conditional aggregates."""
    ranges = comparison_ranges(start, end, kinds)

    def total(lo, hi):
        inside = (F.col(time) >= F.lit(lo)) & (F.col(time) < F.lit(hi))
        return F.coalesce(F.sum(F.when(inside, F.col(metric))), F.lit(0)).cast(result_type)

    sums = df.agg(total(start, end).alias("current"), *[total(lo, hi).alias(k) for k, (lo, hi) in ranges.items()])
    rows = sums.select("current", F.explode(F.array(*[
        F.struct(F.lit(k).alias("comparison"), F.col(k).alias("previous")) for k in ranges])).alias("c"))
    return rows.select("c.comparison", "current", "c.previous",
                       change_ratio(F.col("current"), F.col("c.previous")).alias("change"))


def period_overlay(series: DataFrame, time: str, value: str, unit: str = "month") -> DataFrame:
    """Each observation placed on the latest period: ``period_label`` is ``current`` for the
    latest calendar period holding data, then ``-1``, ``-2``, ... counting calendar
    periods; ``day_of_period`` starts at 1."""
    period = F.date_trunc(unit, time)
    latest = series.agg(F.max(period)).scalar()
    if unit == "month":
        back = F.months_between(latest, period).cast("int")
        day = F.dayofmonth(time)
    elif unit == "year":
        back = (F.year(latest) - F.year(period)).cast("int")
        day = F.dayofyear(time)
    elif unit == "week":
        back = F.floor(F.datediff(latest, period) / 7).cast("int")
        day = F.datediff(F.col(time), period) + 1
    else:
        raise ValueError("unit must be week, month or year")
    label = F.when(back == 0, F.lit("current")).otherwise(F.concat(F.lit("-"), back.cast("string")))
    return series.select(label.alias("period_label"), day.cast("int").alias("day_of_period"), value)


def time_table(df: DataFrame, time: str, key: str, unit: str = "month", mean_of: int = 3) -> DataFrame:
    """Per non-null key: rows in the latest period of the whole input (``latest``), in the
    one before (``prev``), their difference and relative change (null without a previous
    value), the share of the latest total and the mean over the last ``mean_of`` periods.
    One aggregation with conditional counts; the share window runs over one row per key."""
    period = F.date_trunc(unit, time)
    latest = df.agg(F.max(period)).scalar()
    months = {"month": 1, "quarter": 3, "year": 12}[unit]
    prev = F.timestamp_add("MONTH", F.lit(-months), latest)
    first = F.timestamp_add("MONTH", F.lit(-months * (mean_of - 1)), latest)
    per = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_if(period == latest).alias("latest"), F.count_if(period == prev).alias("prev"),
        (F.count_if((period >= first) & (period <= latest)) / float(mean_of)).alias(f"avg_last_{mean_of}"))
    share = F.col("latest") / F.sum("latest").over(Window.partitionBy())
    return per.select(key, "latest", "prev", (F.col("latest") - F.col("prev")).alias("diff"),
                      F.when(F.col("prev") != 0, F.col("latest") / F.col("prev") - 1).alias("pct_change"),
                      share.alias("share_of_latest_total"), f"avg_last_{mean_of}")


def holiday_window(facts: DataFrame, time: str, calendar: DataFrame, name_col: str, start_col: str,
                   name_prefix: str, year: int, before: int, after: int) -> DataFrame:
    """Daily row counts from ``before`` days before to ``after`` days after the first holiday
    of ``year`` whose name starts with ``name_prefix`` (any case); every day appears."""
    cal = calendar.filter(F.lower(F.col(name_col)).startswith(name_prefix.lower()) & (F.year(start_col) == year))
    h = cal.agg(F.to_date(F.min(start_col))).scalar()
    lo, hi = F.date_add(h, -before), F.date_add(h, after)
    days = facts.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    counts = facts.withColumn("day", F.to_date(time)).filter(F.col("day").between(lo, hi)) \
        .groupBy("day").agg(F.count(F.lit(1)).alias("bookings"))
    return days.join(counts, "day", "left").select(
        "day", F.datediff("day", h).cast("int").alias("offset_days"),
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"))


def weekly_trend(df: DataFrame, series: str, time: str, value: str, weeks_back: int) -> DataFrame:
    """One row per series, null included, with a sparkline and two weeks compared.

    ``latest`` and ``earlier`` count rows in the last week of the table (weeks start on Monday) and ``weeks_back``
    weeks before it; ``share_latest`` and ``share_earlier`` are their parts of all rows of that week, null for an
    empty week. ``medians`` holds the exact median of ``value`` for each week from the table's first to its
    last, null where a series has none, so all arrays are equally long and cover the same weeks.
    """
    week = F.trunc(time, "week").alias("week")
    cells = written(df.filter(F.col(time).isNotNull()).groupBy(series, week).agg(
        F.count(F.lit(1)).alias("n"), F.median(F.col(value).cast("double")).alias("median")), "weekly_cells")
    first, last = (F.lit(day).cast("date") for day in cells.agg(F.min("week"), F.max("week")).first())
    counts = [F.sum(F.when(F.col("week") == at, F.col("n")).otherwise(0)).alias(name)
              for name, at in (("latest", last), ("earlier", F.date_sub(last, 7 * weeks_back)))]
    totals = cells.agg(*counts).first()
    rows = cells.groupBy(series).agg(*counts, F.map_from_entries(F.collect_list(F.struct("week", "median"))).alias("by_week"))
    shares = [(F.col(name) / F.lit(totals[name] or None).cast("long")).alias(f"share_{name}") for name in ("latest", "earlier")]
    axis = F.sequence(first, last, F.expr("interval 7 days"))
    out = rows.select(series, "latest", "earlier", (F.col("latest") - F.col("earlier")).alias("diff"), *shares,
                      F.transform(axis, lambda w: F.try_element_at("by_week", w)).alias("medians"))
    return out.select(series, "latest", "earlier", "diff", "share_latest", "share_earlier",
                      (F.col("share_latest") - F.col("share_earlier")).alias("share_change"), "medians")
