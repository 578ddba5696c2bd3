"""Aggregation operators: metric queries, saved SQL metrics, HAVING, totals, filter domains,
array-library aggregates, pivots with subtotals, hierarchies, series limits, time offsets,
interval totals, co-occurrence and lookups.

All of them aggregate before any join or window, so a hot key (one customer or region
holding a third of the rows) is reduced map-side by partial aggregation before the
shuffle; windows only ever run over aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.temporal import time_bucket


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def metric_query(df: DataFrame, groupby: list[str], metrics: dict[str, Column],
                 time_col: str | None = None, grain: str | None = None,
                 time_label: str = "__timestamp") -> DataFrame:
    """Metrics by dimensions and an optional time bucket; no metrics gives distinct groups."""
    keys = _cols(groupby)
    if time_col is not None:
        keys.append(time_bucket(time_col, grain or "P1D").alias(time_label))
    if not metrics:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in metrics.items()])


def sql_metrics(df: DataFrame, groupby: list[str], expressions: dict[str, str]) -> DataFrame:
    """Saved or ad-hoc aggregate SQL expressions per group."""
    return df.groupBy(*groupby).agg(*[F.expr(e).alias(n) for n, e in expressions.items()])


def having(df: DataFrame, groupby: list[str], metrics: dict[str, Column], predicate: Column) -> DataFrame:
    """Keep groups passing a condition on an aggregate that need not be returned."""
    out = df.groupBy(*groupby).agg(*[c.alias(n) for n, c in metrics.items()],
                                   predicate.alias("__keep"))
    return out.filter(F.coalesce(F.col("__keep"), F.lit(False))).drop("__keep")


def with_totals(df: DataFrame, groupby: list[str], metrics: dict[str, Column]) -> DataFrame:
    """Group rows plus one grand-total row recomputed from the base rows
    (``is_total``), and ``result_rows``, the number of group rows."""
    out = df.groupingSets([_cols(groupby), []], *groupby).agg(
        *[c.alias(n) for n, c in metrics.items()], F.grouping_id().alias("__gid"))
    out = out.withColumn("is_total", F.col("__gid") != 0).drop("__gid")
    groups = out.filter(~F.col("is_total")).agg(F.count(F.lit(1))).scalar()
    return out.select(*groupby, "is_total", *metrics.keys(), groups.alias("result_rows"))


def column_values(df: DataFrame, col: str, search: str | None = None, sort_metric: Column | None = None,
                  limit: int | None = None, descending: bool = True) -> DataFrame:
    """Values a dashboard filter offers: distinct non-null values, optionally containing a
    search text (any case), ranked by a metric (nulls last, ties by value). All values are
    returned unless ``limit`` asks for the first few, which are picked with a bounded top-k."""
    vals = df.filter(F.col(col).isNotNull())
    if search:
        vals = vals.filter(F.col(col).cast("string").ilike(f"%{search}%"))
    metric = sort_metric if sort_metric is not None else F.count(F.lit(1))
    grouped = vals.groupBy(F.col(col).alias("value")).agg(metric.alias("sort_metric"))
    order = [F.col("sort_metric").desc_nulls_last() if descending else F.col("sort_metric").asc_nulls_last(),
             F.col("value").asc()]
    top = grouped if limit is None else grouped.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def numeric_range(df: DataFrame, col: str) -> tuple[Column, Column]:
    """Smallest and largest non-null value, as scalar subqueries."""
    return df.agg(F.min(col)).scalar(), df.agg(F.max(col)).scalar()


# ------------------------------------------------------------- array-library aggregates

AGGREGATE_NAMES = [
    "average", "mean", "nanmean", "sum", "nansum", "min", "nanmin", "max", "nanmax", "median",
    "nanmedian", "percentile", "nanpercentile", "count", "count_nonzero", "prod", "product",
    "std", "var", "argmin", "argmax", "cumsum", "cumprod",
]


def _agg_expr(fn: str, col: str, q: float | None = None, order: str | None = None) -> Column:
    x = F.col(col)
    has_null = F.count_if(x.isNull()) > 0

    def null_if_any(expr: Column) -> Column:
        return F.when(~has_null, expr)

    if fn in ("mean", "nanmean"):
        return F.avg(x).cast("double")
    if fn == "average":
        return null_if_any(F.avg(x).cast("double"))
    if fn in ("sum", "nansum"):
        return F.coalesce(F.sum(x), F.lit(0).cast("double"))
    if fn in ("min", "nanmin"):
        return F.min(x)
    if fn in ("max", "nanmax"):
        return F.max(x)
    if fn == "median":
        return null_if_any(F.median(x))
    if fn == "nanmedian":
        return F.median(x)
    if fn in ("percentile", "nanpercentile"):
        return F.percentile(x, (q if q is not None else 50) / 100.0)
    if fn == "count":
        return F.count(F.lit(1))
    if fn == "count_nonzero":
        return F.count_if(x.isNotNull() & (x != 0))
    if fn in ("prod", "product"):
        return F.product(F.coalesce(x, F.lit(1.0)))
    if fn == "std":
        return null_if_any(F.stddev_pop(x))
    if fn == "var":
        return null_if_any(F.var_pop(x))
    if fn in ("argmin", "argmax"):
        if order is None:
            raise ValueError(f"{fn} needs an order column giving row positions")
        return F.min_by(F.col(order), x) if fn == "argmin" else F.max_by(F.col(order), x)
    if fn in ("cumsum", "cumprod"):
        raise ValueError(f"{fn} is a running operator; use windows.cumulative")
    raise ValueError(f"unknown aggregate {fn!r}; expected one of {AGGREGATE_NAMES}")


def aggregate(df: DataFrame, groupby: list[str], aggregates: dict[str, tuple]) -> DataFrame:
    """Post-processing aggregates with array-library semantics: ``count`` includes nulls,
    ``median``, ``average``, ``std`` and ``var`` are null when the group holds a null,
    deviations are population ones, percentiles interpolate linearly. Null group keys
    are dropped. Each spec is ``(function, column[, percentile or order column])``.

    Exact medians and percentiles keep one (value, count) map per group, so their memory
    grows with the distinct values of the group, not with its rows.
    """
    exprs = []
    for name, spec in aggregates.items():
        fn, col = spec[0], spec[1]
        extra = spec[2] if len(spec) > 2 else None
        if fn in ("argmin", "argmax"):
            exprs.append(_agg_expr(fn, col, order=extra).alias(name))
        else:
            exprs.append(_agg_expr(fn, col, q=extra).alias(name))
    keep = F.lit(True)
    for g in groupby:
        keep = keep & F.col(g).isNotNull()
    return df.filter(keep).groupBy(*groupby).agg(*exprs)


# -------------------------------------------------------------------------- pivots

def pivot(df: DataFrame, index: list[str], column: str, values: list, aggregates: dict[str, Column],
          fill_value=None, margins: bool = False, drop_missing: bool = False) -> DataFrame:
    """Long to wide: one output column per (value, aggregate). Pass ``values`` so the
    pivot needs no extra pass to discover them; None among them gives a ``<NULL>`` column. With ``margins`` an ``All`` column and an
    all-rows line (``is_margin``) are added, computed from the input rows; with
    ``drop_missing`` value columns without any value are left out."""
    if None in values:
        df = df.withColumn(column, F.coalesce(F.col(column).cast("string"), F.lit("<NULL>")))
        values = ["<NULL>" if v is None else str(v) for v in values]
    out = df.groupBy(*index).pivot(column, values).agg(*[c.alias(n) for n, c in aggregates.items()])
    if margins:
        # The "All" column aggregates each index row over the pivoted values; the margin
        # line (``is_margin``) aggregates all index rows, per value and overall.
        base = df.filter(F.col(column).isin(values))
        label = {n: (f"All {n}" if len(aggregates) > 1 else "All") for n in aggregates}
        row_totals = base.groupBy(*[F.col(i).alias(f"__m_{i}") for i in index]).agg(
            *[c.alias(label[n]) for n, c in aggregates.items()])
        cond = F.lit(True)
        for i in index:
            cond = cond & F.col(i).eqNullSafe(F.col(f"__m_{i}"))
        out = out.join(row_totals, cond, "left").drop(*[f"__m_{i}" for i in index]) \
            .withColumn("is_margin", F.lit(False))
        per_value = base.withColumn("__all", F.lit(1)).groupBy("__all").pivot(column, values) \
            .agg(*[c.alias(n) for n, c in aggregates.items()]).drop("__all")
        margin = per_value.select(*[F.lit(None).cast(df.schema[i].dataType).alias(i) for i in index],
                                  *per_value.columns,
                                  *[base.agg(c).scalar().alias(label[n]) for n, c in aggregates.items()],
                                  F.lit(True).alias("is_margin"))
        out = out.unionByName(margin)
    if drop_missing:
        # One row of non-null counts (one per pivoted column) decides which columns to drop.
        value_cols = [c for c in out.columns if c not in index and c != "is_margin"]
        counts = out.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in value_cols]).first().asDict()
        out = out.drop(*[c for c, n in counts.items() if n == 0])
    if fill_value is not None:
        out = out.fillna(fill_value)
    return out


def pivot_report(df: DataFrame, rows: list[str], columns: list[str], metrics: dict[str, Column]) -> DataFrame:
    """Cross-tab cells plus subtotals at every prefix of both axes and the grand total,
    each computed from the input rows. ``<axis>_total`` flags mark the rolled-up axes."""
    sets = []
    for i in range(len(rows) + 1):
        for j in range(len(columns) + 1):
            sets.append(_cols(rows[:i] + columns[:j]))
    out = df.groupingSets(sets, *rows, *columns).agg(
        *[c.alias(n) for n, c in metrics.items()],
        *[F.grouping(k).alias(f"__g_{k}") for k in rows + columns])
    return out


def pivot_fractions(df: DataFrame, rows: str, columns: str, metric: Column, name: str) -> DataFrame:
    """Cell value as a fraction of the grand total, of its row and of its column."""
    cells = df.groupBy(rows, columns).agg(metric.alias(name))
    v = F.col(name).cast("double")
    return cells.select(
        rows, columns, name,
        (v / F.sum(name).over(Window.partitionBy())).alias("frac_total"),
        (v / F.sum(name).over(Window.partitionBy(rows))).alias("frac_row"),
        (v / F.sum(name).over(Window.partitionBy(columns))).alias("frac_col"))


# --------------------------------------------------------------------- hierarchies

def hierarchy_rollup(df: DataFrame, levels: list[str], primary: Column, secondary: Column | None = None) -> DataFrame:
    """Totals at every level of a hierarchy (treemap, sunburst, partition): one row per
    node with its depth and path, and the secondary-to-primary ratio."""
    depth = F.lit(len(levels))
    for lv in levels:
        depth = depth - F.grouping(lv)
    path = F.slice(F.array(*[F.col(lv).cast("string") for lv in levels]), F.lit(1), depth)
    aggs = [primary.alias("primary"), depth.cast("int").alias("depth"), path.alias("path")]
    if secondary is not None:
        aggs.append(secondary.alias("secondary"))
    out = df.rollup(*levels).agg(*aggs)
    cols = ["depth", "path", "primary"]
    if secondary is not None:
        p, s = F.col("primary").cast("double"), F.col("secondary").cast("double")
        out = out.withColumn("ratio", F.when(p != 0, s / p))
        cols += ["secondary", "ratio"]
    return out.select(*cols)


def hierarchy_change(df: DataFrame, levels: list[str], time: Column, metric: Column | None = None, mode: str = "difference") -> DataFrame:
    """Per node: the metric at the last against the first time of the whole input, a missing side being 0. The
    default metric counts rows. ``mode`` is ``difference`` (last - first), ``ratio`` (last / first) or ``growth``
    (last / first - 1); the latter two are null where the first is 0."""
    last_value, first_value = F.col("last_value"), F.col("first_value")
    ratio = F.try_divide(last_value.cast("double"), first_value.cast("double"))
    change = {"difference": last_value - first_value, "ratio": ratio, "growth": ratio - 1}[mode]
    t = df.withColumn("__t", time)
    first = t.agg(F.min("__t")).scalar()
    last = t.agg(F.max("__t")).scalar()
    depth = F.lit(len(levels))
    for lv in levels:
        depth = depth - F.grouping(lv)
    path = F.slice(F.array(*[F.col(lv).cast("string") for lv in levels]), F.lit(1), depth)
    if metric is None:
        f_val, l_val = F.count_if(F.col("__t") == first), F.count_if(F.col("__t") == last)
    else:
        f_val = F.coalesce(F.sum(F.when(F.col("__t") == first, metric)), F.lit(0))
        l_val = F.coalesce(F.sum(F.when(F.col("__t") == last, metric)), F.lit(0))
    out = t.rollup(*levels).agg(depth.cast("int").alias("depth"), path.alias("path"),
                                f_val.alias("first_value"), l_val.alias("last_value"))
    return out.select("depth", "path", "first_value", "last_value", change.alias("change"))


def drill_by(df: DataFrame, cell: Column, groupby: list[str], metrics: dict[str, Column]) -> DataFrame:
    """Filter to one chart cell and regroup its rows by another dimension."""
    return df.filter(cell).groupBy(*groupby).agg(*[c.alias(n) for n, c in metrics.items()])


# ------------------------------------------------------------------ series limits

def limit_series(df: DataFrame, keys: list[str], metric: Column, n: int, descending: bool = True) -> DataFrame:
    """Rows of the top ``n`` series by a metric (nulls last, ties by key). Series are
    matched by equality, so a null series can take a slot and then contributes nothing.
    The kept key set has at most ``n`` rows, so it is broadcast."""
    ranked = df.groupBy(*keys).agg(metric.alias("__m"))
    order = [F.col("__m").desc_nulls_last() if descending else F.col("__m").asc_nulls_last()]
    order += [F.col(k).asc_nulls_last() for k in keys]
    top = ranked.orderBy(*order).limit(n).select(*keys)
    return df.join(F.broadcast(top), keys, "left_semi")


# ------------------------------------------------------------------- time offsets

_UNIT_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_UNIT_DAYS = {"day": 1, "week": 7}


def parse_offset(offset) -> tuple[int, str]:
    """An offset as (n, unit): an int is months; text reads ``"<n> <unit>[s] ago"`` with
    unit day, week, month, quarter or year."""
    if isinstance(offset, int):
        return offset, "month"
    words = str(offset).lower().replace(" ago", "").split()
    n, unit = int(words[0]), words[1].rstrip("s")
    if unit not in _UNIT_MONTHS and unit not in _UNIT_DAYS:
        raise ValueError(f"unknown offset unit in {offset!r}")
    return n, unit


def _shift(t: dt.datetime, n: int, unit: str, sign: int) -> dt.datetime:
    from farelens.operators.filters import _add_months
    if unit in _UNIT_MONTHS:
        return _add_months(t, sign * n * _UNIT_MONTHS[unit])
    return t + dt.timedelta(days=sign * n * _UNIT_DAYS[unit])


def _shift_col(c: Column, n: int, unit: str) -> Column:
    if unit in _UNIT_MONTHS:
        return F.timestamp_add("MONTH", F.lit(n * _UNIT_MONTHS[unit]), c)
    return F.timestamp_add("DAY", F.lit(n * _UNIT_DAYS[unit]), c)


_LABEL_GRAINS = {"P1W", "1969-12-29T00:00:00Z/P1W", "1969-12-28T00:00:00Z/P1W", "P1W/1970-01-03T00:00:00Z",
                 "P1W/1970-01-04T00:00:00Z", "week_starting_sunday", "week_starting_monday",
                 "week_ending_saturday", "week_ending_sunday", "P1M", "P3M", "P0.25Y", "P1Y"}


def join_time_offsets(df: DataFrame, time_col: str, keys: list[str], metrics: dict[str, Column],
                      start: dt.datetime, end: dt.datetime, grain: str, offsets: dict[str, object],
                      time_label: str = "__timestamp") -> DataFrame:
    """Main aggregate over ``[start, end)`` plus, per offset, the same aggregate over the
    range shifted back, moved forward again and left-joined as ``metric__name``. At week
    grain or coarser rows are matched on period labels (``yyyy-Www``, ``yyyy-MM``,
    ``yyyy-Qq``, ``yyyy``), since a shifted week start need not be a week start; finer
    grains match on the shifted bucket time. Keys match null-safely; a missing
    comparison stays null."""
    from farelens.functions.temporal import offset_join_label
    by_label = grain in _LABEL_GRAINS

    def over(lo, hi):
        return df.filter((F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi))) \
            .groupBy(*keys, time_bucket(time_col, grain).alias(time_label)) \
            .agg(*[c.alias(n) for n, c in metrics.items()])

    out = over(start, end)
    for name, offset in offsets.items():
        n, unit = parse_offset(offset)
        shifted = over(_shift(start, n, unit, -1), _shift(end, n, unit, -1))
        moved = _shift_col(F.col(time_label), n, unit)
        shifted = shifted.select(
            *[F.col(k).alias(f"__k_{k}") for k in keys],
            (offset_join_label(moved, grain) if by_label else moved).alias("__t"),
            *[F.col(m).alias(f"{m}__{name}") for m in metrics])
        mine = offset_join_label(F.col(time_label), grain) if by_label else F.col(time_label)
        cond = mine == F.col("__t")
        for k in keys:
            cond = cond & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        out = out.join(shifted, cond, "left").drop("__t", *[f"__k_{k}" for k in keys])
    return out


# ----------------------------------------------------------------- interval totals

def interval_totals(facts: DataFrame, time_col: str, intervals: DataFrame, id_col: str,
                    start_col: str, end_col: str, metrics: dict[str, Column],
                    carry: list[str] | None = None, zero_fill: list[str] | None = None) -> DataFrame:
    """Metrics of the fact rows each interval covers (both ends inclusive; a null end is
    open). Every interval appears, covering rows or not.

    The interval join is made an equi-join on the day: each interval is expanded to the
    days it spans (clipped to the facts' own date range), joined on the day, and then
    checked exactly. Nothing is compared pairwise beyond one day's rows. Metrics named in
    ``zero_fill`` (counts) are 0 for intervals that cover no row.
    """
    carry = carry or []
    day = F.to_date(F.col(time_col))
    first_day = facts.agg(F.min(day)).scalar()
    last_day = facts.agg(F.max(day)).scalar()
    lo = F.greatest(F.to_date(start_col), first_day)
    hi = F.least(F.coalesce(F.to_date(end_col), last_day), last_day)
    spans = intervals.select(id_col, start_col, end_col,
                             F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("__day"))
    hits = facts.withColumn("__day", day).join(spans, "__day") \
        .filter((F.col(time_col) >= F.col(start_col))
                & (F.col(end_col).isNull() | (F.col(time_col) <= F.col(end_col))))
    totals = hits.groupBy(id_col).agg(*[c.alias(n) for n, c in metrics.items()])
    out = intervals.select(id_col, *carry).join(totals, id_col, "left")
    return out.fillna(0, subset=zero_fill) if zero_fill else out


# ------------------------------------------------------------------- co-occurrence

def co_occurrence(df: DataFrame, entity: str, item: str) -> DataFrame:
    """Ordered pairs of different items sharing an entity, weighted by the product of
    their row counts. Rows are counted per (entity, item) first, so an entity contributes
    at most (its distinct items)^2 pairs however many rows it has."""
    counts = df.groupBy(entity, item).agg(F.count(F.lit(1)).alias("__n"))
    a = counts.select(F.col(entity), F.col(item).alias("item_a"), F.col("__n").alias("__na"))
    b = counts.select(F.col(entity), F.col(item).alias("item_b"), F.col("__n").alias("__nb"))
    pairs = a.join(b, entity).filter(F.col("item_a") != F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.sum(F.col("__na") * F.col("__nb")).alias("weight"))


# ------------------------------------------------------------------------ lookups

def lookup_metrics(df: DataFrame, key: str, metrics: dict[str, Column], lookup: DataFrame,
                   lookup_key: str, attrs: list[str], unknown_code: str | None = None,
                   code_col: str = "country_code") -> DataFrame:
    """Metrics per key, enriched by a case-insensitive lookup; no match keeps nulls and
    an ``unknown_code`` in ``code_col``."""
    g = df.groupBy(key).agg(*[c.alias(n) for n, c in metrics.items()])
    lk = lookup.select(F.lower(F.col(lookup_key)).alias("__lk"), *attrs)
    out = g.join(lk, F.lower(F.col(key)) == F.col("__lk"), "left").drop("__lk")
    if unknown_code is not None:
        out = out.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(unknown_code)))
    return out


def equal_width_buckets(values: DataFrame, col: str, n: int) -> DataFrame:
    """Class values into ``n`` equal-width buckets between their min and max; the max
    falls in the last bucket and everything in bucket 0 when all values are equal."""
    x = F.col(col).cast("double")
    lo = values.agg(F.min(x)).scalar()
    hi = values.agg(F.max(x)).scalar()
    width = (hi - lo) / F.lit(float(n))
    bucket = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((x - lo) / width), F.lit(n - 1))).cast("int")
    return values.withColumn("bucket", bucket).withColumn(
        "bucket_start", lo + F.col("bucket") * F.when(hi == lo, F.lit(0.0)).otherwise(width))


# Aggregate names of the pivot report, as Spark columns over one value column.
def pivot_aggregate(name: str, col: str, denominator: str | None = None) -> Column:
    """``Count``, ``Count Unique Values``, ``List Unique Values``, ``Sum``, ``Average``,
    ``Median``, ``Sample Variance``, ``Sample Standard Deviation``, ``Minimum``,
    ``Maximum``, ``First``, ``Last`` (by value order) or ``Sum over Sum``. Variance and
    deviation of one value are 0."""
    x = F.col(col)
    table = {
        "Count": F.count(F.lit(1)),
        "Count Unique Values": F.count_distinct(x),
        "List Unique Values": F.concat_ws(", ", F.array_sort(F.collect_set(x.cast("string")))),
        "Sum": F.sum(x),
        "Average": F.avg(x),
        "Median": F.median(x),
        "Sample Variance": F.when(F.count(x) == 1, F.lit(0.0)).otherwise(F.var_samp(x)),
        "Sample Standard Deviation": F.when(F.count(x) == 1, F.lit(0.0)).otherwise(F.stddev_samp(x)),
        "Minimum": F.min(x),
        "Maximum": F.max(x),
        "First": F.min(x),
        "Last": F.max(x),
    }
    if name == "Sum over Sum":
        if denominator is None:
            raise ValueError("Sum over Sum needs a denominator column")
        return F.try_divide(F.sum(x).cast("double"), F.sum(denominator).cast("double"))
    if name not in table:
        raise ValueError(f"unknown pivot aggregate {name!r}")
    return table[name]


def join_annotations(facts: DataFrame, time_col: str, intervals: DataFrame, id_col: str,
                     start_col: str, end_col: str, carry: list[str] | None = None) -> DataFrame:
    """Tag fact rows with the intervals covering them (both ends inclusive, a null end is
    open): one row per (fact row, covering interval), or the fact row once with null
    interval columns when none covers it. The join is an equi-join on the day, each
    interval expanded to the days it spans within the facts' date range."""
    carry = carry or []
    day = F.to_date(F.col(time_col))
    first_day = facts.agg(F.min(day)).scalar()
    last_day = facts.agg(F.max(day)).scalar()
    lo = F.greatest(F.to_date(start_col), first_day)
    hi = F.least(F.coalesce(F.to_date(end_col), last_day), last_day)
    spans = intervals.select(F.col(id_col), *carry, F.col(start_col).alias("__start"), F.col(end_col).alias("__end"),
                             F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("__day"))
    f = facts.withColumn("__fday", day)
    cond = (f["__fday"] == spans["__day"]) & (f[time_col] >= spans["__start"]) \
        & (spans["__end"].isNull() | (f[time_col] <= spans["__end"]))
    return f.join(spans, cond, "left").drop("__fday", "__day", "__start", "__end")


def breakpoint_buckets(values: DataFrame, col: str, break_points: list[float]) -> DataFrame:
    """Bucket index by given ascending break points: bucket i holds
    ``break_points[i] <= v < break_points[i + 1]``, the last edge inclusive; values
    outside the edges get null."""
    x = F.col(col).cast("double")
    expr = None
    for i in range(len(break_points) - 1):
        lo, hi = break_points[i], break_points[i + 1]
        last = i == len(break_points) - 2
        cond = (x >= lo) & ((x <= hi) if last else (x < hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return values.withColumn("bucket", expr.cast("int"))


def union_results(frames: dict[str, DataFrame], label: str = "source") -> DataFrame:
    """Stack results by column name, keeping duplicates; a column missing from a frame is
    null there, and ``label`` names the frame each row came from."""
    out = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias(label), "*")
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
