"""How many intervals are open at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peaks(df: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Per ``group`` and UTC day: how many intervals are open at any time of the day (``total``), the most that are
    open at once (``peak``) and the first moment with that number (``peak_at``).

    Intervals include their start and exclude their end; empty ones and ones without a bound are never open.
    An interval that began on an earlier day counts from midnight.

    Openings and closings are added up inside each minute first; a day then only has to put its minutes in
    order, however many intervals one group has."""
    midnight = F.col("day").cast("timestamp")
    last_day = F.to_date(F.timestamp_micros(F.unix_micros(end) - 1))
    days = df.filter(F.col(end) > F.col(start)).select(group, start, end, F.explode(F.sequence(F.to_date(start), last_day)).alias("day"))
    closes = F.when(F.to_date(end) == F.col("day"), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("opened")))
    opens = F.struct(F.greatest(F.col(start), midnight).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("opened"))
    moments = days.select(group, "day", F.inline(F.array_compact(F.array(opens, closes)))).groupBy(group, "day", "at") \
        .agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))

    within = Window.partitionBy(group, "day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group, "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    # The largest number first, then the earliest moment.
    minutes = moments.withColumn("minute", F.date_trunc("minute", "at")).withColumn("open", F.sum("change").over(within)) \
        .groupBy(group, "day", "minute").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"),
                                             F.max(F.struct("open", (-F.unix_micros("at")).alias("at"))).alias("top"))
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    return minutes.withColumn("top", F.struct((carried + F.col("top.open")).alias("open"), F.col("top.at").alias("at"))) \
        .groupBy(group, "day").agg(F.sum("opened").alias("total"), F.max("top").alias("top")) \
        .select(group, "day", "total", F.col("top.open").alias("peak"), F.timestamp_micros(-F.col("top.at")).alias("peak_at"))
