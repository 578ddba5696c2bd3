"""Column functions for time: tolerant text parsing, time grains and calendar arithmetic.

All functions return JVM-side ``Column`` expressions, so they stay inside whole-stage
codegen. Calendar functions assume the session time zone is UTC (see
``farelens.session.pin_utc``); sub-day grains use epoch arithmetic and do not depend
on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# y-M-d H:m:s with one- or two-digit parts, a space or 'T' between date and time,
# and an optional trailing 'Z'.
WALL_CLOCK_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{1,2}):(\d{1,2})Z?$"


def _parts_as_numbers(text: Column) -> list[Column]:
    """Year, month, day, hour, minute and second of matching text (nulls otherwise).

    The text is checked once with the pattern and split once on its separators; only the
    cheap gate sits in a conditional, so the split is shared by all six parts."""
    gated = F.when(text.rlike(WALL_CLOCK_PATTERN), text)
    parts = F.split(gated, r"[-T :Z]+")
    nums = [F.try_element_at(parts, F.lit(i)).try_cast("int") for i in range(1, 6)]
    return nums + [F.try_element_at(parts, F.lit(6)).try_cast("decimal(16,6)")]


def parse_wall_clock_ntz(text: Column | str) -> Column:
    """Parse loose ``y-M-d H:m:s`` text to TIMESTAMP_NTZ; null when it is not a real time."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_make_timestamp_ntz(*_parts_as_numbers(text))


def parse_utc_time(text: Column | str) -> Column:
    """Parse loose ``y-M-d H:m:s`` text written in UTC to a TIMESTAMP instant; null when
    it is not a real calendar time."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_make_timestamp(*_parts_as_numbers(text), timezone=F.lit("UTC"))


def utc_day(ts: Column | str) -> Column:
    """First instant of the UTC day."""
    return F.date_trunc("day", F.col(ts) if isinstance(ts, str) else ts)


def utc_month(ts: Column | str) -> Column:
    """First instant of the UTC month."""
    return F.date_trunc("month", F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def _floor_seconds(ts: Column, step: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / step) * step)


def _days(ts: Column, n: int) -> Column:
    return ts + F.make_dt_interval(F.lit(n))


# Time grain names accepted by ``time_bucket``: ISO-8601 durations for fixed steps and
# calendar units, and anchored forms for weeks that start or end on a given weekday.
TIME_GRAINS = [
    "PT1S", "PT5S", "PT30S", "PT1M", "PT5M", "PT10M", "PT15M", "PT30M", "PT0.5H", "PT1H",
    "PT6H", "P1D", "P1W", "1969-12-28T00:00:00Z/P1W", "1969-12-29T00:00:00Z/P1W",
    "P1W/1970-01-03T00:00:00Z", "P1W/1970-01-04T00:00:00Z", "P1M", "P3M", "P0.25Y", "P1Y",
]

_FIXED_SECONDS = {
    "PT1S": 1, "PT5S": 5, "PT30S": 30, "PT1M": 60, "PT5M": 300, "PT10M": 600,
    "PT15M": 900, "PT30M": 1800, "PT0.5H": 1800, "PT1H": 3600, "PT6H": 21600,
}

GRAIN_ALIASES = {
    "week_starting_sunday": "1969-12-28T00:00:00Z/P1W",
    "week_starting_monday": "1969-12-29T00:00:00Z/P1W",
    "week_ending_saturday": "P1W/1970-01-03T00:00:00Z",
    "week_ending_sunday": "P1W/1970-01-04T00:00:00Z",
}


def time_bucket(ts: Column | str, grain: str) -> Column:
    """Bucket a timestamp to a grain; the bucket is labelled by its start (week-ending
    grains are labelled by the closing day at 00:00)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    grain = GRAIN_ALIASES.get(grain, grain)
    if grain in _FIXED_SECONDS:
        return _floor_seconds(ts, _FIXED_SECONDS[grain])
    if grain == "P1D":
        return F.date_trunc("day", ts)
    if grain in ("P1W", "1969-12-29T00:00:00Z/P1W"):
        return F.date_trunc("week", ts)
    if grain == "1969-12-28T00:00:00Z/P1W":
        return _days(F.date_trunc("week", _days(ts, 1)), -1)
    if grain == "P1W/1970-01-03T00:00:00Z":
        return _days(F.date_trunc("week", _days(ts, 1)), 5)
    if grain == "P1W/1970-01-04T00:00:00Z":
        return _days(F.date_trunc("week", ts), 6)
    if grain == "P1M":
        return F.date_trunc("month", ts)
    if grain in ("P3M", "P0.25Y"):
        return F.date_trunc("quarter", ts)
    if grain == "P1Y":
        return F.date_trunc("year", ts)
    raise ValueError(f"unknown time grain {grain!r}; expected one of {TIME_GRAINS}")


def add_months_ts(ts: Column, months: int) -> Column:
    """Timestamp plus calendar months, clamping the day to the target month's end."""
    return F.timestamp_add("MONTH", F.lit(months), ts)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("int")


def normalize_time(text: Column, fmt: str, offset_hours: float = 0.0, strict_pattern: str | None = None) -> Column:
    """Formatted local time text to a UTC instant: parse with a Spark datetime pattern,
    then subtract the local offset. Text that does not parse stops the job."""
    readable = text.rlike(strict_pattern) if strict_pattern else F.lit(True)
    parsed = F.when(readable, F.try_to_timestamp(text, F.lit(fmt)))
    shifted = parsed - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(offset_hours) * 3600))
    return F.when(text.isNull(), F.lit(None).cast("timestamp")).when(parsed.isNull(), F.raise_error(
        F.concat(F.lit("unreadable time text: "), text))).otherwise(shifted)


def epoch_to_timestamp(value: Column, unit: str = "s") -> Column:
    """Epoch seconds or milliseconds to a timestamp."""
    return F.timestamp_millis(value.cast("long")) if unit == "ms" else F.timestamp_seconds(value)


def offset_join_label(ts: Column | str, grain: str) -> Column:
    """Text label joining a row to its time-shifted counterpart at week grain or coarser:
    ``yyyy-Www`` (weeks counted from the year's first Monday, or first Sunday for weeks
    starting Sunday), ``yyyy-MM``, ``yyyy-Qq`` or ``yyyy``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    yday = F.dayofyear(ts) - 1
    sunday0 = F.dayofweek(ts) - 1
    grain = GRAIN_ALIASES.get(grain, grain)
    if grain in ("P1W", "1969-12-29T00:00:00Z/P1W", "P1W/1970-01-04T00:00:00Z"):
        week = F.floor((yday + 7 - (sunday0 + 6) % 7) / 7)
    elif grain in ("1969-12-28T00:00:00Z/P1W", "P1W/1970-01-03T00:00:00Z"):
        week = F.floor((yday + 7 - sunday0) / 7)
    elif grain == "P1M":
        return F.date_format(ts, "yyyy-MM")
    elif grain in ("P3M", "P0.25Y"):
        return F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string"))
    elif grain == "P1Y":
        return F.year(ts).cast("string")
    else:
        raise ValueError(f"offset labels need week grain or coarser, not {grain!r}")
    return F.concat(F.year(ts).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))
