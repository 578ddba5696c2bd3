"""Row filters of the BI layer as Column predicates: comparisons with null markers, IN lists,
LIKE, time ranges, relative periods, row-level security, dashboard filters, IPv4 networks
and service ports.

Every filter is a plain predicate, so Catalyst pushes it into the Parquet scan where the
column allows it.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.temporal import time_bucket

NULL_MARKER = "<NULL>"
EMPTY_MARKER = "<empty string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _value(v):
    if v == NULL_MARKER:
        return None
    if v == EMPTY_MARKER:
        return ""
    return v


def compare(col: Column | str, op: str, value, kind: str | None = None) -> Column:
    """``== != > < >= <=``; equality with null means IS [NOT] NULL, ordering rejects null.

    With ``kind``, the column's type, the value is converted to it, never the column, so the filter still reaches
    the scan. A number compared with a timestamp or date counts milliseconds since 1970."""
    c, v = _col(col), _value(value)
    if v is not None and kind:
        millis = kind in ("timestamp", "date") and isinstance(v, (int, float))
        v = (F.timestamp_millis(F.lit(int(v))) if millis else F.lit(v)).cast(kind)
    if v is None:
        if op == "==":
            return c.isNull()
        if op == "!=":
            return c.isNotNull()
        raise ValueError(f"operator {op} cannot compare with null")
    ops = {"==": c == v, "!=": c != v, ">": c > v, "<": c < v, ">=": c >= v, "<=": c <= v}
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    return ops[op]


def is_in(col: Column | str, values: list, negate: bool = False) -> Column:
    """IN / NOT IN. A null member also admits null rows; negation then excludes them,
    keeping the other non-null rows."""
    if not values:
        raise ValueError("an IN filter needs at least one value")
    c = _col(col)
    vals = [_value(v) for v in values]
    non_null = [v for v in vals if v is not None]
    pred = c.isin(non_null) if non_null else F.lit(False)
    if len(non_null) < len(vals):
        pred = pred | c.isNull()
    return ~pred if negate else pred


def is_null(col: Column | str, negate: bool = False) -> Column:
    return _col(col).isNotNull() if negate else _col(col).isNull()


def is_boolean(col: Column | str, value: bool) -> Column:
    return _col(col).eqNullSafe(F.lit(value))


def like(col: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    c = _col(col).cast("string")
    return c.ilike(pattern) if ignore_case else c.like(pattern)


def time_range(col: Column | str, start=None, end=None, grain: str | None = None) -> Column:
    """``start <= t < end``; either bound may be omitted. With a ``grain`` the bucket that holds t is tested, so
    buckets are kept or left out whole."""
    c = time_bucket(_col(col), grain) if grain else _col(col)
    pred = F.lit(True)
    if start is not None:
        pred = pred & (c >= F.lit(start))
    if end is not None:
        pred = pred & (c < F.lit(end))
    return pred


def _add_months(d: dt.datetime, months: int) -> dt.datetime:
    import calendar
    y, m = divmod(d.month - 1 + months, 12)
    y, m = d.year + y, m + 1
    day = min(d.day, calendar.monthrange(y, m)[1])
    return d.replace(year=y, month=m, day=day)


UNIT_DAYS, UNIT_MONTHS = {"day": 1, "week": 7}, {"month": 1, "quarter": 3, "year": 12}


def _moved(at: dt.datetime, n: int, unit: str) -> dt.datetime:
    if unit in UNIT_DAYS:
        return at + dt.timedelta(days=n * UNIT_DAYS[unit])
    if unit in UNIT_MONTHS:
        return _add_months(at, n * UNIT_MONTHS[unit])
    raise ValueError(f"unknown unit {unit!r}")


def unit_start(at: dt.datetime, unit: str) -> dt.datetime:
    """Start of the calendar day, week (Monday), month, quarter or year that holds ``at``."""
    day = at.replace(hour=0, minute=0, second=0, microsecond=0)
    if unit in UNIT_DAYS:
        return day - dt.timedelta(days=day.weekday() if unit == "week" else 0)
    if unit not in UNIT_MONTHS:
        raise ValueError(f"unknown unit {unit!r}")
    months = UNIT_MONTHS[unit]
    return day.replace(day=1, month=(day.month - 1) // months * months + 1)


def relative_period(as_of: dt.datetime, n: int, unit: str, calendar: bool = False,
                    shift: dt.timedelta = dt.timedelta()) -> tuple[dt.datetime, dt.datetime]:
    """Bounds of a period relative to ``as_of``, start inclusive and end exclusive.

    Without ``calendar``: the last ``n`` units before ``as_of``, or the next ones after it for a
    negative ``n``. With it: the ``n``-th previous whole calendar unit (``n=1``: the previous week, month,
    quarter or year; 0: the current one; -1: the next). ``shift`` moves the period back in time.
    """
    unit = unit.rstrip("s")
    if calendar:
        start = unit_start(as_of, unit)
        bounds = _moved(start, -n, unit), _moved(start, 1 - n, unit)
    else:
        bounds = sorted((as_of, _moved(as_of, -n, unit)))
    return bounds[0] - shift, bounds[1] - shift


def sql_predicate(where: str) -> Column:
    """A free SQL predicate, parsed and optimised by Spark."""
    return F.expr(where)


# ---------------------------------------------------------------- row-level security

@dataclass
class RowPolicy:
    """A row-level security rule: a predicate, the roles it names, and an optional group key.

    A ``regular`` rule applies to users holding one of its roles; a ``base`` rule applies
    to everyone whose roles are not listed on it.
    """
    clause: str | Column
    roles: list[str] = field(default_factory=list)
    group_key: str | None = None
    kind: str = "regular"


def row_policy_predicate(rules: list[RowPolicy], user_roles: list[str]) -> Column:
    """OR within a group key, AND across groups and ungrouped rules; a null operand
    fails its rule."""
    roles = set(user_roles)
    active = []
    for r in rules:
        named = bool(roles & set(r.roles))
        if (r.kind == "regular" and named) or (r.kind == "base" and not named):
            active.append(r)
    groups: dict[str, list[Column]] = {}
    ungrouped: list[Column] = []
    for r in active:
        pred = F.coalesce(r.clause if isinstance(r.clause, Column) else F.expr(r.clause), F.lit(False))
        if r.group_key:
            groups.setdefault(r.group_key, []).append(pred)
        else:
            ungrouped.append(pred)
    out = F.lit(True)
    for preds in groups.values():
        any_of = preds[0]
        for p in preds[1:]:
            any_of = any_of | p
        out = out & any_of
    for p in ungrouped:
        out = out & p
    return out


def apply_row_policies(df: DataFrame, rules: list[RowPolicy], user_roles: list[str]) -> DataFrame:
    return df.filter(row_policy_predicate(rules, user_roles))


# ------------------------------------------------------------------ dashboard filters

@dataclass
class SharedFilter:
    column: str
    op: str
    value: object


def shared_filter_predicate(df: DataFrame, filters: list[SharedFilter]) -> tuple[Column, list[str]]:
    """Predicate of the filters that apply to ``df`` and the sorted names of the filter
    columns the dataset lacks (those filters are skipped)."""
    pred = F.lit(True)
    skipped = []
    for f in filters:
        if f.column not in df.columns:
            skipped.append(f.column)
            continue
        if f.op.upper() in ("IN", "NOT IN"):
            p = is_in(f.column, list(f.value), negate=f.op.upper() == "NOT IN")
        else:
            p = compare(f.column, f.op, f.value)
        pred = pred & F.coalesce(p, F.lit(False))
    return pred, sorted(set(skipped))


def apply_shared_filters(frames: dict[str, DataFrame], filters: list[SharedFilter]) -> tuple[dict[str, DataFrame], dict[str, list[str]]]:
    """Apply one set of dashboard filters to several datasets. Returns the filtered frames
    and, per dataset, the filter columns it lacks (those filters were skipped)."""
    out, skipped = {}, {}
    for name, df in frames.items():
        pred, missing = shared_filter_predicate(df, filters)
        out[name] = df.filter(pred)
        skipped[name] = missing
    return out, skipped


# --------------------------------------------------------------------- IPv4 networks

def network_ranges(networks: list[str]) -> list[tuple[int, int]]:
    """Inclusive numeric ranges of addresses and CIDR networks."""
    out = []
    for n in networks:
        net = ipaddress.ip_network(n.strip(), strict=False)
        out.append((int(net.network_address), int(net.broadcast_address)))
    return out


def in_networks(col: Column | str, networks: list[str], negate: bool = False) -> Column:
    """Address in any of the networks; the negation is its complement among non-null
    addresses."""
    c = _col(col)
    pred = F.lit(False)
    for lo, hi in network_ranges(networks):
        pred = pred | c.between(lo, hi)
    return (c.isNotNull() & ~pred) if negate else pred


def compare_network(col: Column | str, op: str, network: str) -> Column:
    """``>``/``>=`` compare with the network's last address, ``<``/``<=`` with its first."""
    (lo, hi), = network_ranges([network])
    c = _col(col)
    return {">": c > hi, ">=": c >= hi, "<": c < lo, "<=": c <= lo,
            "==": c.between(lo, hi), "!=": ~c.between(lo, hi)}[op]


# --------------------------------------------------------------------- service ports

# Well-known service names and their ports, as offered by port filters.
SERVICE_PORTS = {
    "http": [80], "https": [443], "ftp": [20, 21], "ssh": [22], "telnet": [23], "smtp": [25],
    "dns": [53], "pop3": [110], "imap": [143], "ldap": [389], "smtps": [465], "imaps": [993],
    "pop3s": [995], "mysql": [3306], "postgresql": [5432], "rdp": [3389], "kerberos": [88],
    "ntp": [123], "snmp": [161], "snmptrap": [162], "bgp": [179], "irc": [194], "netbios": [137, 138, 139],
    "ftps": [989, 990], "telnets": [992], "submissions": [465], "kerberos-adm": [749], "nntp": [119], "nntps": [563],
    "ldaps": [636], "imap2": [143], "remote desktop": [3389], "ctf": [84], "pdap": [344], "sql server": [1433], "oracle": [1521], "nfs": [2049], "redis": [6379],
}


def _ports(value) -> list[int]:
    if isinstance(value, int):
        if not 1 <= value <= 65535:
            raise ValueError(f"port out of range: {value}")
        return [value]
    text = str(value).strip().lower()
    if text.isdigit():
        return _ports(int(text))
    if text not in SERVICE_PORTS:
        raise ValueError(f"unknown service {value!r}")
    return SERVICE_PORTS[text]


def port_predicate(col: Column | str, op: str, values) -> Column:
    """Ports given as numbers or service names. IN tests membership; ``>``/``>=`` use a
    service's lowest port and ``<``/``<=`` its highest."""
    c = _col(col)
    if op.upper() in ("IN", "NOT IN"):
        ports = sorted({p for v in values for p in _ports(v)})
        pred = c.isin(ports)
        return ~pred if op.upper() == "NOT IN" else pred
    ports = _ports(values)
    if op in (">", ">="):
        bound = min(ports)
    elif op in ("<", "<="):
        bound = max(ports)
    elif op == "==":
        return c.isin(ports)
    elif op == "!=":
        return ~c.isin(ports)
    else:
        raise ValueError(f"unknown port operator {op!r}")
    return {">": c > bound, ">=": c >= bound, "<": c < bound, "<=": c <= bound}[op]


# ----------------------------------------------------------------- drill to detail

def drill_detail(df: DataFrame, predicate: Column, order: list[Column], page: int, per_page: int) -> DataFrame:
    """The rows behind a chart cell, one page at a time (pages start at 1), each with the
    total number of matches. The page is a top-k over the sort keys, not a full sort."""
    if page < 1:
        raise ValueError("pages start at 1")
    matches = df.filter(predicate)
    total = matches.agg(F.count(F.lit(1))).scalar()
    return matches.orderBy(*order).offset((page - 1) * per_page).limit(per_page) \
        .withColumn("total_count", total)
