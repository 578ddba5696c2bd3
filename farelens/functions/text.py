"""Text column functions: stable hash buckets, spreadsheet-safe cells, network addresses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = "0123456789abcdef"


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row. Functions on arrays would otherwise compute an
    expression again at each place that mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(value: Column | str, buckets: int = 10_000) -> Column:
    """SHA-256 of the UTF-8 text read as one unsigned big-endian integer, modulo ``buckets``.

    A null is hashed as the text ``None``. The 256-bit number never materialises: the hex
    digest is folded digit by digit, ``acc = (acc * 16 + digit) % buckets``.
    """
    text = F.coalesce(_col(value).cast("string"), F.lit("None"))
    digits = F.transform(F.split(F.sha2(text, 256), ""), lambda d: F.instr(F.lit(HEX_DIGITS), d) - 1)
    return F.aggregate(digits, F.lit(0).cast("long"),
                       lambda acc, d: (acc * 16 + d) % buckets).cast("int")


# A cell needs escaping when it starts with one of these characters, possibly after
# leading white space or two double quotes: - @ + | = %
_UNSAFE_START = r'^(""|\s+)?[-@+|=%]'
_NEGATIVE_NUMBER = r"^-[0-9.]+$"


def spreadsheet_safe(value: Column | str) -> Column:
    """Neutralise formula injection: prefix a quote and escape pipes in unsafe cells;
    negative numbers and nulls stay as they are."""
    v = _col(value)
    unsafe = v.rlike(_UNSAFE_START) & ~v.rlike(_NEGATIVE_NUMBER)
    return F.when(unsafe, F.concat(F.lit("'"), F.regexp_replace(v, r"\|", r"\\|"))).otherwise(v)


def spreadsheet_safe_text(value: str) -> str:
    """The same escaping for one Python string (used for header labels)."""
    import re
    if re.match(_UNSAFE_START, value) and not re.match(_NEGATIVE_NUMBER, value):
        return "'" + value.replace("|", "\\|")
    return value


def ipv4_text(ip: Column | str) -> Column:
    """Dotted form of an IPv4 address held as an unsigned 32-bit number."""
    ip = _col(ip).cast("long")
    return F.concat_ws(".", *[F.shiftright(ip, s).bitwiseAND(F.lit(255)).cast("string")
                              for s in (24, 16, 8, 0)])


def ipv4_number(text: Column | str) -> Column:
    """Dotted IPv4 text to its unsigned 32-bit number; null for anything else."""
    t = _col(text)
    pattern = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
    parts = [F.regexp_extract(t, pattern, i).cast("long") for i in range(1, 5)]
    ok = t.rlike(pattern)
    for p in parts:
        ok = ok & (p <= 255)
    return F.when(ok, parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3])
