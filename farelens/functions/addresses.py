"""IPv4 and IPv6 addresses as text: one form for every spelling, and the most specific network of each."""

from __future__ import annotations

import ipaddress
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import named
from farelens.session import written

OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
DOTTED = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}"


def address_bits(text: Column) -> Column:
    """An address as ``4:`` and 32 or ``6:`` and 128 binary digits, equal for every valid spelling: letters of
    either case, leading zeros, ``::`` for any run of zero groups, and a dotted end in IPv6. Null for
    other text. An IPv4 address written as IPv6 stays an IPv6 address."""
    def dotted(start: str) -> Column:
        parts = [F.lpad(F.conv(F.regexp_extract(text, rf"{start}{DOTTED}$", i), 10, 2), 8, "0") for i in range(1, 5)]
        return F.concat(*parts)

    def groups(half: Column) -> Column:
        return F.when((half == "") | half.isNull(), F.array().cast("array<string>")).otherwise(F.split(half, ":"))

    def whole(halves: Column) -> Column:
        front, back = groups(F.get(halves, F.lit(0))), groups(F.get(halves, F.lit(1)))
        missing = 8 - F.size(front) - F.size(back)
        complete = ((F.size(halves) == 2) & (missing > 0)) | ((F.size(halves) == 1) & (missing == 0))
        return F.when(complete, F.concat(front, F.array_repeat(F.lit("0"), missing), back))

    def digits(groups: Column) -> Column:
        return F.when(F.forall(groups, lambda g: g.rlike("^[0-9A-Fa-f]{1,4}$")),
                      F.array_join(F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), ""))

    def as_groups(four: Column) -> Column:
        first, second = (F.conv(F.substr(four, F.lit(i), F.lit(16)), 2, 16) for i in (1, 17))
        return F.concat(F.regexp_extract(text, r"^(.*:)[^:]*$", 1), first, F.lit(":"), second)

    ends = F.when(text.rlike(f":{DOTTED}$"), named(dotted(":"), as_groups)).otherwise(text)
    six = named(named(F.split(ends, "::"), whole), digits)
    return F.when(text.rlike(f"^{DOTTED}$"), F.concat(F.lit("4:"), dotted("^"))).when(text.contains(":"), F.concat(F.lit("6:"), six))


def network_prefix(text: Column) -> Column:
    """The fixed part of a network such as ``10.0.0.0/8``, in the form of ``address_bits``; a single address is a
    network of its own, and bits beyond the prefix don't matter. Null for other text."""
    def fixed(bits: Column) -> Column:
        return F.when(text.contains("/"), F.regexp_extract(text, r"^[^/]+/(\d{1,3})$", 1).try_cast("int")).otherwise(F.length(bits) - 2)

    return named(address_bits(F.substring_index(text, "/", 1)), lambda bits: F.when(
        fixed(bits) <= F.length(bits) - 2, F.substr(bits, F.lit(1), fixed(bits) + 2)))


def in_text_networks(address: Column, networks: list[str]) -> Column:
    """Whether an address, as text, lies in any of the networks; null for text that is no address."""
    bits = address_bits(address)
    known = [F.startswith(bits, network_prefix(F.lit(str(ipaddress.ip_network(n, strict=False))))) for n in networks]
    return F.when(bits.isNotNull(), reduce(lambda a, b: a | b, known, F.lit(False)))


def most_specific_network(addresses: DataFrame, address: str, networks: DataFrame, network: str) -> DataFrame:
    """``addresses`` with the column ``network``: the smallest of the networks that hold the address, null where none
    does. Of networks with equal addresses, the first in text order counts.

    One equi-join for each prefix length in use, of which there are at most 162; the longest that matches wins."""
    known = written(networks.select(network, network_prefix(F.col(network)).alias("prefix")).filter("prefix is not null")
                    .groupBy("prefix").agg(F.min(network).alias("found")), "networks")
    lengths = sorted((r.n for r in known.select(F.length("prefix").alias("n")).distinct().collect()), reverse=True)
    out = addresses.withColumn("bits", address_bits(F.col(address)))
    names = []
    for n in lengths:
        names.append(f"network_{n}")
        of_length = known.filter(F.length("prefix") == n).select(F.col("prefix").alias(f"prefix_{n}"), F.col("found").alias(names[-1]))
        out = out.join(of_length, F.substring("bits", 1, n) == F.col(f"prefix_{n}"), "left").drop(f"prefix_{n}")
    best = F.coalesce(*names) if names else F.lit(None).cast("string")
    return out.withColumn(network, best).drop("bits", *names)
