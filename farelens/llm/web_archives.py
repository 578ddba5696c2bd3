"""Write web pages as WARC archives and read archives of any size in parallel.

A task that starts reading in the middle of an archive can't tell a record from a payload that
quotes one. So every task reports each place where a record might start, with the place where it would
end. Pointer jumping from the start of each archive then finds the places that a reader going
from record to record would reach; every other one lies inside a payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.session import written

CRLF = "\r\n"
#: Comes before every record but an archive's first; no header line can start like this.
BREAK = "\nWARC/1."
#: Bytes of an archive whose candidates one task follows.
STRETCH = 1 << 26
_BODY = re.compile(rb"\r?\n\r?\n")
_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r?$")


def _lines(**headers: Column | str) -> Column:
    """WARC header lines, without those whose value is null."""
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), F.lit(value) if isinstance(value, str) else value, F.lit(CRLF))
             for name, value in headers.items()]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def _one_line(text: Column) -> Column:
    """``text`` with white space as in a URL, so it can't end a header line."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"%{ord(c):02X}")), " \t\r\n", text)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 100) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) into the new folder ``path``.

    A payload is the page's text in UTF-8; null is an empty one. Of pages with equal payloads of at
    least ``min_bytes`` bytes, judged by their SHA-256, the one with the smallest ``page_id`` is a
    response, and the others are revisits that refer to it and leave the payload out. Rows that repeat this
    id and payload are all responses. A row without an id becomes a response and is never referred to.
    A null ``url`` gives a record without target. ``date`` is the capture time of all records.
    """
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), _one_line(F.col("url").cast("string")).alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")) \
        .withColumn("size", F.octet_length("html")).withColumn("digest", F.sha2("html", 256))
    shared = page.filter((F.col("size") >= min_bytes) & F.col("page_id").isNotNull()).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    page = page.join(written(shared, "shared_payloads"), "digest", "left")
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    block = F.concat(F.lit("HTTP/1.1 200 OK" + CRLF), _lines(Content_Type="text/html; charset=utf-8", Content_Length=F.col("size").cast("string")),
                     F.lit(CRLF), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    head = F.concat(F.lit("WARC/1.1" + CRLF), _lines(
        WARC_Type=F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), WARC_Date=date,
        WARC_Record_ID=F.format_string("<urn:page:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit(""))),
        WARC_Target_URI=F.col("url"), WARC_Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        WARC_Refers_To=F.when(revisit, F.format_string("<urn:page:%d>", "first")),
        WARC_Profile=F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        Content_Type="application/http; msgtype=response", Content_Length=F.octet_length("block").cast("string")))
    page.withColumn("block", block).select(F.concat(head, F.lit(CRLF), "block", F.lit(CRLF))) \
        .write.option("lineSep", CRLF).text(path)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the bytes of each split, and read how long the record is that a piece may start."""
    split, place = None, 0
    for batch in batches:
        rows = []
        for file, start, piece in zip(batch.column("file").to_pylist(), batch.column("split").to_pylist(), batch.column("piece")):
            text = piece.as_buffer()
            if split != (file, start):
                split, place = (file, start), 0
            body = _BODY.search(text)
            length = _LENGTH.search(text, 0, body.end()) if body else None
            rows.append((place, text.size, body.end() if length else None, int(length[1]) if length else None))
            place += text.size + len(BREAK)
        numbers = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 4)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *numbers], [*batch.schema.names, "place", "size", "body", "length"])


def _archive_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text from each possible start of a record to the next: ``file``, its length ``file_size``, the
    piece's place ``at``, ``piece`` and its ``size`` and, if it reads like a record, where in the piece its
    ``body`` starts, the ``length`` of that, and the place ``to`` of the record after it."""
    text = spark.read.option("lineSep", BREAK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("piece"))
    pieces = written(text.mapInArrow(_pieces, "file string, file_size long, split long, piece binary, place long, size long, "
                                              "body long, length long"), "archive_pieces", "zstd")
    splits = pieces.groupBy("file", "split").agg(F.sum(F.col("size") + len(BREAK)).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = written(splits.select("file", "split", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base")), "split_places")
    place = F.col("base") + F.col("place")
    return pieces.join(bases, ["file", "split"]).select(
        "file", "file_size", F.when(place == 0, 0).otherwise(place - len(BREAK) + 1).alias("at"), "size", "piece", "body", "length",
        (place + F.col("body") + F.col("length") + 2 * len(CRLF)).alias("to"))


def _steps(at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """For each place in the sorted ``at``, the position of its ``to`` there, or its own where it isn't."""
    found = np.minimum(np.searchsorted(at, to), len(at) - 1)
    return np.where(at[found] == to, found, np.arange(len(at)))


def _way_out(stretch: pd.DataFrame) -> pd.DataFrame:
    """Where each candidate of a stretch leads when followed to the stretch's end."""
    stretch = stretch.sort_values("at")
    step = _steps(stretch["at"].to_numpy(), stretch["to"].to_numpy())
    while (step[step] != step).any():
        step = step[step]
    return stretch.assign(to=stretch["to"].to_numpy()[step])


def _passed_over(stretch: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    """Candidates of a stretch that no way from one of its entries comes by."""
    stretch = stretch.sort_values("at")
    at = stretch["at"].to_numpy()
    step, reached = _steps(at, stretch["to"].to_numpy()), np.isin(at, entries["at"])
    while len(at) and not reached[step[reached]].all() or (step[step] != step).any():
        reached[step[reached]] = True
        step = step[step]
    return stretch[~reached][["file", "at"]]


def _reached(links: DataFrame) -> DataFrame:
    """``file`` and ``at`` of every place on the way from the start of each file, by pointer jumping:
    each round doubles the length of the jumps, and with it the reach."""
    reached = links.filter("at = 0").select("file", "at")
    while not links.isEmpty():
        ahead = reached.join(links, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = written(reached.unionByName(ahead).distinct(), "reached_places")
        onward = links.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        links = written(links.join(onward, ["file", "to"]).select("file", "at", F.col("further").alias("to")), "jumps")
    return reached


def _quoted(pieces: DataFrame) -> DataFrame:
    """``file`` and ``at`` of the pieces that start inside a record. Fails if an archive is damaged."""
    candidates = pieces.select("file", "at", F.coalesce("to", F.lit(-1)).alias("to"), F.floor(F.col("at") / STRETCH).alias("stretch"))
    ways = written(candidates.groupBy("file", "stretch").applyInPandas(_way_out, candidates.schema), "ways_out").drop("stretch")
    entries = ways.select("file", F.col("to").alias("at")).distinct()
    reached = _reached(ways.join(entries, ["file", "at"], "left_semi").unionByName(ways.filter("at = 0")).distinct())
    ends = pieces.select("file", F.col("file_size").alias("at")).distinct()
    lost = reached.join(candidates, ["file", "at"], "left_anti").join(ends, ["file", "at"], "left_anti").first()
    if lost:
        raise ValueError(f"{lost.file} is damaged: the record that ends at byte {lost.at} isn't followed by another")
    placed = reached.withColumn("stretch", F.floor(F.col("at") / STRETCH))
    return written(candidates.groupBy("file", "stretch").cogroup(placed.groupBy("file", "stretch"))
                   .applyInPandas(_passed_over, "file string, at long"), "quoted")


def _joined(cut: DataFrame, inside: DataFrame) -> DataFrame:
    """Records whose payload holds pieces of its own, put together again."""
    stretches = F.sequence(F.floor(F.col("at") / STRETCH), F.floor(F.col("to") / STRETCH))
    spans = cut.select("file", F.col("at").alias("start"), "to", F.explode(stretches).alias("stretch"))
    held = inside.select("file", "at", "piece", F.floor(F.col("at") / STRETCH).alias("stretch")).join(spans, ["file", "stretch"]) \
        .filter("at > start and at < to").select("file", F.col("start").alias("record"), "at", "piece")
    parts = cut.select("file", F.col("at").alias("record"), "at", "piece").unionByName(held).groupBy("file", "record") \
        .agg(F.array_sort(F.collect_list(F.struct("at", F.col("piece").cast("string").alias("piece")))).alias("parts"))
    text = F.array_join(F.col("parts.piece"), BREAK).cast("binary")
    return cut.drop("piece").join(parts.select("file", F.col("record").alias("at"), text.alias("piece")), ["file", "at"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed WARC files in ``path``, in any number of tasks for each file.

    Columns: ``file``, ``at`` (the record's first byte), ``type``, ``record_id``, ``uri``, ``refers_to``, ``digest`` (as the
    header states it; null without one), ``stated_bytes`` (the payload's length by its HTTP header) and
    ``payload``, binary: the body of an HTTP message, or the whole block of another record. It is null for
    a revisit. Payloads may quote records, whole archives too. A record and its payload need to fit into
    a row (2 GB). A file that breaks off, or has other bytes between its records, stops the job.
    """
    pieces = _archive_pieces(spark, path)
    quoted = _quoted(pieces)
    records = pieces.join(quoted, ["file", "at"], "left_anti")
    whole = F.col("body") + F.col("length") <= F.col("size")
    cut = records.filter(~whole)
    records = records.filter(whole)
    if not cut.isEmpty():
        records = records.unionByName(_joined(cut, pieces.join(quoted, ["file", "at"], "left_semi")))
    head = F.substring("piece", F.lit(1), F.col("body").cast("int")).cast("string")
    block = F.substring("piece", (F.col("body") + 1).cast("int"), F.col("length").cast("int"))

    def field(text: Column, name: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))

    message = F.substring_index("text", 2 * CRLF, 1)
    is_http = F.lower(field(F.col("head"), "content-type")).startswith("application/http")
    body = F.when(is_http, F.substring("block", (F.octet_length(message) + 2 * len(CRLF) + 1).cast("int"), F.col("length").cast("int"))) \
        .otherwise(F.col("block"))
    kind = field(F.col("head"), "warc-type")
    return records.select("file", "at", "length", head.alias("head"), block.alias("block"), block.cast("string").alias("text")).select(
        "file", "at", kind.alias("type"), field(F.col("head"), "warc-record-id").alias("record_id"),
        field(F.col("head"), "warc-target-uri").alias("uri"), field(F.col("head"), "warc-refers-to").alias("refers_to"),
        field(F.col("head"), "warc-payload-digest").alias("digest"),
        F.when(is_http, field(message, "content-length").cast("long")).alias("stated_bytes"),
        F.when(kind != "revisit", body).alias("payload"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages written by ``write_archives``, read back: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``
    (hex SHA-256), ``record_type`` and ``refers_to``. Length and digest are taken from the payload itself,
    those of a revisit from its headers."""
    def number(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), F.col("uri").alias("url"),
        F.coalesce(F.octet_length("payload").cast("long"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_extract("digest", "^sha256:(.*)$", 1)).alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
