"""Remove lines that many documents share, keeping each in one document.

Only line hashes travel: they are range-partitioned, sorted inside a partition by document and
position, and streamed to find the first occurrences. What comes back to a document is a small
bitmap of the lines that go, not text. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import written

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z; letters outside ASCII stay as they are."""
    return F.translate(text, UPPER, LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, salts: int = 32) -> DataFrame:
    """Bitmaps of the lines to drop, one row for each document that loses any.

    Columns: ``doc_id``, ``text_hash`` (both name the row), ``n_dropped`` and ``dropped``, a map
    from word number to 64 bits; bit ``i % 64`` of word ``i / 64`` stands for line ``i``. Words
    without a dropped line are left out, which keeps the map short. A line held by a large part
    of all documents is spread over ``salts`` ranges, whose first occurrences are then merged.
    """
    text = F.col("text")
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(_lines(text)).alias("line", "text")) \
        .filter(F.length("text") >= min_chars) \
        .select("doc_id", "text_hash", "line", F.btrim(lower_ascii(text), F.lit(SPACE)).alias("key")) \
        .filter(F.length("key") >= min_chars) \
        .select("doc_id", "text_hash", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    lines = written(lines, "lines").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
    run = Window.partitionBy("h1", "h2", "salt").orderBy(F.desc("doc_id"), "line")
    seen = F.lag(F.struct("doc_id")).over(run)
    first = lines.repartitionByRange("h1", "h2", "salt") \
        .withColumn("first", seen.isNull() | ~seen["doc_id"].eqNullSafe(F.col("doc_id"))).filter("first")
    # Written first: Spark splits the join at a very common line only if no aggregation is left to do in it.
    common = written(first.groupBy("h1", "h2").agg(F.max("doc_id").alias("keeper"), F.count(F.lit(1)).alias("n_docs"))
                     .filter(F.col("n_docs") >= min_docs).drop("n_docs"), "common_lines")
    gone = lines.join(common, ["h1", "h2"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    word = F.floor(F.col("line") / 64).cast("int").alias("word")
    bits = gone.groupBy("doc_id", "text_hash", word).agg(
        F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
    return bits.groupBy("doc_id", "text_hash").agg(
        F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with ``text`` shortened, plus ``n_lines`` (before) and ``n_dropped``.

    Lines end at ``\\n``. Two lines are the same when they are equal after white space is stripped
    at both ends and A-Z are lower-cased. A line of at least ``min_chars`` characters found in at
    least ``min_docs`` documents loses all its occurrences but those in the document with the
    largest ``doc_id`` that holds it; other lines stay as they were, in order.

    A null or empty text is one empty line and comes back as an empty text. Rows that repeat a
    ``doc_id`` count as one document; a null ``doc_id`` counts as one document too, the smallest.
    All columns of ``docs`` are returned; they may not be called ``n_lines`` or ``n_dropped``
    unless the caller wants those replaced.
    """
    found = repeated_lines(docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")), min_chars, min_docs) \
        .select(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash"), F.col("n_dropped").alias("__gone"), "dropped") \
        .withColumnRenamed("dropped", "__bits")
    joined = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit(""))) \
        .join(found, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__hash")), "left")

    def stays(line: Column, i: Column) -> Column:
        return F.coalesce(F.getbit(F.element_at("__bits", F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0

    lines = _lines(F.col("text"))
    return joined.withColumns({
        "n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce("__gone", F.lit(0)).cast("long"),
        "text": F.when(F.col("__bits").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))}) \
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
