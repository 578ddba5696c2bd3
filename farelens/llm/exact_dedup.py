"""Exact copies of documents, found without sending a large group of copies to one task.

Copies are merged three times, each time comparing the full text beside its digest: among the
rows of one input partition, among the rows that share a digest and a salt, and among the
winners of all salts. A group holding a third of the table so reaches its last task as at most
one row for each salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.line_dedup import lower_ascii
from farelens.session import written


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are equal when they are identical after A-Z are lower-cased; of equal texts the row with
    the largest ``doc_id`` stays. Null counts as an empty text. ``text_sha256`` is the digest of
    the lower-cased text in UTF-8. Rows that repeat both ``doc_id`` and text are in one group and
    all carry ``kept`` when their id is the largest. A null ``doc_id`` never stays where another
    row of its group has an id. The job stops with an error, rather than merge them, should two
    different texts ever have one digest.
    """
    texts = docs.select(F.col("doc_id"), lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("content")) \
        .withColumn("text_sha256", F.sha2("content", 256))
    salted = texts.groupBy("text_sha256", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "content") \
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    winners = salted.groupBy("text_sha256", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    named = winners.groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("contents"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")) \
        .filter(F.assert_true(F.col("contents") == 1, "two different texts have the same digest").isNull())
    # Written first: Spark splits the join at a text with very many copies only if no aggregation is left to do in it.
    return texts.select("doc_id", "text_sha256").join(written(named, "distinct_texts"), "text_sha256").select(
        "doc_id", "keep_id", F.col("group_size").cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
