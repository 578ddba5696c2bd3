"""Prepare a corpus for training: filter, deduplicate three ways, and pack into batches.

Every stage takes ``(spark, docs, folder)`` and works on all the documents that the stage before
it kept. ``folder`` holds the tables ``documents`` and ``labels`` as Parquet. All stages but the
last return the columns of ``documents``. Nulls count as empty texts, which no stage but the packing
changes or drops; texts of any length are read whole. Of repeated rows one stays after the stage for near
copies, unless they are empty. An empty table stays empty. Extra columns are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.byte_bpe import named_vocabulary, token_counts
from farelens.llm.line_dedup import drop_repeated_lines
from farelens.llm.near_duplicates import near_duplicates
from farelens.llm.packing import pack
from farelens.llm.shared_passages import drop_shared_passages
from farelens.llm.toxicity import toxicity_scores
from farelens.session import written


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` (where there is one) counting the changed text."""
    return changed.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``; a document without an id stays."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    scores = toxicity_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, scores.filter("toxic"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without lines that many documents share."""
    return _like(docs, drop_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return _without(docs, near_duplicates(docs).filter("not kept"))


def drop_common_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without passages that an earlier one holds."""
    return _like(docs, drop_shared_passages(docs))


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The batch and place of every document, by its length in tokens; texts stay in the input of this stage."""
    return pack(token_counts(docs, named_vocabulary()), F.col("n_tokens"))


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_common_lines), ("near duplicates", drop_near_copies),
          ("shared passages", drop_common_passages), ("packing", pack_batches)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written to shared storage before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
