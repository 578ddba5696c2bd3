"""The text operators applied to whole tables of a folder, with production parameters.

Each query takes ``(spark, folder)``, where ``folder`` holds the tables as ``<name>.parquet``, and
returns one row for each document (or query vector and rank), identified by its integer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import byte_bpe, exact_dedup, language_models, line_dedup, near_duplicates, nearest, packing, quality, \
    shared_passages, spelling_variants, toxicity, vector_codes, web_archives
from farelens.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """One document in five, chosen by its id, is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped because many documents hold them, digest of what stays."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays, the number of copies, whether it is this one, digest."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids, digest of the text decoded from them. The
    vocabulary is read from the folder in the environment variable TOKENIZER_DIR."""
    return byte_bpe.encoding_digests(_table(spark, folder, "documents"), byte_bpe.named_vocabulary())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every vector whose id is divisible by 50."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", nearest.scaled_vector(F.col("embedding")).alias("vector"), (F.col("vec_id") % 50 == 0).alias("is_query"))
    return nearest.top_matches(vectors, 5)


def corpus_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much more it resembles the documents labelled good than the whole corpus."""
    good = _table(spark, folder, "labels").filter((F.col("quality") == 1) & ~_held_out())
    return language_models.cross_entropy_difference(_table(spark, folder, "documents"), good)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: probability of toxicity, the decision, and the probability of each category."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes removed because a smaller document holds the passage, digest of the rest."""
    return shared_passages.drop_shared_passages(_table(spark, folder, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was kept out of training, its quality score and the prediction."""
    labels = _table(spark, folder, "labels").filter(~_held_out()).select("doc_id", "quality")
    return quality.quality_scores(_table(spark, folder, "documents").select("doc_id", "text"), labels) \
        .select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of four-word shingles and its group of near copies."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its length in tokens, length bucket, batch, place in the batch and padding."""
    return packing.pack(byte_bpe.token_counts(_table(spark, folder, "documents"), byte_bpe.named_vocabulary()), F.col("n_tokens"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: its payload's size and digest, and the page
    that holds the payload where it isn't repeated."""
    path = scratch_path(spark, "web_archives")
    web_archives.write_archives(_table(spark, folder, "pages"), path)
    return web_archives.archived_pages(spark, path).drop("url")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codes, with the error this makes for it and for its label."""
    return vector_codes.vector_codes(_table(spark, folder, "embeddings"))


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents seen three times or more, with the frequent word it is a variant of."""
    runs = spelling_variants.noisy_runs(_table(spark, folder, "documents"))
    return spelling_variants.spelling_variants(spelling_variants.frequent_words(runs))


REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
    SELECT keyed.*, keeper IS NOT NULL AND keeper <> doc_id AS gone FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""

EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY content)
"""
