"""Queries over the small tables: SQL comparisons and held-out accuracy."""

import pytest

from farelens.llm import queries
from farelens.llm.toxicity import toxicity_scores
from tests.sql_compare import assert_same, duck


def _held_out(spark, sf, column):
    rows = spark.read.parquet(f"{sf}/labels.parquet").filter("crc32(cast(doc_id as string)) % 5 = 0").collect()
    return {r.doc_id: r[column] for r in rows}


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", [(queries.repeated_lines, queries.REPEATED_LINES_SQL), (queries.exact_copies, queries.EXACT_COPIES_SQL)])
def test_query_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), duck(folder), sql)


def test_quality_of_documents_not_trained_on(spark, sf):
    labels = _held_out(spark, sf, "quality")
    right = [r.predicted == labels[r.doc_id] for r in queries.document_quality(spark, sf).collect() if r.doc_id in labels]
    assert sum(right) >= 0.95 * len(right)


def test_toxicity_of_documents_not_trained_on(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    scores = toxicity_scores(spark.read.parquet(f"{sf}/documents.parquet"), labels.filter("crc32(cast(doc_id as string)) % 5 <> 0"))
    held = _held_out(spark, sf, "toxic")
    right = [r.toxic == (held[r.doc_id] == 1) for r in scores.collect() if r.doc_id in held]
    assert sum(right) >= 0.95 * len(right)


def test_good_documents_resemble_the_good_ones(spark, sf):
    labels = _held_out(spark, sf, "quality")
    rows = sorted((r.score, labels[r.doc_id]) for r in queries.corpus_likeness(spark, sf).collect() if r.doc_id in labels)
    good = sum(label for _, label in rows)
    ordered, seen = 0, 0
    for _, label in rows:
        seen += label
        ordered += 0 if label else seen
    assert ordered >= 0.95 * good * (len(rows) - good)


def test_batches_are_counted_in_tokens(spark, sf):
    tokens = {r.doc_id: r.n_tokens for r in queries.byte_bpe_round_trip(spark, sf).collect()}
    assert {r.doc_id: r.n_tokens for r in queries.training_batches(spark, sf).collect()} == tokens
