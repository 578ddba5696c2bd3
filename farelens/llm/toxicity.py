"""Toxic documents, found by a chain of linear classifiers.

One category after another is predicted: toxicity in each language that the labels cover, then
toxicity as such. Each model also reads the probabilities of the categories before it. While
training these come from models that did not see the row (out-of-fold), so later links learn
how far earlier ones can be trusted. Features are whole words, their first letters, which inflected
forms of an insult share, and pairs of neighbouring letters outside ASCII, as many scripts have no
spaces between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.logistic import Marks, fit, sigmoid
from farelens.llm.text_arrays import LETTERS, blocks, lower_ascii, span_hashes, text_bytes, words
from farelens.session import written

CELLS = 1 << 20
STEM_BYTES = 5
FEATURES = 1000


def _stems(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, cell) of the words, word beginnings and letter pairs in each text."""
    data, bounds = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, text = words(data, bounds, LETTERS)
    letters = np.flatnonzero(data >= 0xC0)                      # first bytes of characters outside ASCII
    word = np.searchsorted(starts, letters, "right") - 1
    after = np.append(np.flatnonzero((data & 0xC0) != 0x80), [len(data)] * 2)
    pair_ends = np.minimum(after[np.searchsorted(after, letters) + 2], ends[word])
    spans = [(starts, ends, text), (starts, np.minimum(ends, starts + STEM_BYTES), text), (letters, pair_ends, text[word])]
    first, last, text = (np.concatenate(x) for x in zip(*spans))
    cell = span_hashes(data, first, last) % np.uint64(CELLS)
    both = np.unique(text * CELLS + cell.astype(np.int64))
    return both // CELLS, both % CELLS


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        text, cell = _stems(block.column("text"))
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=block.num_rows))])
        cells = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cell, pa.int32()))
        yield pa.RecordBatch.from_arrays([block.column("toxic"), block.column("lang"), cells], ["toxic", "lang", "cells"])


def _telling(seen: np.ndarray, positive: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
    """The cells that differ most between the two kinds, by the chi-squared statistic of the number of rows
    and of positive rows that have them."""
    expected = seen * (y.sum() / max(len(y), 1))
    chi = np.where(seen >= 3, (positive - expected) ** 2 / np.maximum(expected * (1 - seen / max(len(y), 1)), 1e-9), 0)
    return np.sort(np.argsort(-chi, kind="stable")[:most][chi[np.argsort(-chi, kind="stable")[:most]] > 0])


def train_chain(row: np.ndarray, column: np.ndarray, rows: int, categories: dict[str, np.ndarray], penalty: float = 2e-3, folds: int = 3,
                features: int = FEATURES) -> list[tuple[str, np.ndarray, np.ndarray, np.ndarray, float]]:
    """``row`` and ``column`` say which of ``rows`` examples has which cell. For each category its name, cells, their weights, the weights of earlier probabilities and the intercept."""
    fold, earlier, chain = np.arange(rows) % folds, np.zeros((rows, 0)), []
    for name, y in categories.items():
        chosen = _telling(np.bincount(column, minlength=CELLS), np.bincount(column, y[row], CELLS), y, features)
        number = np.full(CELLS, -1)
        number[chosen] = np.arange(len(chosen))
        kept = number[column] >= 0
        x = Marks(row[kept], number[column[kept]], rows, len(chosen), earlier)
        weights, bias = fit(x, y, penalty)
        chain.append((name, chosen, weights[:len(chosen)], weights[len(chosen):], bias))
        unseen = np.zeros(rows)
        for k in range(folds if len(chain) < len(categories) else 0):
            w, b = fit(x.only(fold != k), y[fold != k], penalty)
            unseen[fold == k] = sigmoid(x.only(fold == k).scores(w) + b)
        earlier = np.column_stack([earlier, unseen])
    return chain


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.4, train_rows: int = 5_000,
                    languages: int = 8) -> DataFrame:
    """``doc_id``, ``toxicity`` (0 to 1), ``toxic`` (``toxicity >= threshold``) and ``categories``, a map
    from each category to its probability, for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); rows with a null in either are ignored. At most
    ``train_rows`` documents of each kind, picked by a hash of their id, train the chain; every
    document is scored on its whole text. The ``languages`` with the most toxic labels are
    categories of their own. Null and empty texts have no features and get the chain's base rate.
    With no labels of one kind nothing is toxic. Repeated rows get equal scores.
    """
    marked = labels.select(F.col("doc_id").alias("__id"), F.col("toxic").cast("int").alias("toxic")) \
        .filter("__id is not null and toxic in (0, 1)").distinct()
    sample = marked.filter("toxic = 1").orderBy(F.xxhash64("__id")).limit(train_rows) \
        .unionByName(marked.filter("toxic = 0").orderBy(F.xxhash64("__id")).limit(train_rows))
    train = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(F.broadcast(sample), F.col("doc_id") == F.col("__id")) \
        .select("toxic", "lang", F.col("text").cast("string").alias("text")) \
        .mapInArrow(_training_rows, "toxic int, lang string, cells array<int>")
    train = written(train, "training_rows")
    known = train.select("toxic", "lang").toPandas()
    common = known["lang"][known["toxic"] == 1].value_counts().head(languages)
    langs = sorted(common[common >= 10].index)
    is_toxic = F.col("toxic") == 1
    columns = {f"toxic_{lang}": is_toxic & (F.col("lang") == lang) for lang in langs} | {"toxic": is_toxic}
    known = known.assign(**{f"toxic_{lang}": known["toxic"] * (known["lang"] == lang) for lang in langs})
    train = _with_telling_cells(train, columns, known).toArrow()
    toxic, lang = train["toxic"].to_numpy().astype(float), train["lang"].to_numpy()
    cells = train["cells"].combine_chunks()
    row = np.repeat(np.arange(len(toxic), dtype=np.int32), cells.value_lengths().to_numpy(zero_copy_only=False))
    categories = {f"toxic_{own}": toxic * (lang == own) for own in langs}
    chain = train_chain(row, cells.flatten().to_numpy(), len(toxic), categories | {"toxic": toxic})
    return _scored(docs, chain, threshold if toxic.any() and not toxic.all() else 2.0)


def _with_telling_cells(train: DataFrame, categories: dict[str, Column], known: pd.DataFrame) -> DataFrame:
    """``train`` without the cells that no category would choose, so that few of them reach the driver."""
    counts = train.select("*", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.count(F.lit(1)).alias("seen"), *[F.count_if(is_one).alias(name) for name, is_one in categories.items()]).filter("seen >= 3").toPandas()
    useful = np.zeros(CELLS, bool)
    for name in categories:
        seen, positive = np.zeros((2, CELLS))
        seen[counts["cell"]], positive[counts["cell"]] = counts["seen"], counts[name]
        useful[_telling(seen, positive, known[name].to_numpy(float), FEATURES)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [own[useful[own]] for own in (np.asarray(x, np.int64) for x in batch.column("cells").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("lang"), pa.array(cells, pa.list_(pa.int32()))], batch.schema.names)
    return train.mapInArrow(run, train.schema)


def _scored(docs: DataFrame, chain: list, threshold: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(CELLS, bool)
        tables = []
        for _, cells, weights, _, _ in chain:
            table = np.zeros(CELLS, np.float32)
            table[cells] = weights
            tables.append(table)
            used |= table != 0
        for block in blocks(batches, "text"):
            text, cell = _stems(block.column("text"))
            text, cell = text[used[cell]], cell[used[cell]]
            known = np.zeros((block.num_rows, 0))
            for (_, _, _, later, bias), table in zip(chain, tables):
                logit = np.bincount(text, table[cell], block.num_rows) + known @ later + bias
                known = np.column_stack([known, sigmoid(logit)])
            lists = pa.ListArray.from_arrays(np.arange(0, known.size + 1, len(chain), dtype=np.int32), known.reshape(-1))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists], ["doc_id", "p"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, p array<double>")
    names = F.array(*[F.lit(link[0]) for link in chain])
    return scored.select("doc_id", F.element_at("p", -1).alias("toxicity"), (F.element_at("p", -1) >= threshold).alias("toxic"),
                         F.map_from_arrays(names, "p").alias("categories"))
