"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full sets, grouping.

1. Each document becomes its set of distinct word shingles and a SuperMinHash signature of it.
   Equal sets are one class from here on, so a group of copies costs as much as one document.
2. Signatures are cut into bands. Classes that share a band are candidates. Inside a band they
   are linked to the smallest class first, which never makes more pairs than rows.
3. Candidate pairs are confirmed on the full shingle sets of their texts, and confirmed links are
   merged into components.
4. Where a band still holds several components, the pairs across them that can be similar enough
   are found from their rarest shingles and confirmed too, so the shortcut of step 2 loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.text_arrays import blocks, mix, shingles
from farelens.operators.components import components
from farelens.session import written

_FRACTION_BITS = 25


def _permutations(slots: int, count: int = 4096) -> np.ndarray:
    """A fixed table of random permutations of the signature's slots; each shingle uses one."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(slots, dtype=np.uint16), (count, 1)), axis=1)


def super_minhash(text: np.ndarray, value: np.ndarray, n_texts: int, slots: int, table: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, one row per text; ``text`` and ``value`` are its distinct shingles.

    In step ``j`` every shingle offers ``j`` plus a random fraction to the ``j``-th slot of its
    permutation, and each slot keeps the smallest offer. As later offers only grow, a text is
    finished once all its slots lie below the current step. Two texts agree in a slot with a
    probability equal to the Jaccard similarity of their sets; because one shingle takes each
    rank once only, the share of agreeing slots varies less than with independent hashes.
    """
    signature = np.full((n_texts, slots), np.iinfo(np.uint32).max, np.uint32)
    which = (value >> np.uint64(20)) % np.uint64(len(table))
    for step in range(slots):
        slot = table[which, step].astype(np.int64)
        offer = np.uint32(step << _FRACTION_BITS) | (mix(value, step + 1) >> np.uint64(64 - _FRACTION_BITS)).astype(np.uint32)
        np.minimum.at(signature.reshape(-1), text * slots + slot, offer)
        open_texts = signature.max(axis=1) >= np.uint32(min((step + 1) << _FRACTION_BITS, 2**32 - 1))
        more = open_texts[text]
        if not more.any():
            break
        text, value, which = text[more], value[more], which[more]
    return signature


def _sketches(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _permutations(bands * rows)
        for block in blocks(batches, "text"):
            text, value = shingles(block.column("text"), size)
            n = np.bincount(text, minlength=block.num_rows)
            sums = []
            for seed in (101, 102):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(value, seed))])
                ends = np.cumsum(n)
                sums.append((total[ends] - total[ends - n]).view(np.int64))
            signature = super_minhash(text, value, block.num_rows, bands * rows, table)
            keys = np.zeros((block.num_rows, bands), np.uint64)
            for r in range(rows):
                keys = mix(keys + signature[:, r::rows].astype(np.uint64), r)
            keys = mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(n.astype(np.int64)), *map(pa.array, sums), lists],
                                             ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text_a", "text_b"):
            rows_a, a = shingles(block.column("text_a"), size)
            rows_b, b = shingles(block.column("text_b"), size)
            row, value = np.concatenate([rows_a, rows_b]), np.concatenate([a, b])
            order = np.lexsort((value, row))
            row, value = row[order], value[order]
            same = (row[1:] == row[:-1]) & (value[1:] == value[:-1])
            common = np.bincount(row[1:][same], minlength=block.num_rows)
            union = np.bincount(row, minlength=block.num_rows) - common
            linked = pa.array((100 * common >= percent * union) & (common > 0))
            yield block.select(["a", "b"]).filter(linked)
    return run


def _exploded(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            row, value = shingles(block.column("text"), size)
            n = np.bincount(row, minlength=block.num_rows)[row]
            keys = block.select(["rep", "part"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(n), pa.array(value.view(np.int64))],
                                             ["rep", "part", "n", "shingle"])
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b") \
        .mapInArrow(_confirm(size, percent), "a long, b long")


def _across(unsettled: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a < b`` from different parts that can still be similar enough; it misses none.

    A document of ``n`` shingles and any partner share at least ``percent`` of the ``n``, so they
    share one among the document's rarest ``n - percent * n + 1``. Shingles found in one part only
    count as rarest: a document with enough of them has no partner elsewhere.
    """
    rows = written(unsettled.join(texts, F.col("rep") == F.col("doc_id")).select("rep", "part", "text")
                   .mapInArrow(_exploded(size), "rep long, part long, n long, shingle long"), "shingles")
    # Aggregates are written before they are joined back: Spark splits a join at a very common key only if no
    # aggregation is left to do in it.
    found = written(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"), F.min("part").alias("least"), F.max("part").alias("most"))
                    .filter("least < most").select("shingle", "docs"), "shared_shingles")
    of_doc = Window.partitionBy("rep")
    place = F.row_number().over(of_doc.orderBy("docs", "shingle")) + F.col("n") - F.count(F.lit(1)).over(of_doc)
    rare = rows.join(found, "shingle").withColumn("place", place) \
        .filter(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).select("shingle", "rep", "part", "n", "place")
    rare = written(rare, "rare_shingles")
    main = written(rare.groupBy("shingle", "part").count().groupBy("shingle").agg(F.max_by("part", "count").alias("main")), "main_parts")
    few = rare.join(main, "shingle").filter("part <> main") \
        .select("shingle", *[F.col(c).alias(f"{c}_x") for c in ("rep", "part", "n", "place")])
    # The first shingle a pair shares leaves room for at most this many more.
    room = F.least(F.col("n") - F.col("place"), F.col("n_x") - F.col("place_x")) + 1
    return few.join(rare, "shingle").filter((F.col("part") != F.col("part_x")) & (room * (100 + percent) >= (F.col("n") + F.col("n_x")) * percent)) \
        .select(F.least("rep", "rep_x").alias("a"), F.greatest("rep", "rep_x").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, bands: int = 32,
                    band_rows: int = 4) -> DataFrame:
    """``doc_id``, ``n_shingles`` (long), ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked when ``100 * shared shingles >= min_percent * all their shingles``.
    ``component_id`` is the smallest ``doc_id`` reachable over links, ``kept`` marks that document.
    Shingles are ``shingle_words`` words with A-Z in lower case; a shorter text is one shingle.

    Null, empty and blank texts have no shingles, are linked with nothing and are kept. Rows that
    repeat a ``doc_id`` with another text are compared on their own and share that id; a null
    ``doc_id`` is linked with nothing and kept. Other columns of ``docs`` are ignored. With 32
    bands of 4 slots, a pair at 80% is overlooked with a probability of about 5 in 100 million.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(docs.mapInArrow(_sketches(shingle_words, bands, band_rows),
                                       "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    classes = written(sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                      .agg(F.min("doc_id").alias("rep"), F.any_value("bands").alias("bands")), "classes")
    members = classes.select("rep", F.explode("bands").alias("band"))
    hubs = written(members.groupBy("band").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).filter("hub < last"), "hubs")
    shared = written(members.join(hubs.select("band", "hub"), "band"), "bands")
    texts = docs.filter("doc_id is not null and text is not null")
    stars = shared.filter("rep <> hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
    links = written(_confirmed(stars, texts, shingle_words, min_percent), "links")
    merged = components(links)

    placed = shared.join(merged, F.col("rep") == F.col("node"), "left") \
        .select("band", "rep", F.coalesce("component", "rep").alias("part"))
    split = written(placed.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most")).filter("least < most"), "split_bands")
    unsettled = placed.join(split.select("band"), "band").select("rep", "part").distinct()
    rest = _across(unsettled, texts, shingle_words, min_percent).join(stars, ["a", "b"], "left_anti")
    more = written(_confirmed(rest, texts, shingle_words, min_percent), "links")
    merged = components(links.unionByName(more))

    named = classes.join(merged, F.col("rep") == F.col("node"), "left") \
        .select("set_a", "set_b", F.coalesce("component", "rep").alias("component_id"))
    return sketches.join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
        .otherwise(F.col("doc_id")).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
