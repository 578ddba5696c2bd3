"""Batches of documents of similar length, with the least padding.

The lengths of all documents are counted into one histogram; dynamic programming over it finds
the bucket boundaries that waste the fewest padding tokens. Inside a bucket, documents fill
batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import written


def word_count(text: Column) -> Column:
    """Words separated by white space; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets over sorted distinct ``lengths`` that minimise
    the padding ``sum(count * (bound - length))``; ties go to fewer, then to shorter buckets.

    The best start of a bucket never moves back when its end moves on. So the starts found for every
    second end bound the search for those between, and a round costs little more than one pass."""
    n = len(lengths)
    docs, tokens = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * lengths)])
    done, cuts = np.full(n + 1, np.inf), []
    done[0] = 0
    for _ in range(min(buckets, n)):
        cost, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        cost[0] = 0
        low, high, first, last = (np.array([x]) for x in (1, n, 0, n - 1))
        while len(low):
            end = (low + high) // 2
            sizes = np.minimum(end - 1, last) - first + 1
            begin = np.cumsum(sizes) - sizes
            start = np.arange(sizes.sum()) + np.repeat(first - begin, sizes)
            at = np.repeat(end, sizes)
            padded = done[start] + lengths[at - 1] * (docs[at] - docs[start]) - (tokens[at] - tokens[start])
            cost[end] = np.minimum.reduceat(padded, begin)
            hits = np.flatnonzero(padded == np.repeat(cost[end], sizes))
            cut[end] = start[hits[np.searchsorted(hits, begin)]]
            low, high, first, last = (np.concatenate(x) for x in ((low, end + 1), (end - 1, high), (first, cut[end]), (cut[end], last)))
            low, high, first, last = (x[low <= high] for x in (low, high, first, last))
        done = cost
        cuts.append(cut)
    bounds, end = [], n
    for cut in reversed(cuts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = cut[end]
    return bounds[::-1]


def pack(docs: DataFrame, n_tokens: Column | None = None, buckets: int = 16, batch_tokens: int = 65_536,
         shard_rows: int = 65_536) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``bucket_tokens``, ``batch_id``, ``slot`` and ``padding`` for each row.

    ``bucket_tokens`` is the length all documents of a bucket are padded to; a batch holds
    documents of one bucket, at most ``batch_tokens`` padded tokens, and a longer document is a
    batch of its own. ``n_tokens`` defaults to the number of words. Buckets of more than
    ``shard_rows`` documents are filled in shards side by side, so no task sorts a whole bucket;
    each shard ends with at most one batch that is not full.

    Null and empty texts have no tokens and share the bucket of their length with padding 0 or
    more. The histogram has a row for each length that occurs, far fewer than documents. Rows that repeat a ``doc_id`` are packed like any other. An empty table gives no rows.
    """
    sized = written(docs.select("doc_id", (word_count(F.col("text")) if n_tokens is None else n_tokens).alias("n_tokens")), "lengths")
    histogram = sized.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    lengths, counts = histogram["n_tokens"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    bounds = best_boundaries(lengths, counts, buckets) if len(lengths) else [0]
    sizes = np.bincount(np.searchsorted(bounds, lengths), counts, len(bounds)) if len(lengths) else [0]
    bucket, shards = F.lit(None), F.lit(1)
    for bound, size in reversed(list(zip(bounds, sizes))):
        here = F.col("n_tokens") <= bound
        bucket = F.when(here, F.lit(bound)).otherwise(bucket)
        shards = F.when(here, F.lit(int(-(-size // shard_rows)))).otherwise(shards)
    placed = sized.withColumns({"bucket_tokens": bucket.cast("long"), "shard": F.pmod(F.xxhash64("doc_id"), shards)})
    order = Window.partitionBy("bucket_tokens", "shard").orderBy(F.xxhash64("doc_id"), "doc_id", "n_tokens")
    fits = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("bucket_tokens", F.lit(1))), F.lit(1))
    place = F.row_number().over(order) - 1
    return placed.withColumn("place", place).select(
        "doc_id", "n_tokens", "bucket_tokens",
        F.concat_ws("-", "bucket_tokens", "shard", F.floor(F.col("place") / fits)).alias("batch_id"),
        (F.col("place") % fits).cast("int").alias("slot"), (F.col("bucket_tokens") - F.col("n_tokens")).alias("padding"))
