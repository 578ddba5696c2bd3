"""Exact nearest vectors by inner product with a Voronoi join.

Queries and data are grouped by the nearest of a few pivots. Summaries of the groups bound how
far the wanted neighbours of a query group can lie, and only data within that bound is copied
to the group's tasks, which solve their share by brute force. Inner products become distances
by one more coordinate that gives all data vectors the same length, so the triangle inequality
holds and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import written

#: Below every score; its negative is still a 64-bit number.
NONE = np.iinfo(np.int64).min + 1
RESULT = "query_id long, vec_id long, score long"


def scaled_vector(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null for a vector that is null or empty, or that holds a
    null, infinite or undefined component."""
    number = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite & (F.size(vector) > 0), F.transform(number, lambda x: F.floor(x * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Data vectors with the coordinate that makes each as long as the longest."""
    rest = np.sqrt(np.maximum(longest - (vectors ** 2).sum(1), 0))
    return np.hstack([vectors, rest[:, None]])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)[None] - 2 * points @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _summaries(pivots: np.ndarray, longest: float, k: int):
    """Per block: each group's ``k`` nearest data vectors to its pivot, and its queries' number and
    largest distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            query = np.array(batch.column("is_query").to_pylist(), bool)
            near = _distances(_lifted(vectors, longest), pivots)
            asked = _distances(np.hstack([vectors[query], np.zeros((query.sum(), 1))]), pivots)
            data = pd.DataFrame({"cell": near.argmin(1), "distance": near.min(1), "queries": 0})
            data = data.sort_values("distance").groupby("cell").head(k)
            asks = pd.DataFrame({"cell": asked.argmin(1), "distance": asked.min(1)}).groupby("cell")["distance"] \
                .agg(distance="max", queries="size").reset_index()
            yield pa.RecordBatch.from_pandas(pd.concat([data, asks]).astype({"cell": "int64", "queries": "int64"}),
                                             pa.schema([("cell", pa.int64()), ("distance", pa.float64()), ("queries", pa.int64())]),
                                             preserve_index=False)
    return run


def _groups(queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each cell: small neighbouring cells share a group of at
    most ``most`` queries, a larger cell is cut into several."""
    first, parts, group, used = np.zeros(len(queries), int), np.ones(len(queries), int), 0, 0
    for cell, n in enumerate(queries):
        if used and used + n > most:
            group, used = group + 1, 0
        first[cell], parts[cell] = group, max(1, -(-n // most))
        group, used = group + parts[cell] - 1, used + n if parts[cell] == 1 else most
    return first, parts


def _solve(k: int):
    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and data.num_rows:
            data = data.sort_by("vec_id")
            ids, vectors = data["vec_id"].to_numpy(), _matrix(data["vector"].combine_chunks())
            asked, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"].combine_chunks())
            later = np.arange(len(ids))[::-1]
            step = max(1, 2_000_000 // len(ids))
            for at in range(0, len(asked), step):
                own = asked[at:at + step]
                score = (wanted[at:at + step] @ vectors.T).astype(np.int64)
                order = score * len(ids) + later                      # ties go to the smaller id
                order[own[:, None] == ids[None]] = NONE
                best = np.argpartition(-order, min(k, len(ids)) - 1, axis=1)[:, :k]
                row = np.repeat(np.arange(len(own)), best.shape[1])
                real = order[row, best.ravel()] != NONE
                row, best = row[real], best.ravel()[real]
                found.append(pa.table([own[row], ids[best], score[row, best]], ["query_id", "vec_id", "score"]))
        return pa.concat_tables(found) if found else pa.schema(
            [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]).empty_table()
    return run


def top_matches(vectors: DataFrame, k: int = 5, n_pivots: int = 64, group_queries: int = 8192,
                slice_rows: int = 32_768) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each query: ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score``; all others where there are fewer. Ties go to the smaller ``vec_id``.

    ``vectors`` has ``vec_id``, ``vector`` (array of whole numbers) and ``is_query``. Rows with a null
    ``vec_id`` or ``vector`` take no part. Rows that repeat a ``vec_id`` count as one vector, the
    smallest of them. All vectors need one length, else the job fails. Pivots are a fixed-size
    sample; they steer how much data is copied, never the result.
    """
    vectors = written(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), "is_query")
                      .filter("vec_id is not null and vector is not null").groupBy("vec_id")
                      .agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")), "vectors")
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    total, longest, least, most = vectors.agg(F.count(F.lit(1)), F.max(norm), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least != most:
        raise ValueError(f"vectors have {least} to {most} components; all need the same number")
    sample = [r.vector for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()]
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _lifted(np.array(sample, np.float64), longest)
    pivots = pivots[np.argsort(_distances(pivots, pivots[:1])[:, 0], kind="stable")]

    parts = vectors.mapInArrow(_summaries(pivots, longest, k + 1), "cell long, distance double, queries long")
    nearest = parts.filter("queries = 0").withColumn("place", F.row_number().over(Window.partitionBy("cell").orderBy("distance"))) \
        .filter(F.col("place") <= k + 1).select("cell", "distance").toPandas()
    asks = parts.filter("queries > 0").groupBy("cell").agg(F.max("distance").alias("reach"), F.sum("queries").alias("n")).toPandas()
    reach, n_queries = np.zeros(len(pivots)), np.zeros(len(pivots), int)
    reach[asks["cell"]], n_queries[asks["cell"]] = asks["reach"], asks["n"]
    apart = _distances(pivots, pivots)
    known = np.sort(nearest["distance"].to_numpy()[None] + apart[:, nearest["cell"].to_numpy()], axis=1)
    within = (known[:, k] if known.shape[1] > k else np.full(len(pivots), np.inf)) + 2 * reach
    within = np.where(n_queries > 0, within * (1 + 1e-9) + 1e-3, -1)
    first, pieces = _groups(n_queries, group_queries)
    slices = -(-total // slice_rows)

    def placed(is_query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, points = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
                spread = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                if is_query:
                    cell = _distances(np.hstack([points, np.zeros((len(ids), 1))]), pivots).argmin(1)
                    row, part = np.repeat(np.arange(len(ids)), slices), np.tile(np.arange(slices), len(ids))
                    group = (first[cell] + (spread % pieces[cell].astype(np.uint64)).astype(int))[row]
                else:
                    wanted = _distances(_lifted(points, longest), pivots) <= within
                    needs = np.zeros((len(ids), int((first + pieces).max())), bool)
                    for cell in np.flatnonzero(n_queries):
                        needs[:, first[cell]:first[cell] + pieces[cell]] |= wanted[:, cell, None]
                    row, group = np.nonzero(needs)
                    part = (spread % np.uint64(slices)).astype(int)[row]
                for at in range(0, len(row), 8192):
                    some = slice(at, at + 8192)
                    kept = batch.select(["vec_id", "vector"]).take(pa.array(row[some]))
                    yield pa.RecordBatch.from_arrays([pa.array(group[some]), pa.array(part[some]), *kept.columns],
                                                     ["group", "part", "vec_id", "vector"])
        return run

    kind = "group long, part long, vec_id long, vector array<long>"
    queries = vectors.filter("is_query").mapInArrow(placed(True), kind).groupBy("group", "part")
    found = queries.cogroup(vectors.mapInArrow(placed(False), kind).groupBy("group", "part")).applyInArrow(_solve(k), RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
