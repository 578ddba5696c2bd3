"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Most entries can't be nearest to anything in a small region. So the space of a part is cut into a
grid of coarse cells, and each cell remembers the entries whose least distance to its box isn't
above another entry's greatest distance. Only those are compared exactly, for every part that
falls into the cell. All numbers are integers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.nearest import scaled_vector
from farelens.session import written

#: Components beyond this would overflow the sums of squares.
LARGEST = 1 << 26
STEP_ROWS = 4096


class CoarseCells:
    """Nearest entries of one codebook, with a memory of the entries worth comparing in each cell."""

    def __init__(self, entries: np.ndarray, cells_across: int = 4, most: int = 1 << 16):
        self.entries, self.most = entries, most
        self.low = entries.min(0)
        self.side = np.maximum(-(-(entries.max(0) - self.low + 1) // cells_across), 1)
        self.known: dict[bytes, int] = {}
        self.useful = np.zeros((0, len(entries)), bool)

    def _useful(self, cells: np.ndarray) -> np.ndarray:
        """Per cell: entries that are nearest, or tie, for some point of its box."""
        low = (self.low + cells * self.side)[:, None]
        high = low + self.side - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        greatest = (np.maximum(np.abs(low - self.entries), np.abs(high - self.entries)) ** 2).sum(2)
        return least <= greatest.min(1)[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lower of equally near ones) and its squared distance."""
        cells = np.ascontiguousarray((points - self.low) // self.side)
        names = cells.view(np.dtype((np.void, cells.dtype.itemsize * cells.shape[1]))).ravel()
        _, first, cell = np.unique(names, return_index=True, return_inverse=True)
        if len(self.known) + len(first) > self.most:               # start anew: forgetting costs time, not results
            self.known, self.useful = {}, self.useful[:0]
        keys = [names[i].tobytes() for i in first]
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            self.known.update({keys[i]: len(self.useful) + k for k, i in enumerate(new)})
            self.useful = np.concatenate([self.useful, self._useful(cells[first[new]])])
        row, entry = np.nonzero(self.useful[np.array([self.known[k] for k in keys])[cell]])
        distance = ((points[row] - self.entries[entry]) ** 2).sum(1)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        best = np.minimum.reduceat(distance, starts)
        hit = np.flatnonzero(distance == best[row])
        return entry[hit[np.diff(row[hit], prepend=-1) > 0]], best


def _vectors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_ROWS):
            some = batch.slice(at, STEP_ROWS)
            yield some, some.column("vector").flatten().to_numpy().reshape(some.num_rows, width)


def _sums(codebooks: np.ndarray):
    """Per task: number and sum of the parts that each codebook entry is nearest to."""
    parts, entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [CoarseCells(book) for book in codebooks]
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, size), np.int64)
        for _, vectors in _vectors(batches, parts * size):
            for p, book in enumerate(books):
                part = vectors[:, p * size:(p + 1) * size]
                code, _ = book.nearest(part)
                count[p] += np.bincount(code, minlength=entries)
                np.add.at(total[p], code, part)
        part, entry, place = (x.ravel() for x in np.indices(total.shape))
        used = np.repeat(count.ravel(), size)
        yield pa.RecordBatch.from_arrays([pa.array(x[used > 0]) for x in (part, entry, place, used, total.ravel())],
                                         ["part", "entry", "place", "n", "total"])
    return run


def _assigned(codebooks: np.ndarray):
    parts, _, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [CoarseCells(book) for book in codebooks]
        for rows, vectors in _vectors(batches, parts * size):
            found = [book.nearest(vectors[:, p * size:(p + 1) * size]) for p, book in enumerate(books)]
            codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("label"), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(sum(best for _, best in found))], ["vec_id", "label", "code", "error"])
    return run


def _checked(vector: Column, length: int) -> Column:
    fits = (F.size(vector) == length) & F.forall(vector, lambda x: F.abs(x) <= LARGEST)
    return F.when(F.assert_true(fits, f"vectors need {length} components, each of at most {LARGEST} after scaling").isNull(), vector)


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for each usable row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``. Rows whose vector is null
    or empty, or holds a null or non-finite component, are left out. Components become ``floor(scale * x)``.
    Vectors are cut into ``parts`` equal parts, each with a codebook of at most 256 ``entries``. It starts
    with that part of the vectors with the smallest ids (a null id comes last, and rows that repeat an id
    are ordered by vector) and is improved in ``rounds`` rounds: every part goes to its nearest entry, ties to
    the lower, and each entry moves to the rounded-down mean of its parts; unused ones stay.

    ``code`` has two hex digits for each part, ``error`` is the squared distance to the coded vector, and
    ``label_error`` its sum over all rows with that label (null is a label). The job stops with an error if
    vectors differ in length, can't be cut into equal parts, or hold numbers too large to add up. With fewer
    vectors than ``entries`` the codebooks are shorter; an empty table gives an empty result.
    """
    kept = written(vectors.select("vec_id", "label", scaled_vector(F.col("embedding"), scale).alias("vector"))
                   .filter("vector is not null"), "vectors")
    first = [r.vector for r in kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()]
    vec_id, label = (f"{name} {kept.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    if not first:
        return kept.sparkSession.createDataFrame([], f"{vec_id}, code string, error long, label_error long, codebooks_sha256 string")
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    rows = kept.withColumn("vector", _checked(F.col("vector"), len(first[0])))
    codebooks = np.array([v[:len(first[0])] for v in first if len(v) == len(first[0])], np.int64) \
        .reshape(-1, parts, len(first[0]) // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(_sums(codebooks), "part long, entry long, place long, n long, total long") \
            .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
        codebooks[sums["part"], sums["entry"], sums["place"]] = sums["total"] // sums["n"]
    coded = written(rows.mapInArrow(_assigned(codebooks), f"{vec_id}, {label}, code string, error long"), "codes")
    labels = written(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
