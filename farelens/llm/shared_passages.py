"""Remove passages that an earlier document already holds, to the byte.

Every string of ``length`` bytes is represented by the smallest hash among its short substrings
(its anchor), so equal strings always have equal anchors.

1. Documents are packed into compressed blocks of a few megabytes; all later steps exchange small
   messages with these blocks.
2. Each block reports its anchors once, and learns which ones other documents have too.
3. The text around shared anchors is sent to the anchor's bucket, each distinct piece of a block
   once, so a passage that a third of all documents hold stays small. Where an anchor occurs very
   often, its strings are sent one by one to buckets by their own hash: a common phrase with ever
   different text around it would otherwise grow with the corpus in one bucket.
4. A bucket sorts the suffixes of its pieces column by column (``suffix_order``). Suffixes with a
   common prefix of ``length`` bytes are the same string; its smallest document is reported back.
5. Each block marks the strings of which a smaller document has a copy and cuts those bytes out.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.suffix_order import sorted_suffixes
from farelens.llm.text_arrays import blocks, equal_spans, span_hashes, text_bytes
from farelens.session import written

BLOCK_BYTES = 1 << 22
BUCKET_BYTES = 1 << 23
ANCHOR_BYTES = 24
CACHED = 1 << 15
#: Strings sorted together, about.
SORTED = 2000
#: An anchor that occurs more often than this has its strings sent to buckets one by one.
FREQUENT = 1 << 14
#: Stands for a null id: larger than all others, so such rows never take text from another.
NO_ID = np.iinfo(np.int64).max


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", limit=BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(block)
        size = len(text_bytes(block.column("text"))[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array([int.from_bytes(os.urandom(7), "big")]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
            ["block", "size", "rows"])


def _unpack(rows: bytes) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """The rows of a block, their text bytes with bounds, and their ids."""
    batch = pa.ipc.open_stream(rows).read_next_batch()
    ids = batch.column("doc_id").cast(pa.int64()).fill_null(int(NO_ID)).to_numpy()
    return batch, *text_bytes(batch.column("text")), ids


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the string of ``length`` bytes at every position, as runs: where each run of one
    anchor starts, and the anchor. Its lowest bit is 0. Works in pieces that fit a processor's cache."""
    starts, anchors, wanted = [], [], length - ANCHOR_BYTES + 1
    for at in range(0, len(data) - length + 1, CACHED):
        part = np.ascontiguousarray(data[at:at + CACHED + length - 1])
        eight = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        least = eight[:-16] * np.uint64(0x9E3779B97F4A7C15)
        least += eight[8:-8] * np.uint64(0xC2B2AE3D27D4EB4F)
        least ^= least >> np.uint64(29)
        least += eight[16:] * np.uint64(0x165667B19E3779F9)
        least ^= least >> np.uint64(32)
        least *= np.uint64(0xD6E8FEB86659FD93)
        least ^= least >> np.uint64(32)
        covered = 1
        while covered < wanted:
            step = min(covered, wanted - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        new = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        starts.append(new + at)
        anchors.append(least[new] & ~np.uint64(1))
    return np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*anchors, np.zeros(0, np.uint64)])


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor inside one document: first start, number of
    strings, document number and anchor."""
    starts, anchors = _anchors(data, length)
    opens = bounds[:-1]
    closes = np.maximum(bounds[1:] - length + 1, opens)          # no string of this document starts from here on
    start = np.sort(np.concatenate([starts, opens, closes]), kind="stable")      # three sorted runs: a merge
    count = np.diff(np.append(start, len(data)))
    text = np.searchsorted(bounds, start, "right") - 1
    text = np.minimum(text, len(opens) - 1)
    inside = (start < closes[text]) & (count > 0)
    start, count, text = start[inside], count[inside], text[inside]
    return start, count, text, anchors[np.searchsorted(starts, start, "right") - 1] if len(start) else np.zeros(0, np.uint64)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    return np.append(ordered, np.uint64(0))[np.searchsorted(ordered, values)] == values if len(ordered) else np.zeros(len(values), bool)


def _distinct(data: np.ndarray, start: np.ndarray, size: np.ndarray, anchor: np.ndarray, same: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece of text the number of its distinct piece, and of each distinct piece one with the smallest id.

    The hash ``same`` only brings copies together; pieces are one where their bytes are equal. Should two texts ever
    share a hash, some copies stay apart, and the suffix sort finds the strings they have in common."""
    order = np.lexsort((ids, same, anchor))
    distinct = np.ones(len(order), bool)
    distinct[1:] = (same[order][1:] != same[order][:-1]) | (anchor[order][1:] != anchor[order][:-1]) | (size[order][1:] != size[order][:-1])
    again = np.flatnonzero(~distinct)
    distinct[again] = ~equal_spans(data, start[order[again]], start[order[again - 1]], size[order[again]])
    piece = np.empty(len(order), np.int64)
    piece[order] = np.cumsum(distinct) - 1
    return piece, order[distinct]


def _pieces(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, length: int, shared: np.ndarray):
    """The runs with a shared anchor, and which of them are the same text.

    In ``shared`` the lowest bit marks frequent anchors. Their runs are cut into single strings, each
    with its own hash as its anchor, so that equal strings still have equal anchors.

    Returns the first start, number of strings, document number and anchor of each run; for each run
    the number of its distinct piece; and one run for each distinct piece with the smallest id."""
    start, count, text, anchor = _runs(data, bounds, length)
    known = _among(anchor, shared & ~np.uint64(1))
    start, count, text, anchor = start[known], count[known], text[known], anchor[known]
    frequent = _among(anchor | np.uint64(1), shared)
    most = np.where(frequent, 1, length - ANCHOR_BYTES + 1)      # longer runs only occur in periodic text
    parts = -(-count // most)
    start, count, text, anchor, frequent, most, first = (np.repeat(x, parts) for x in (start, count, text, anchor, frequent, most, np.cumsum(parts) - parts))
    step = (np.arange(len(first)) - first) * most
    start, count = start + step, np.minimum(count - step, most)
    same = span_hashes(data, start, start + count + length - 1) if len(start) else np.zeros(0, np.uint64)
    anchor = np.where(frequent, same & ~np.uint64(1), anchor)
    piece, chosen = _distinct(data, start, count + length - 1, anchor, same, ids[text])
    return start, count, text, anchor, piece, chosen


def _message(columns: dict[str, list], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[c], kind) for c, kind in kinds.items()], list(kinds))


def _by_bucket(anchor: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions that belong to each bucket, in their given order."""
    bucket = ((anchor >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for b in np.flatnonzero(np.diff(ends, prepend=0)):
        yield int(b), order[ends[b - 1] if b else 0:ends[b]]


ASK = {"bucket": pa.int64(), "block": pa.int64(), "anchors": pa.binary(), "counts": pa.binary()}
SEND = {"bucket": pa.int64(), "block": pa.int64(), "bytes": pa.binary(), "counts": pa.binary(), "ids": pa.binary(), "anchors": pa.binary()}


def _report_anchors(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                _, data, bounds, ids = _unpack(rows.as_py())
                _, _, text, anchor = _runs(data, bounds, length)
                order = np.lexsort((ids[text], anchor))
                anchor, owner = anchor[order], ids[text][order]
                begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, int)
                last = np.append(begins[1:], len(anchor)) - 1
                several = (owner[begins] != owner[last]).astype(np.uint64) if len(begins) else np.zeros(0, np.uint64)
                anchor, times = anchor[begins], (last - begins + 1).astype(np.uint32)
                out = {c: [] for c in ASK}
                for bucket, some in _by_bucket(anchor, buckets):
                    out["bucket"].append(bucket)
                    out["block"].append(block)
                    out["anchors"].append((anchor[some] | several[some]).tobytes())   # lowest bit: in several documents
                    out["counts"].append(pa.compress(times[some].tobytes(), "zstd", asbytes=True))
                yield _message(out, ASK)
    return run


def _find_shared(table: pa.Table) -> pa.Table:
    """Of each block's anchors, those that are in several documents; the lowest bit marks frequent ones."""
    each = [np.frombuffer(x.as_py(), np.uint64) for x in table["anchors"]]
    times = np.concatenate([np.frombuffer(pa.decompress(x.as_py(), len(a) * 4, "zstd", asbytes=True), np.uint32) for x, a in zip(table["counts"], each)])
    every = np.concatenate(each)
    anchor, which = np.unique(every & ~np.uint64(1), return_inverse=True)
    shared = (np.bincount(which) > 1) | (np.bincount(which, every & np.uint64(1)) > 0)
    anchor |= (np.bincount(which, times) > FREQUENT).astype(np.uint64)
    known = [anchor[w[shared[w]]].tobytes() for w in np.split(which, np.cumsum([len(a) for a in each])[:-1])]
    return pa.table([table["bucket"], table["block"], pa.array(known, pa.binary())], ["bucket", "block", "anchors"])


def _send_pieces(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows, shared in zip(batch["block"].to_pylist(), batch["rows"], batch["shared"]):
                _, data, bounds, ids = _unpack(rows.as_py())
                shared = np.sort(np.frombuffer(b"".join(shared.as_py()), np.uint64))
                start, count, text, anchor, _, chosen = _pieces(data, bounds, ids, length, shared)
                out = {c: [] for c in SEND}
                for bucket, some in _by_bucket(anchor[chosen], buckets):
                    some = chosen[some]
                    sizes = count[some] + length - 1
                    at = np.repeat(start[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    for column, value in zip(SEND, (bucket, block, pa.compress(data[at].tobytes(), "zstd", asbytes=True),
                                                    count[some].astype(np.uint8).tobytes(), ids[text[some]].tobytes(), anchor[some].tobytes())):
                        out[column].append(value)
                yield _message(out, SEND)
    return run


def _smallest_owners(length: int) -> Callable[[pa.Table], pa.Table]:
    """For every string in a bucket's pieces, the smallest id of a document that holds it."""
    def run(table: pa.Table) -> pa.Table:  # one bucket
        counts = [np.frombuffer(x.as_py(), np.uint8).astype(np.int64) for x in table["counts"]]
        count = np.concatenate(counts)
        sizes = count + length - 1
        each = [int((c + length - 1).sum()) for c in counts]
        data = np.frombuffer(b"".join(pa.decompress(x.as_py(), n, "zstd", asbytes=True) for x, n in zip(table["bytes"], each)), np.uint8)
        ids = np.frombuffer(b"".join(x.as_py() for x in table["ids"]), np.int64)
        ends = np.cumsum(sizes)
        anchor = np.frombuffer(b"".join(x.as_py() for x in table["anchors"]), np.uint64)
        # The same piece from several blocks is looked at once, under its smallest id.
        same = span_hashes(data, ends - sizes, ends)
        piece, chosen = _distinct(data, ends - sizes, sizes, anchor, same, ids)
        firsts = np.cumsum(count[chosen]) - count[chosen]
        answer = np.repeat(ids[chosen], count[chosen])
        # A piece whose anchor occurs in no other piece shares its strings with none.
        first = np.append(True, anchor[chosen][1:] != anchor[chosen][:-1])
        mixed = np.flatnonzero(~(first & np.append(first[1:], True)))

        # Only pieces with one anchor can share a string, so small collections are sorted one by one.
        cuts = np.flatnonzero(np.append(True, anchor[chosen[mixed]][1:] != anchor[chosen[mixed]][:-1])) if len(mixed) else []
        for some in np.split(mixed, [c for c, before in zip(cuts, [0, *cuts]) if c // SORTED > before // SORTED]):
            owner, size, common = sorted_suffixes(data, ends[chosen[some]], sizes[chosen[some]])
            whole = size >= length
            # Suffixes between two with a common prefix share it, so equal strings stand in one run.
            group = np.cumsum(common < length)[whole]
            owner, size = some[owner[whole]], size[whole].astype(np.int64)
            if len(owner):
                begins = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
                smallest = np.minimum.reduceat(ids[chosen][owner], begins)
                answer[firsts[owner] + sizes[chosen][owner] - size] = np.repeat(smallest, np.diff(np.append(begins, len(group))))
        replies, at = [], 0
        for c in counts:
            own = piece[at:at + len(c)]
            index = np.repeat(firsts[own] - np.cumsum(c) + c, c) + np.arange(c.sum())
            replies.append(pa.compress(answer[index].tobytes(), "zstd", asbytes=True))
            at += len(c)
        return pa.table([table["bucket"], table["block"], pa.array(replies, pa.binary())], ["bucket", "block", "owners"])
    return run


def _cut(length: int, buckets: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shared, answers in zip(batch["rows"], batch["shared"], batch["answers"]):
                docs, data, bounds, ids = _unpack(rows.as_py())
                gone = np.zeros(len(data) + 1, np.int32)
                if answers.is_valid:
                    shared = np.sort(np.frombuffer(b"".join(shared.as_py()), np.uint64))
                    start, count, text, anchor, piece, chosen = _pieces(data, bounds, ids, length, shared)
                    replies = {a["bucket"]: a["owners"] for a in answers.as_py()}
                    firsts = np.cumsum(count[chosen]) - count[chosen]
                    smallest = np.empty(int(count[chosen].sum()), np.int64)
                    for bucket, some in _by_bucket(anchor[chosen], buckets):
                        n = count[chosen][some]
                        at = np.repeat(firsts[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
                        smallest[at] = np.frombuffer(pa.decompress(replies[bucket], int(n.sum()) * 8, "zstd", asbytes=True), np.int64)
                    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    copied = smallest[np.repeat(firsts[piece], count) + within] < np.repeat(ids[text], count)
                    begins = (np.repeat(start, count) + within)[copied]
                    np.add.at(gone, begins, 1)
                    np.add.at(gone, begins + length, -1)
                gone = np.cumsum(gone[:-1]) > 0
                texts, digests, removed, spans = [], [], [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    cut = gone[a:b]
                    kept = data[a:b][~cut].tobytes()
                    texts.append(kept.decode("utf-8", "ignore"))
                    digests.append(hashlib.sha256(kept).hexdigest())
                    removed.append(int(cut.sum()))
                    spans.append(int(cut[:1].sum() + np.count_nonzero(cut[1:] & ~cut[:-1])))
                new = {"text": pa.array(texts, pa.string()), "n_bytes": pa.array(np.diff(bounds)), "n_removed": pa.array(removed, pa.int64()),
                       "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
                yield pa.RecordBatch.from_arrays([new.get(c, docs.column(c) if c in docs.schema.names else None) for c in names], names)
    return run


def drop_shared_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without every byte covered by a string of ``length`` bytes that also starts in a
    document with a smaller ``doc_id``.

    All columns of ``docs`` come back, ``text`` shortened, with ``n_bytes`` (before), ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of the remaining bytes); columns of
    these names are replaced. Overlaps count and strings are judged on the given texts, not on what
    is left. ``length`` is from 25 to 130. Where a cut runs through a character of several bytes,
    ``text`` leaves out the rest of it while the digest covers the exact bytes.

    Null counts as an empty text. Rows that repeat a ``doc_id`` do not take text from each other.
    Rows with a null ``doc_id`` lose what any other document holds and take nothing.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.drop(*added).withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    packs = written(docs.mapInArrow(_pack, "block long, size long, rows binary"), "blocks")
    buckets = max(1, -(-(packs.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES))
    asked = packs.select("block", "rows").mapInArrow(_report_anchors(length, buckets), "bucket long, block long, anchors binary, counts binary")
    shared = written(asked.groupBy("bucket").applyInArrow(_find_shared, "bucket long, block long, anchors binary")
                     .filter("length(anchors) > 0"), "shared_anchors").groupBy("block").agg(F.collect_list("anchors").alias("shared"))
    known = packs.select("block", "rows").join(shared, "block", "left")
    sent = known.filter("shared is not null").mapInArrow(_send_pieces(length, buckets), "bucket long, block long, bytes binary, counts binary, ids binary, anchors binary")
    answers = written(sent.groupBy("bucket").applyInArrow(_smallest_owners(length), "bucket long, block long, owners binary"), "owners") \
        .groupBy("block").agg(F.collect_list(F.struct("bucket", "owners")).alias("answers"))
    result = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in added[:3]), T.StructField(added[3], T.StringType())])
    return known.join(answers, "block", "left").select("rows", "shared", "answers").mapInArrow(_cut(length, buckets, result.names), result)
