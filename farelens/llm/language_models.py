"""Score documents by cross-entropy difference between two n-gram models.

One model is trained on the documents of a target set, the other on the whole corpus. Both are
models of word pairs over one vocabulary and are smoothed alike, so what differs between their
losses is the text each was trained on. A document whose words cost less under the target model
is more like the target set.

The models grow with the corpus, so no task ever holds a whole one:

1. Texts are packed into compressed blocks of a few megabytes.
2. Each block sends its distinct words, with their counts, to buckets by hash. A bucket adds them
   up and answers every block with the sums of its own words.
3. Each block, now knowing which words are common, does the same with its distinct word pairs.
4. With those sums, each block computes the losses of its texts by itself.

A word or pair is sent once for each block that holds it, however often it occurs there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.text_arrays import blocks, lower_ascii, mix, span_hashes, text_bytes, words
from farelens.session import written

BLOCK_BYTES = 1 << 22
#: Text for each bucket.
BUCKET_BYTES = 1 << 24
#: Stands for every word that is not common.
UNKNOWN = np.uint64(0)
#: Stands before and after every text.
BOUNDARY = np.uint64(1)

SENT = "bucket long, block long, size long, keys binary, counts binary"
ANSWERED = "bucket long, block long, common long, counts binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", limit=BLOCK_BYTES):
        data, bounds = text_bytes(block.column("text"))
        lengths = np.bincount(words(data, bounds)[2], minlength=block.num_rows) + 1
        texts, sink = block.select(["text"]), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(texts)
        ids, lengths = (pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), x) for x in (block.column("doc_id"), pa.array(lengths)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([int.from_bytes(os.urandom(7), "big")]), pa.array([len(data)]), ids, lengths, pa.array([sink.getvalue().to_pybytes()], pa.binary())],
            ["block", "size", "ids", "lengths", "texts"])


def _tokens(texts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word in a block; each text ends with a boundary."""
    column = pa.ipc.open_stream(texts.as_py()).read_next_batch().column("text")
    data, bounds = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, text = words(data, bounds)
    n = np.bincount(text, minlength=len(column)) + 1
    word = np.full(int(n.sum()), mix(np.array([BOUNDARY]))[0])
    word[np.arange(len(text)) + text] = span_hashes(data, starts, ends)
    return word, np.repeat(np.arange(len(column)), n)


def _coded(values: np.ndarray) -> bytes:
    """64-bit values, compressed with their first bytes together, then their second bytes, and so on."""
    return pa.compress(np.frombuffer(values.tobytes(), np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _decoded(coded: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(coded, n * 8, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64)[:, 0]


def _slices(keys: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """Each bucket that sorted keys fall into, and where its keys begin and end."""
    bucket, first = np.unique((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)
    return list(zip(bucket.tolist(), first.tolist(), [*first[1:].tolist(), len(keys)]))


def _messages(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sorted distinct keys of a block and their counts (one row for each model), cut by bucket."""
    slices = _slices(keys, buckets)
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, *_ in slices], pa.int64()), pa.array([block] * len(slices), pa.int64()), pa.array([z - a for _, a, z in slices], pa.int64()),
         pa.array([_coded(np.diff(keys[a:z], prepend=np.uint64(0))) for _, a, z in slices], pa.binary()),
         pa.array([_coded(counts[:, a:z]) for _, a, z in slices], pa.binary())], ["bucket", "block", "size", "keys", "counts"])


def _sums(models: int, common: int):
    """Answer each message with the sums of its keys over all blocks. The first answer of a bucket
    also has the number of keys with at least ``common`` occurrences."""
    def run(table: pa.Table) -> pa.Table:  # one bucket
        sizes = table["size"].to_pylist()
        keys = np.concatenate([np.cumsum(_decoded(x.as_py(), n).view(np.uint64)) for x, n in zip(table["keys"], sizes)])
        counts = np.concatenate([_decoded(x.as_py(), n * models).reshape(models, n) for x, n in zip(table["counts"], sizes)], axis=1)
        distinct, which = np.unique(keys, return_inverse=True)
        sums = np.array([np.bincount(which, c, len(distinct)) for c in counts]).astype(np.int64)
        ends = np.cumsum(sizes)
        answers = [_coded(sums[:, which[z - n:z]]) for z, n in zip(ends, sizes)]
        found = np.zeros(len(sizes), np.int64)
        found[0] = np.count_nonzero(sums[-1] >= common)
        return pa.table([table["bucket"], table["block"], pa.array(found), pa.array(answers, pa.binary())], ["bucket", "block", "common", "counts"])
    return run


def _answers(answers: pa.Scalar, keys: np.ndarray, models: int, buckets: int) -> np.ndarray:
    """The sums of a block's sorted distinct keys, one row for each model."""
    parts = [_decoded(x, (z - a) * models).reshape(models, z - a) for x, (_, a, z) in zip(answers.as_py(), _slices(keys, buckets), strict=True)]
    return np.concatenate(parts, axis=1)


def _word_counts(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                keys, n = np.unique(_tokens(texts)[0], return_counts=True)
                yield _messages(block, keys, n[None], buckets)
    return run


def _pairs(texts: pa.Scalar, word_sums: pa.Scalar, common: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number of every word in a block, the sorted distinct keys of its words and pairs, and for
    each word the places of its pair with the word before and of the word alone."""
    word, text = _tokens(texts)
    distinct, which = np.unique(word, return_inverse=True)
    word = np.where(_answers(word_sums, distinct, 1, buckets)[0] >= common, distinct, UNKNOWN)[which]
    before = np.concatenate([word[-1:], word[:-1]])                     # every block ends with a boundary
    keys, place = np.unique(np.concatenate([mix(mix(before) + word), mix(word, 1)]), return_inverse=True)
    return text, keys, place[:len(word)], place[len(word):]


def _pair_counts(common: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts, word_sums, chosen in zip(batch["block"].to_pylist(), batch["texts"], batch["word_sums"], batch["in_target"]):
                text, keys, pair, alone = _pairs(texts, word_sums, common, buckets)
                target = np.isin(text, chosen.as_py() or [])
                counts = [np.bincount(np.concatenate([pair[some], alone[some]]), minlength=len(keys)) for some in (target, slice(None))]
                yield _messages(block, keys, np.array(counts), buckets)
    return run


def _losses(totals: np.ndarray, vocabulary: int, smoothing: float, common: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, word_sums, pair_sums in zip(batch["ids"], batch["texts"], batch["word_sums"], batch["pair_sums"]):
                text, keys, pair, alone = _pairs(texts, word_sums, common, buckets)
                sums = _answers(pair_sums, keys, 2, buckets)
                together, single = sums[:, pair] * (sums[1, pair] >= common), sums[:, alone]
                # A word stands before another as often as it occurs, and so does a boundary.
                before = np.concatenate([single[:, -1:], single[:, :-1]], axis=1)
                loss = np.log2(before + smoothing) - np.log2(together + smoothing * (single + 1) / (totals[:, None] + vocabulary))
                n = np.bincount(text)
                target, background = (np.bincount(text, x) / n for x in loss)
                yield pa.RecordBatch.from_arrays([ids.values, *map(pa.array, (n, target, background, target - background))],
                                                 ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])
    return run


def _by_block(answers: DataFrame, name: str) -> DataFrame:
    """The answers to each block, in the order of its keys."""
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts")))["counts"].alias(name))


def cross_entropy_difference(docs: DataFrame, targets: DataFrame, smoothing: float = 4.0, common: int = 3) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each row of ``docs``.

    ``targets`` names the target set by ``doc_id``. Losses are bits a token; ``score`` is the mean
    of the per-token differences, target less background, so lower means more like the target
    set. Tokens are runs of bytes other than white space, with A-Z in lower case, and the end of
    the text.

    Both models are counted over every document. In both, words that the corpus holds fewer than
    ``common`` times are one symbol, and a pair below ``common`` is judged by its words alone, at
    every size of the corpus. Most of what a corpus knows of rarer ones comes from the very
    document to be scored.

    A null or empty text is one token, its end. A null ``doc_id`` is in no target set. Repeated
    rows count as often as they occur; ids repeated in ``targets`` count once. Without any target
    document all target probabilities are nearly equal and the scores say nothing.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    packs = written(docs.mapInArrow(_pack, f"block long, size long, ids array<{kind}>, lengths array<long>, texts binary"), "text_blocks")
    size, total = packs.agg(F.sum("size"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    buckets = max(1, -(-(size or 0) // BUCKET_BYTES))

    # Ids and labels both grow with the corpus: they are joined alike at every size.
    chosen = targets.select(F.col("doc_id").alias("__target")).filter("__target is not null").distinct()
    marked = written(packs.select("block", F.posexplode(F.arrays_zip("ids", "lengths")).alias("row", "doc"))
                     .select("block", "row", F.col("doc.ids").alias("doc_id"), F.col("doc.lengths").alias("length"))
                     .join(chosen.hint("merge"), F.col("doc_id") == F.col("__target"), "left_semi").select("block", "row", "length"), "target_rows")
    in_target = marked.agg(F.sum("length")).first()[0]

    word_sums = written(packs.select("block", "texts").mapInArrow(_word_counts(buckets), SENT)
                        .groupBy("bucket").applyInArrow(_sums(1, common), ANSWERED), "word_sums")
    vocabulary = (word_sums.agg(F.sum("common")).first()[0] or 0) + 1
    known = packs.select("block", "ids", "texts").join(_by_block(word_sums, "word_sums"), "block") \
        .join(marked.groupBy("block").agg(F.collect_list("row").alias("in_target")), "block", "left")
    pair_sums = known.mapInArrow(_pair_counts(common, buckets), SENT).groupBy("bucket").applyInArrow(_sums(2, common), ANSWERED)
    totals = np.array([in_target or 0, total or 0], float)
    return known.join(_by_block(pair_sums, "pair_sums"), "block").mapInArrow(
        _losses(totals, vocabulary, smoothing, common, buckets),
        f"doc_id {kind}, n_tokens long, target_loss double, background_loss double, score double")
