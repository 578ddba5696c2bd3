"""Byte-level BPE with a sentencepiece model written straight from a vocabulary of ranks.

Every byte is mapped to one printable character, so a vocabulary entry becomes a sentencepiece
piece whose score is its negative rank: merging the best-scored pair first is then the same as
merging the pair of lowest rank. No normalisation is applied. Texts are cut into pre-tokens by
the vocabulary's split pattern, each pre-token is encoded on its own, and ids are decoded by
mapping their pieces back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.text_arrays import blocks, text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_TOKENS = 400_000
CACHED_SIZES = 1_000_000
COUNTED_BYTES = 1 << 23
#: One character for each byte; none of them is white space or a control character.
BYTE_CHARACTERS = [chr(0x100 + b) for b in range(256)]


def _byte_pairs() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For :func:`sure_starts`: the kind of each byte and, by the kinds of two neighbours (8 * first + second), whether
    a token always ends between them, and whether they are the end of white space."""
    other, letter, digit, mark, apostrophe, blank, space, unsure = range(8)   # other: outside ASCII, but not white space
    kinds = np.full(256, unsure, np.uint8)
    kinds[0x21:0x7F] = mark
    for kind, first, last in ((letter, "A", "Z"), (letter, "a", "z"), (digit, "0", "9"), (apostrophe, "'", "'"), (space, "\t", "\r"), (blank, " ", " ")):
        kinds[ord(first):ord(last) + 1] = kind
    kinds[0xC3:] = other
    kinds[[0xE1, 0xE2, 0xE3]] = unsure                                       # these also begin white space
    ends, last_space = np.zeros((8, 8), bool), np.zeros((8, 8), bool)
    seen = [letter, digit, mark, apostrophe]
    ends[np.ix_(seen, [blank, space])] = ends[letter, [digit, mark, apostrophe]] = ends[digit, [letter, mark, apostrophe]] = True
    ends[mark, [letter, digit]] = ends[apostrophe, digit] = ends[space, [other, *seen]] = True
    last_space[np.ix_([blank, space], [other, *seen])] = True
    return kinds, ends.ravel(), last_space.ravel()


_KINDS, _ENDS, _LAST_SPACE = _byte_pairs()


def sure_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where tokens of ``PATTERN`` start for sure, going by neighbouring bytes: the start of each text that isn't
    empty, and most other tokens. Cut there, the texts have the same tokens as before.

    The last white space before a word is a token of its own or, if a blank, belongs to the word. Which
    characters outside ASCII are letters is left to the pattern."""
    kinds = _KINDS[data]
    pairs = kinds[:-1] << 3 | kinds[1:]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    pairs[firsts[1:] - 1] = 63                        # neighbours in different texts say nothing
    starts = np.zeros(len(data), bool)
    starts[1:] = _ENDS[pairs]
    starts[:-1] |= _LAST_SPACE[pairs]
    starts[firsts] = True
    return np.flatnonzero(starts)


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file (base64 token and rank on each line), in order of rank."""
    with open(path, "rb") as file:
        rows = [line.split() for line in file if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(rows, key=lambda row: int(row[1]))]


def named_vocabulary() -> list[bytes]:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: length-delimited bytes, a varint or a 32-bit float."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def model_bytes(vocabulary: Sequence[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; one more id stands for unknown input,
    which cannot occur as every byte has a piece."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))

    mapped = ["".join(BYTE_CHARACTERS[b] for b in token) for token in vocabulary]
    pieces = b"".join(piece(text, -float(rank), 1) for rank, text in enumerate(mapped))
    trainer = _field(3, 2) + _field(4, len(vocabulary) + 1) + _field(40, len(vocabulary)) \
        + b"".join(_field(n, 2**64 - 1) for n in (41, 42, 43))                     # BPE; no <s>, </s> or padding
    normaliser = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))  # no prefix, spaces as they are
    return pieces + piece("<unk>", 0.0, 2) + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encode texts to ids and decode ids to bytes."""

    def __init__(self, vocabulary: Sequence[bytes], pattern: str = PATTERN):
        import regex
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(vocabulary))
        self.split = regex.compile(pattern).findall
        self.has_sure_starts = pattern == PATTERN
        self.pieces = vocabulary
        self.ranks = {token: rank for rank, token in enumerate(vocabulary)}
        self.characters = dict(enumerate(BYTE_CHARACTERS))
        self.known: dict[str, list[int]] = {}
        self.sizes: dict[bytes, int] = {}

    def _encode_tokens(self, tokens: Iterable[str]) -> dict[str, list[int]]:
        """The ids of each pre-token; one that is a vocabulary entry keeps that id."""
        ids, rest = {}, []
        for token in tokens:
            rank = self.ranks.get(token.encode())
            if rank is None:
                rest.append(token)
            else:
                ids[token] = [rank]
        mapped = [token.encode().decode("latin-1").translate(self.characters) for token in rest]
        ids.update(zip(rest, self.model.encode(mapped, num_threads=1) if mapped else []))
        return ids

    def _learn(self, tokens: set[str]) -> None:
        """Encode pre-tokens not met before."""
        if len(self.known) > CACHED_TOKENS:
            self.known = {}
        self.known.update(self._encode_tokens(tokens - self.known.keys()))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        cut = [self.split(text) for text in texts]
        self._learn(set(chain.from_iterable(cut)))
        for tokens in cut:
            yield list(chain.from_iterable(map(self.known.__getitem__, tokens)))

    def count(self, texts: Sequence[str | None] | pa.Array) -> list[int]:
        """The number of ids of each text; null has none.

        All texts are cut where tokens start for sure, and only different pieces are split and encoded. A piece
        not met before costs far more than one that was, so sizes are kept, which take less memory than ids."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        if not self.has_sure_starts:
            return [len(ids) for ids in self.encode([text or "" for text in texts.to_pylist()])]
        data, bounds = text_bytes(texts)
        if not len(data):
            return [0] * len(texts)
        starts = sure_starts(data, bounds)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]) \
            .dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False)
        if len(self.sizes) > CACHED_SIZES:
            self.sizes = {}
        sizes = np.fromiter(map(self.sizes.get, different, repeat(0)), np.int64, len(different))
        new = np.flatnonzero(sizes == 0)
        cut = [self.split(piece.decode()) for piece in different[new]]
        lengths = {token: len(ids) for token, ids in self._encode_tokens(set(chain.from_iterable(cut))).items()}
        sizes[new] = [sum(map(lengths.__getitem__, tokens)) for tokens in cut]
        self.sizes.update(zip(different[new], sizes[new].tolist()))
        totals = np.concatenate([[0], np.cumsum(sizes[pieces.indices.to_numpy()])])
        return np.diff(totals[np.searchsorted(starts, bounds)]).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=1)
def tokenizer(vocabulary: tuple[bytes, ...], pattern: str) -> ByteBpe:
    """The encoder of a vocabulary, kept with all it has learnt for the next task of the same Python worker."""
    return ByteBpe(vocabulary, pattern)


def encode_documents(docs: DataFrame, vocabulary: list[bytes], pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each row of ``docs``.

    Special tokens have no meaning here: their text is encoded like any other. Null and empty
    texts have no ids. Rows are independent, so repeated ids and extra columns do not matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(tuple(vocabulary), pattern)
        for block in blocks(batches, "text"):
            texts = [text or "" for text in block.column("text").to_pylist()]
            ids = pa.array(list(bpe.encode(texts)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), ids], ["doc_id", "ids"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def token_counts(docs: DataFrame, vocabulary: list[bytes], pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the number of ids of each row; rows are treated as in
    :func:`encode_documents`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(tuple(vocabulary), pattern)
        for block in blocks(batches, "text", limit=COUNTED_BYTES):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(bpe.count(block.column("text")), pa.int64())], ["doc_id", "n_tokens"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, n_tokens long")


def encoding_digests(docs: DataFrame, vocabulary: list[bytes], pattern: str = PATTERN) -> DataFrame:
    """Encode each text and decode its ids again: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by a space) and ``decoded_sha256`` (of the decoded bytes). Rows are treated
    as in :func:`encode_documents`; only digests leave the task, not ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(tuple(vocabulary), pattern)
        decimal = [str(rank) for rank in range(len(vocabulary))]
        for block in blocks(batches, "text"):
            texts = [text or "" for text in block.column("text").to_pylist()]
            rows = [(len(ids), hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                     hashlib.sha256(bpe.decode(ids)).hexdigest()) for ids in bpe.encode(texts)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
