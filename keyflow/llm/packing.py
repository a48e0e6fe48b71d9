"""Pack tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: a piece goes where the squared counts of open sequences per
free length become smallest, so that no free length piles up without pieces to fit
it. Sequences filled to the last token are final; the pieces of the others are packed
again, longest first, for as long as that saves sequences.

Pieces are packed in groups of some ten thousand, each in one task of bounded memory.
A group leaves a few sequences partly empty, however large the corpus is.
"""

from __future__ import annotations

import array
import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import corpus
from keyflow.sources.storage import new_output_dir, write_table

PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
PLACED = f"{PIECES}, sequence_id BIGINT, offset BIGINT"


class TokenIds(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of text between single spaces.

    A space before anything but white space always begins a token of a byte-level
    vocabulary, so a text may be cut there. Frequent words are then looked up instead
    of being split and merged again. At most ``limit`` words are remembered.
    """

    def __init__(self, file: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_file(file).encode
        self.limit = limit

    def __missing__(self, word: str) -> bytes:
        ids = array.array("I", self.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if re.search(r" (?:\s|$)", text):
            words = re.split(r"(?<=\S)(?= \S)", text)
        else:
            first, *words = text.split(" ")
            words = [first, *(" " + word for word in words)]
        return b"".join(map(self.__getitem__, words))


@functools.cache
def token_ids(file: str) -> TokenIds:
    """The token ids of this process; a worker keeps them from task to task."""
    return TokenIds(file)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The token pieces of ``docs`` (doc_id, text): :data:`PIECES`.

    A document is its token ids and ``end_id``; null text counts as empty. Only
    documents of more than ``capacity`` ids are cut, all their pieces but the first
    being full. ``start`` counts the document's ids before the piece, ``ids_crc32`` is
    the CRC-32 of its ids as little-endian unsigned 32-bit numbers.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    end = array.array("I", [end_id]).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = tokens.of(text or "") + end
                at, n = 0, len(ids) // 4
                for piece in range(-(-n // capacity)):
                    length = (n - 1) % capacity + 1 if piece == 0 else capacity
                    rows.append((doc_id, piece, at, length, zlib.crc32(ids[4 * at:4 * (at + length)])))
                    at += length
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[list[list[int]], list[list[int]]]:
    """One pass of sum-of-squares packing: the full sequences and the open ones.

    Each is a list of indexes into ``lengths``, which are placed in their order.
    """
    count = np.zeros(capacity + 1)  # open sequences by free length
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences: list[list[int]] = []
    for item, length in enumerate(lengths.tolist()):
        here = count[length:capacity]
        # How much half the sum of squares grows if a sequence of each free length takes the piece.
        growth = np.where(here > 0, count[:capacity - length] - here + 1, np.inf)
        if len(growth) and here[0] > 0:
            growth[0] = 0.5 - here[0]
        left = int(growth.argmin()) if len(growth) else 0
        if len(growth) and growth[left] <= count[capacity - length] + 0.5:
            sequence = by_free[length + left].pop()
            count[length + left] -= 1
        else:
            left, sequence = capacity - length, len(sequences)
            sequences.append([])
        sequences[sequence].append(item)
        if left:
            count[left] += 1
            by_free[left].append(sequence)
    still_open = {sequence for free in by_free for sequence in free}
    return ([s for i, s in enumerate(sequences) if i not in still_open],
            [s for i, s in enumerate(sequences) if i in still_open])


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece, given the pieces' lengths."""
    rest = np.argsort(-lengths, kind="stable")
    final: list[np.ndarray] = []
    left_open: list[np.ndarray] = []
    while len(rest):
        full, still_open = fill_sequences(lengths[rest], capacity)
        if left_open and len(full) + len(still_open) >= len(left_open):
            break
        final += [rest[s] for s in full]
        left_open = [rest[s] for s in still_open]
        rest = np.concatenate(left_open) if left_open else rest[:0]
        rest = rest[np.argsort(-lengths[rest], kind="stable")]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, items in enumerate([*final, *left_open]):
        sequence[items] = number
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_pieces: int = 50_000) -> DataFrame:
    """Place ``pieces`` (:data:`PIECES`) into sequences: :data:`PLACED`.

    Pieces of one ``sequence_id`` lie at ``offset`` without gaps, at most ``capacity``
    tokens together. About ``group_pieces`` pieces, drawn by a hash, are packed at a
    time. Repeated rows are pieces of their own.
    """
    pieces = write_table(pieces, new_output_dir(pieces.sparkSession, "token-pieces"))
    groups = -(-pieces.count() // group_pieces) or 1
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("group")

    def place(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns(["group"]).sort_by([(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")])
        sequence, offset = pack_lengths(table["length"].to_numpy(), capacity)
        return (table.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    return pieces.select("*", group).groupBy("group").applyInArrow(place, PLACED)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and place every piece into a sequence: :data:`PLACED`.

    ``tokenizer_file`` is a byte-level vocabulary for the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; executors read it under
    the same path. Other columns are not used. No rows give no rows.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(tokenize_pieces(docs, tokenizer_file, capacity, end_id), capacity)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of at most 1,024 tokens."""
    return pack_documents(corpus.load(spark, root, "documents"))
