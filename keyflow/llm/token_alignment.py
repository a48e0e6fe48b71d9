"""Align the tokens of two vocabularies over the same texts, and count which tokens meet.

Both tokenizers cut the same bytes, so tokens are matched by where they end. Tokens mostly
match one to one for a while, with a constant shift between their numbers; such stretches
are jumped by comparing ever longer pieces of both lists of ends (exponential probing).
Where the ends part, both sides are followed to the next common end, which closes an
irregular group and sets the new shift.

Tokens of one group are linked. How many documents of the whole corpus link a pair tells
which token of the other vocabulary a token usually stands for.
"""

from __future__ import annotations

import array
import base64
import functools
import hashlib
import itertools
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import corpus
from keyflow.sources.storage import new_output_dir, write_table

#: Bytes of text whose tokens a worker remembers, by the words they come from.
REMEMBERED = 4_000_000
#: Bytes of text whose documents travel together, unless a single one has more.
PACK_BYTES = 8_000_000
#: A space before anything but white space begins a token in both vocabularies, so texts are cut there.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_IRREGULAR = re.compile(r" (?:\s|$)")
#: How a byte-level vocabulary splits texts before it joins bytes to tokens.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TwoVocabularies(dict):
    """The tokens of a piece of text that begins with a space, under both vocabularies.

    A value has for each of them the ids and byte lengths of its tokens in turn, or is None
    where the bytes of the tokens are not those of the text.
    """

    def __init__(self, byte_level_file: str, sentence_piece_file: str):
        import sentencepiece
        import tiktoken

        with open(byte_level_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=sentence_piece_file)
        self.bytes_a = {rank: token for token, rank in ranks.items()}
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.held = 0

    def encode(self, text: str) -> tuple[bytes, bytes] | None:
        raw = text.encode("utf-8", "surrogatepass")
        a = self.a.encode_ordinary(text)
        b = self.b.encode(text[1:])
        parts_a, parts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(parts_a) != raw or b"".join(parts_b) != raw:
            return None
        return tuple(array.array("i", itertools.chain.from_iterable(zip(ids, map(len, parts)))).tobytes()
                     for ids, parts in ((a, parts_a), (b, parts_b)))

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        found = self.encode(word)
        if len(word) < 100:  # longer ones hardly come again
            self.held += len(word)
            if self.held > REMEMBERED:
                self.clear()
                self.held = len(word)
            self[word] = found
        return found

    def of(self, text: str | None) -> list[np.ndarray] | None:
        """Ids and ends of the tokens of ``text`` behind a space, or None if it has none."""
        if not text:
            return None
        if _IRREGULAR.search(text) or text[0] == " ":
            words = _CUT.split(" " + text)
        else:
            words = [" " + word for word in text.split(" ")]
        found = list(map(self.__getitem__, words))
        if None in found:
            found = [self.encode(" " + text)]
            if found[0] is None:
                return None
        a, b = (np.frombuffer(b"".join(part), np.int32).reshape(-1, 2).T for part in zip(*found))
        return [a[0], np.cumsum(a[1]), b[0], np.cumsum(b[1])]


@functools.cache
def two_vocabularies(byte_level_file: str, sentence_piece_file: str) -> TwoVocabularies:
    """The vocabularies of this process; a worker keeps them from task to task."""
    return TwoVocabularies(byte_level_file, sentence_piece_file)


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side form each group, given where tokens end.

    Groups are the smallest runs of tokens that end together. The last ends must be equal.
    """
    a, b = ends_a.astype(np.int64).tobytes(), ends_b.astype(np.int64).tobytes()
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    n_a, n_b, i, j = len(list_a), len(list_b), 0, 0
    runs, groups_a, groups_b = [], [], []  # lengths of the one-to-one runs, and the groups between them
    while i < n_a:
        begin, width = i, 1
        while i < n_a and a[8 * i:8 * (i + width)] == b[8 * j:8 * (j + width)]:
            i, j, width = min(i + width, n_a), min(j + width, n_b), 2 * width
        while i < n_a and width > 1:  # the run ends within the piece that differs
            width //= 2
            if a[8 * i:8 * (i + width)] == b[8 * j:8 * (j + width)]:
                i, j = i + width, j + width
        runs.append(i - begin)
        if i < n_a:
            first_a, first_b = i, j
            end_a, end_b = list_a[i], list_b[j]
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = list_a[i]
                else:
                    j += 1
                    end_b = list_b[j]
            i, j = i + 1, j + 1
            groups_a.append(i - first_a)
            groups_b.append(j - first_b)
    at = np.cumsum(runs, dtype=np.int64)[:len(groups_a)] + np.arange(len(groups_a))
    sizes_a, sizes_b = np.ones((2, sum(runs) + len(groups_a)), np.int64)
    sizes_a[at], sizes_b[at] = groups_a, groups_b
    return sizes_a, sizes_b


@dataclass
class Alignment:
    """Token ids of a text under both vocabularies, and how many of them each group has."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    sizes_a: np.ndarray
    sizes_b: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The different linked id pairs, as a * 2**32 + b, and how many links each has."""
        stops_a, stops_b = np.cumsum(self.sizes_a), np.cumsum(self.sizes_b)
        large = self.sizes_a * self.sizes_b > 10_000
        partners = np.repeat(np.where(large, 0, self.sizes_b), self.sizes_a)  # of each token of a
        first = np.repeat(stops_b - self.sizes_b, self.sizes_a)
        b = np.repeat(first - np.cumsum(partners) + partners, partners) + np.arange(partners.sum())
        pairs, times = np.unique((np.repeat(self.ids_a, partners).astype(np.int64) << 32) + self.ids_b[b], return_counts=True)
        for group in np.flatnonzero(large):  # equal tokens of a large group are paired once
            mine, n = np.unique(self.ids_a[stops_a[group] - self.sizes_a[group]:stops_a[group]], return_counts=True)
            other, m = np.unique(self.ids_b[stops_b[group] - self.sizes_b[group]:stops_b[group]], return_counts=True)
            pairs = np.concatenate([pairs, ((mine.astype(np.int64) << 32)[:, None] + other).ravel()])
            times = np.concatenate([times, np.outer(n, m).ravel()])
        if large.any():
            pairs, number = np.unique(pairs, return_inverse=True)
            times = np.bincount(number, times).astype(np.int64)
        return pairs, times


def groups(found: Alignment | None) -> list[dict[str, list[int]]]:
    """The groups of a text, each the token ids of both vocabularies."""
    if found is None:
        return []
    cut = [np.split(ids, np.cumsum(sizes)[:-1]) for ids, sizes in ((found.ids_a, found.sizes_a), (found.ids_b, found.sizes_b))]
    return [{"a": a.tolist(), "b": b.tolist()} for a, b in zip(*cut)]


@functools.cache
def _written(n: int) -> np.ndarray:
    """Ids below ``n`` as text, followed by a comma, a bar or a semicolon."""
    return np.array([[f"{i}{mark}" for i in range(n)] for mark in ",|;"], object)


def groups_digest(found: Alignment | None) -> str:
    """SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
    if found is None:
        return ""
    stops_a, stops_b = np.cumsum(found.sizes_a), np.cumsum(found.sizes_b)
    n_a, n_b = len(found.ids_a), len(found.ids_b)
    at_a = np.arange(n_a) + np.repeat(stops_b - found.sizes_b, found.sizes_a)
    at_b = np.arange(n_b) + np.repeat(stops_a, found.sizes_b)
    ids, mark = np.empty(n_a + n_b, np.int64), np.zeros(n_a + n_b, np.int64)
    ids[at_a], ids[at_b] = found.ids_a, found.ids_b
    mark[at_a[stops_a - 1]], mark[at_b[stops_b - 1]] = 1, 2
    size = 1 << int(ids.max()).bit_length()
    return hashlib.sha256("".join(_written(size)[mark, ids].tolist())[:-1].encode()).hexdigest()


_NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned(docs: DataFrame, files: tuple[str, str], describe: Callable[[Alignment | None], object], described: str) -> DataFrame:
    """Packs of documents: their numbers, the different pairs that each pack links, and which of these each document links."""
    fields = [f"doc_id: bigint, {', '.join(f'{name}: bigint' for name in [*_NUMBERS, 'n_pairs'])}, {described}"]
    schema = (f"pack BIGINT, docs ARRAY<STRUCT<{fields[0]}>>, pairs ARRAY<BIGINT>, n_docs ARRAY<BIGINT>, "
              "numbers BINARY, times BINARY")
    name = described.split(":")[0].strip()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = two_vocabularies(*files)
        rows, links, held = [], [], 0

        def packed() -> pa.RecordBatch:
            pairs, numbers = np.unique(np.concatenate([p for p, _ in links]), return_inverse=True)
            times = np.concatenate([n for _, n in links]).astype(np.int32)
            return pa.RecordBatch.from_pylist([{
                "pack": int.from_bytes(os.urandom(8), signed=True), "docs": rows, "pairs": pairs,
                "n_docs": np.bincount(numbers, minlength=len(pairs)), "numbers": numbers.astype(np.int32).tobytes(),
                "times": times.tobytes()}], schema=arrow)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                tokens, found = vocabularies.of(text), None
                pairs = times = np.zeros(0, np.int64)
                if tokens:
                    ids_a, ends_a, ids_b, ends_b = tokens
                    found = Alignment(ids_a, ids_b, *align(ends_a, ends_b))
                    pairs, times = found.links()
                numbers = [len(found.ids_a), len(found.ids_b), len(found.sizes_a), int(times.sum())] if found else [0] * 4
                rows.append({"doc_id": doc_id, **dict(zip(_NUMBERS, numbers)), "n_pairs": len(pairs), name: describe(found)})
                links.append((pairs, times))
                held += len(text or "")
                if held > PACK_BYTES:
                    yield packed()
                    rows, links, held = [], [], 0
        if rows:
            yield packed()

    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def align_tokens(docs: DataFrame, byte_level_file: str | None = None, sentence_piece_file: str | None = None,
                 describe: Callable[[Alignment | None], object] = groups,
                 described: str = "groups: array<struct<a: array<int>, b: array<int>>>") -> DataFrame:
    """Align two vocabularies over ``docs`` (doc_id, text): one row per row, with its groups and links.

    The files are the ranks of a byte-level vocabulary (a, a file for tiktoken) and a sentencepiece
    model (b), by default ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names; executors read them under the same paths. Both see the text
    behind a space, and strings of special tokens as plain text.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and linked token
    pairs. A pair of ids counts as often as documents link it: ``count_sum`` adds this up over
    a document's links, ``n_best`` counts its links whose count is the highest of their id
    in a. ``describe`` turns the alignment of a document into the column ``described``.
    Null and empty texts have no tokens, nor have texts that a vocabulary can't give back.
    Repeated rows count each; other columns are not used. No rows give no rows.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = (byte_level_file or os.path.join(folder, "byte_bpe_50k.tiktoken"),
             sentence_piece_file or os.path.join(folder, "piece_bpe_32k.model"))
    spark = docs.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, new_output_dir(spark, "token-alignment"))

    packs = stored(_aligned(docs, files, describe, described))
    # A pack names each pair once, however many of its documents link it.
    linked = packs.select("pack", F.explode(F.arrays_zip("pairs", "n_docs")).alias("of")).select("pack", "of.pairs", "of.n_docs")
    counts = stored(linked.groupBy("pairs").agg(F.sum("n_docs").alias("count")))
    highest = counts.groupBy(F.shiftright("pairs", 32).alias("a")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, F.shiftright("pairs", 32) == F.col("a")).select(
        F.col("pairs").alias("pair"), "count", (F.col("count") == F.col("highest")).alias("best"))
    back = linked.join(counts, F.col("pairs") == F.col("pair")).groupBy("pack").agg(
        F.array_sort(F.collect_list(F.struct("pair", "count", "best"))).alias("found"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                docs = batch["docs"].slice(row, 1).flatten()
                found = batch["found"].slice(row, 1).flatten()
                numbers, times = (np.frombuffer(batch[name][row].as_py(), np.int32) for name in ("numbers", "times"))
                doc = np.repeat(np.arange(len(docs)), docs.field("n_pairs").to_numpy())
                count = np.zeros(len(numbers), np.int64)
                best = np.zeros(len(numbers), bool)
                if len(numbers):
                    count, best = (found.field(i).to_numpy(zero_copy_only=False)[numbers] for i in (1, 2))
                total = np.zeros(len(docs), np.int64)
                np.add.at(total, doc, count * times)
                fields = {field.name: docs.field(i) for i, field in enumerate(docs.type) if field.name != "n_pairs"}
                fields["n_best"] = pa.array(np.bincount(doc, np.where(best, times, 0), len(docs)).astype(np.int64))
                fields["count_sum"] = pa.array(total)
                yield pa.RecordBatch.from_arrays(list(fields.values()), names=list(fields))

    columns = ", ".join(f"{name} BIGINT" for name in ["doc_id", *_NUMBERS])
    return packs.join(back, "pack", "left").select("docs", "numbers", "times", "found").mapInArrow(
        add_up, f"{columns}, {described}, n_best BIGINT, count_sum BIGINT")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens under both vocabularies: groups, links and how common these are."""
    found = align_tokens(corpus.load(spark, root, "documents"), describe=groups_digest, described="groups_sha256: string")
    return found.select("doc_id", *_NUMBERS, "n_best", "count_sum", "groups_sha256")
