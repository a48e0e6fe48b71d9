"""Language-model scores from an n-gram trie in Elias-Fano code.

The trie has a level of words and a level of word pairs, each a rising sequence of
numbers: word hashes, and context number times vocabulary size plus successor number. In
Elias-Fano code a number's low bits are stored as they are and its high bits in unary,
from which selecting a bit gives a monotone pointer to the few entries a number can be
among. So a successor is searched among those of its context only. Probabilities are
smoothed when the trie is built and quantised to 16 bits.

Levels are cut into files that tasks write to the shared folder and every worker maps
into memory; nothing passes through the driver but one row per file. The model grows with
the corpus: all words and all pairs are in it, unless ``min_pairs`` asks for those seen more often.
"""

from __future__ import annotations

import functools
import json
import mmap
import os
import tempfile
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import corpus
from keyflow.sources.storage import new_output_dir, write_table

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(1)
WORDS_A_FILE, TOKENS_A_FILE = 4_000_000, 8_000_000
_STEP = 12 / 65_535  # probabilities are kept as multiples of it, in powers of 10 from 0 to -12


def _quantised(log10: np.ndarray) -> np.ndarray:
    return np.round(np.clip(-log10, 0, 12) / _STEP).astype(np.uint16)


def elias_fano(values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode rising ``values``; the number of low bits is rounded up to whole bytes."""
    n = max(1, len(values))
    spread = int(values[-1]) // n if len(values) else 0
    low_bytes = min(7, -(-spread.bit_length() // 8))
    high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
    bits = np.zeros((int(high[-1]) + len(values) + 128) // 64 * 64 if len(values) else 64, np.uint8)
    bits[high + np.arange(len(values))] = 1  # a one for each value, a zero after all of each high part
    packed = np.packbits(bits, bitorder="little").view(np.uint64)
    zeros = 64 - np.bitwise_count(packed).astype(np.int64)
    low = values.view(np.uint8).reshape(-1, 8)[:, :low_bytes]
    return {"low": np.ascontiguousarray(low), "high": packed, "zeros": np.cumsum(zeros) - zeros}


def _select_zero(code: dict[str, np.ndarray], k: np.ndarray) -> np.ndarray:
    """The position of each ``k``-th zero, from 0."""
    word = np.searchsorted(code["zeros"], k, side="right") - 1
    left, rest, at = k - code["zeros"][word], ~code["high"][word], np.zeros(len(k), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        here = np.bitwise_count(rest & np.uint64((1 << width) - 1)).astype(np.int64)
        beyond = left >= here
        left = left - here * beyond
        rest = np.where(beyond, rest >> np.uint64(width), rest)
        at += width * beyond
    return word * 64 + at


def find(code: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """The index of each value in the sequence, or -1."""
    n, low_bytes = code["low"].shape
    shift = np.uint64(8 * low_bytes)
    high = (values >> shift).astype(np.int64)
    total = int(code["zeros"][-1]) + 64 - int(np.bitwise_count(code["high"][-1]))
    inside = high < total
    high = np.where(inside, high, 0)
    start = np.where(high > 0, _select_zero(code, np.maximum(high - 1, 0)) - high + 1, 0)
    stop = np.where(inside, np.minimum(_select_zero(code, high) - high, n), start)
    end, wanted = stop, values & np.uint64((1 << int(shift)) - 1)

    def low(at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), 8), np.uint8)
        out[:, :low_bytes] = code["low"][at]
        return out.view(np.uint64)[:, 0]

    while n and (open_ := start < stop).any():  # the first entry of the context that is not smaller
        middle = (start + stop) // 2
        less = low(np.minimum(middle, n - 1)) < wanted
        start, stop = np.where(open_ & less, middle + 1, start), np.where(open_ & ~less, middle, stop)
    if not n:
        return np.full(len(values), -1)
    return np.where((start < end) & (low(np.minimum(start, n - 1)) == wanted), start, -1)


def _store(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays into one file that can be mapped; a repeated task replaces it as a whole."""
    head = json.dumps({name: [a.dtype.str, a.shape] for name, a in arrays.items()}).encode()
    system, name = fs.FileSystem.from_uri(path)
    part = f"{name}.{os.getpid()}"
    with system.open_output_stream(part) as out:
        out.write(len(head).to_bytes(8, "little") + head + b" " * (-len(head) % 8))
        for a in arrays.values():
            out.write(a.tobytes() + bytes(-a.nbytes % 8))
    system.move(part, name)


@functools.lru_cache(maxsize=256)
def _mapped(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped where it lies, or from a copy without a name if it is not a local one."""
    system, name = fs.FileSystem.from_uri(path)
    if isinstance(system, fs.LocalFileSystem):
        file = open(name, "rb")
    else:
        file = tempfile.TemporaryFile()
        with system.open_input_stream(name) as source:
            while block := source.read(1 << 24):
                file.write(block)
        file.flush()
    with file:
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    size = int.from_bytes(data[:8], "little")
    at, arrays = 8 + size + -size % 8, {}
    for key, (kind, shape) in json.loads(data[8:8 + size]).items():
        count = int(np.prod(shape))
        arrays[key] = np.frombuffer(data, kind, count, at).reshape(shape)
        at += arrays[key].nbytes + -arrays[key].nbytes % 8
    return arrays


class NgramModel:
    """Where the files of a trie lie, and how words and pairs are dealt to them."""

    def __init__(self, folder: str, sizes: list[int], tokens: int, pair_files: int):
        self.folder, self.tokens, self.pair_files = folder, tokens, pair_files
        self.first = np.cumsum([0, *sizes])  # the number of each word file's first word
        self.distinct = int(self.first[-1])

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number (-1: unknown) and the count of each word."""
        hashes, place = np.unique(hashes, return_inverse=True)
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        files = len(self.first) - 1
        mine = (hashes % np.uint64(files)).astype(int)
        for file in np.unique(mine):
            level = _mapped(f"{self.folder}/words-{file}")
            rows = np.flatnonzero(mine == file)
            at = find(level, hashes[rows])
            number[rows] = np.where(at < 0, -1, at + self.first[file])
            count[rows] = np.where(at < 0, 0, level["count"][at])
        return number[place], count[place]

    def unigram(self, count: np.ndarray) -> np.ndarray:
        """Log10 of the smoothed share of words that occur ``count`` times."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def pairs(self, before: np.ndarray, after: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Log10 of the probability of each word after its context, given that without one."""
        score = alone.copy()
        for file in np.unique(before[before >= 0] % self.pair_files):
            level = _mapped(f"{self.folder}/pairs-{file}")
            rows = np.flatnonzero((before >= 0) & (before % self.pair_files == file))
            context = before[rows] // self.pair_files
            score[rows] -= level["rest"][context] * _STEP
            seen = np.flatnonzero(after[rows] >= 0)
            at = find(level, (context[seen] * self.distinct + after[rows][seen]).astype(np.uint64))
            score[rows[seen[at >= 0]]] = level["probability"][at[at >= 0]] * -_STEP
        return score


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by :data:`END`, and where each text begins."""
    each = [np.append(corpus.word_hashes().of(text), END) for text in texts]
    sizes = np.array([len(e) for e in each], np.int64)
    return np.concatenate(each) if each else np.zeros(0, np.uint64), np.cumsum(sizes) - sizes


def _before(values: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    previous = np.roll(values, 1)
    previous[starts] = end
    return previous


def fit_model(docs: DataFrame, min_pairs: int = 1, discount: float = 0.75) -> NgramModel:
    """Learn from the whole ``text`` of every row of ``docs``; null counts as empty."""
    spark = docs.sparkSession
    folder = new_output_dir(spark, "ngram-model")
    folder = folder if "://" in folder else folder.replace("file:", "file://") if folder.startswith("file:") else f"file://{folder}"
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()

        def table() -> pa.RecordBatch:
            words = np.fromiter(seen.keys(), np.uint64, len(seen)).view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(words), pa.array(np.fromiter(seen.values(), np.int64, len(seen)))], names=["word", "n"])

        for batch in batches:
            word, n = np.unique(_tokens(batch["text"].to_pylist())[0], return_counts=True)
            seen.update(dict(zip(word.tolist(), n.tolist())))
            if len(seen) > 1_000_000:
                yield table()
                seen.clear()
        yield table()

    counts = write_table(docs.select("text").mapInArrow(count, "word BIGINT, n BIGINT").groupBy("word").agg(
        F.sum("n").alias("n")), new_output_dir(spark, "word-counts"))
    total = counts.agg(F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    files = -(-total.distinct // WORDS_A_FILE) or 1

    def write_words(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        word = table["word"].to_numpy().view(np.uint64)
        order = np.argsort(word)
        _store(f"{folder}/words-{key[0].as_py()}", elias_fano(word[order]) | {"count": table["n"].to_numpy()[order]})
        return pa.table({"file": [key[0].as_py()], "size": [len(word)]})

    # Files go by the unsigned hash; 2^64 leaves 2^64 modulo files more than the signed one.
    file = F.pmod(F.pmod("word", F.lit(files)) + F.when(F.col("word") < 0, F.lit(2 ** 64 % files)).otherwise(0), F.lit(files))
    sizes = {row["file"]: row["size"] for row in counts.groupBy(file.alias("file")).applyInArrow(
        write_words, "file BIGINT, size BIGINT").collect()}
    for missing in set(range(files)) - sizes.keys():
        _store(f"{folder}/words-{missing}", elias_fano(np.zeros(0, np.uint64)) | {"count": np.zeros(0, np.int64)})
    model = NgramModel(folder, [sizes.get(i, 0) for i in range(files)], total.tokens, -(-total.tokens // TOKENS_A_FILE) or 1)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts = _tokens(batch["text"].to_pylist())
            number = model.words(hashes)[0]
            end = int(model.words(np.array([END]))[0][0])
            before = _before(number, starts, end)
            key, n = np.unique((before.astype(np.uint64) << np.uint64(32)) | number.astype(np.uint64), return_counts=True)
            mine = ((key >> np.uint64(32)) % np.uint64(model.pair_files)).astype(int)
            for file in np.unique(mine):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file], pa.int64()), pa.array([key[mine == file].tobytes()], pa.binary()),
                     pa.array([n[mine == file].astype(np.uint32).tobytes()], pa.binary())], names=["file", "pairs", "n"])

    def write_pairs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        file = key[0].as_py()
        pairs = np.concatenate([np.frombuffer(p, np.uint64) for p in table["pairs"].to_pylist()])
        n = np.concatenate([np.frombuffer(p, np.uint32) for p in table["n"].to_pylist()])
        order = np.argsort(pairs, kind="stable")
        pairs, starts = np.unique(pairs[order], return_index=True)
        n = np.add.reduceat(n[order], starts, dtype=np.int64)
        context = (pairs >> np.uint64(32)).astype(np.int64) // model.pair_files
        contexts = -(-(model.distinct - file) // model.pair_files)
        seen = np.bincount(context, n, minlength=contexts)  # how often something follows the context
        often = n >= min_pairs
        context, after, n = context[often], (pairs[often] & np.uint64(0xFFFFFFFF)).astype(np.int64), n[often]
        own = (n - discount) / seen[context]
        rest = 1 - np.bincount(context, own, minlength=contexts)
        alone = np.concatenate([level["count"] for level in (_mapped(f"{folder}/words-{i}") for i in range(files))])[after]
        probability = own + rest[context] * 10 ** model.unigram(alone)
        _store(f"{folder}/pairs-{file}", elias_fano((context * model.distinct + after).astype(np.uint64)) | {
            "probability": _quantised(np.log10(probability)), "rest": _quantised(np.log10(np.maximum(rest, 1e-12)))})
        return pa.table({"file": [file]})

    written = docs.select("text").mapInArrow(pair, "file BIGINT, pairs BINARY, n BINARY").groupBy("file").applyInArrow(
        write_pairs, "file BIGINT").collect()
    for missing in set(range(model.pair_files)) - {row["file"] for row in written}:
        _store(f"{folder}/pairs-{missing}", elias_fano(np.zeros(0, np.uint64)) | {
            "probability": np.zeros(0, np.uint16), "rest": np.zeros(-(-model.distinct // model.pair_files) + 1, np.uint16)})
    return model


def score_texts(docs: DataFrame, model: NgramModel, extra: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, the ``extra`` columns, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Scores are log10 probabilities of the whole text with its end: ``base_score`` by the
    shares of words alone, ``score`` by the trie. Null text counts as empty; repeated rows
    are scored each, and no rows give no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(model.words(np.array([END]))[0][0])
        for whole in batches:
            for at in range(0, whole.num_rows, 1_000):
                batch = whole.slice(at, 1_000)
                hashes, starts = _tokens(batch["text"].to_pylist())
                number, count = model.words(hashes)
                alone = model.unigram(count)
                by_pairs = model.pairs(_before(number, starts, end), number, alone)
                sums = [np.add.reduceat(x, starts) for x in (np.ones(len(count), np.int64), (count > 0).astype(np.int64), alone, by_pairs)]
                kept = [name for name in batch.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name] for name in kept), pa.array(sums[0]), pa.array(sums[1]),
                     pa.array(np.full(len(starts), model.tokens, np.int64)), pa.array(sums[2]), pa.array(sums[3])],
                    names=[*kept, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    given = docs.select("doc_id", *[column.alias(name) for name, column in (extra or {}).items()], "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema if f.name != "text")
    return given.mapInArrow(
        score, f"{fields}, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, score DOUBLE")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score under a model of four fifths of them; the rest, chosen by id, is held out."""
    docs = corpus.load(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_texts(docs, fit_model(docs.where(~held_out)), {"held_out": held_out})
