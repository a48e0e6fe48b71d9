"""Group spelling variants: words one edit apart, and the frequent form that each leads to.

A word is a point whose coordinates count its letters. Inserting, deleting or replacing
one letter moves it by one or two in L1 distance, so near words lie in a small box around
it. K-d trees find them: the upper levels of one tree cut all words into parts, one for
each task, and every word visits the parts whose boxes are close enough. Within a part,
each pair of word lengths that an edit can join is searched with a tree of its own, and the
letters of what is found are compared in order.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import corpus
from keyflow.sources.storage import new_output_dir, write_table

#: Letters share coordinates, which never moves words apart.
LETTERS = 32
#: Words of one part, more or less.
PART_WORDS = 40_000
#: Words from which the parts are laid out, for each part.
SAMPLE = 50


def _counts(words: list[bytes]) -> np.ndarray:
    """How often each of the :data:`LETTERS` kinds of letters occurs in each word."""
    sizes = [len(word) for word in words]
    kinds = np.frombuffer(b"".join(words), np.uint8) % LETTERS
    at = np.repeat(np.arange(len(words)) * LETTERS, sizes) + kinds
    return np.bincount(at, minlength=len(words) * LETTERS).reshape(len(words), LETTERS).astype(np.int32)


class Tree:
    """A k-d tree over letter counts, of ``depth`` levels of cuts at the median."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.letter = np.zeros((1 << depth) - 1, np.int64)
        self.cut = np.full((1 << depth) - 1, np.iinfo(np.int32).max)  # smaller counts go left
        rows = [np.arange(len(points))]
        for level in range(depth):
            below = []
            for node, mine in enumerate(rows, (1 << level) - 1):
                if len(mine) > 1:
                    self.letter[node], self.cut[node] = _halve(points[mine])
                left = points[mine, self.letter[node]] < self.cut[node]
                below += [mine[left], mine[~left]]
            rows = below
        self.leaves = rows

    def visits(self, points: np.ndarray, gain: bool, lose: bool, gained: np.ndarray | None = None,
               lost: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, gained, lost): where ``points[row]`` can lie once it may ``gain`` one letter and ``lose`` another.

        ``gained`` and ``lost`` are the letters that the boxes on the way call for, or -1;
        those given are called for already.
        """
        row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        gained = np.full(len(points), -1) if gained is None else gained
        lost = np.full(len(points), -1) if lost is None else lost
        for _ in range(self.depth):
            letter, cut = self.letter[node], self.cut[node]
            short = cut - points[row, letter]  # letters missing for the right side
            left, right = short > 0, short <= 0
            if gain:
                more = np.flatnonzero((short == 1) & ((gained == -1) | (gained == letter)) & (lost != letter))
            if lose:
                less = np.flatnonzero((short == 0) & ((lost == -1) | (lost == letter)) & (gained != letter))
            more, less = more if gain else row[:0], less if lose else row[:0]
            stay_left, stay_right = np.flatnonzero(left), np.flatnonzero(right)
            rows = np.concatenate([stay_left, less, stay_right, more])
            to_right = np.arange(len(rows)) >= len(stay_left) + len(less)
            gained = np.concatenate([gained[rows[:len(rows) - len(more)]], letter[more]])
            lost = lost[rows]
            lost[len(stay_left):len(stay_left) + len(less)] = letter[less]
            row, node = row[rows], 2 * node[rows] + 1 + to_right
        return row, node - ((1 << self.depth) - 1), gained, lost


def _halve(points: np.ndarray) -> tuple[int, int]:
    """The letter and the count that cut ``points`` into the most equal halves."""
    middle = np.sort(points, axis=0)[len(points) // 2]
    best = (len(points) + 1, 0, 0)
    for cut in (middle, middle + 1):
        left = (points < cut).sum(axis=0)
        uneven = np.abs(2 * left - len(points))
        best = min(best, (int(uneven.min()), int(uneven.argmin()), int(cut[uneven.argmin()])))
    return best[1], best[2]


def _gray(points: np.ndarray) -> np.ndarray:
    """Letter counts modulo 4 as 64 bits, of which one more or less of a letter flips just one."""
    code = (points & 3 ^ (points & 3) >> 1).astype(np.uint64)
    return (code << np.arange(0, 2 * LETTERS, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in each row of ``a`` and ``b`` are one edit apart; those of ``b`` are as long or one longer."""
    size = a.shape[1]
    if size == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    front = np.cumprod(a == b[:, :size], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    back = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return front + back >= size


def near_pairs(a: list[bytes], b: list[bytes], gained: np.ndarray | None = None, lost: np.ndarray | None = None,
               leaf: int = 16, block: int = 2_000) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose words are one edit apart.

    All words of ``a`` have one length, those of ``b`` the same or one more. ``gained`` and
    ``lost`` are letters that the edit of a word in ``a`` must add or take away, or -1.
    """
    found = [np.zeros((2, 0), np.int64)]
    if a and b:
        points, targets = _counts(a), _counts(b)
        tree = Tree(targets, max(0, (len(b) // leaf).bit_length()))
        bits, target_bits = _gray(points), _gray(targets)
        sizes = np.array([len(rows) for rows in tree.leaves])
        begin, order = np.cumsum(sizes) - sizes, np.concatenate(tree.leaves)
        letters_a = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)
        letters_b = np.frombuffer(b"".join(b), np.uint8).reshape(len(b), -1)
        longer = len(b[0]) > len(a[0])
        for at in range(0, len(a), block):
            known = [letters if letters is None else letters[at:at + block] for letters in (gained, lost)]
            row, part, _, _ = tree.visits(points[at:at + block], True, not longer, *known)
            left, n = np.repeat(row + at, sizes[part]), sizes[part]
            right = order[np.repeat(begin[part] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            near = np.flatnonzero(np.bitwise_count(bits[left] ^ target_bits[right]) <= 2 - longer)
            # Long words are compared in smaller blocks.
            for some in np.array_split(near, 1 + len(near) * len(b[0]) // 10_000_000):
                good = some[_one_edit(letters_a[left[some]], letters_b[right[some]])]
                found.append(np.stack([left[good], right[good]]))
    return tuple(np.concatenate(found, axis=1))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n): all pairs of ``words`` (word, n) one edit apart, in both orders; ``n`` is that of ``near``.

    ``words`` are distinct and hold characters below U+0100 only.
    """
    spark = words.sparkSession
    total = words.count()
    depth = max(0, (total // PART_WORDS).bit_length())
    # The sample grows with the number of parts, not with the text.
    drawn = words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE << depth) if depth else words.limit(0)
    top = spark.sparkContext.broadcast(Tree(_counts([row.word.encode("latin-1") for row in drawn.toLocalIterator()])
                                            if depth else np.zeros((0, LETTERS), np.int32), depth))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _counts([word.encode("latin-1") for word in batch["word"].to_pylist()])
            # A word is at home where no edit is needed, and visits the parts that one edit can lead to.
            row, part, gained, lost = top.value.visits(points, True, True)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(gained), pa.array(lost), taken["word"], taken["n"]],
                                             names=["part", "gained", "lost", "word", "n"])

    def search(table: pa.Table) -> pa.Table:
        words = [word.encode("latin-1") for word in table["word"].to_pylist()]
        gained, lost, n = (table[name].to_numpy() for name in ("gained", "lost", "n"))
        home = (gained == -1) & (lost == -1)
        size = np.array([len(word) for word in words])
        pairs = [np.zeros((2, 0), np.int64)]
        for length in np.unique(size[home]).tolist():
            targets = np.flatnonzero(home & (size == length))
            for shorter in (0, 1):
                # A longer word has no letter less.
                mine = np.flatnonzero((size == length - shorter) & ((lost == -1) | (shorter == 0)))
                a, b = near_pairs([words[i] for i in mine], [words[i] for i in targets], gained[mine], lost[mine])
                pairs.append(np.stack([mine[a], targets[b]]))
        a, b = np.concatenate(pairs, axis=1)
        same = size[a] == size[b]
        # Each word at home finds all words of its length; words of other lengths are found from the shorter one.
        left, right = np.concatenate([b, a[~same]]), np.concatenate([a, b[~same]])
        column = table["word"].combine_chunks()
        return pa.table({"word": column.take(pa.array(left)), "near": column.take(pa.array(right)), "n": pa.array(n[right])})

    return words.mapInArrow(deal, "part BIGINT, gained BIGINT, lost BIGINT, word STRING, n BIGINT").groupBy("part").applyInArrow(
        search, "word STRING, near STRING, n BIGINT")


def corpus_words(docs: DataFrame, shortest: int, erase: int | None = None) -> DataFrame:
    """(word, n): how often each run of Latin letters of at least ``shortest`` occurs in ``docs``.

    A-Z are lower-cased. With ``erase``, one in so many runs loses a letter: the one that the
    CRC-32 of ``doc_id:run`` points at, where ``erase`` divides it. This plants misspellings
    whose right form is known.
    """
    run_of_letters = re.compile("[a-z\u00C0-\u00FF]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                # The lower case of bytes changes A-Z only.
                text = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                for run, n in Counter(run_of_letters.findall(text)).items():
                    if erase and (h := zlib.crc32(run.encode(), start)) % erase == 0:
                        at = h % len(run)
                        run = run[:at] + run[at + 1:]
                        if len(run) < shortest:
                            continue
                    seen[run] += n
            if len(seen) > 500_000:
                yield rows()
                seen.clear()
        yield rows()

    return docs.select("doc_id", "text").mapInArrow(count, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``words`` (word, n) with the near word that each is a variant of: form, root, n_near and form_n.

    Two words are near if one inserted, deleted or replaced letter turns one into the
    other. ``form`` is the near word of largest ``n`` (ties: the first in code-point
    order) if it occurs at least ``times`` as often, else null. ``root`` is where the forms
    lead in the end, the word itself if it has none. ``words`` are distinct, without
    nulls, of characters below U+0100; no rows give no rows.
    """
    if times < 2:
        raise ValueError("times must be at least 2, so that forms lead to ever more frequent words")
    spark = words.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, new_output_dir(spark, "spelling-variants"))

    words = stored(words.select("word", "n"))
    near = near_words(words).groupBy(F.col("word").alias("of")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= F.lit(times) * F.col("n")
    found = stored(words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    # Only words that have a form take part in the steps, each of which doubles how far a word has come.
    moved = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        moved = stored(moved)
        ahead = moved.toDF("at", "next")
        joined = moved.join(ahead, F.col("root") == F.col("at"), "left")
        if joined.where("next is not null").isEmpty():
            break
        moved = joined.select("word", F.coalesce("next", "root").alias("root"))
    return found.join(moved.toDF("of", "root"), F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of at least seven letters that occur twice or more, each with its frequent form; some runs lose a letter first."""
    words = corpus_words(corpus.load(spark, root, "documents"), 7, erase=31)
    return spelling_variants(words.where("n >= 2"))
