"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature has one 16-bit part per hash function, split into chunks. Two
signatures that differ in few enough parts agree, by pigeonhole, in all but ``errors``
parts of at least one chunk; so each document is filed under every chunk with each
choice of that many parts left out, and similar documents meet in some file. With the
defaults, 12 chunks of 4 parts and one error, all pairs that differ in up to 23 of 48
parts meet. At a similarity of 0.75 a pair fails to with a chance of 1 in 10 million.

Pairs of a file are never written out. Everything in a file is assigned to the first
document in it, and each such family is compared on the full shingle sets within one
task, which emits only the links that join something new. Families too large for a
task are cut into blocks, and each two blocks meet in a task. Texts with equal shingle
sets are one text to all of this.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import corpus
from keyflow.llm.components import connected_components
from keyflow.sources.storage import new_output_dir, write_table

ADDED = ["n_shingles", "component_id", "kept"]
#: Shingles that one task compares at a time, unless a single document has more.
BLOCK_SHINGLES = 2_000_000


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """The distinct hashes of a text's word sequences of length ``words``, sorted.

    A text of fewer words has one, its whole sequence; a text without words has none.
    """
    tokens = corpus.word_hashes().of(text)
    width = min(words, len(tokens))
    if not width:
        return tokens
    mixed = np.full(len(tokens) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + tokens[i:i + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


@functools.cache
def _multipliers(n: int) -> np.ndarray:
    """Fixed random odd multipliers, one per hash function."""
    return np.random.default_rng(7).integers(0, 2 ** 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray, parts: int) -> np.ndarray:
    """MinHash: the lowest 16 bits of the smallest value under each hash function."""
    smallest = np.full(parts, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 16_384):
        block = hashes[at:at + 16_384, None] * _multipliers(parts)
        np.minimum(smallest, block.min(axis=0), out=smallest)
    return (smallest ^ (smallest >> np.uint64(31))) & np.uint64(0xFFFF)


@functools.cache
def _choices(chunks: int, width: int, errors: int) -> np.ndarray:
    """The parts that make each key: every chunk with every choice of ``errors`` parts left out."""
    left = list(itertools.combinations(range(width), width - errors))
    return np.array([[chunk * width + part for part in parts] for chunk in range(chunks) for parts in left])


def index_keys(hashes: np.ndarray, chunks: int, width: int, errors: int) -> np.ndarray:
    """The keys under which a shingle set is filed."""
    choices = _choices(chunks, width, errors)
    keys = np.arange(len(choices), dtype=np.uint64)
    for parts in signature(hashes, chunks * width)[choices].T:
        keys = (keys ^ parts) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _signed(docs: DataFrame, chunks: int, width: int, errors: int, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, keys = [], [], []
            for text in batch["text"].to_pylist():
                found = shingles(text, words)
                sizes.append(len(found))
                sets.append(np.int64(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64)) if len(found) else None)
                keys.append(index_keys(found, chunks, width, errors) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_id", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id BIGINT, n_shingles BIGINT, set_id BIGINT, keys ARRAY<BIGINT>")


def new_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the first document and the others into all their components.

    Two documents are similar if their sets share ``percent`` of their union. Documents
    already joined to the first one are not compared with each other.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    here = np.zeros(len(number) + 1, bool)
    group, links = np.arange(len(sets)), []
    for row in range(len(sets)):
        if row and group[row] == group[0]:
            continue
        own = number[starts[row]:starts[row] + sizes[row]]
        here[own] = True
        shared = np.add.reduceat(here[number], starts, dtype=np.int64)
        here[own] = False
        for other in np.flatnonzero(100 * shared >= percent * (sizes[row] + sizes - shared)):
            if group[other] != group[row]:
                links.append((int(ids[row]), int(ids[other])))
                group[group == group[other]] = group[row]
    return links


def _links(docs: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """Compare every family of ``members`` (hub, doc_id, n_shingles) on full shingle sets."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text, words).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], names=["id", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        # The hub comes first: most of its family is similar to it.
        rows = sorted(zip(table["id"].to_pylist(), table["shingles"].to_pylist()),
                      key=lambda row: (row[0] != table["hub"][0].as_py(), row))
        links = new_links(np.array([i for i, _ in rows]), [np.frombuffer(s, np.uint64) for _, s in rows], percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    wanted = write_table(members.select("doc_id").distinct(), new_output_dir(docs.sparkSession, "near-duplicates"))
    texts = corpus.likely_rows(docs.select("doc_id", "text"), "doc_id", wanted)
    found = texts.join(wanted, "doc_id", "left_semi").mapInArrow(sets, "id BIGINT, shingles BINARY")
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).alias("blocks"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = members.join(blocks, "hub").select("hub", "doc_id", "blocks", mine.alias("mine"), met).where(
        "other <> mine or blocks = 1").select(
        "hub", "doc_id", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
    return (dealt.join(found, dealt.doc_id == found.id).select("hub", "low", "high", "id", "shingles")
            .groupBy("hub", "low", "high").applyInArrow(compare, "a BIGINT, b BIGINT"))


def near_duplicates(docs: DataFrame, percent: int = 75, words: int = 5, chunks: int = 12, width: int = 4,
                    errors: int = 1) -> DataFrame:
    """Groups of similar documents: doc_id and :data:`ADDED`, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``. Documents are linked if the sets of their
    ``words``-word shingles (A-Z in lower case) share at least ``percent`` of their
    union. ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included, and ``kept`` marks the documents that bear it. Documents
    without words, and those without ``doc_id``, are linked with nothing and kept.
    Repeated rows get the same result; if one ``doc_id`` has several texts, their groups
    may be merged. No rows give no rows.
    """
    if not 0 <= errors < width:
        raise ValueError("errors must be at least 0 and less than width")
    spark = docs.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, new_output_dir(spark, "near-duplicates"))

    signed = stored(_signed(docs, chunks, width, errors, words))
    texts = stored(signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")))
    filed = texts.select("first_id", "n_shingles", F.explode("keys").alias("key"))
    hubs = filed.groupBy("key").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last")).where("hub < last")
    family = filed.join(hubs, "key").select("hub", F.col("first_id").alias("doc_id"), "n_shingles").distinct()
    links = connected_components(_links(docs, stored(family), percent, words))

    groups = texts.join(links, F.col("first_id") == F.col("node"), "left").select(
        F.col("set_id").alias("of"), F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(groups, F.col("set_id") == F.col("of"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the near-duplicates of documents that stay.

    Takes the options of :func:`near_duplicates`. Of rows that repeat a ``doc_id`` and
    have words, one stays.
    """
    gone = near_duplicates(docs, **options)
    gone = gone.where("n_shingles > 0 and doc_id is not null").groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("not kept or rows > 1")
    gone = write_table(gone.toDF("__id", "__kept", "__rows"), new_output_dir(docs.sparkSession, "near-duplicates"))
    joined = docs.join(gone, docs["doc_id"] == F.col("__id"), "left")
    once = joined.where("__kept is null")
    again = joined.where("__kept").dropDuplicates(["doc_id"])
    return once.union(again).select(*[docs[f"`{name}`"] for name in docs.columns])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near-duplicates: similarity of 5-word shingles of 0.75 or more."""
    return near_duplicates(corpus.load(spark, root, "documents"))
