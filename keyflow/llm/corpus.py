"""Tables of a text corpus, and what its operators share: words and added columns."""

from __future__ import annotations

import functools
import zlib

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.tables import table_path

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table from the folder ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def kept_columns(df: DataFrame, added: list[str]) -> list[Column]:
    """The columns of ``df`` that none of the ``added`` ones replaces by its name."""
    taken = {name.lower() for name in added}
    return [df[f"`{name}`"] for name in df.columns if name.lower() not in taken]


#: The largest filter of :func:`likely_rows`, in bits: 32 MB.
FILTER_BITS = 1 << 28


def mark_likely(df: DataFrame, key: str, wanted: DataFrame, mark: str) -> DataFrame:
    """``df`` with a boolean column ``mark``: false for most rows whose ``key`` is not in ``wanted``.

    ``wanted`` is a stored table of one column, and all rows with one of its keys are marked. A bit for each
    hash of a wanted key is sent to all tasks. The filter has eight bits for each wanted key
    and stops growing at :data:`FILTER_BITS`; beyond that more rows are marked.
    """
    name, slot_bits = wanted.columns[0], 1 << 15
    bits = min(FILTER_BITS, max(slot_bits, 1 << (8 * wanted.count()).bit_length()))

    def at(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    marks = wanted.select(at(name).alias("at")).groupBy(F.floor(F.col("at") / slot_bits).alias("__slot")).agg(
        F.bitmap_construct_agg(F.col("at") % slot_bits).alias("__marks"))
    place = at(key) % slot_bits
    byte = F.conv(F.hex(F.substring("__marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    return df.join(F.broadcast(marks), F.floor(at(key) / slot_bits) == F.col("__slot"), "left").select(
        *[df[f"`{column}`"] for column in df.columns], F.coalesce(marked, F.lit(False)).alias(mark))


def likely_rows(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``df`` without the rows that :func:`mark_likely` leaves unmarked, so that a join that follows shuffles little else.

    No wanted row goes. Let an inner join follow: Spark moves a semi join ahead of the filter.
    """
    return mark_likely(df, key, wanted, "__likely").where("__likely").drop("__likely")


def crc_fold(doc_id: int | None, folds: int) -> int:
    """The fold of a document: the CRC-32 of its id written as text, modulo ``folds``."""
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % folds


class WordHashes(dict):
    """64-bit hashes of words, remembered until ``limit`` distinct words are held."""

    def __init__(self, limit: int):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = value
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The hashes of the words of a text, in order, with A-Z in lower case."""
        # bytes.lower and bytes.split know ASCII letters and ASCII white space only.
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@functools.cache
def word_hashes() -> WordHashes:
    """The word hashes of this process; a worker keeps them from task to task."""
    return WordHashes(limit=200_000)
