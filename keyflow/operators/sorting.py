"""Global sorts, ordered partitions and 1-based positions.

A global sort is Spark's range-partitioned sort: sampled bounds split the key
space into ordered partitions, each sorted locally, so reading the partitions
in order reads the whole order. No step moves all rows into one partition.

Range bounds are drawn over all the ordering columns, so ending the order
with a unique column (a record id) lets a hot key's rows spread over several
range partitions instead of one; it also makes every position fixed.

Positions (1-based ranks over the whole order) are numbered without a window
over the whole table: the sorted rows are checkpointed (or, when the result is
to be stored anyway, written once) with their partition id and their index
inside the partition, the partition sizes (one row per partition) give each
partition's offset, and position = offset + index + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.sources.storage import materialize

_PART = "_part"
_IDX = "_idx"
# monotonically_increasing_id() puts the partition id above bit 33 and the
# row's index within the partition below it.
_INDEX_MASK = (1 << 33) - 1


def sort_by(df: DataFrame, *order: Column) -> DataFrame:
    """Global sort by sort expressions (``F.col(c).asc_nulls_first()`` etc.)."""
    return df.orderBy(*order)


def sort_into_ranges(df: DataFrame, n_parts: int, *order: Column) -> DataFrame:
    """Exactly ``n_parts`` ordered partitions: reading partition 0, then 1, ...
    each in order yields the whole order. A partition may be empty.

    An explicit partition count is kept as given by adaptive execution.
    """
    return df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)


def _tag(sorted_df: DataFrame) -> DataFrame:
    return sorted_df.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_MASK)).alias(_IDX),
    )


def number_sorted(sorted_df: DataFrame, position: str = "position", part: str | None = None) -> DataFrame:
    """Add 1-based positions to a DataFrame whose partitions are in order.

    ``sorted_df`` must come straight from :func:`sort_by` or
    :func:`sort_into_ranges`. With ``part`` the physical partition id is kept
    as a column of that name.
    """
    tagged = materialize(_tag(sorted_df))
    return _numbered(tagged, list(sorted_df.columns), position, part)


def _numbered(tagged: DataFrame, cols: list[str], position: str, part: str | None) -> DataFrame:
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so an unpartitioned window and a
    # broadcast of it are safe at any data size.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), _PART)
    extra = [F.col(_PART).alias(part)] if part else []
    return numbered.select((F.col("_off") + F.col(_IDX) + 1).alias(position), *extra, *cols)


def write_numbered(sorted_df: DataFrame, path: str, position: str = "position",
                   part: str | None = None) -> DataFrame:
    """Write a DataFrame whose partitions are in order to ``path`` in that
    order, and return it with 1-based positions.

    The rows are written once, each with its partition id and its index in
    the partition; positions are computed from the stored table, whose
    partition sizes come from one small column. Compared with checkpointing
    and then writing, the sorted data is written once instead of twice.
    """
    _tag(sorted_df).write.mode("errorifexists").parquet(path)
    return read_numbered(sorted_df.sparkSession, path, position, part)


def read_numbered(spark, path: str, position: str = "position", part: str | None = None) -> DataFrame:
    """A table stored by :func:`write_numbered`, with its 1-based positions."""
    stored = spark.read.parquet(path)
    cols = [c for c in stored.columns if c not in (_PART, _IDX)]
    return _numbered(stored, cols, position, part)


def with_positions(df: DataFrame, *order: Column, position: str = "position") -> DataFrame:
    """Globally sort ``df`` by ``order`` and number the rows 1, 2, ... in that order."""
    return number_sorted(sort_by(df, *order), position)
