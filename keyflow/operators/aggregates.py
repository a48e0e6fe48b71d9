"""Global and per-key aggregates: reduce, fold, aggregate, combine, group.

The reducing aggregates here are built-in Spark aggregates, planned as a
partial aggregate in each map task, a shuffle of one row per key per task, and
a final merge. A hot key holding a third of the rows therefore costs one
partial row per task, not a third of the data in one task. With ``n_parts``, a
keyed aggregate is delivered in exactly so many partitions, split by key once the
rows are combined. The grouping
operators gather lists (bounded per row in the chunked forms), and
:func:`map_groups` streams each whole group to a caller function.

Sums are taken as 64-bit integers and never wrap. Nulls in a key column form
one group, as they do in ``groupBy``. Null values are skipped by sums, counts
of values, minima and maxima, and kept by row counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.functions.columns import col, total64
from keyflow.operators.partitions import split_into


def _cols(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _in_parts(df: DataFrame, keys: str | list[str], n_parts: int | None) -> DataFrame:
    """``df``, one row per key, in exactly ``n_parts`` partitions if a number is given."""
    return df if n_parts is None else split_into(df, n_parts, *_cols(keys))


def count_rows(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row: the number of rows, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def reduce_total(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """One row: the 64-bit sum of the non-null values.

    A reduce has no seed, so input without any non-null value has no answer:
    the job fails with an error when the plan runs, instead of returning null.
    """
    return df.agg(
        F.when(F.count(value) == 0, F.raise_error(F.lit(f"reduce of {value}: no non-null value to reduce")))
        .otherwise(total64(value))
        .alias(name)
    )


def fold_total(df: DataFrame, value: str, seed: int, segment: str | None = None) -> DataFrame:
    """Fold with addition and a seed.

    Without ``segment`` the seed is added once: ``sum + seed``, which is also
    the answer for input without rows. With ``segment`` the seed is added once
    per distinct segment present and once more for the final merge, the way a
    fold seeds every slice of the input; columns are then ``n_segments`` and
    ``total``. The segments are found by a first aggregate on (segment), so the
    result never depends on the physical partitioning.
    """
    if segment is None:
        return df.agg((F.coalesce(total64(value), F.lit(0).cast("bigint")) + F.lit(seed)).alias("total"))
    per_segment = df.groupBy(segment).agg(total64(value).alias("_part"))
    return per_segment.agg(
        F.count(F.lit(1)).alias("n_segments"),
        (F.coalesce(F.sum("_part"), F.lit(0).cast("bigint")) + F.lit(seed) * (F.count(F.lit(1)) + 1)).alias("total"),
    )


def sum_and_max(df: DataFrame, value: str, seed: tuple[int, int] = (0, 0)) -> DataFrame:
    """One pass returning (total, largest) from an accumulator seeded with ``seed``.

    The seed takes part in both: ``total = seed_total + sum`` and
    ``largest = max(seed_max, max)``; a seed that is not neutral for the
    maximum shows, e.g. all-negative input gives ``seed_max``.
    """
    seed_total, seed_max = seed
    return df.agg(
        (F.coalesce(total64(value), F.lit(0).cast("bigint")) + F.lit(seed_total)).alias("total"),
        F.greatest(F.coalesce(F.max(value), F.lit(seed_max)), F.lit(seed_max)).cast("int").alias("largest"),
    )


def count_by_value(df: DataFrame, cols: list[str], name: str = "n") -> DataFrame:
    """Frequency of every distinct combination of ``cols``; nulls are values."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def reduce_by_key(df: DataFrame, keys: str | list[str], value: str, name: str = "total",
                  n_parts: int | None = None) -> DataFrame:
    """Per key, the 64-bit sum of its non-null values; null when it has none."""
    return _in_parts(df.groupBy(*_cols(keys)).agg(total64(value).alias(name)), keys, n_parts)


def count_by_key(df: DataFrame, keys: str | list[str], name: str = "n_rows", n_parts: int | None = None) -> DataFrame:
    """Per key, its number of rows."""
    return _in_parts(df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name)), keys, n_parts)


def fold_by_key(df: DataFrame, keys: str | list[str], value: str, seed: int, segment: str,
                n_parts: int | None = None) -> DataFrame:
    """Per key, ``sum + seed * n_segments``: the seed is added once for every
    segment in which the key occurs, and not again when segments are merged.
    """
    ks = _cols(keys)
    per_segment = df.groupBy(*ks, segment).agg(total64(value).alias("_part"))
    return _in_parts(per_segment.groupBy(*ks).agg(
        F.count(F.lit(1)).alias("n_segments"),
        (F.coalesce(F.sum("_part"), F.lit(0).cast("bigint")) + F.lit(seed) * F.count(F.lit(1))).alias("total"),
    ), ks, n_parts)


def combine_sum_count(df: DataFrame, keys: str | list[str], value: str, n_parts: int | None = None) -> DataFrame:
    """Per key, the (sum, count) accumulator of its non-null values."""
    combined = df.groupBy(*_cols(keys)).agg(total64(value).alias("total"), F.count(value).alias("n_values"))
    return _in_parts(combined, keys, n_parts)


def mean_by_key(df: DataFrame, keys: str | list[str], value: str) -> DataFrame:
    """Per key, sum / count of its non-null values as a double; null without any."""
    return df.groupBy(*_cols(keys)).agg((total64(value) / F.count(value)).cast("double").alias("mean"))


def distinct_count_by_key(df: DataFrame, keys: str | list[str], value: str, name: str = "n_distinct") -> DataFrame:
    """Per key, the number of distinct non-null values.

    Spark plans this as an aggregate on (key, value) before the one on key, so
    a hot key's values are spread over tasks by value first.
    """
    return df.groupBy(*_cols(keys)).agg(F.count_distinct(value).alias(name))


def group_by_key(df: DataFrame, keys: str | list[str], value: str, n_parts: int | None = None) -> DataFrame:
    """Per key, ``n_rows`` and ``values``: every value of the key, repeats and
    nulls kept, in no particular order.

    Lists are built partially in each map task and concatenated after the
    shuffle. A key's list is one row, so its size is bounded only by the key's
    row count; when the values are to be reduced, use :func:`reduce_by_key`
    or :func:`group_then_reduce` instead, which never build the list.
    """
    if n_parts is not None:  # lists are moved once, not again after the grouping
        df = split_into(df, n_parts, *_cols(keys))
    wrapped = F.collect_list(F.struct(col(value).alias("v")))
    return (
        df.groupBy(*_cols(keys))
        .agg(F.count(F.lit(1)).alias("n_rows"), wrapped.alias("_vs"))
        .select(*_cols(keys), "n_rows", F.transform("_vs", lambda s: s["v"]).alias("values"))
    )


def _slice_by_key_size(df: DataFrame, keys: list[str], slice_rows: int) -> DataFrame:
    """``df`` with ``_at`` and ``_slice``: each key's rows cut into ceil(rows / slice_rows)
    slices by a hash of where they stand in ``df``, so every slice holds about
    ``slice_rows`` rows, even if all rows are equal.

    The per-key counts come from a combined aggregate (one row per key); the
    join back to the rows is a keyed join whose skewed side adaptive execution
    can split, or a broadcast when the counts are small.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    sized = counts.select(*[F.col(k).alias(f"_c_{k}") for k in keys],
                          F.ceil(F.col("_n") / F.lit(slice_rows)).cast("int").alias("_slices"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_c_{k}"))
        cond = c if cond is None else cond & c
    placed = df.withColumn("_at", F.monotonically_increasing_id())
    with_slices = placed.join(sized, cond).drop(*[f"_c_{k}" for k in keys])
    return with_slices.withColumn("_slice", F.pmod(F.xxhash64("_at"), F.col("_slices")).cast("bigint"))


def group_by_key_chunks(df: DataFrame, keys: str | list[str], value: str, chunk_rows: int = 10_000) -> DataFrame:
    """Per key, all of its values in lists of at most ``chunk_rows`` values.

    Rows are (keys, ``chunk``, ``n_rows``, ``values``); the lists of a key
    together hold every value of the key, repeats and nulls kept. ``chunk``
    numbers are unique within a key but not contiguous.

    A key with n rows is cut into ceil(n / chunk_rows) hash slices, so the
    slices are about ``chunk_rows`` rows each and spread over tasks; each
    slice is then cut by position into pieces of at most ``chunk_rows``. No
    task ever gathers a whole hot key, and no row grows with the data.
    """
    ks = _cols(keys)
    sliced = _slice_by_key_size(df, ks, chunk_rows)
    in_slice = Window.partitionBy(*ks, "_slice").orderBy("_at")
    pieced = sliced.withColumn("_piece", F.floor((F.row_number().over(in_slice) - 1) / F.lit(chunk_rows)))
    # Grouping by (keys, slice, piece) reuses the window's partitioning on
    # (keys, slice), so the lists are built with no further shuffle.
    chunk = (F.col("_slice") * F.lit(1 << 32) + F.col("_piece")).cast("bigint")
    return (
        pieced.groupBy(*ks, "_slice", "_piece")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.collect_list(F.struct(F.col(value).alias("v"))).alias("_vs"))
        .select(*ks, chunk.alias("chunk"), "n_rows", F.transform("_vs", lambda x: x["v"]).alias("values"))
    )


def map_group_lists(grouped: DataFrame, lists: str, fn: Callable[[Column], Column], name: str) -> DataFrame:
    """Apply ``fn`` to every whole list of a grouped table (output of :func:`group_by_key`)."""
    return grouped.select(*[c for c in grouped.columns if c != lists], fn(F.col(lists)).alias(name))


def list_total(values: Column) -> Column:
    """The 64-bit total of a list's non-null members; null when it has none."""
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x.cast("bigint"), F.lit(0)))
    return F.when(F.exists(values, lambda x: x.isNotNull()), total)


def group_then_reduce(df: DataFrame, keys: str | list[str], value: str, slice_rows: int = 10_000) -> DataFrame:
    """Gather each key's values and map the whole group to its total, without
    gathering a hot key into one list.

    Every ``slice_rows`` neighbouring rows of a partition are a slice. A key's
    values are gathered within each slice and mapped to their total, and its totals
    are then added. The result equals the total of the whole group, because addition
    is associative, and no list is longer than a slice.
    """
    ks = _cols(keys)
    # Ids count the rows of each partition from a multiple of 2**33 on.
    at = F.monotonically_increasing_id()
    slices = df.select(*ks, value, (F.shiftright(at, 33) * F.lit(1 << 33) + F.floor(at.bitwiseAND(F.lit((1 << 33) - 1)) / F.lit(
        slice_rows))).alias("_slice"))
    parts = group_by_key(slices, ks + ["_slice"], value)
    slice_totals = parts.select(*ks, list_total(F.col("values")).alias("_t"))
    return slice_totals.groupBy(*ks).agg(F.sum("_t").alias("total"))


def map_groups(df: DataFrame, keys: str | list[str],
               fn: Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema: str | StructType) -> DataFrame:
    """Apply a caller function to each key's whole group of rows.

    ``fn(key, batches)`` receives the key as a tuple of Arrow scalars and the
    group's rows as a stream of Arrow record batches, and yields record batches
    of ``schema``. Streaming the group means a hot key's group is never held in
    memory at once; the function keeps only the state it needs.
    """

    def _apply(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(key, batches)

    _apply.__annotations__ = {
        "key": tuple,
        "batches": Iterator[pa.RecordBatch],
        "return": Iterator[pa.RecordBatch],
    }
    return df.groupBy(*_cols(keys)).applyInArrow(_apply, schema)
