"""Choosing and inspecting the physical partitioning of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into(df: DataFrame, n_parts: int, *keys: str) -> DataFrame:
    """Exactly ``n_parts`` partitions: by hash of ``keys``, or round-robin
    without keys. An explicit count is kept as given by adaptive execution.
    """
    return df.repartition(n_parts, *keys) if keys else df.repartition(n_parts)


def partition_sizes(df: DataFrame, n_parts: int | None = None) -> DataFrame:
    """One row per partition id of ``df`` (0 .. n_parts - 1), with the rows it
    holds; empty partitions are listed with 0.

    ``n_parts`` is the partition count ``df`` was split into; the sizes are
    counted where the rows lie, and only one row per partition is shuffled.
    """
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    if n_parts is None:
        return counts
    ids = df.sparkSession.range(n_parts).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")).alias("n_rows")
    )
