"""Running totals and latest values per key, with hot keys spread over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.sources.storage import new_output_dir, write_table


def running_by_key(df: DataFrame, key: str, order: list[str], sums: dict[str, Column] | None = None,
                   latest: dict[str, Column] | None = None, earlier: dict[str, Column] | None = None) -> DataFrame:
    """``df`` with running columns over each key's rows in ascending ``order``, nulls first.

    ``sums`` names 64-bit sums of all rows up to and including the current one, nulls
    counting as 0, and ``latest`` names the last non-null values up to there; ``earlier``
    does so up to the row before. Keys compare exactly, and null is one key.

    Rows are stored in ranges of key and order, so a hot key fills several ranges. Each
    range is worked on alone, then continues from what the ranges before it hold of its
    first key. That is at most one row per range, small enough to broadcast.
    """
    sums, until = sums or {}, {name: 0 for name in latest or {}} | {name: -1 for name in earlier or {}}
    latest = (latest or {}) | (earlier or {})
    ranges = df.repartitionByRange(key, *order).select(
        "*", F.spark_partition_id().alias("_range"),
        *[F.coalesce(of.cast("long"), F.lit(0)).alias(f"_{name}") for name, of in sums.items()],
        *[of.alias(f"_{name}") for name, of in latest.items()])
    ranges = write_table(ranges, new_output_dir(df.sparkSession, "ranges"))

    # Only a key that fills several ranges has anything to continue from.
    ordered = F.struct(*order)
    ends = ranges.groupBy(key, "_range").agg(
        *[F.sum(f"_{name}").alias(name) for name in sums],
        *[F.max_by(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), ordered)).alias(name) for name in latest])
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        F.col(key).alias("_key"), F.col("_range").alias("_at"), F.count(F.lit(1)).over(before).alias("_earlier"),
        *[F.sum(name).over(before).alias(f"_before_{name}") for name in sums],
        *[F.last(name, ignorenulls=True).over(before).alias(f"_before_{name}") for name in latest]).where("_earlier > 0")

    so_far = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranges.select(
        *df.columns, "_range", *[F.sum(f"_{name}").over(so_far).alias(f"_{name}") for name in sums],
        *[F.last(f"_{name}", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, until[name])).alias(f"_{name}")
          for name in latest])
    joined = within.join(F.broadcast(carried), (F.col("_range") == F.col("_at")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(
        *df.columns, *[(F.col(f"_{name}") + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in sums],
        *[F.coalesce(f"_{name}", f"_before_{name}").alias(name) for name in latest])
