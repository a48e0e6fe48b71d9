"""Element-wise sums of integer vectors stored one per row.

A vector is an ``ARRAY<INT>`` column. Sums are 64-bit and never wrap; a null
element adds nothing to its position and null vectors are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_sum(df: DataFrame, vec: str) -> DataFrame:
    """One row: ``width``, the length of the shortest non-null vector, and
    ``totals``, the position-wise sums cut to that width.

    The reduce has no seed: input without any non-null vector fails the job.
    """
    return vector_sum_by(df, vec, []).select(
        F.when(F.col("n_vectors") == 0, F.raise_error(F.lit("vector sum: no non-null vector to reduce")))
        .otherwise(F.col("width")).cast("int").alias("width"),
        "totals",
    )


def vector_sum_by(df: DataFrame, vec: str, groups: list[str]) -> DataFrame:
    """Per group: ``width`` (its shortest non-null vector), ``n_vectors`` and
    ``totals`` cut to the width. Groups without a non-null vector are absent.
    """
    # A position before the first counts the vectors; all of them reach the positions within the
    # width. Sums are combined in each map task, so one row per group and position is shuffled.
    counted = F.concat(F.array(F.lit(0).cast("long")), F.col(vec).cast("array<bigint>"))
    positions = df.where(F.col(vec).isNotNull()).select(*groups, F.posexplode(counted).alias("pos", "x")).groupBy(
        *groups, "pos").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("x"), F.lit(0)).alias("total"))
    lists = positions.groupBy(*groups).agg(F.sort_array(F.collect_list(F.struct("pos", "n", "total"))).alias("_all"))
    n_vectors = F.coalesce(F.get("_all", F.lit(0))["n"], F.lit(0))
    within = F.filter("_all", lambda p: (p["pos"] > 0) & (p["n"] == n_vectors))
    return lists.select(
        *groups, F.when(n_vectors > 0, F.size(within)).alias("width"), n_vectors.alias("n_vectors"),
        F.transform(within, lambda p: p["total"]).alias("totals"))


def vector_fold(df: DataFrame, vec: str, width: int) -> DataFrame:
    """One row: ``totals``, the position-wise sums of every non-null vector,
    folded into a zero seed of ``width`` positions.

    Positions beyond the seed are ignored, and a vector shorter than the seed
    fails the job. With the width known up front this is one aggregate of
    ``width`` sums, with no explode and no shuffle beyond the final merge;
    without vectors the result is the seed.
    """
    vecs = df.where(F.col(vec).isNotNull())
    checked = F.when(
        F.size(vec) < width,
        F.raise_error(F.concat(F.lit(f"vector fold: a vector is shorter than the seed width {width}"))),
    ).otherwise(F.col(vec))
    guarded = vecs.select(checked.alias("_v"))
    sums = [
        F.coalesce(F.sum(F.col("_v")[i].cast("bigint")), F.lit(0).cast("bigint"))
        for i in range(width)
    ]
    return guarded.agg(F.array(*sums).alias("totals"))
