"""Bag algebra: union, intersection, subtraction and de-duplication.

Bags are DataFrames whose rows may repeat. Equality is over whole rows (or the
given columns), with a null equal to a null, as for values in a keyed bag.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.columns import null_safe_equal
from keyflow.operators.joins import copy_salts, hot_keys, spread_salt


def union_all(*bags: DataFrame) -> DataFrame:
    """Bag union: every row of every input, repeats kept. No shuffle.

    Columns are matched by name; Catalyst flattens chained unions into one.
    """
    return reduce(lambda a, b: a.unionByName(b), bags)


def distinct(bag: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per distinct row (or per distinct ``cols``), nulls equal to nulls.

    Planned as a partial aggregate before the shuffle, so repeated rows are
    merged on the map side and a frequent value costs one row per task.
    """
    return (bag.select(*cols) if cols else bag).distinct()


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present in both bags; null matches null.

    The two bags are tagged and unioned, and one grouped aggregate on the
    whole row records which sides hold it: one shuffle, with repeats merged
    in the map tasks, and grouping treats nulls as equal.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(True).alias("_left")).unionByName(
        right.select(*cols, F.lit(False).alias("_left")))
    sides = tagged.groupBy(*cols).agg(F.bool_or("_left").alias("_l"), F.bool_or(~F.col("_left")).alias("_r"))
    return sides.where(F.col("_l") & F.col("_r")).select(*cols)


def subtract(left: DataFrame, right: DataFrame, on: list[str] | None = None,
             hot_share: float | None = None, slices: int = 16) -> DataFrame:
    """Rows of ``left`` whose ``on`` columns match no row of ``right``.

    Every copy of a matched value is removed and every copy of an unmatched one
    survives (bag subtraction of a set). ``on`` defaults to all columns of
    ``right``. A null matches a null. The right side is reduced to its distinct
    keys before the anti join.

    With ``hot_share`` and a single ``on`` column, values holding at least that
    share of the left rows are salted: their left rows are spread over
    ``slices`` join keys and the matching right value is copied to each, so no
    task receives all rows of a hot value.
    """
    if slices < 1:
        raise ValueError(f"slices must be at least 1, not {slices}")
    keys = on or right.columns
    rhs = right.select(*keys).distinct()
    if hot_share is None or len(keys) != 1:
        return left.join(rhs, null_safe_equal(left, rhs, keys, keys), "left_anti")
    key = keys[0]
    hot = [r[0] for r in hot_keys(left, key, hot_share).collect()]
    lhs_s = left.withColumn("_lsalt", spread_salt(left.columns, key, hot, slices))
    rhs_s = rhs.withColumn("_rsalt", F.explode(copy_salts(key, hot, slices)))
    cond = null_safe_equal(lhs_s, rhs_s, [key], [key]) & (lhs_s["_lsalt"] == rhs_s["_rsalt"])
    return lhs_s.join(rhs_s, cond, "left_anti").drop("_lsalt")
