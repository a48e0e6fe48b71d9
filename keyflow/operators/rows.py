"""Row-wise operators: filters, projections and sampling.

These are narrow: they run inside the scan's stage with no shuffle, and column
predicates reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.columns import col


def below(c: str | Column, threshold: int | Column) -> Column:
    """``c < threshold``: a null never qualifies."""
    return col(c) < (threshold if isinstance(threshold, Column) else F.lit(threshold))


def between(c: str | Column, lo, hi) -> Column:
    """``lo <= c <= hi``: a null never qualifies."""
    return col(c).between(F.lit(lo), F.lit(hi))


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is true; null counts as false."""
    return df.where(condition)


def filter_sql(df: DataFrame, condition: str, **params) -> DataFrame:
    """Rows of ``df`` where the SQL ``condition`` holds, with named parameters.

    ``filter_sql(df, "value < :threshold", threshold=10)`` binds the value as a
    parameter, not as text spliced into the statement, so the plan is the same
    as for a column expression and the filter still reaches the scan.
    """
    return df.sparkSession.sql(f"SELECT * FROM {{frame}} WHERE {condition}", args=params, frame=df)


def project(df: DataFrame, **columns: Column) -> DataFrame:
    """One output row per input row, with the named column expressions."""
    return df.select(*[c.alias(name) for name, c in columns.items()])


def sample(df: DataFrame, fraction: float, seed: int, with_replacement: bool = False) -> DataFrame:
    """Random sample: each row kept independently (Bernoulli), or drawn a
    Poisson number of times with mean ``fraction`` when ``with_replacement``.

    The draw is per partition with the given seed, so it repeats only for the
    same input partitioning; for a repeatable sample use :func:`sample_by_hash`.
    """
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def hash_draw(id_col: str | Column, seed: str) -> Column:
    """A uniform 32-bit draw per row from md5(seed || ':' || id), as an integer.

    The first 8 hex digits of the lower-case md5 are read as an unsigned
    integer; the same id and seed always give the same draw on any engine.
    """
    text = F.concat(F.lit(f"{seed}:"), col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def sample_by_hash(df: DataFrame, id_col: str, fraction: float, seed: str) -> DataFrame:
    """Repeatable sample: keep a row when its hash draw is below fraction * 2^32.

    It depends only on the row id, not on order or partitioning, and a row
    kept at one fraction stays kept at any larger fraction.
    """
    # An integer draw is below the real bound exactly when it is below its ceiling.
    bound = math.ceil(fraction * (1 << 32))
    return df.where(hash_draw(id_col, seed) < F.lit(bound))
