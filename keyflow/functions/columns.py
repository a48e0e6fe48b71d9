"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_safe_equal(left: DataFrame, right: DataFrame, left_cols: list[str], right_cols: list[str]) -> Column:
    """Equality of column lists where a null equals a null, as in keyed bags.

    Spark plans ``<=>`` as an ordinary equi-join on (coalesce(k), isnull(k)), so
    the join still hashes or sorts on the key.
    """
    conds = [left[lc].eqNullSafe(right[rc]) for lc, rc in zip(left_cols, right_cols, strict=True)]
    return reduce(lambda a, b: a & b, conds)


def total64(c: str | Column) -> Column:
    """Sum as a 64-bit integer: never wraps at the 32-bit limit; null without values."""
    return F.sum(col(c).cast("bigint"))


def fill_default(c: str | Column, default) -> Column:
    """The value, or ``default`` where it is missing."""
    return F.coalesce(col(c), F.lit(default))


def name_key(c: str | Column) -> Column:
    """Match key of a name: outer white space removed, then lower-cased.

    Inner spaces stay; a null name gives null and an all-space name gives ''.
    """
    return F.lower(F.btrim(col(c), F.lit(WHITE_SPACE)))


def code_points(c: str | Column) -> Column:
    """Length of a string in Unicode code points, white space included."""
    return F.char_length(col(c))


def decimal_text(c: str | Column) -> Column:
    """Plain decimal text of a number, or the word 'null' for a missing one."""
    return F.coalesce(col(c).cast("string"), F.lit("null"))


def count_where(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def is_one_of(c: str | Column, values: list) -> Column:
    """``c`` equals one of ``values``; a None among them matches a null ``c``."""
    present = [v for v in values if v is not None]
    test = col(c).isin(present) if present else F.lit(False)
    return (test | col(c).isNull()) if None in values else test
