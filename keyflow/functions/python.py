"""Caller-written Python functions as Spark expressions.

Built-in column expressions are the fast path and every operator accepts them.
When a caller's logic can only be written in Python, these wrappers run it as
Arrow-batched pandas UDFs: one Python call per batch of rows, never per row
crossing the JVM boundary.

Functions are pickled by value together with this package, so executors need
not have the package installed: a predicate object carries its own parameters
(thresholds, bounds) to the workers.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.columns import col

cloudpickle.register_pickle_by_value(sys.modules["keyflow"])


def python_predicate(predicate: Callable[..., pd.Series], *cols: str | Column) -> Column:
    """A boolean column computed by ``predicate`` over pandas Series of ``cols``.

    ``predicate`` receives one Series per column and returns a boolean Series of
    the same length. A missing (NA) result rejects the row.
    """

    @F.pandas_udf("boolean")
    def _keep(*series: pd.Series) -> pd.Series:
        out = pd.Series(predicate(*series))
        return out.fillna(False).astype(bool)

    return _keep(*[col(c) for c in cols])


def python_filter(df: DataFrame, predicate: Callable[..., pd.Series], *cols: str | Column) -> DataFrame:
    """Rows of ``df`` for which the caller's vectorised ``predicate`` holds."""
    return df.where(python_predicate(predicate, *cols))


def python_map(fn: Callable[[pd.Series], pd.Series], return_type: str, c: str | Column) -> Column:
    """A column computed by the caller's vectorised ``fn`` over column ``c``."""

    @F.pandas_udf(return_type)
    def _mapped(series: pd.Series) -> pd.Series:
        return fn(series)

    return _mapped(col(c))


def elementwise(fn: Callable[[object], object]) -> Callable[[pd.Series], pd.Series]:
    """Lift a function of one value into a function of a Series; nulls stay null."""

    def _lifted(series: pd.Series) -> pd.Series:
        return series.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else fn(v))

    return _lifted
