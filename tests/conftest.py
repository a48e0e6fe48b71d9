"""Shared fixtures: one local Spark session and DuckDB views over a table folder.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

TABLES = ["keyed_values", "keyed_texts", "keyed_flags", "persons", "ranked_persons", "vectors", "numbers", "letters"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("keyflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-tests-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canonical(rows) -> list:
    """Rows as sorted, hashable tuples; doubles rounded to 9 significant digits."""

    def norm(x):
        if isinstance(x, float):
            return float(f"{x:.9g}")
        if hasattr(x, "asDict"):
            return tuple((k, norm(v)) for k, v in x.asDict().items())
        if isinstance(x, dict):
            return tuple((k, norm(v)) for k, v in x.items())
        if isinstance(x, (list, tuple)):
            return tuple(norm(v) for v in x)
        return x

    return sorted((norm(tuple(r)) for r in rows), key=repr)
