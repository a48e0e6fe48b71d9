"""Declared schemas and readers for the keyed tables.

Every table is read with an explicit schema rather than an inferred one, so a
job fails fast when a file drifts from the layout it was written for, and the
Parquet scan only decodes the columns a plan actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared layout of each table, as stored (one Parquet dataset per table).
SCHEMAS: dict[str, str] = {
    "keyed_values": (
        "row_id BIGINT, key STRING, value INT, segment INT, source STRING, "
        "event_time TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    ),
    "keyed_texts": "text_id BIGINT, key STRING, text STRING, written_at TIMESTAMP_NTZ",
    "keyed_flags": "flag_id BIGINT, key STRING, flag BOOLEAN, set_at TIMESTAMP_NTZ",
    "persons": "person_id BIGINT, name STRING, age INT, updated_at TIMESTAMP_NTZ",
    "ranked_persons": (
        "entry_id BIGINT, sort_key STRUCT<code: STRING, n: INT>, "
        "person STRUCT<name: STRING, age: INT>, person_id BIGINT"
    ),
    "vectors": "vec_id BIGINT, vec ARRAY<INT>, batch INT",
    "numbers": "number_id BIGINT, bag STRING, value INT, segment INT",
    "letters": "letter STRING, weight INT",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def keyed_values(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "keyed_values")


def keyed_texts(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "keyed_texts")


def keyed_flags(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "keyed_flags")


def persons(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "persons")


def ranked_persons(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "ranked_persons")


def vectors(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "vectors")


def numbers(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "numbers")


def letters(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "letters")
