"""Datasets built from values in the program rather than from files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str | StructType,
              defaults: dict[str, object] | None = None, num_partitions: int | None = None) -> DataFrame:
    """A DataFrame of ``rows`` with a declared ``schema``.

    ``defaults`` fills missing (null) fields, as a record type's default
    arguments would; ``num_partitions`` chooses how many slices hold the rows.
    """
    df = spark.createDataFrame(list(rows), schema)
    for name, value in (defaults or {}).items():
        df = df.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType)))
    return df.repartition(num_partitions) if num_partitions else df


def int_range(spark: SparkSession, first: int, last: int, num_partitions: int | None = None,
              name: str = "value", dtype: str = "int") -> DataFrame:
    """The integers ``first`` .. ``last``, both ends included, in contiguous slices."""
    return spark.range(first, last + 1, numPartitions=num_partitions).select(F.col("id").cast(dtype).alias(name))
