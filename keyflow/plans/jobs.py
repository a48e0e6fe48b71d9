"""Entry jobs that read a table with its declared schema and store a result.

Each job writes under a fresh folder in the session's shared output root (or
under ``out`` when given) and returns the stored table, read back, so callers
and later steps start from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators.rows import sample
from keyflow.plans.persons import count_persons_by_value, person_records
from keyflow.sources.storage import new_output_dir, write_table
from keyflow.sources.tables import keyed_values, numbers


def load_persons_with_default(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Person records with a missing age set to its default 0, stored as a table."""
    return write_table(person_records(spark, root), out or new_output_dir(spark, "persons"))


LOAD_PERSONS_WITH_DEFAULT_SQL = "SELECT person_id, name, coalesce(age, 0) AS age FROM persons"


def count_persons_by_value_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Occurrences of each whole (name, age) record, stored as a table."""
    return write_table(count_persons_by_value(spark, root), out or new_output_dir(spark, "person_counts"))


COUNT_PERSONS_BY_VALUE_JOB_SQL = "SELECT name, coalesce(age, 0) AS age, count(*) AS n FROM persons GROUP BY 1, 2"


def dedupe_replayed_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The feed without exact repeats (all columns equal, null equal to null), stored.

    The de-duplication is a partial aggregate on the whole row, so copies
    are dropped in the map tasks before the shuffle.
    """
    clean = keyed_values(spark, root).distinct()
    return write_table(clean, out or new_output_dir(spark, "keyed_values_clean"))


DEDUPE_REPLAYED_ROWS_SQL = "SELECT DISTINCT * FROM keyed_values"


def sample_half_job(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.5,
                    out: str | None = None) -> DataFrame:
    """A random half of the numbers rows (each kept independently), stored."""
    kept = sample(numbers(spark, root), fraction, seed)
    return write_table(kept, out or new_output_dir(spark, "numbers_sample"))
