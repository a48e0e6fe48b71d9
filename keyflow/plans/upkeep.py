"""Jobs that look after the tables themselves: profiles of their columns, and one spelling for each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampNTZType

from keyflow.functions.columns import name_key
from keyflow.operators import joins, sets
from keyflow.sources.storage import new_output_dir, write_table
from keyflow.sources.tables import SCHEMAS, load_table


def _as_text(df: DataFrame, name: str) -> Column:
    """A column's value as text that tells all values apart."""
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.date_format(f"`{name}`", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(f"`{name}`").cast("string")


def profile(df: DataFrame) -> DataFrame:
    """Per column of ``df``: rows, nulls, exact distinct values, and the smallest and largest as text.

    A struct is replaced by its fields. Lists have no smallest or largest value. Equal values
    are combined in the map tasks, so a frequent one costs a row per task.
    """
    fields = [(f"{field.name}.{inner.name}", F.col(field.name)[inner.name]) if inner else (field.name, F.col(field.name))
              for field in df.schema for inner in (field.dataType if isinstance(field.dataType, StructType) else [None])]
    flat = df.select(*[value.alias(name) for name, value in fields])

    def end(of, name: str) -> Column:
        if isinstance(flat.schema[name].dataType, ArrayType):
            return F.lit(None).cast("string")
        return _as_text(ends, f"{of.__name__}:{name}")

    ends = flat.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(f"`{name}`").alias(f"n:{name}") for name, _ in fields], *[
        of(f"`{name}`").alias(f"{of.__name__}:{name}") for name, _ in fields for of in (F.min, F.max)
        if not isinstance(flat.schema[name].dataType, ArrayType)])
    ranges = ends.select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("column_name"), "n_rows", (F.col("n_rows") - F.col(f"`n:{name}`")).alias("n_null"),
        end(F.min, name).alias("min_value"), end(F.max, name).alias("max_value")) for name, _ in fields])).alias("of")).select("of.*")
    values = flat.select(F.explode(F.array(*[F.struct(F.lit(name).alias("of"), _as_text(flat, name).alias("value"))
                                             for name, _ in fields])).alias("cell")).where("cell.value is not null")
    distinct = values.select("cell.*").distinct().groupBy("of").agg(F.count(F.lit(1)).alias("n_distinct"))
    return ranges.join(distinct, F.col("column_name") == F.col("of"), "left").select(
        "column_name", "n_rows", "n_null", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "min_value", "max_value")


def profile_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values, distinct values and range of every column of the eight tables."""
    return sets.union_all(*[profile(load_table(spark, root, name)).select(F.lit(name).alias("table_name"), "*") for name in SCHEMAS])


PROFILE_TABLES_JOB_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({value}) AS n_null,
    count(DISTINCT {value}) AS n_distinct, {"NULL" if value == "vec" else text.format(f"min({value})")} AS min_value,
    {"NULL" if value == "vec" else text.format(f"max({value})")} AS max_value FROM {table}"""
    for table, columns in {
        "keyed_values": "row_id key value segment source event_time loaded_at",
        "keyed_texts": "text_id key text written_at",
        "keyed_flags": "flag_id key flag set_at",
        "persons": "person_id name age updated_at",
        "ranked_persons": "entry_id sort_key.code sort_key.n person.name person.age person_id",
        "vectors": "vec_id vec batch",
        "numbers": "number_id bag value segment",
        "letters": "letter weight"}.items()
    for name in columns.split() for value in [name]
    for text in ["strftime({}, '%Y-%m-%d %H:%M:%S.%f')" if name.endswith(("_time", "_at")) else "CAST({} AS VARCHAR)"])


def unify_key_spellings_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every stored key with the spelling preferred for it, and the rows that hold it in each keyed table.

    Keys that differ in case or outer white space only are one key; its most frequent
    spelling is preferred, then the first in code-point order. The three tables are stored
    under the preferred keys in the sub-folders ``keyed_values``, ``keyed_texts`` and
    ``keyed_flags`` of ``out``.
    """
    out = out or new_output_dir(spark, "unified-keys")
    tables = {name: load_table(spark, root, name) for name in ("keyed_values", "keyed_texts", "keyed_flags")}
    counts = joins.count_by_key_across(dict(zip(("n_values", "n_texts", "n_flags"), tables.values())), "key")
    counts = write_table(counts.withColumn("_same", name_key("key")), new_output_dir(spark, "key-spellings"))
    order = F.struct(-(F.col("n_values") + F.col("n_texts") + F.col("n_flags")), "key")
    preferred = counts.groupBy(F.col("_same").alias("_of")).agg(F.min_by("key", order).alias("preferred_key"))
    found = write_table(counts.join(preferred, F.col("_same").eqNullSafe(F.col("_of"))).select(
        "key", "preferred_key", "n_values", "n_texts", "n_flags"), new_output_dir(spark, "preferred-keys"))
    changed = found.where("key <> preferred_key").select(F.col("key").alias("_key"), F.col("preferred_key").alias("_preferred"))
    for name, table in tables.items():
        renamed = table.join(changed, F.col("key") == F.col("_key"), "left")
        write_table(renamed.select(*[F.coalesce("_preferred", "key").alias("key") if c == "key" else c for c in table.columns]), f"{out}/{name}")
    return found


UNIFY_KEY_SPELLINGS_JOB_SQL = r"""
WITH c AS (SELECT key, count(*) FILTER (WHERE src = 0) AS n_values, count(*) FILTER (WHERE src = 1) AS n_texts,
                  count(*) FILTER (WHERE src = 2) AS n_flags, lower(regexp_replace(key, '^\s+|\s+$', '', 'g')) AS same
           FROM (SELECT key, 0 AS src FROM keyed_values UNION ALL SELECT key, 1 FROM keyed_texts
                 UNION ALL SELECT key, 2 FROM keyed_flags) GROUP BY key)
SELECT key, first_value(key) OVER (PARTITION BY same ORDER BY n_values + n_texts + n_flags DESC, key) AS preferred_key,
       n_values, n_texts, n_flags FROM c
"""
