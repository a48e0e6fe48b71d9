"""Jobs over person records ``(name, age)`` and entries filed under them.

A person record is the pair (name, age), where a missing age means 0 (the
record type's default). Names compare exactly unless a job builds a match key:
outer white space removed and lower-cased.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.columns import WHITE_SPACE, fill_default, name_key
from keyflow.functions.python import python_map
from keyflow.operators import aggregates as agg
from keyflow.operators import sets
from keyflow.sources.storage import new_output_dir, write_table
from keyflow.sources.tables import persons, ranked_persons

# The record type's default age.
DEFAULT_AGE = 0


def person_records(spark: SparkSession, root: str) -> DataFrame:
    """(person_id, name, age) with a missing age given its default."""
    return persons(spark, root).select("person_id", "name", fill_default("age", DEFAULT_AGE).alias("age"))


PERSON_RECORDS_SQL = "SELECT person_id, name, coalesce(age, 0) AS age FROM persons"


def distinct_persons(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (name, age) record once; names compare exactly."""
    return sets.distinct(person_records(spark, root), ["name", "age"])


DISTINCT_PERSONS_SQL = "SELECT DISTINCT name, coalesce(age, 0) AS age FROM persons"


def count_persons_by_value(spark: SparkSession, root: str) -> DataFrame:
    """How often each whole (name, age) record occurs."""
    return agg.count_by_value(person_records(spark, root), ["name", "age"])


COUNT_PERSONS_BY_VALUE_SQL = "SELECT name, coalesce(age, 0) AS age, count(*) AS n FROM persons GROUP BY 1, 2"


def persons_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records per ten-year age band (band = floor(age / 10) * 10)."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return distinct_persons(spark, root).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_records"))


PERSONS_BY_AGE_BAND_SQL = """
SELECT CAST(floor(age / 10.0) * 10 AS INTEGER) AS band, count(*) AS n_records
FROM (SELECT DISTINCT name, coalesce(age, 0) AS age FROM persons) GROUP BY 1
"""


def persons_name_index(spark: SparkSession, root: str) -> DataFrame:
    """Person ids grouped under a name match key (case and outer space ignored)."""
    keyed = persons(spark, root).select(name_key("name").alias("name_key"), "person_id")
    return keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n_persons"), F.sort_array(F.collect_list("person_id")).alias("person_ids"))


PERSONS_NAME_INDEX_SQL = r"""
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key, count(*) AS n_persons,
       list_sort(list(person_id)) AS person_ids
FROM persons GROUP BY 1
"""


def similar_person_names(spark: SparkSession, root: str) -> DataFrame:
    """Name keys one inserted, deleted or replaced character apart, and how many persons bear each.

    Every name is filed under what is left without each of its characters. Names filed
    alike for the same place differ in that character only; a name filed under another
    whole name has one character more.

    The joins are merge joins. Spark takes the filed names to be as small as the stored
    ones, and would send all of them through the driver to every task.
    """
    names = write_table(persons(spark, root).where("name is not null").groupBy(name_key("name").alias("name")).agg(
        F.count(F.lit(1)).alias("n")), new_output_dir(spark, "name-keys"))
    filed = names.where("name <> ''").select("name", "n", F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("at")).select(
        "name", "n", "at", F.concat(F.expr("left(name, at - 1)"), F.expr("substring(name, at + 1)")).alias("rest")).hint("merge")
    a, b = filed.alias("a"), filed.alias("b")
    replaced = a.join(b, (F.col("a.at") == F.col("b.at")) & (F.col("a.rest") == F.col("b.rest")) & (F.col("a.name") < F.col("b.name")))
    longer = names.alias("a").join(b, F.col("a.name") == F.col("b.rest"))
    pairs = [df.select(F.least("a.name", "b.name").alias("name_a"), F.greatest("a.name", "b.name").alias("name_b"),
                       F.when(F.col("a.name") < F.col("b.name"), F.col("a.n")).otherwise(F.col("b.n")).alias("n_a"),
                       F.when(F.col("a.name") < F.col("b.name"), F.col("b.n")).otherwise(F.col("a.n")).alias("n_b"))
             for df in (replaced, longer)]
    return pairs[0].union(pairs[1]).distinct()


SIMILAR_PERSON_NAMES_SQL = r"""
WITH k AS (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, count(*) AS n
           FROM persons WHERE name IS NOT NULL GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, a.n AS n_a, b.n AS n_b FROM k a JOIN k b ON a.name < b.name AND CASE
  WHEN length(a.name) = length(b.name)
  THEN len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[i:i] <> b.name[i:i])) = 1
  WHEN length(a.name) + 1 = length(b.name)
  THEN len(list_filter(range(1, length(b.name) + 1), lambda i: b.name[:i - 1] || b.name[i + 1:] = a.name)) > 0
  WHEN length(a.name) = length(b.name) + 1
  THEN len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[:i - 1] || a.name[i + 1:] = b.name)) > 0
  ELSE false END
"""


def normalize_names(names: pd.Series) -> pd.Series:
    """A caller's name normaliser: outer white space removed, then lower-cased."""
    return names.str.strip(WHITE_SPACE).str.lower()


def udf_name_normalizer(spark: SparkSession, root: str) -> DataFrame:
    """Each person's name mapped through a caller-written Python function."""
    people = persons(spark, root)
    return people.select("person_id", "name", python_map(normalize_names, "string", "name").alias("name_key"))


UDF_NAME_NORMALIZER_SQL = r"""
SELECT person_id, name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key FROM persons
"""


def entries_with_persons(spark: SparkSession, root: str) -> DataFrame:
    """Ranked entries joined to the persons they refer to, and whether the
    filed (name, age) equals the person's record (missing ages as 0).
    """
    entries = ranked_persons(spark, root).where(F.col("person_id").isNotNull())
    people = persons(spark, root).select("person_id", "name", "age")
    joined = entries.join(people, "person_id", "inner")
    filed_name = F.col("person.name")
    filed_age = F.col("person.age")
    same = filed_name.eqNullSafe(F.col("name")) & (
        fill_default(filed_age, DEFAULT_AGE) == fill_default("age", DEFAULT_AGE))
    return joined.select(
        "entry_id", "person_id", filed_name.alias("filed_name"), filed_age.alias("filed_age"),
        "name", "age", same.alias("same_record"))


ENTRIES_WITH_PERSONS_SQL = """
SELECT e.entry_id, e.person_id, e.person.name AS filed_name, e.person.age AS filed_age, p.name, p.age,
       (e.person.name IS NOT DISTINCT FROM p.name AND coalesce(e.person.age, 0) = coalesce(p.age, 0)) AS same_record
FROM ranked_persons e JOIN persons p ON e.person_id = p.person_id
"""
