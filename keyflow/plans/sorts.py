"""Global sorts of the feed and of person records, with 1-based positions.

Strings compare by Unicode code point (Spark compares UTF-8 bytes, which is
the same order), case-sensitive, spaces included. Every sort also orders by
the record's id after its keys, so rows with equal keys come in a fixed order.
Positions are numbered without moving the table into one partition (see
:mod:`keyflow.operators.sorting`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.columns import fill_default, name_key
from keyflow.operators.sorting import sort_by, sort_into_ranges, with_positions, write_numbered
from keyflow.plans.persons import DEFAULT_AGE
from keyflow.sources.storage import new_output_dir
from keyflow.sources.tables import keyed_values, persons, ranked_persons


def sort_by_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sort the feed by key (null keys first) and write it in sorted order;
    returns the written rows with their positions.
    """
    kv = keyed_values(spark, root).select("key", "row_id", "value")
    ordered = sort_by(kv, F.col("key").asc_nulls_first(), F.col("row_id").asc())
    return write_numbered(ordered, out or new_output_dir(spark, "sort_by_key")).select(
        "position", "key", "row_id", "value")


SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY key ASC NULLS FIRST, row_id) AS position, key, row_id, value FROM keyed_values
"""


def sort_by_key_descending_ranges(spark: SparkSession, root: str, n_parts: int = 8,
                                  out: str | None = None) -> DataFrame:
    """The feed in descending key order (null keys last), written as exactly
    ``n_parts`` ordered partitions: part 0 holds the largest keys.
    """
    kv = keyed_values(spark, root).select("key", "row_id")
    order = [F.col("key").desc_nulls_last(), F.col("row_id").asc()]
    path = out or new_output_dir(spark, "sort_by_key_descending_ranges")
    ranged = write_numbered(sort_into_ranges(kv, n_parts, *order), path, part="part")
    return ranged.select(F.col("part").cast("int").alias("part"), "position", "key", "row_id")


def sort_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """Ranked persons sorted by (code, n) with nulls first at each level."""
    entries = ranked_persons(spark, root).select(
        F.col("sort_key.code").alias("code"), F.col("sort_key.n").alias("n"), "entry_id",
        F.col("person.name").alias("name"), F.col("person.age").alias("age"))
    order = [F.col("code").asc_nulls_first(), F.col("n").asc_nulls_first(), F.col("entry_id").asc()]
    return with_positions(entries, *order).select("position", "code", "n", "entry_id", "name", "age")


SORT_COMPOSITE_KEY_SQL = """
SELECT row_number() OVER (ORDER BY sort_key.code ASC NULLS FIRST, sort_key.n ASC NULLS FIRST, entry_id) AS position,
       sort_key.code AS code, sort_key.n AS n, entry_id, person.name AS name, person.age AS age
FROM ranked_persons
"""


def sort_persons_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Persons by name ascending: null names first, then ''."""
    people = persons(spark, root).select("name", "person_id", fill_default("age", DEFAULT_AGE).alias("age"))
    return with_positions(people, F.col("name").asc_nulls_first(), F.col("person_id").asc()).select(
        "position", "name", "person_id", "age")


SORT_PERSONS_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY name ASC NULLS FIRST, person_id) AS position, name, person_id,
       coalesce(age, 0) AS age
FROM persons
"""


def sort_persons_by_age_desc(spark: SparkSession, root: str) -> DataFrame:
    """Persons by age descending, a missing age counting as 0."""
    people = persons(spark, root).select(fill_default("age", DEFAULT_AGE).alias("age"), "person_id", "name")
    return with_positions(people, F.col("age").desc(), F.col("person_id").asc()).select(
        "position", "age", "person_id", "name")


SORT_PERSONS_BY_AGE_DESC_SQL = """
SELECT row_number() OVER (ORDER BY coalesce(age, 0) DESC, person_id) AS position, coalesce(age, 0) AS age,
       person_id, name
FROM persons
"""


def sort_custom_order(spark: SparkSession, root: str) -> DataFrame:
    """Persons by a caller's order: name match key ascending, then age descending."""
    people = persons(spark, root).select(
        name_key("name").alias("name_key"), fill_default("age", DEFAULT_AGE).alias("age"), "person_id", "name")
    order = [F.col("name_key").asc_nulls_first(), F.col("age").desc(), F.col("person_id").asc()]
    return with_positions(people, *order).select("position", "name_key", "age", "person_id", "name")


SORT_CUSTOM_ORDER_SQL = r"""
SELECT row_number() OVER (ORDER BY lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) ASC NULLS FIRST,
                                   coalesce(age, 0) DESC, person_id) AS position,
       lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key, coalesce(age, 0) AS age, person_id, name
FROM persons
"""

_SHOWCASE_COLUMNS = ["ordering", "position", "sort_text", "sort_number", "record_id"]


def _ordering(name: str, df: DataFrame, text, number, record: str, descending: bool, path: str) -> DataFrame:
    rows = df.select(text.cast("string").alias("sort_text"), number.cast("int").alias("sort_number"),
                     F.col(record).alias("record_id"))
    if descending:
        keys = [F.col("sort_text").desc_nulls_last(), F.col("sort_number").desc_nulls_last()]
    else:
        keys = [F.col("sort_text").asc_nulls_first(), F.col("sort_number").asc_nulls_first()]
    numbered = write_numbered(sort_by(rows, *keys, F.col("record_id").asc()), path)
    return numbered.select(F.lit(name).alias("ordering"), *_SHOWCASE_COLUMNS[1:])


def sort_showcase_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Six global orderings, each written as its own sorted output:
    the feed by key, ranked persons by (code, n), and persons by name and by
    age, ascending and descending. Returns the six written tables together.
    """
    base = out or new_output_dir(spark, "sort_showcase_job")
    kv = keyed_values(spark, root)
    rp = ranked_persons(spark, root)
    people = persons(spark, root)
    none = F.lit(None)
    age = fill_default("age", DEFAULT_AGE)
    orderings = {
        "key_asc": (kv, F.col("key"), none, "row_id", False),
        "composite_asc": (rp, F.col("sort_key.code"), F.col("sort_key.n"), "entry_id", False),
        "name_asc": (people, F.col("name"), none, "person_id", False),
        "name_desc": (people, F.col("name"), none, "person_id", True),
        "age_asc": (people, none, age, "person_id", False),
        "age_desc": (people, none, age, "person_id", True),
    }

    def run(item):
        name, (df, text, number, record, desc) = item
        return _ordering(name, df, text, number, record, desc, f"{base}/{name}")

    # The six orderings are independent jobs; submitting them from separate
    # threads lets the scheduler run their tasks side by side.
    with ThreadPoolExecutor(max_workers=len(orderings)) as pool:
        written = list(pool.map(run, orderings.items()))
    result = written[0]
    for w in written[1:]:
        result = result.unionByName(w)
    return result


SORT_SHOWCASE_JOB_SQL = """
SELECT 'key_asc' AS ordering, row_number() OVER (ORDER BY key ASC NULLS FIRST, row_id) AS position,
       key AS sort_text, CAST(NULL AS INTEGER) AS sort_number, row_id AS record_id FROM keyed_values
UNION ALL
SELECT 'composite_asc', row_number() OVER (ORDER BY sort_key.code ASC NULLS FIRST, sort_key.n ASC NULLS FIRST,
       entry_id), sort_key.code, sort_key.n, entry_id FROM ranked_persons
UNION ALL
SELECT 'name_asc', row_number() OVER (ORDER BY name ASC NULLS FIRST, person_id), name, NULL, person_id FROM persons
UNION ALL
SELECT 'name_desc', row_number() OVER (ORDER BY name DESC NULLS LAST, person_id), name, NULL, person_id FROM persons
UNION ALL
SELECT 'age_asc', row_number() OVER (ORDER BY coalesce(age, 0) ASC, person_id), NULL, coalesce(age, 0), person_id
FROM persons
UNION ALL
SELECT 'age_desc', row_number() OVER (ORDER BY coalesce(age, 0) DESC, person_id), NULL, coalesce(age, 0), person_id
FROM persons
"""
