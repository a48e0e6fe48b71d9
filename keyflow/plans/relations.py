"""Jobs across the three keyed tables: joins, co-groups and key sets.

``keyed_values`` (the feed), ``keyed_texts`` and ``keyed_flags`` share one key
space. Keys compare exactly and a null key matches a null key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.columns import null_safe_equal, total64
from keyflow.operators import aggregates, joins
from keyflow.operators import sets
from keyflow.sources.storage import new_output_dir, write_table
from keyflow.sources.tables import keyed_flags, keyed_texts, keyed_values


# Keys holding at least this share of the feed are salted in joins; at most
# 1 / HOT_SHARE keys qualify.
HOT_SHARE = 0.01


def _values(spark, root):
    return keyed_values(spark, root).select("key", "row_id", "value")


def _flags(spark, root):
    return keyed_flags(spark, root).select("key", "flag_id", "flag")


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a feed row and a flag row with equal keys."""
    return joins.keyed_join(_values(spark, root), _flags(spark, root), "key", "inner", hot_share=HOT_SHARE)


JOIN_INNER_SQL = """
SELECT v.key, v.row_id, v.value, f.flag_id, f.flag
FROM keyed_values v JOIN keyed_flags f ON v.key IS NOT DISTINCT FROM f.key
"""


def join_left_outer(spark: SparkSession, root: str) -> DataFrame:
    """The inner pairs plus every feed row without a flag, flagged has_right = false."""
    return joins.keyed_join(_values(spark, root), _flags(spark, root), "key", "left", hot_share=HOT_SHARE)


JOIN_LEFT_OUTER_SQL = """
SELECT v.key, v.row_id, v.value, f.flag_id, f.flag, f.flag_id IS NOT NULL AS has_right
FROM keyed_values v LEFT JOIN keyed_flags f ON v.key IS NOT DISTINCT FROM f.key
"""


def join_right_outer(spark: SparkSession, root: str) -> DataFrame:
    """The inner pairs plus every flag row without feed rows, flagged has_left = false."""
    return joins.keyed_join(_values(spark, root), _flags(spark, root), "key", "right", hot_share=HOT_SHARE)


JOIN_RIGHT_OUTER_SQL = """
SELECT f.key, v.row_id, v.value, f.flag_id, f.flag, v.row_id IS NOT NULL AS has_left
FROM keyed_values v RIGHT JOIN keyed_flags f ON v.key IS NOT DISTINCT FROM f.key
"""


def join_full_outer(spark: SparkSession, root: str) -> DataFrame:
    """The inner pairs plus the unmatched rows of both sides, with presence flags."""
    return joins.keyed_join(_values(spark, root), _flags(spark, root), "key", "full", hot_share=HOT_SHARE)


JOIN_FULL_OUTER_SQL = """
SELECT CASE WHEN v.row_id IS NOT NULL THEN v.key ELSE f.key END AS key, v.row_id, v.value, f.flag_id, f.flag,
       v.row_id IS NOT NULL AS has_left, f.flag_id IS NOT NULL AS has_right
FROM keyed_values v FULL JOIN keyed_flags f ON v.key IS NOT DISTINCT FROM f.key
"""


def flagged_value_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the value/flag pairs whose flag is true, and the values' total
    over those pairs (a value counts once per true flag of its key).

    Both sides are reduced to one row per key before they meet: a key with m
    feed rows and t true flags has m * t pairs and a total of t times its
    value total, so no pair is ever built and a hot key costs one row.
    """
    per_key_values = keyed_values(spark, root).groupBy("key").agg(
        F.count(F.lit(1)).alias("_m"), total64("value").alias("_sum"))
    per_key_flags = keyed_flags(spark, root).where(F.col("flag")).groupBy("key").agg(
        F.count(F.lit(1)).alias("_t"))
    flags_by_key = per_key_flags.withColumnRenamed("key", "_fkey")
    both = per_key_values.join(flags_by_key, null_safe_equal(per_key_values, flags_by_key, ["key"], ["_fkey"]))
    return both.select("key", (F.col("_m") * F.col("_t")).alias("n_pairs"),
                       (F.col("_sum") * F.col("_t")).alias("total"))


FLAGGED_VALUE_TOTALS_SQL = """
SELECT v.key, count(*) AS n_pairs, CAST(sum(v.value) AS BIGINT) AS total
FROM keyed_values v JOIN keyed_flags f ON v.key IS NOT DISTINCT FROM f.key
WHERE f.flag GROUP BY v.key
"""


def _sorted(c: str):
    return F.sort_array(F.col(c)).alias(c)


def cogroup_two(spark: SparkSession, root: str) -> DataFrame:
    """Per key, its list of feed values and its list of texts (sorted)."""
    grouped = joins.cogroup({
        "values": (keyed_values(spark, root), "value"),
        "texts": (keyed_texts(spark, root), "text"),
    }, "key")
    return grouped.select("key", _sorted("values"), _sorted("texts"))


COGROUP_TWO_SQL = """
WITH v AS (SELECT key, list(value) AS vs FROM keyed_values GROUP BY key),
     t AS (SELECT key, list(text) AS ts FROM keyed_texts GROUP BY key)
SELECT CASE WHEN v.vs IS NOT NULL THEN v.key ELSE t.key END AS key,
       list_sort(coalesce(v.vs, CAST([] AS INTEGER[])), 'ASC', 'NULLS FIRST') AS "values",
       list_sort(coalesce(t.ts, CAST([] AS VARCHAR[])), 'ASC', 'NULLS FIRST') AS texts
FROM v FULL JOIN t ON v.key IS NOT DISTINCT FROM t.key
"""


def cogroup_three_flat(spark: SparkSession, root: str) -> DataFrame:
    """Per key, one sorted list per table: values, texts and flags, in one shuffle."""
    grouped = joins.cogroup({
        "values": (keyed_values(spark, root), "value"),
        "texts": (keyed_texts(spark, root), "text"),
        "flags": (keyed_flags(spark, root), "flag"),
    }, "key")
    return grouped.select("key", _sorted("values"), _sorted("texts"), _sorted("flags"))


COGROUP_THREE_FLAT_SQL = """
WITH v AS (SELECT key, list(value) AS vs FROM keyed_values GROUP BY key),
     t AS (SELECT key, list(text) AS ts FROM keyed_texts GROUP BY key),
     f AS (SELECT key, list(flag) AS fs FROM keyed_flags GROUP BY key),
     k AS (SELECT key FROM keyed_values UNION SELECT key FROM keyed_texts UNION SELECT key FROM keyed_flags)
SELECT k.key,
       list_sort(coalesce(v.vs, CAST([] AS INTEGER[])), 'ASC', 'NULLS FIRST') AS "values",
       list_sort(coalesce(t.ts, CAST([] AS VARCHAR[])), 'ASC', 'NULLS FIRST') AS texts,
       list_sort(coalesce(f.fs, CAST([] AS BOOLEAN[])), 'ASC', 'NULLS FIRST') AS flags
FROM k LEFT JOIN v ON k.key IS NOT DISTINCT FROM v.key
       LEFT JOIN t ON k.key IS NOT DISTINCT FROM t.key
       LEFT JOIN f ON k.key IS NOT DISTINCT FROM f.key
"""


def cogroup_three_nested(spark: SparkSession, root: str) -> DataFrame:
    """Values co-grouped with texts, and that result co-grouped with flags:
    per key, a list of zero or one (values, texts) pair and the flags list.

    Chaining two co-groups would shuffle twice. The nested shape follows from
    the flat three-way co-group in one shuffle: a key has its pair exactly when
    it occurs in the feed or the texts.
    """
    flat = cogroup_three_flat(spark, root)
    has_pair = (F.size("values") > 0) | (F.size("texts") > 0)
    pair = F.struct(F.col("values").alias("values"), F.col("texts").alias("texts"))
    pairs = F.when(has_pair, F.array(pair)).otherwise(F.array().cast("array<struct<values: array<int>, texts: array<string>>>"))
    return flat.select("key", pairs.alias("pairs"), "flags")


COGROUP_THREE_NESTED_SQL = """
WITH v AS (SELECT key, list(value) AS vs FROM keyed_values GROUP BY key),
     t AS (SELECT key, list(text) AS ts FROM keyed_texts GROUP BY key),
     f AS (SELECT key, list(flag) AS fs FROM keyed_flags GROUP BY key),
     k AS (SELECT key FROM keyed_values UNION SELECT key FROM keyed_texts UNION SELECT key FROM keyed_flags)
SELECT k.key,
       CASE WHEN v.vs IS NULL AND t.ts IS NULL
            THEN CAST([] AS STRUCT("values" INTEGER[], texts VARCHAR[])[])
            ELSE [{'values': list_sort(coalesce(v.vs, CAST([] AS INTEGER[])), 'ASC', 'NULLS FIRST'),
                   'texts': list_sort(coalesce(t.ts, CAST([] AS VARCHAR[])), 'ASC', 'NULLS FIRST')}]
       END AS pairs,
       list_sort(coalesce(f.fs, CAST([] AS BOOLEAN[])), 'ASC', 'NULLS FIRST') AS flags
FROM k LEFT JOIN v ON k.key IS NOT DISTINCT FROM v.key
       LEFT JOIN t ON k.key IS NOT DISTINCT FROM t.key
       LEFT JOIN f ON k.key IS NOT DISTINCT FROM f.key
"""


def cogroup_chunks(spark: SparkSession, root: str, chunk_rows: int = 1_000) -> DataFrame:
    """The three-way co-group in bounded pieces: per key and input table
    (``origin``), that input's values in lists of at most ``chunk_rows``.

    Each row fills the list of its own origin and leaves the other two empty.
    A key's pieces of one origin together hold exactly that input's values for
    the key, so concatenating them gives the lists of :func:`cogroup_three_flat`,
    while no row grows with a hot key.
    """
    def tagged(df, origin, i, t, b):
        return df.select("key", F.lit(origin).alias("origin"), F.struct(
            i.cast("int").alias("i"), t.cast("string").alias("t"), b.cast("boolean").alias("b")).alias("v"))

    none = F.lit(None)
    rows = sets.union_all(
        tagged(keyed_values(spark, root), "values", F.col("value"), none, none),
        tagged(keyed_texts(spark, root), "texts", none, F.col("text"), none),
        tagged(keyed_flags(spark, root), "flags", none, none, F.col("flag")),
    )
    chunks = aggregates.group_by_key_chunks(rows, ["key", "origin"], "v", chunk_rows)

    def part(origin, field, dtype):
        return F.when(F.col("origin") == origin, F.transform("values", lambda s: s[field])).otherwise(
            F.array().cast(f"array<{dtype}>"))

    return chunks.select("key", "origin", "chunk", "n_rows", part("values", "i", "int").alias("values"),
                         part("texts", "t", "string").alias("texts"), part("flags", "b", "boolean").alias("flags"))


def cogroup_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per key, its row counts in the feed, the texts and the flags (0 if absent)."""
    return joins.count_by_key_across({
        "n_values": keyed_values(spark, root),
        "n_texts": keyed_texts(spark, root),
        "n_flags": keyed_flags(spark, root),
    }, "key")


COGROUP_GROUP_SIZES_SQL = """
SELECT key, count(*) FILTER (WHERE src = 0) AS n_values, count(*) FILTER (WHERE src = 1) AS n_texts,
       count(*) FILTER (WHERE src = 2) AS n_flags
FROM (SELECT key, 0 AS src FROM keyed_values UNION ALL SELECT key, 1 FROM keyed_texts
      UNION ALL SELECT key, 2 FROM keyed_flags)
GROUP BY key
"""


def union_keys_three_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every key of the three tables with its origin, repeats kept."""
    return sets.union_all(
        keyed_values(spark, root).select(F.lit("values").alias("origin"), "key"),
        keyed_texts(spark, root).select(F.lit("texts").alias("origin"), "key"),
        keyed_flags(spark, root).select(F.lit("flags").alias("origin"), "key"),
    )


UNION_KEYS_THREE_TABLES_SQL = """
SELECT 'values' AS origin, key FROM keyed_values UNION ALL SELECT 'texts', key FROM keyed_texts
UNION ALL SELECT 'flags', key FROM keyed_flags
"""


def keys_in_all_three(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys present in all three tables (null included when all hold it)."""
    counts = cogroup_group_sizes(spark, root)
    present = (F.col("n_values") > 0) & (F.col("n_texts") > 0) & (F.col("n_flags") > 0)
    return counts.where(present).select("key")


KEYS_IN_ALL_THREE_SQL = """
SELECT key FROM keyed_values INTERSECT SELECT key FROM keyed_texts INTERSECT SELECT key FROM keyed_flags
"""


def keys_without_flags(spark: SparkSession, root: str) -> DataFrame:
    """Feed keys that have no flag row, with their feed row counts."""
    counts = joins.count_by_key_across({
        "n_rows": keyed_values(spark, root),
        "_n_flags": keyed_flags(spark, root),
    }, "key")
    return counts.where((F.col("n_rows") > 0) & (F.col("_n_flags") == 0)).select("key", "n_rows")


KEYS_WITHOUT_FLAGS_SQL = """
SELECT key, count(*) AS n_rows FROM keyed_values v
WHERE NOT EXISTS (SELECT 1 FROM keyed_flags f WHERE f.key IS NOT DISTINCT FROM v.key)
GROUP BY key
"""


def key_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Per key: feed rows, value total and mean, text count and true-flag count.

    The three tables are tagged and unioned and summarised in one shuffle,
    with every measure combined in the map tasks first.
    """
    values = keyed_values(spark, root).select(
        "key", F.lit(0).alias("_src"), F.col("value"), F.lit(None).cast("boolean").alias("flag"))
    texts = keyed_texts(spark, root).select(
        "key", F.lit(1).alias("_src"), F.lit(None).cast("int").alias("value"), F.lit(None).cast("boolean").alias("flag"))
    flags = keyed_flags(spark, root).select(
        "key", F.lit(2).alias("_src"), F.lit(None).cast("int").alias("value"), F.col("flag"))
    rows = sets.union_all(values, texts, flags)
    return rows.groupBy("key").agg(
        F.count_if(F.col("_src") == 0).alias("n_rows"),
        total64("value").alias("total"),
        (total64("value") / F.count("value")).cast("double").alias("mean"),
        F.count_if(F.col("_src") == 1).alias("n_texts"),
        F.count_if((F.col("_src") == 2) & F.coalesce(F.col("flag"), F.lit(False))).alias("n_true_flags"),
    )


KEY_SUMMARY_REPORT_SQL = """
SELECT key, count(*) FILTER (WHERE src = 0) AS n_rows, CAST(sum(value) AS BIGINT) AS total,
       CAST(sum(value) AS DOUBLE) / nullif(count(value), 0) AS mean,
       count(*) FILTER (WHERE src = 1) AS n_texts, count(*) FILTER (WHERE src = 2 AND flag) AS n_true_flags
FROM (SELECT key, 0 AS src, value, CAST(NULL AS BOOLEAN) AS flag FROM keyed_values
      UNION ALL SELECT key, 1, NULL, NULL FROM keyed_texts
      UNION ALL SELECT key, 2, NULL, flag FROM keyed_flags)
GROUP BY key
"""


def copartition_keyed_tables_job(spark: SparkSession, root: str, parts: int = 8, out: str | None = None) -> DataFrame:
    """Store the keyed tables in ``parts`` parts by key, all by one rule, and count rows and keys of each part.

    The tables lie in sub-folders ``values``, ``texts`` and ``flags`` of ``out``, each with
    folders ``part=0`` and so on. A part that holds a hot key is written by several tasks.
    ``origin`` 'all' stands for the three tables together.
    """
    out = out or new_output_dir(spark, "copartitioned")
    part = F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part")
    tables = {"values": keyed_values(spark, root), "texts": keyed_texts(spark, root), "flags": keyed_flags(spark, root)}
    none = spark.range(parts).select(
        F.explode(F.array(*map(F.lit, [*tables, "all"]))).alias("origin"), F.col("id").cast("int").alias("part"),
        F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_keys"))
    counts = None
    for origin, table in tables.items():
        stored = write_table(table.select("*", part).hint("rebalance", "part"), f"{out}/{origin}", ["part"])
        found = stored.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).select(
            F.explode(F.array(F.lit(origin), F.lit("all"))).alias("origin"), "part", "key", "n")
        counts = found if counts is None else counts.union(found)
    keys = counts.groupBy("origin", "part", "key").agg(F.sum("n").alias("n"))
    found = keys.groupBy("origin", "part").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
    return none.union(found).groupBy("origin", "part").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_keys").alias("n_keys"))
