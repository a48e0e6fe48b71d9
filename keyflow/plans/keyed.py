"""Jobs over the keyed values feed: counts, per-key folds and reports.

The feed is ``keyed_values`` (row_id, key, value, segment, source,
event_time, loaded_at). Keys compare exactly as stored, null keys form one
group, replayed copies count unless a job removes them, and sums are 64-bit.

Each job takes the SparkSession and the folder holding the tables. The
``*_SQL`` constants state the same results in plain SQL over tables
registered under their names; the tests run them on DuckDB.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.aggregator import Aggregator, aggregate_by_key
from keyflow.functions.columns import count_where, total64
from keyflow.functions.python import python_filter
from keyflow.operators import aggregates as agg
from keyflow.operators.partitions import partition_sizes as sizes_of
from keyflow.operators.partitions import split_into
from keyflow.operators.rows import sample
from keyflow.operators.sorting import with_positions
from keyflow.sources.tables import keyed_values


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows in the feed, replayed copies and nulls included."""
    return agg.count_rows(keyed_values(spark, root))


COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM keyed_values"


def count_by_value_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every distinct (key, value) pair; nulls are values of their own."""
    return agg.count_by_value(keyed_values(spark, root), ["key", "value"])


COUNT_BY_VALUE_PAIRS_SQL = "SELECT key, value, count(*) AS n FROM keyed_values GROUP BY key, value"


def reduce_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the 64-bit total of its non-null values (null when it has none)."""
    return agg.reduce_by_key(keyed_values(spark, root), "key", "value")


REDUCE_BY_KEY_SQL = "SELECT key, CAST(sum(value) AS BIGINT) AS total FROM keyed_values GROUP BY key"


def reduce_by_key_partitions(spark: SparkSession, root: str, n_parts: int = 2) -> DataFrame:
    """Per-key totals delivered in exactly ``n_parts`` partitions, one row per key.

    The repartition follows the aggregate, so the map-side combine is kept and
    the second shuffle moves one row per key.
    """
    return split_into(reduce_by_key(spark, root), n_parts, "key")


def by_key_operators_in_parts(spark: SparkSession, root: str, n_parts: int = 2, seed: int = 5) -> DataFrame:
    """Per key, the seeded fold, the combine and the group, each in ``n_parts`` parts, and the part that holds the key."""
    feed, part = keyed_values(spark, root), F.spark_partition_id().alias("part")
    folded = agg.fold_by_key(feed, "key", "value", seed, "segment", n_parts)
    combined = agg.combine_sum_count(feed, "key", "value", n_parts)
    grouped = agg.group_by_key(feed, "key", "value", n_parts)
    return (folded.select(F.lit("fold").alias("operator"), "key", part, F.col("n_segments").alias("n"), "total")
            .union(combined.select(F.lit("combine"), "key", part, "n_values", "total"))
            .union(grouped.select(F.lit("group"), "key", part, F.size("values").cast("long"), agg.list_total(F.col("values")))))


def count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key, its number of rows."""
    return agg.count_by_key(keyed_values(spark, root), "key")


COUNT_BY_KEY_SQL = "SELECT key, count(*) AS n_rows FROM keyed_values GROUP BY key"


def fold_by_key_seeded(spark: SparkSession, root: str, seed: int = 5) -> DataFrame:
    """Per key, its total plus ``seed`` once for each delivery segment holding the key."""
    return agg.fold_by_key(keyed_values(spark, root), "key", "value", seed, "segment").select(
        "key", "n_segments", "total")


FOLD_BY_KEY_SEEDED_SQL = """
SELECT key, count(DISTINCT segment) AS n_segments,
       CAST(coalesce(sum(value), 0) + 5 * count(DISTINCT segment) AS BIGINT) AS total
FROM keyed_values GROUP BY key
"""


def combine_by_key_sum_count(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the (total, n_values) accumulator of its non-null values."""
    return agg.combine_sum_count(keyed_values(spark, root), "key", "value")


COMBINE_BY_KEY_SUM_COUNT_SQL = """
SELECT key, CAST(sum(value) AS BIGINT) AS total, count(value) AS n_values FROM keyed_values GROUP BY key
"""


def mean_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the mean of its non-null values from the sum and count."""
    return agg.mean_by_key(keyed_values(spark, root), "key", "value")


MEAN_BY_KEY_SQL = """
SELECT key, CAST(sum(value) AS DOUBLE) / nullif(count(value), 0) AS mean FROM keyed_values GROUP BY key
"""


def group_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key, every one of its values in one list (sorted, nulls first)."""
    grouped = agg.group_by_key(keyed_values(spark, root), "key", "value")
    return grouped.select("key", "n_rows", F.sort_array("values").alias("values"))


GROUP_BY_KEY_SQL = """
SELECT key, count(*) AS n_rows, list_sort(list(value), 'ASC', 'NULLS FIRST') AS "values"
FROM keyed_values GROUP BY key
"""


def group_by_key_chunks(spark: SparkSession, root: str, chunk_rows: int = 1_000) -> DataFrame:
    """Per key, every one of its values in lists of at most ``chunk_rows`` values.

    The bounded form of :func:`group_by_key`: a hot key becomes many rows of
    bounded size, built in parallel, instead of one row holding its whole group.
    """
    return agg.group_by_key_chunks(keyed_values(spark, root).select("key", "value", "row_id"), "key", "value", chunk_rows)


def group_then_map_sum(spark: SparkSession, root: str) -> DataFrame:
    """Each key's values gathered and mapped to their total, in bounded slices."""
    return agg.group_then_reduce(keyed_values(spark, root).select("key", "value", "row_id"), "key", "value")


GROUP_THEN_MAP_SUM_SQL = REDUCE_BY_KEY_SQL


def distinct_values_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key, how many distinct non-null values it carries."""
    return agg.distinct_count_by_key(keyed_values(spark, root), "key", "value")


DISTINCT_VALUES_PER_KEY_SQL = """
SELECT key, count(DISTINCT value) AS n_distinct FROM keyed_values GROUP BY key
"""


def hot_key_report(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with their share.

    The table's row count is a scalar subquery computed once, not a join.
    """
    kv = keyed_values(spark, root)
    counts = agg.count_by_key(kv, "key")
    total = agg.count_rows(kv).scalar()
    return counts.where(F.col("n_rows") >= F.lit(threshold) * total).select(
        "key", "n_rows", (F.col("n_rows") / total).cast("double").alias("share"))


HOT_KEY_REPORT_SQL = """
WITH c AS (SELECT key, count(*) AS n FROM keyed_values GROUP BY key),
     t AS (SELECT count(*) AS n FROM keyed_values)
SELECT c.key, c.n AS n_rows, CAST(c.n AS DOUBLE) / t.n AS share FROM c, t WHERE c.n >= 0.01 * t.n
"""


def daily_key_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per key and event day, rows and total; late rows count on their event day."""
    kv = keyed_values(spark, root)
    return kv.groupBy("key", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), total64("value").alias("total"))


DAILY_KEY_TOTALS_SQL = """
SELECT key, CAST(event_time AS DATE) AS day, count(*) AS n_rows, CAST(sum(value) AS BIGINT) AS total
FROM keyed_values GROUP BY key, CAST(event_time AS DATE)
"""


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source and arrival day, rows arrived and rows more than an hour late."""
    kv = keyed_values(spark, root)
    late = F.col("loaded_at") > F.col("event_time") + F.expr("INTERVAL 1 HOUR")
    return kv.groupBy("source", F.to_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), count_where(late).alias("n_late"))


LATE_ROW_REPORT_SQL = """
SELECT source, CAST(loaded_at AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at - event_time > INTERVAL 1 HOUR) AS n_late
FROM keyed_values GROUP BY source, CAST(loaded_at AS DATE)
"""


def source_segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per feed source and delivery segment, rows and total."""
    return keyed_values(spark, root).groupBy("source", "segment").agg(
        F.count(F.lit(1)).alias("n_rows"), total64("value").alias("total"))


SOURCE_SEGMENT_TOTALS_SQL = """
SELECT source, segment, count(*) AS n_rows, CAST(sum(value) AS BIGINT) AS total
FROM keyed_values GROUP BY source, segment
"""


def keys_by_segment_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery segment: its rows, its most frequent key and that key's share.

    Spots slices of the feed that one key dominates. Ties go to the key that
    sorts first (null first). Rows are counted per (segment, key) with a
    map-side combine; the second aggregate sees one row per pair.
    """
    pairs = agg.count_by_key(keyed_values(spark, root), ["segment", "key"], "n")
    rank = F.struct((-F.col("n")).alias("neg_n"), F.col("key").isNotNull().alias("has_key"), F.col("key").alias("k"))
    per_segment = pairs.groupBy("segment").agg(
        F.sum("n").alias("n_rows"), F.min_by(F.struct("key", "n"), rank).alias("_top"))
    return per_segment.select(
        "segment", "n_rows", F.col("_top.key").alias("top_key"), F.col("_top.n").alias("top_rows"),
        (F.col("_top.n") / F.col("n_rows")).cast("double").alias("top_share"))


KEYS_BY_SEGMENT_SKEW_SQL = """
WITH p AS (SELECT segment, key, count(*) AS n FROM keyed_values GROUP BY segment, key),
     r AS (SELECT segment, key, n, sum(n) OVER (PARTITION BY segment) AS n_rows,
                  row_number() OVER (PARTITION BY segment ORDER BY n DESC, key ASC NULLS FIRST) AS rn FROM p)
SELECT segment, CAST(n_rows AS BIGINT) AS n_rows, key AS top_key, n AS top_rows,
       CAST(n AS DOUBLE) / n_rows AS top_share
FROM r WHERE rn = 1
"""


def dedupe_then_reduce_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats removed, then per key the distinct rows and their total.

    Two shuffles, each after a map-side combine: the de-duplication is spread
    by the whole row, so a hot key is not funnelled into one task before its
    copies are dropped.
    """
    clean = keyed_values(spark, root).distinct()
    return clean.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"), total64("value").alias("total"))


DEDUPE_THEN_REDUCE_BY_KEY_SQL = """
SELECT key, count(*) AS n_rows, CAST(sum(value) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM keyed_values) GROUP BY key
"""


def replay_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed source: rows received, distinct rows, and replayed copies
    (rows equal in every column to an earlier one).

    The first aggregate counts each distinct row (null equal to null) with a
    map-side combine; the second sums those counts per source.
    """
    kv = keyed_values(spark, root)
    per_row = kv.groupBy(*kv.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("source").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("_n") - F.count(F.lit(1))).alias("n_replayed"))


REPLAY_REPORT_SQL = """
SELECT source, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(sum(n) - count(*) AS BIGINT) AS n_replayed
FROM (SELECT source, count(*) AS n FROM keyed_values
      GROUP BY row_id, key, value, segment, source, event_time, loaded_at)
GROUP BY source
"""


def keys_ranked_by_total(spark: SparkSession, root: str) -> DataFrame:
    """Keys ranked by total, largest first, null totals last, ties by key."""
    totals = agg.reduce_by_key(keyed_values(spark, root), "key", "value")
    return with_positions(totals, F.col("total").desc_nulls_last(), F.col("key").asc_nulls_first()).select(
        "position", "key", "total")


KEYS_RANKED_BY_TOTAL_SQL = """
SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, key ASC NULLS FIRST) AS position, key, total
FROM (SELECT key, CAST(sum(value) AS BIGINT) AS total FROM keyed_values GROUP BY key)
"""


def estimated_total_from_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                                seed: int = 7) -> DataFrame:
    """Estimate of the feed's total from a Bernoulli sample: sampled sum / fraction."""
    kept = sample(keyed_values(spark, root), fraction, seed)
    return kept.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        (F.coalesce(total64("value"), F.lit(0).cast("bigint")) / F.lit(fraction)).cast("double").alias("estimate"),
    )


def partition_sizes(spark: SparkSession, root: str, n_parts: int = 4) -> DataFrame:
    """The feed split into exactly ``n_parts`` partitions, and the rows in each."""
    return sizes_of(split_into(keyed_values(spark, root), n_parts), n_parts)


class ValueRange:
    """A caller's predicate with its own bounds: ``lo <= value <= hi``.

    Only the two numbers travel to the workers with it.
    """

    def __init__(self, lo: int, hi: int):
        self.lo = lo
        self.hi = hi

    def __call__(self, values: pd.Series) -> pd.Series:
        return values.notna() & (values >= self.lo) & (values <= self.hi)


def udf_predicate_filter(spark: SparkSession, root: str, lo: int = -100, hi: int = 100) -> DataFrame:
    """Rows accepted by a caller-written Python predicate holding ``lo`` and ``hi``."""
    kv = keyed_values(spark, root).select("row_id", "key", "value")
    return python_filter(kv, ValueRange(lo, hi), "value")


UDF_PREDICATE_FILTER_SQL = "SELECT row_id, key, value FROM keyed_values WHERE value BETWEEN -100 AND 100"


def _stats_create(v):
    return (0, None, None, None) if v is None else (1, v, v, v)


def _stats_add(s, v):
    if v is None:
        return s
    n, total, lo, hi = s
    if n == 0:
        return (1, v, v, v)
    return (n + 1, total + v, min(lo, v), max(hi, v))


def _stats_merge(a, b):
    if a[0] == 0:
        return b
    if b[0] == 0:
        return a
    return (a[0] + b[0], a[1] + b[1], min(a[2], b[2]), max(a[3], b[3]))


def _stats_partial(batch: pa.Table, keys: list[str], value: str) -> pa.Table:
    """(count, sum, min, max) of each key's non-null values in one Arrow batch."""
    g = batch.group_by(keys, use_threads=False).aggregate(
        [(value, "count"), (value, "sum"), (value, "min"), (value, "max")])
    n = len(keys)
    return pa.table([g.column(i) for i in range(n)] + [g.column(n + i) for i in range(4)],
                    names=keys + ["n_values", "total", "smallest", "largest"])


# A caller-defined accumulator: (count, sum, min, max) of the non-null values,
# with a vectorised start for whole Arrow batches.
VALUE_STATS = Aggregator(
    create=_stats_create,
    add=_stats_add,
    merge=_stats_merge,
    finish=lambda s: s,
    state_type="n_values BIGINT, total BIGINT, smallest INT, largest INT",
    output_type="n_values BIGINT, total BIGINT, smallest INT, largest INT",
    partial=_stats_partial,
)


def udaf_key_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per key, a caller-defined accumulator's count, sum, min and max of values."""
    return aggregate_by_key(keyed_values(spark, root), ["key"], "value", VALUE_STATS)


UDAF_KEY_STATS_SQL = """
SELECT key, count(value) AS n_values, CAST(sum(value) AS BIGINT) AS total,
       min(value) AS smallest, max(value) AS largest
FROM keyed_values GROUP BY key
"""

TOP_N = 3


def _top_create(v):
    return ([] if v is None else [v],)


def _top_add(s, v):
    if v is None or v in s[0]:
        return s
    return (sorted(s[0] + [v], reverse=True)[:TOP_N],)


def _top_merge(a, b):
    return (sorted(set(a[0]) | set(b[0]), reverse=True)[:TOP_N],)


def _top_partial(batch: pa.Table, keys: list[str], value: str) -> pa.Table:
    """Each key's largest distinct values in one Arrow batch."""
    distinct = batch.group_by([*keys, value], use_threads=False).aggregate([]).sort_by([(value, "descending")])
    groups = distinct.group_by(keys, use_threads=False).aggregate([(value, "list")])
    # Nulls are sorted last.
    tops = [[v for v in values[:TOP_N] if v is not None] for values in groups.column(f"{value}_list").to_pylist()]
    return pa.table([*map(groups.column, keys), pa.array(tops, pa.list_(pa.int32()))], names=[*keys, "top"])


# A combine-by-key accumulator with its own state type: the three largest
# distinct values of a key, created from a value, grown by a value, merged.
TOP_VALUES = Aggregator(
    create=_top_create,
    add=_top_add,
    merge=_top_merge,
    finish=lambda s: (s[0],),
    state_type="top ARRAY<INT>",
    output_type="top_values ARRAY<INT>",
    partial=_top_partial,
)


def custom_aggregator_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key, its three largest distinct values (largest first) from a
    caller-defined accumulator: create from a value, add a value, merge two.
    """
    return aggregate_by_key(keyed_values(spark, root), ["key"], "value", TOP_VALUES)


CUSTOM_AGGREGATOR_BY_KEY_SQL = """
WITH d AS (SELECT DISTINCT key, value FROM keyed_values WHERE value IS NOT NULL),
     r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY value DESC) AS rn FROM d),
     t AS (SELECT key, list(value ORDER BY value DESC) AS top_values FROM r WHERE rn <= 3 GROUP BY key),
     k AS (SELECT DISTINCT key FROM keyed_values)
SELECT k.key, coalesce(t.top_values, CAST([] AS INTEGER[])) AS top_values
FROM k LEFT JOIN t ON k.key IS NOT DISTINCT FROM t.key
"""

VALUE_PROFILE_SCHEMA = (
    "key STRING, n_rows BIGINT, n_negative BIGINT, n_zero BIGINT, n_positive BIGINT, "
    "mode_value INT, mode_count BIGINT"
)


def value_profile(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A caller's whole-group function: the sign profile of a key's values and
    its most frequent non-null value (ties to the smallest).

    Rows are distinct values and ``n``, how often each occurs.
    """
    counts: Counter = Counter()
    for batch in batches:
        counts.update(dict(zip(batch.column("value").to_pylist(), batch.column("n").to_pylist())))
    n_rows = counts.total()
    counts.pop(None, None)
    neg = sum(c for v, c in counts.items() if v < 0)
    zero = counts.get(0, 0)
    pos = sum(c for v, c in counts.items() if v > 0)
    mode = min(counts.items(), key=lambda vc: (-vc[1], vc[0])) if counts else (None, None)
    yield pa.RecordBatch.from_pydict(
        {"key": [key[0].as_py()], "n_rows": [n_rows], "n_negative": [neg], "n_zero": [zero],
         "n_positive": [pos], "mode_value": [mode[0]], "mode_count": [mode[1]]},
        schema=pa.schema([("key", pa.string()), ("n_rows", pa.int64()), ("n_negative", pa.int64()),
                          ("n_zero", pa.int64()), ("n_positive", pa.int64()), ("mode_value", pa.int32()),
                          ("mode_count", pa.int64())]),
    )


def map_groups_custom(spark: SparkSession, root: str) -> DataFrame:
    """A caller function applied to each key's whole group: its value profile.

    Equal values are counted first, so a hot key's group is as small as its distinct values.
    """
    kv = agg.count_by_value(keyed_values(spark, root), ["key", "value"])
    return agg.map_groups(kv, "key", value_profile, VALUE_PROFILE_SCHEMA)


MAP_GROUPS_CUSTOM_SQL = """
WITH c AS (SELECT key, value, count(*) AS n FROM keyed_values WHERE value IS NOT NULL GROUP BY key, value),
     m AS (SELECT key, value, n, row_number() OVER (PARTITION BY key ORDER BY n DESC, value ASC) AS rn FROM c),
     p AS (SELECT key, count(*) AS n_rows, count(*) FILTER (WHERE value < 0) AS n_negative,
                  count(*) FILTER (WHERE value = 0) AS n_zero, count(*) FILTER (WHERE value > 0) AS n_positive
           FROM keyed_values GROUP BY key)
SELECT p.key, p.n_rows, p.n_negative, p.n_zero, p.n_positive, m.value AS mode_value, m.n AS mode_count
FROM p LEFT JOIN m ON p.key IS NOT DISTINCT FROM m.key AND m.rn = 1
"""
