"""Jobs over ``numbers``: integers in three named bags (first, second, third).

Folds, reduces and one-pass aggregates over the values, bag algebra between
the bags, filters with a threshold, sampling, and the product with the fixed
``letters`` table. Null values are skipped by sums and never satisfy a
comparison; sums are 64-bit.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.aggregator import Aggregator, aggregate_all
from keyflow.functions.columns import count_where, decimal_text
from keyflow.operators import aggregates as agg
from keyflow.operators import sets
from keyflow.operators.joins import cartesian
from keyflow.operators.rows import below, sample, sample_by_hash
from keyflow.sources.rows import int_range
from keyflow.sources.tables import letters, numbers


# Values holding at least this share of a bag are salted in subtractions;
# at most 1 / HOT_SHARE values qualify.
HOT_SHARE = 0.01


def _bag(spark: SparkSession, root: str, bag: str) -> DataFrame:
    return numbers(spark, root).where(F.col("bag") == F.lit(bag))


def reduce_sum(spark: SparkSession, root: str) -> DataFrame:
    """Exact 64-bit sum of all values; fails when no non-null value exists."""
    return agg.reduce_total(numbers(spark, root), "value")


REDUCE_SUM_SQL = "SELECT CAST(sum(value) AS BIGINT) AS total FROM numbers"


def fold_seeded_by_segment(spark: SparkSession, root: str, seed: int = 5) -> DataFrame:
    """Fold with ``seed`` added once per delivery segment and once for the merge."""
    return agg.fold_total(numbers(spark, root), "value", seed, segment="segment")


FOLD_SEEDED_BY_SEGMENT_SQL = """
SELECT count(DISTINCT segment) AS n_segments,
       CAST(coalesce(sum(value), 0) + 5 * (count(DISTINCT segment) + 1) AS BIGINT) AS total
FROM numbers
"""


def aggregate_sum_max(spark: SparkSession, root: str) -> DataFrame:
    """Sum and largest value in one pass, both seeded with 0."""
    return agg.sum_and_max(numbers(spark, root), "value", (0, 0))


AGGREGATE_SUM_MAX_SQL = """
SELECT CAST(coalesce(sum(value), 0) AS BIGINT) AS total,
       CAST(greatest(coalesce(max(value), 0), 0) AS INTEGER) AS largest
FROM numbers
"""


def _gs_create(v):
    return (1, 0, 0, None, None) if v is None else (1, 1, v, v, v)


def _gs_add(s, v):
    n_rows, n, total, lo, hi = s
    if v is None:
        return (n_rows + 1, n, total, lo, hi)
    if n == 0:
        return (n_rows + 1, 1, v, v, v)
    return (n_rows + 1, n + 1, total + v, min(lo, v), max(hi, v))


def _gs_merge(a, b):
    if a[1] == 0:
        return (a[0] + b[0],) + b[1:]
    if b[1] == 0:
        return (a[0] + b[0],) + a[1:]
    return (a[0] + b[0], a[1] + b[1], a[2] + b[2], min(a[3], b[3]), max(a[4], b[4]))


def _gs_finish(s):
    n_rows, n, total, lo, hi = s
    return (n_rows, n, total if n else None, lo, hi, (total / n) if n else None)


def _gs_partial(batch: pa.Table, keys: list[str], value: str) -> pa.Table:
    """Rows, values, sum, min and max of one Arrow batch, per key."""
    g = batch.group_by(keys, use_threads=False).aggregate(
        [(value, "count", pc.CountOptions(mode="all")), (value, "count"), (value, "sum"),
         (value, "min"), (value, "max")])
    n = len(keys)
    sums = pc.if_else(pc.equal(g.column(n + 1), 0), 0, g.column(n + 2))
    cols = [g.column(i) for i in range(n)] + [g.column(n), g.column(n + 1), sums, g.column(n + 3), g.column(n + 4)]
    return pa.table(cols, names=keys + ["n_rows", "n_values", "total", "smallest", "largest"])


# A caller-defined accumulator over all values: rows, values, sum, min, max;
# the mean is derived when it finishes. The vectorised start folds whole
# Arrow batches.
GLOBAL_STATS = Aggregator(
    create=_gs_create,
    add=_gs_add,
    merge=_gs_merge,
    finish=_gs_finish,
    state_type="n_rows BIGINT, n_values BIGINT, total BIGINT, smallest INT, largest INT",
    output_type="n_rows BIGINT, n_values BIGINT, total BIGINT, smallest INT, largest INT, mean DOUBLE",
    partial=_gs_partial,
)


def udaf_global_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count, value count, sum, min, max and mean from one caller-defined accumulator."""
    return aggregate_all(numbers(spark, root), "value", GLOBAL_STATS, (0, 0, None, None, None, None))


UDAF_GLOBAL_STATS_SQL = """
SELECT count(*) AS n_rows, count(value) AS n_values, CAST(sum(value) AS BIGINT) AS total,
       min(value) AS smallest, max(value) AS largest,
       CAST(sum(value) AS DOUBLE) / nullif(count(value), 0) AS mean
FROM numbers
"""


def filter_below_parameter(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Rows whose value is strictly below the caller's ``threshold``."""
    return numbers(spark, root).where(below("value", threshold)).select("number_id", "bag", "value")


FILTER_BELOW_PARAMETER_SQL = "SELECT number_id, bag, value FROM numbers WHERE value < 10"

# The threshold the job holds itself.
HELD_THRESHOLD = 10


def threshold_filter_count_job(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Rows below the job's own threshold and below the caller's, in one pass."""
    # No other row counts, and the scan can skip them.
    return numbers(spark, root).where(below("value", max(HELD_THRESHOLD, threshold))).agg(
        F.lit(threshold).cast("int").alias("threshold"),
        count_where(below("value", HELD_THRESHOLD)).alias("held_count"),
        count_where(below("value", threshold)).alias("supplied_count"),
    )


THRESHOLD_FILTER_COUNT_JOB_SQL = """
SELECT CAST(10 AS INTEGER) AS threshold, count(*) FILTER (WHERE value < 10) AS held_count,
       count(*) FILTER (WHERE value < 10) AS supplied_count
FROM numbers
"""


def empty_fold_and_reduce(spark: SparkSession, root: str, bag: str = "first") -> DataFrame:
    """Rows of one bag and their fold with seed 0; an empty bag folds to 0.

    A reduce of the same selection (:func:`reduce_bag`) fails instead when
    the bag has no non-null value.
    """
    chosen = _bag(spark, root, bag)
    return chosen.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.coalesce(F.sum(F.col("value").cast("bigint")), F.lit(0).cast("bigint")) + F.lit(0)).alias("fold_total"),
    )


def reduce_bag(spark: SparkSession, root: str, bag: str = "first") -> DataFrame:
    """The reduce of one bag's values: its sum, or an error when it has none."""
    return agg.reduce_total(_bag(spark, root, bag), "value")


EMPTY_FOLD_AND_REDUCE_SQL = """
SELECT count(*) AS n_rows, CAST(coalesce(sum(value), 0) AS BIGINT) AS fold_total FROM numbers WHERE bag = 'first'
"""


def intersect_bag_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values present in both bag first and bag second (null equals null)."""
    first = _bag(spark, root, "first").select("value")
    second = _bag(spark, root, "second").select("value")
    return sets.intersection(first, second)


INTERSECT_BAG_VALUES_SQL = """
SELECT value FROM numbers WHERE bag = 'first' INTERSECT SELECT value FROM numbers WHERE bag = 'second'
"""


def subtract_bag_values(spark: SparkSession, root: str) -> DataFrame:
    """Rows of bag first whose value occurs nowhere in bag second; repeats survive."""
    first = _bag(spark, root, "first").select("number_id", "value")
    second = _bag(spark, root, "second").select("value")
    return sets.subtract(first, second, on=["value"], hot_share=HOT_SHARE)


SUBTRACT_BAG_VALUES_SQL = """
SELECT number_id, value FROM numbers l
WHERE bag = 'first'
  AND NOT EXISTS (SELECT 1 FROM numbers r WHERE r.bag = 'second' AND r.value IS NOT DISTINCT FROM l.value)
"""


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct value over all bags, null once if present."""
    return sets.distinct(numbers(spark, root), ["value"])


DISTINCT_VALUES_SQL = "SELECT DISTINCT value FROM numbers"


def value_range_gaps(spark: SparkSession, root: str, last: int = 100_000) -> DataFrame:
    """The integers 1..``last`` that never occur as a value.

    Only values inside 1..``last`` can remove an integer, so the range filter
    is applied at the scan and only those values are de-duplicated and shuffled.
    """
    seen = numbers(spark, root).where(F.col("value").between(1, last)).select("value")
    return sets.subtract(int_range(spark, 1, last), seen, on=["value"])


VALUE_RANGE_GAPS_SQL = """
SELECT CAST(i AS INTEGER) AS value FROM range(1, 100001) AS t(i)
WHERE NOT EXISTS (SELECT 1 FROM numbers n WHERE n.value = t.i)
"""


def sample_with_replacement(spark: SparkSession, root: str, fraction: float = 0.5, seed: int = 11) -> DataFrame:
    """Each row drawn a Poisson number of times with mean ``fraction``."""
    return sample(numbers(spark, root), fraction, seed, with_replacement=True)


def sample_by_key_hash(spark: SparkSession, root: str, fraction: float = 0.5, seed: str = "42") -> DataFrame:
    """Repeatable half sample decided by md5(seed || ':' || number_id)."""
    return sample_by_hash(numbers(spark, root), "number_id", fraction, seed).select("number_id", "bag", "value")


SAMPLE_BY_KEY_HASH_SQL = """
SELECT number_id, bag, value FROM numbers
WHERE CAST(('0x' || substr(md5('42:' || CAST(number_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 2147483648
"""


def cartesian_numbers_letters(spark: SparkSession, root: str) -> DataFrame:
    """Every numbers row paired with every letter, with a label for the pair."""
    nums = numbers(spark, root).select("number_id", "value")
    pairs = cartesian(nums, letters(spark, root).select("letter"))
    label = F.concat(F.lit("Int Value - "), decimal_text("value"), F.lit(", Char Value - "), F.col("letter"))
    return pairs.select("number_id", "value", "letter", label.alias("label"))


CARTESIAN_NUMBERS_LETTERS_SQL = """
SELECT number_id, value, letter,
       'Int Value - ' || coalesce(CAST(value AS VARCHAR), 'null') || ', Char Value - ' || letter AS label
FROM numbers CROSS JOIN letters
"""
