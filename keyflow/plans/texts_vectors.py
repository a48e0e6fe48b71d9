"""Jobs over keyed texts and over integer vectors.

Text lengths count Unicode code points, white space included, nothing
trimmed. Vector sums are position-wise and 64-bit.
"""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.aggregator import aggregate_by_key, reducer
from keyflow.functions.columns import code_points
from keyflow.operators import vectors as vec_ops
from keyflow.sources.storage import new_output_dir, write_table
from keyflow.sources.tables import keyed_texts, vectors


def text_length_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key: texts, null texts, total and longest length in code points."""
    texts = keyed_texts(spark, root)
    length = code_points("text")
    return texts.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.count_if(F.col("text").isNull()).alias("n_null"),
        F.coalesce(F.sum(length.cast("bigint")), F.lit(0).cast("bigint")).alias("total_chars"),
        F.max(length).cast("int").alias("max_chars"),
    )


TEXT_LENGTH_BY_KEY_SQL = """
SELECT key, count(*) AS n_texts, count(*) FILTER (WHERE text IS NULL) AS n_null,
       CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS total_chars, CAST(max(length(text)) AS INTEGER) AS max_chars
FROM keyed_texts GROUP BY key
"""


def longer_text(a: str, b: str) -> str:
    """A caller's merge: the longer text in code points; on a tie the smaller one."""
    la, lb = len(a), len(b)
    if la != lb:
        return a if la > lb else b
    return min(a, b)


def longest_per_key(batch: pa.Table, keys: list[str], value: str) -> pa.Table:
    """The vectorised start of :func:`longer_text` over one Arrow batch: per
    key, its longest text (ties to the smallest), nulls skipped.
    """
    lengths = pc.utf8_length(batch.column(value))
    ranked = batch.append_column("_len", lengths).sort_by(
        [(k, "ascending") for k in keys] + [("_len", "descending"), (value, "ascending")], null_placement="at_end")
    # "first" skips nulls, so a key whose texts are all null keeps a null text.
    first = ranked.group_by(keys, use_threads=False).aggregate([(value, "first")])
    return pa.table([first.column(k) for k in keys] + [first.column(f"{value}_first")], names=keys + [value])


def udf_reduce_longest_text(spark: SparkSession, root: str) -> DataFrame:
    """Per key, its texts reduced with a caller-written Python merge that keeps
    the longer text; partial reductions happen in every map task, starting
    from whole Arrow batches.
    """
    merge = replace(reducer(longer_text, "STRING", finish=lambda t: (t, None if t is None else len(t)),
                            output_type="text STRING, n_chars INT"), partial=longest_per_key)
    return aggregate_by_key(keyed_texts(spark, root), ["key"], "text", merge)


UDF_REDUCE_LONGEST_TEXT_SQL = """
WITH r AS (SELECT key, text, CAST(length(text) AS INTEGER) AS n_chars,
                  row_number() OVER (PARTITION BY key ORDER BY length(text) DESC, text ASC) AS rn
           FROM keyed_texts WHERE text IS NOT NULL),
     k AS (SELECT DISTINCT key FROM keyed_texts)
SELECT k.key, r.text, r.n_chars FROM k LEFT JOIN r ON k.key IS NOT DISTINCT FROM r.key AND r.rn = 1
"""


def vector_sum(spark: SparkSession, root: str) -> DataFrame:
    """Position-wise sum of all non-null vectors, cut to the shortest one."""
    return vec_ops.vector_sum(vectors(spark, root), "vec")


def _vector_sum_sql(groups: str) -> str:
    by = f"{groups}, " if groups else ""
    grp = f"GROUP BY {groups}" if groups else ""
    return f"""
WITH nn AS (SELECT * FROM vectors WHERE vec IS NOT NULL),
     w AS (SELECT {by}CAST(min(len(vec)) AS INTEGER) AS width, count(*) AS n_vectors FROM nn {grp}),
     e AS (SELECT {by}generate_subscripts(vec, 1) AS i, unnest(vec) AS x FROM nn),
     s AS (SELECT {by}i, CAST(coalesce(sum(x), 0) AS BIGINT) AS t FROM e GROUP BY {by}i)
SELECT {by}w.width, {'w.n_vectors, ' if groups else ''}
       coalesce((SELECT list(s.t ORDER BY s.i) FROM s WHERE s.i <= w.width
                 {f'AND s.{groups} = w.{groups}' if groups else ''}), CAST([] AS BIGINT[])) AS totals
FROM w
"""


VECTOR_SUM_SQL = _vector_sum_sql("")


def vector_sum_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the position-wise sum cut to the batch's shortest vector."""
    return vec_ops.vector_sum_by(vectors(spark, root), "vec", ["batch"]).select(
        "batch", "width", "n_vectors", "totals")


VECTOR_SUM_BY_BATCH_SQL = _vector_sum_sql("batch")

# Width of the zero seed vector.
FOLD_WIDTH = 12


def vector_fold_seeded(spark: SparkSession, root: str, width: int = FOLD_WIDTH) -> DataFrame:
    """All vectors folded into a zero seed of ``width`` positions."""
    return vec_ops.vector_fold(vectors(spark, root), "vec", width)


VECTOR_FOLD_SEEDED_SQL = (
    "SELECT [" + ", ".join(
        f"CAST(coalesce(sum(vec[{i + 1}]), 0) AS BIGINT)" for i in range(FOLD_WIDTH)
    ) + "] AS totals FROM vectors WHERE vec IS NOT NULL"
)


def _words() -> Column:
    """The lower-case words of ``text``, which Unicode white space separates."""
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[^\p{IsWhite_Space}]+"), F.lit(0))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """How often each lower-case word occurs in the keyed texts, and in how many of them.

    Words are separated by Unicode white space. Each text lists its words once with and
    once without repeats, so both counts come from one grouping.
    """
    lists = keyed_texts(spark, root).select(_words().alias("words")).select(
        F.posexplode(F.array("words", F.array_distinct("words"))).alias("distinct", "words"))
    return lists.select("distinct", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum(1 - F.col("distinct")).alias("n"), F.sum("distinct").alias("n_texts"))


def word_weights_by_key(spark: SparkSession, root: str) -> DataFrame:
    """How well each word of a key's texts sets the key apart: its count times the logarithm of how rare it is among keys.

    The number of keys that use a word is counted over one row per key and word.
    """
    counts = write_table(keyed_texts(spark, root).select("key", F.explode(_words()).alias("word")).groupBy("key", "word").agg(
        F.count(F.lit(1)).alias("n")), new_output_dir(spark, "words-of-keys"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_keys"))
    keys = counts.select("key").distinct().agg(F.count(F.lit(1))).scalar()
    return counts.join(spread, "word").select("key", "word", "n", "n_keys", (F.col("n") * F.ln(keys / F.col("n_keys"))).alias("weight"))


WORD_WEIGHTS_BY_KEY_SQL = r"""
WITH w AS (SELECT key, unnest(regexp_split_to_array(lower(text), '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
           FROM keyed_texts),
     c AS (SELECT key, word, count(*) AS n FROM w WHERE word <> '' GROUP BY key, word),
     s AS (SELECT word, count(*) AS n_keys FROM c GROUP BY word)
SELECT key, word, n, n_keys, n * ln((SELECT count(*) FROM (SELECT DISTINCT key FROM c)) / n_keys) AS weight
FROM c JOIN s USING (word)
"""
