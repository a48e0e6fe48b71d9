"""Mix sources to target weights by Pareto order sampling.

Every source gets a number of words to contribute. Where that is more than the
source holds, all its documents are taken whole once (or more often), and only the
rest is sampled: each document draws random odds, divided by its inclusion odds, and
the smallest ranks are taken for as long as their words fit into what is missing. One
more document, the one whose size fits the remainder best, closes the gap.

A draw is a hash of the document, so reruns agree, no document has to be looked up
again, and a source of any size is cut by one threshold: per-bucket word totals find
the bucket where the missing words end, and only that bucket is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm import corpus
from keyflow.operators.sorting import with_positions
from keyflow.sources.storage import new_output_dir, write_table

ADDED = ["size", "source_size", "target", "copies"]
#: Ranks are totalled in so many buckets a source before the last one is sorted.
BUCKETS = 65_536


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Targets for ``totals`` (source, source_size): adds ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``share`` times the sum of all sizes by them. No source gets more than ``most``
    times its size; what is over goes to the others by weight.
    """
    if not weights or min(weights) <= 0 or share < 0 or most <= 0:
        raise ValueError("weights and most must be positive, share at least 0")
    spark = totals.sparkSession
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))),
                        ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    ranked = with_positions(totals, F.col("source").asc_nulls_last()).select(
        "source", "source_size", (F.col("source_size") * F.lit(float(most))).alias("cap"), turn.alias("weight"))
    ranked = write_table(ranked, new_output_dir(spark, "source-weights"))
    per_weight, capped = 0.0, -1
    while True:  # each turn caps at least one more source, or is the last
        full = F.col("cap") <= F.col("weight") * F.lit(per_weight)
        now = ranked.agg(
            F.count_if(full).alias("capped"),
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("words"),
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("free"),
        ).first()
        if now.capped == capped or not now.free:
            break
        capped, per_weight = now.capped, (share * now.words - now.fixed) / now.free
    return ranked.select("source", "source_size",
                         F.least("cap", F.col("weight") * F.lit(per_weight)).alias("target"))


def _odds(p: Column) -> Column:
    return p / (F.lit(1.0) - p)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                most: float = 2.0, preference: Column | None = None, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``docs`` with :data:`ADDED` columns.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; columns that bear the name of
    an added one are replaced. ``size`` is the text's number of words (null: 0),
    ``source_size`` and ``target`` are the words its source holds and should give, and
    ``copies`` says how often the document is taken. ``preference``, a positive column,
    multiplies a document's inclusion odds among those of its source; without it they
    are equal. Rows with the same ``doc_id`` and text draw the same number, so they
    are taken or left together. A null source is a source of its own. No rows give no
    rows.
    """
    spark = docs.sparkSession
    # Half a step above the lower end of 2^53 equal steps: never 0, never 1.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    odds = _odds(draw) / (F.lit(1.0) if preference is None else preference.cast("double"))
    size = corpus.word_count(F.col("text"))
    drawn = write_table(docs.select("source", size.alias("size"), odds.alias("odds")),
                        new_output_dir(spark, "mix-draws"))

    targets = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate)
    targets = targets.select("*", whole.alias("whole"), (rate - whole).alias("p"),
                             (F.col("target") - whole * F.col("source_size")).alias("missing"))

    sampled = targets.where("p > 0").select(F.col("source").alias("of"), "p", "missing")
    rank = F.col("odds") / _odds(F.col("p"))
    ranked = drawn.join(sampled, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "size", "missing", rank.alias("rank"),
        F.floor(F.lit(BUCKETS) * rank / (rank + 1)).alias("bucket"))
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    last = (ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
            .withColumn("reached", F.sum("words").over(upto))
            .where("reached >= missing and reached - words < missing")
            .groupBy(F.col("source").alias("of"))
            .agg(F.min_by(F.struct("bucket", (F.col("reached") - F.col("words")).alias("before")), "bucket").alias("at")))
    within = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    edge = (ranked.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at.bucket")))
            .select("source", "rank", "missing", "at", (F.col("at.before") + F.sum("size").over(within)).alias("reached")))
    cuts = edge.groupBy(F.col("source").alias("of")).agg(
        F.first("at.bucket").alias("bucket"),
        # Ranks are positive: -1 takes nothing of this bucket.
        F.coalesce(F.max(F.when(F.col("reached") <= F.col("missing"), F.col("rank"))), F.lit(-1.0)).alias("cut"),
        F.max(F.greatest("at.before", F.when(F.col("reached") <= F.col("missing"), F.col("reached")))).alias("reached"))
    cuts = write_table(cuts, new_output_dir(spark, "mix-cuts"))
    gap = F.col("missing") - F.col("reached")
    last_one = (ranked.withColumnRenamed("bucket", "in").join(cuts.drop("rank"), F.col("source").eqNullSafe(F.col("of")))
                .where("in > bucket or (in = bucket and rank > cut)").where(F.abs(F.col("size") - gap) < gap)
                .groupBy(F.col("source").alias("last_of"))
                .agg(F.min(F.struct(F.abs(F.col("size") - gap), "rank"))["rank"].alias("last")))

    plan = (targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .join(last_one, F.col("source").eqNullSafe(F.col("last_of")), "left")
            .select(F.col("source").alias("__source"),
                    F.struct("source_size", "target", "whole", "p", "bucket", "cut", "last").alias("__mix")))
    plan = write_table(plan, new_output_dir(spark, "mix-plan"))  # a row per source: small enough to send, if Spark finds so
    mine = odds / F.nullif(_odds(F.col("__mix.p")), F.lit(0.0))  # null where nothing is sampled
    bucket = F.floor(F.lit(BUCKETS) * mine / (mine + 1))
    extra = (bucket < F.col("__mix.bucket")) | ((bucket == F.col("__mix.bucket")) & (mine <= F.col("__mix.cut"))) \
        | (mine == F.col("__mix.last"))
    return docs.join(plan, docs["source"].eqNullSafe(F.col("__source"))).select(
        *corpus.kept_columns(docs, ADDED), size.alias("size"), F.col("__mix.source_size").alias("source_size"),
        F.col("__mix.target").alias("target"),
        (F.col("__mix.whole") + F.when(extra, 1).otherwise(0)).cast("int").alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each row of a mix as often as its ``copies`` say."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("__copy")
    return mixed.select("*", times).drop("__copy", *ADDED)


def words_taken_per_document(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of the sources (weights 3, 1, 2, 150% of all words) takes of each document."""
    mixed = mix_sources(corpus.load(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
