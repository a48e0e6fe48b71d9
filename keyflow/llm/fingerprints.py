"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs. For every sample, each
word draws two gamma variables and a uniform one from its hash, which place the word's
weight on a grid and rank it; the word that ranks first is the sample. Two texts agree in
a sample with a chance equal to the generalised Jaccard similarity of their bags: the sum
of the smaller weights over the sum of the larger ones.

Everything is built from SQL functions. The rank of the winner identifies word and grid
point at once, so a fingerprint is a row of minima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 128
_DIGITS = 8
#: So many samples are minima of one row; more would keep Spark from compiling the plan.
_BLOCK = 32


def _uniform(bits: Column) -> Column:
    """A number between 0 and 1 from a 64-bit hash."""
    return (F.shiftrightunsigned(bits, 12) + F.lit(0.5)) * F.lit(2.0 ** -52)


def _rank(sample: Column) -> Column:
    """The rank in a sample of the word ``__term`` that occurs ``__times``; the smallest wins.

    With exponential variables a, b and e, the gamma variable a + b ranks the word, and
    ln((a + b) / a) + e, a gamma variable as well, is the step of its grid. So built, a word
    on the first grid point ranks by a alone, and by the uniform draw that gives a. Words
    that occur once always lie there, and others do if (times - 1) a < b; powers of the
    uniform draws tell that without a logarithm.
    """
    first = F.xxhash64(F.col("__term").bitwiseXOR(sample))
    second = F.xxhash64(first)
    drawn, other, last = _uniform(first), _uniform(second), _uniform(F.xxhash64(second))
    a, b = F.log1p(-drawn), F.log1p(-other)  # both negated, which their ratio doesn't show
    shrink = last / (b / a + 1)  # by one step of the grid
    steps = F.greatest(F.floor(F.ln(last / F.col("__times")) / F.ln(shrink)), F.lit(1))
    return F.when(F.col("__times") == 1, drawn).when(F.pow(1 - drawn, F.col("__times") - 1) > 1 - other, drawn).otherwise(
        -F.expm1(a * F.pow(shrink, steps)))


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row per distinct value of ``keys``, with a ``fingerprint`` string.

    Words are runs without white space, in lower case; null text counts as empty, and all
    texts without words have one fingerprint. Rows that share their keys form one bag of
    words. Where ``texts`` is partitioned by some of the keys, no words are shuffled. No
    rows give no rows.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    words = F.split(F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    bags = (texts.select(*keys, F.explode(words).alias("__word"))
            .groupBy(*keys, F.xxhash64("__word").alias("__term")).agg(F.count(F.lit(1)).alias("__times")))
    blocks = bags.select("*", F.explode(F.array(*map(F.lit, range(0, samples, _BLOCK)))).alias("__block"))
    won = blocks.groupBy(*keys, "__block").agg(*[
        F.min(_rank(F.col("__block") + i)).alias(f"__rank{i}") for i in range(min(samples, _BLOCK))])
    digits = F.concat(*[F.right(F.lpad(F.hex(F.xxhash64(f"__rank{i}")), 16, "0"), F.lit(_DIGITS))
                        for i in range(min(samples, _BLOCK))])
    parts = F.array_sort(F.collect_list(F.struct("__block", digits.alias("digits"))))
    return won.groupBy(*keys).agg(F.left(F.array_join(parts["digits"], ""), F.lit(_DIGITS * samples)).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of samples in which two fingerprints agree: an estimate of generalised Jaccard similarity."""
    # Bytes are found by their place, while characters are counted from the start.
    a, b = a.cast("binary"), b.cast("binary")
    same = [(F.substring(a, 1 + _DIGITS * i, _DIGITS) == F.substring(b, 1 + _DIGITS * i, _DIGITS)).cast("int")
            for i in range(samples)]
    total = same[0]
    for agrees in same[1:]:
        total = total + agrees
    return total / F.lit(float(samples))
