"""Document quality from the text and from the site it stands on.

A classifier reads the text: how its characters and words are made up, and telling
words. Its verdicts are then averaged over hosts and over the sections of each host,
and every average is shrunk toward the level above it, the more the fewer documents it
rests on (hierarchical empirical Bayes). The section's posterior, without the document
itself, replaces the global prior in the document's odds.

Only the classifier is fitted on a bounded sample of labelled documents; site
statistics cover every document, through grouped aggregation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import corpus
from keyflow.sources.storage import new_output_dir, write_table

ADDED = ["quality_score", "quality_kept"]
#: So many texts are judged together; the telling words of more would take much room.
TOGETHER = 500

#: Kinds of bytes whose shares describe a text.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:'\"-()?"]
_KIND = np.full(256, len(_KINDS), np.uint8)
for _number, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes.encode())] = _number
_KIND[128:] = len(_KINDS) + 1


def _shape(text: str, words: list[bytes], distinct: set[bytes]) -> list[float]:
    """Shares of the kinds of bytes, of distinct words, and the mean word length."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = np.bincount(_KIND[data], minlength=len(_KINDS) + 2) / max(1, len(data))
    # Long texts repeat words naturally; by Heaps' law the square root of their number is a fair scale.
    return [*shares, len(distinct) / max(1, len(words)), len(distinct) / max(1, len(words)) ** 0.5 / 10,
            sum(map(len, words)) / max(1, len(words)) / 10, np.log1p(len(words)) / 10]


def _distinct_words(text: str | None) -> set[bytes]:
    return set((text or "").encode("utf-8", "surrogatepass").lower().split())


def _solve(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray) -> np.ndarray:
    """The x with ``times(x)`` equal to ``right``, by conjugate gradients."""
    x, left = np.zeros(len(right)), right.copy()
    along, size = left.copy(), left @ left
    enough = 1e-6 * size
    for _ in range(500):
        if size <= enough:
            break
        image = times(along)
        step = size / (along @ image)
        x += step * along
        left -= step * image
        size, before = left @ left, size
        along = left + size / before * along
    return x


@dataclass
class TextClassifier:
    """Logistic regression over the make-up of a text and its telling words."""

    words: dict[bytes, int]
    shape: np.ndarray  # a weight for each number of the make-up
    weights: np.ndarray  # what each word adds where it occurs
    intercept: float

    @classmethod
    def fit(cls, texts: list[str | None], good: list[bool], errors: float = 3.0, penalty: float = 1.0) -> TextClassifier:
        """Fit on labelled texts; a single class gives a constant verdict, and no text gives even odds.

        Every word counts as telling whose shares of good and of bad texts lie at least
        ``errors`` standard errors apart, however many these are: the words to reject a
        text by are rare in a language that few texts are written in.
        """
        if not texts:
            return cls({}, np.zeros(len(_KINDS) + 6), np.zeros(0), 0.0)
        good_ = np.array(good, float)
        seen = {True: Counter(), False: Counter()}
        for text, label in zip(texts, good):
            seen[bool(label)].update(_distinct_words(text))
        n_good, n_bad = max(1, good_.sum()), max(1, (1 - good_).sum())
        unit = (1 / n_good + 1 / n_bad) ** 0.5
        telling = sorted(word for word, n in (seen[True] + seen[False]).items() if abs(
            seen[True][word] / n_good - seen[False][word] / n_bad) >= errors * unit * (n / len(texts)) ** 0.5)
        model = cls({word: i for i, word in enumerate(telling)}, np.zeros(0), np.zeros(0), 0.0)
        shape, word, row = model._features(texts)
        share = np.bincount(word, minlength=len(telling)) / max(1, len(texts))
        mean = np.concatenate([shape.mean(axis=0), share])
        scale = np.concatenate([shape.std(axis=0), np.sqrt(share * (1 - share))]) + 1e-3
        k = shape.shape[1]

        # Features are scaled to mean 0 and deviation 1 within the products, so that absent words take no room.
        def times(weights: np.ndarray) -> np.ndarray:
            own = weights[:-1] / scale
            return shape @ own[:k] + np.bincount(row, own[k:][word], len(texts)) - mean @ own + weights[-1]

        def across(rows: np.ndarray) -> np.ndarray:
            sums = np.concatenate([rows @ shape, np.bincount(word, rows[row], len(telling))])
            return np.append((sums - mean * rows.sum()) / scale, rows.sum())

        weights, hold = np.zeros(len(mean) + 1), np.full(len(mean) + 1, penalty)
        hold[-1] = 1e-3
        for _ in range(25):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(times(weights), -30, 30)))
            step = _solve(lambda v: across(p * (1 - p) * times(v)) + hold * v, across(good_ - p) - hold * weights)
            weights += step
            if np.abs(step).max() < 1e-4:
                break
        own = weights[:-1] / scale
        model.shape, model.weights, model.intercept = own[:k], own[k:], float(weights[-1] - mean @ own)
        return model

    def _features(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The make-up of each text, and the telling words that occur with the row of their text."""
        shape, found, sizes = np.zeros((len(texts), len(_KINDS) + 6)), [], []
        for row, text in zip(shape, texts):
            words = (text or "").encode("utf-8", "surrogatepass").lower().split()
            distinct = set(words)
            row[:] = _shape(text or "", words, distinct)
            mine = sorted(self.words[word] for word in self.words.keys() & distinct)
            found += mine
            sizes.append(len(mine))
        return shape, np.array(found, np.int64), np.repeat(np.arange(len(texts)), np.array(sizes, np.int64))

    def log_odds(self, texts: list[str | None]) -> np.ndarray:
        """Log odds that each text is good, kept within 12 of even."""
        odds = np.zeros(len(texts))
        for start in range(0, len(texts), TOGETHER):
            some = texts[start:start + TOGETHER]
            shape, word, row = self._features(some)
            odds[start:start + TOGETHER] = shape @ self.shape + np.bincount(row, self.weights[word], len(some)) + self.intercept
        return np.clip(odds, -12, 12)


def fit_classifier(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> TextClassifier:
    """Learn from ``labels`` (doc_id, good), of which at most ``most`` are drawn by a hash."""
    drawn = (labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
             .orderBy(F.xxhash64("doc_id")).limit(most))
    # The sample's size is bounded, so it can be sent to every executor.
    sample = docs.join(F.broadcast(drawn), "doc_id").select("text", "good").limit(2 * most).toPandas()
    return TextClassifier.fit([t if isinstance(t, str) else None for t in sample["text"]], list(sample["good"]))


def _logit(p: Column) -> Column:
    return F.ln(p / (F.lit(1.0) - p))


def _strength(sites: DataFrame, above: Column) -> float:
    """How many documents the level above is worth to a site, by the method of moments.

    It is large where sites differ no more than their sizes explain.
    """
    n, mean = F.col("n"), F.col("good") / F.col("n")
    noise = above * (F.lit(1.0) - above)
    row = sites.where("n > 1").agg(F.sum(n * (mean - above) ** 2 - noise).alias("between"),
                                   F.sum(n).alias("n"), F.avg(noise).alias("noise")).first()
    if not row.n or row.between <= 0:
        return 1000.0
    return float(min(1000.0, max(1.0, row.noise * row.n / row.between)))


def score_quality(docs: DataFrame, classifier: TextClassifier, host: str = "source", section: str = "lang",
                  threshold: float = 0.5) -> DataFrame:
    """``docs`` with :data:`ADDED`: the chance that a document is good, and whether that reaches ``threshold``.

    ``docs`` needs ``text``, ``host`` and ``section``; columns that bear the name of an
    added one are replaced. Null hosts and sections are groups of their own, null text
    counts as empty, and rows that repeat count each. No rows give no rows.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def log_odds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(sent.value.log_odds(list(batch)))

    evidence = log_odds(F.coalesce(docs["text"], F.lit("")))
    chance = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("__evidence")))
    sections = write_table(
        docs.select(F.col(host).alias("host"), F.col(section).alias("section"), evidence.alias("__evidence"))
        .groupBy("host", "section").agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("good")),
        new_output_dir(spark, "quality-sections"))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    prior = min(0.999, max(0.001, total.good / total.n)) if total.n else 0.5
    by_host = _strength(hosts, F.lit(prior))
    hosts = hosts.select(F.col("host").alias("of"), F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    sites = sections.join(hosts, F.col("host").eqNullSafe(F.col("of")))
    above = (F.col("host_good") + by_host * prior) / (F.col("host_n") + by_host)
    by_section = _strength(sites, above)
    sites = write_table(sites.select(F.col("host").alias("__host"), F.col("section").alias("__section"),
                                     F.struct("n", "good", "host_n", "host_good").alias("__site")),
                        new_output_dir(spark, "quality-sites"))

    # Without the document itself, so that its text counts once.
    others = (F.col("__site.host_good") - chance + by_host * prior) / (F.col("__site.host_n") - 1 + by_host)
    site = (F.col("__site.good") - chance + by_section * others) / (F.col("__site.n") - 1 + by_section)
    site = F.least(F.greatest(site, F.lit(0.001)), F.lit(0.999))
    odds = F.col("__evidence") - F.lit(float(np.log(prior / (1 - prior)))) + _logit(site)
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))
    read = docs.withColumn("__evidence", evidence)
    return read.join(sites, read[host].eqNullSafe(F.col("__host")) & read[section].eqNullSafe(F.col("__section"))).select(
        *corpus.kept_columns(docs, ADDED), score.alias("quality_score"), (score >= threshold).alias("quality_kept"))


def acceptable(labels: DataFrame) -> DataFrame:
    """(doc_id, good) from ``labels``: of good quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and whether a corpus should keep it."""
    docs = corpus.load(spark, root, "documents")
    classifier = fit_classifier(docs, acceptable(corpus.load(spark, root, "labels")))
    return score_quality(docs, classifier).select("doc_id", "source", "lang", *ADDED)
