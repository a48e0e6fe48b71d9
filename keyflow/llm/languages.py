"""Language identification with a string kernel.

Two texts are as similar as the byte sequences of one to three bytes that both hold,
whatever their number (a blended-spectrum presence kernel). A few landmark texts
stand for the whole kernel space (Nyström), one ridge regression per language learns
there, and a batch of texts is scored by a single matrix product.

The model is fitted on a bounded sample of labelled texts; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm import corpus

UNKNOWN = "und"
#: Byte sequences are hashed to so many features.
FEATURES = 1 << 15
_BATCH = 128


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: which byte sequences of one to three bytes it holds, scaled to length 1."""
    held = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(held, texts):
        data = text.lower().encode("utf-8", "surrogatepass")
        for at in range(0, len(data), 1 << 20):  # two bytes of overlap, so that no sequence is lost
            one = np.frombuffer(data[at:at + (1 << 20) + 2], np.uint8).astype(np.uint32)
            two = one[:-1] * 256 + one[1:] + 256
            three = two[:-1] * 256 + one[2:] + 65_536
            for found in (one, two, three):
                row[(found * np.uint32(2_654_435_769)) >> np.uint32(32 - 15)] = 1
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Languages, and the weight of every feature for each of them."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
        """Fit one-versus-rest kernel ridge regressions on at most a few thousand texts."""
        names = sorted(set(languages))
        held = presence(texts)
        # Texts come in no order, so every nth is a fair choice.
        chosen = held[np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))]
        value, vector = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
        strong = value > 1e-6 * value.max()
        project = vector[:, strong] / np.sqrt(value[strong])
        mapped = (held @ chosen.T) @ project
        wanted = np.array([[float(language == name) for name in names] for language in languages])
        inner = mapped.T @ mapped + ridge * len(texts) * np.eye(mapped.shape[1])
        solved = np.linalg.solve(inner, mapped.T @ wanted)
        return cls(names, (chosen.T @ (project @ solved)).astype(np.float32))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The best language and its score from 0 to 1; ``und`` and 0 without a letter."""
        found = [(UNKNOWN, 0.0)] * len(texts)
        rows = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))] if self.languages else []
        for at in range(0, len(rows), _BATCH):
            here = rows[at:at + _BATCH]
            scores = presence([texts[i] for i in here]) @ self.weights
            best = scores.argmax(axis=1)
            for i, k, score in zip(here, best, np.clip(scores.max(axis=1), 0, 1).tolist()):
                found[i] = self.languages[k], score
        return found


def fit_languages(docs: DataFrame, per_language: int = 400, most: int = 4_000) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang), rows without text, letter or lang aside.

    At most ``per_language`` texts of each language and ``most`` in all are used,
    chosen by a hash. Without any the model knows no language.
    """
    drawn = F.xxhash64("doc_id", "text")
    first = F.row_number().over(Window.partitionBy("lang").orderBy("drawn"))
    sample = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("text", "lang", drawn.alias("drawn")).withColumn("nth", first)
              .where(F.col("nth") <= per_language).orderBy("nth", "drawn").limit(most)
              .orderBy("drawn").collect())
    if not sample:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    return LanguageModel.fit([row.text for row in sample], [row.lang for row in sample])


def predict_languages(docs: DataFrame, model: LanguageModel, extra: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, the ``extra`` columns, lang_pred, score) for every row of ``docs``.

    ``lang_pred`` is ``und``, with score 0, where the text is null or has no letter.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sent.value.predict(batch["text"].to_pylist())
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array([name for name, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], names=[*kept, "lang_pred", "score"])

    given = docs.select("doc_id", *[column.alias(name) for name, column in (extra or {}).items()], "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema if f.name != "text")
    return given.mapInArrow(predict, f"{fields}, lang_pred STRING, score DOUBLE")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them, chosen by id, is never learned from."""
    docs = corpus.load(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    return predict_languages(docs, fit_languages(docs.where(~held_out)), {"held_out": held_out})
