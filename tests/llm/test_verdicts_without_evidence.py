"""Quality without any label, and languages of texts without any letter."""

from __future__ import annotations

from keyflow.llm import languages, quality


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, "some words", "s", "en"), (2, None, None, None)], "doc_id BIGINT, text STRING, source STRING, lang STRING")
    labels = spark.createDataFrame([], "doc_id BIGINT, good BOOLEAN")
    rows = quality.score_quality(docs, quality.fit_classifier(docs, labels)).collect()
    assert [row.quality_kept for row in rows] == [True, True]


def test_fractions_and_digits_have_no_language(spark):
    docs = spark.createDataFrame([(1, "words of one language", "en"), (2, "mots d'une autre langue", "fr"), (3, "\u00bd \u00b2 12", "en")],
                                 "doc_id BIGINT, text STRING, lang STRING")
    found = languages.predict_languages(docs, languages.fit_languages(docs)).where("doc_id = 3").first()
    assert found.lang_pred == "und"
