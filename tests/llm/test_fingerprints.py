"""Fingerprints agree as often as bags of words are alike."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import fingerprints


def test_agreement_estimates_generalised_jaccard_similarity(spark):
    rng = random.Random(7)
    bags = [Counter({f"w{i}": min(int(rng.paretovariate(0.8)), 300) for i in rng.sample(range(60), 40)}) for _ in range(12)]
    texts = [(i, " ".join(rng.sample(words := list(bag.elements()), len(words)))) for i, bag in enumerate(bags)]
    found = dict(fingerprints.fingerprint(
        spark.createDataFrame(texts, "doc_id INT, text STRING"), ["doc_id"], samples=1000).collect())
    assert {len(digits) for digits in found.values()} == {8000}
    errors = []
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            near = np.mean([found[i][at:at + 8] == found[j][at:at + 8] for at in range(0, 8000, 8)])
            errors.append(near - (a & b).total() / (a | b).total())
    assert np.sqrt(np.mean(np.square(errors))) < 0.025 and abs(np.mean(errors)) < 0.01


@pytest.mark.parametrize("samples", [1, 31, 33])
def test_any_number_of_samples(spark, samples):
    texts = spark.createDataFrame([(1, "a b a"), (2, "b A a"), (3, None), (4, " ")], "doc_id INT, text STRING")
    found = dict(fingerprints.fingerprint(texts, ["doc_id"], samples=samples).collect())
    assert found[1] == found[2] != found[3] == found[4] and len(found[1]) == 8 * samples
