"""Every corpus operator on odd rows, and against plain Python on small made-up texts."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import (
    components, fingerprints, languages, mixing, near_duplicates, neighbours, ngram_model, packing, quality,
    secrets)

SCHEMA = ("doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, size INT, copies STRING, kept INT, "
          "score STRING, quality_kept INT, n_lines STRING, component_id STRING")
EXTRA = (1, "x", None, "y", 2, "z", None)


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, null, empty, blank and very long texts, repeated rows, and clashing columns."""
    texts = [(1, prose(1)), (2, None), (3, ""), (4, " \n\t "), (None, prose(2)), (5, prose(3, 30_000)), (6, prose(1)),
             (6, prose(1)), (7, "Ünï ✓\n\n" + prose(4)), (8, "..."), (None, None)]
    rows = [(i, t, "en" if n % 3 else None, "s" if n % 4 else None, None, *EXTRA) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def labelled(spark):
    return spark.createDataFrame([(1, True), (8, False), (3, False), (7, True), (None, True)], "doc_id BIGINT, good BOOLEAN")


def test_odd_rows_are_packed_and_fingerprinted(odd):
    assert packing.pack_documents(odd).where("piece = 0").count() == 11
    assert packing.pack_documents(odd.limit(0)).count() == 0
    assert fingerprints.fingerprint(odd, ["doc_id"]).count() == 9
    assert fingerprints.fingerprint(odd.limit(0), ["doc_id"]).count() == 0


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(1, 60)] + [(100, 101), (7, 7)], "a BIGINT, b BIGINT")
    found = {row.node: row.component for row in components.connected_components(chain).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_near_duplicates_join_over_links(spark):
    words = prose(5, 100).split()
    near = words[:50] + ["changed"] + words[51:]  # 95 of 105 shingles stay
    nearer = near[:90] + ["altered"] + near[91:]
    half = words[:50] + prose(6, 50).split()
    rows = [(9, " ".join(words)), (4, " ".join(near)), (12, " ".join(nearer).upper()), (2, " ".join(half)), (3, "one two"),
            (1, "one  two"), (5, "")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {row.doc_id: (row.component_id, row.kept) for row in found} == {
        9: (4, False), 4: (4, True), 12: (4, False), 2: (2, True), 3: (1, False), 1: (1, True), 5: (5, True)}


def test_one_of_each_group_stays(odd):
    left = near_duplicates.keep_one_of_each(odd)
    assert left.columns == odd.columns
    assert sorted(row.doc_id or 0 for row in left.collect()) == [0, 0, 1, 2, 3, 4, 5, 7, 8]


def test_families_in_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    words = prose(8, 100).split()
    rows = [(i, " ".join(words[:i] + [f"w{i}"] + words[i + 1:])) for i in range(10, 40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert {row.component_id for row in found.collect()} == {10}


def test_mix_meets_targets_and_prefers(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 40 + 1).cast("int")).alias("text"),
        F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit(None)), (F.least(F.col("id") % 6, F.lit(2)) + 1).cast("int")).alias("source"),
        (F.when(F.col("id") % 2 == 0, 9.0).otherwise(1.0)).alias("liked"))
    mixed = mixing.mix_sources(docs, preference=F.col("liked"))
    rows = mixed.collect()
    taken, target = Counter(), {}
    for row in rows:
        taken[row.source] += row.size * row.copies
        target[row.source] = row.target
        assert row.copies <= 2
    total = sum(row.size for row in rows)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)
    share = Counter((row.liked, row.copies) for row in rows if row.source is None)
    assert share[9.0, 2] / (share[9.0, 1] + share[9.0, 2]) > share[1.0, 2] / (share[1.0, 1] + share[1.0, 2]) + 0.2
    assert mixing.repeat_documents(mixed).count() == sum(row.copies for row in rows)
    assert sorted(map(tuple, mixing.mix_sources(docs, preference=F.col("liked")).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_pieces_are_whole_and_fit(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  b \n c ", " lead", "x\n\n y  z", prose(9, 900), "don't stop,it's 12 ,5", "<|endoftext|> end"]
    for text in texts:
        ids = Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packing.TokenIds(file).of(text), "<u4").tolist() == ids
    lengths = np.random.default_rng(1).integers(1, 65, 5000)
    sequence, offset = packing.pack_lengths(lengths, 64)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 64 and len(filled) <= 1.02 * lengths.sum() / 64
    assert len(set(zip(sequence.tolist(), offset.tolist()))) == 5000


def test_trie_holds_a_distribution(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "WORDS_A_FILE", 7)
    monkeypatch.setattr(ngram_model, "TOKENS_A_FILE", 50)
    texts = ["a b a b c", "a b c d e f g h i j k", "B A b a", ""] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    model = ngram_model.fit_model(docs)
    hashes, starts = ngram_model._tokens(texts)
    word, count = np.unique(hashes, return_counts=True)
    number, found = model.words(word)
    assert found.tolist() == count.tolist() and sorted(number.tolist()) == list(range(len(word)))
    assert model.words(np.array([12345], np.uint64))[0].tolist() == [-1]
    for context in number:  # all known words and one unknown word share the whole probability
        after = np.append(number, -1)
        p = 10 ** model.pairs(np.full(len(after), context), after, model.unigram(np.append(found, 0)))
        assert p.sum() == pytest.approx(1, abs=0.01)


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f g")], "doc_id BIGINT, text STRING")
    found = ngram_model.score_texts(docs, ngram_model.fit_model(docs)).collect()
    assert len(found) == 2 and all(row.score > row.base_score + 0.3 for row in found)


@pytest.mark.parametrize("size", [0, 1, 500])
def test_elias_fano_finds_what_it_holds(size):
    values = np.unique(np.random.default_rng(size).integers(0, 1 << 40, size, dtype=np.uint64))
    code = ngram_model.elias_fano(values)
    assert ngram_model.find(code, values).tolist() == list(range(len(values)))
    other = np.setdiff1d(np.arange(0, 1 << 41, 1 << 32, dtype=np.uint64) + np.uint64(3), values)
    assert (ngram_model.find(code, other) == -1).all()


def test_random_strings_are_told_from_names(spark):
    # Made-up keys and names for this test.
    rng = random.Random(5)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choices(symbols, k=40)) for _ in range(40)]
    names = ["_".join(rng.choices(["get", "user", "value", "from", "table", "index"], k=8))[:40] for _ in range(40)]
    rows = [(i, f"see {s} here; password = 'hunter2hunter2'") for i, s in enumerate(keys + names)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    hit = {row.doc_id for row in found if any(s.kind == 3 and (s.start, s.end) == (4, 44) for s in row.secrets)}
    assert len(hit & set(range(40))) >= 36 and len(hit - set(range(40))) <= 2
    assert all(any(s.kind == 0 for s in row.secrets) for row in found)


def test_fingerprints_estimate_weighted_jaccard(spark):
    a, b = prose(1, 200), prose(2, 200)
    texts = [(1, a), (2, a), (3, a + " " + b), (4, b), (5, " ".join([a] * 3))]
    found = {row.doc_id: row.fingerprint for row in fingerprints.fingerprint(
        spark.createDataFrame(texts, "doc_id BIGINT, text STRING"), ["doc_id"], samples=512).collect()}
    near = lambda x, y: sum(found[x][i:i + 8] == found[y][i:i + 8] for i in range(0, 4096, 8)) / 512
    assert found[1] == found[2]
    assert near(1, 3) == pytest.approx(1 / 2, abs=0.08)
    assert near(1, 5) == pytest.approx(1 / 3, abs=0.08)
    assert near(1, 4) < 0.05


def test_likeness_is_close_with_the_usual_samples(spark):
    pairs = [(i, prose(100 + i, 40), prose(200 + i, 40)) for i in range(40)]
    found = fingerprints.fingerprint(spark.createDataFrame(
        [(i, part, text) for i, a, b in pairs for part, text in ((0, a), (1, f"{a} {b}"))], "doc_id INT, part INT, text STRING"),
        ["doc_id", "part"]).groupBy("doc_id").pivot("part", [0, 1]).agg(F.first("fingerprint"))
    near = [row.near for row in found.select(fingerprints.likeness(F.col("0"), F.col("1")).alias("near")).collect()]
    assert len(near) == 40 and np.sqrt(np.mean((np.array(near) - 0.5) ** 2)) < 0.06


def test_rare_words_reject_texts_beside_many_frequent_ones():
    # Made-up words: 600 mark most bad texts, and one marks those of a rare language.
    rng = random.Random(4)
    junk, common, rare = ([f"{kind}{i}" for i in range(n)] for kind, n in (("junk", 600), ("word", 40), ("mot", 40)))
    text = lambda words, *more: " ".join([*rng.choices(words, k=30), *more])
    texts = [text(common) for _ in range(300)] + [" ".join(rng.sample(junk, 300)) for _ in range(100)] + [
        text(rare) for _ in range(40)] + [text(rare, "vile") for _ in range(8)]
    model = quality.TextClassifier.fit(texts, [True] * 300 + [False] * 100 + [True] * 40 + [False] * 8)
    assert (model.log_odds([text(rare, "vile") for _ in range(20)]) < 0).all()
    assert (model.log_odds([text(rare) for _ in range(20)]) > 0).all()


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    words = {"xx": ["the", "and", "thing", "with"], "yy": ["der", "und", "nicht", "schön"]}
    text = lambda lang: " ".join(rng.choices(words[lang], k=20))
    model = languages.LanguageModel.fit([text(lang) for lang in "xx yy".split() * 20], "xx yy".split() * 20)
    found = model.predict([text("xx"), text("yy"), None, "12 !", ""])
    assert [name for name, _ in found] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found)


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8))
    vectors[50:90] = vectors[0]  # one vector many times: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (None, [1.0] * 8), (3, rows[3][1])]
    found = neighbours.nearest_neighbours(
        spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<DOUBLE>"), F.col("vec_id") % 50 == 0, list_size=50).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for query in range(0, 400, 50):
        score = (unit * unit[query]).sum(axis=1)
        score[query] = -2
        best = np.lexsort((np.arange(400), -score.round(12)))[:5].tolist()
        right += len(set(best) & {row.vec_id for row in found if row.query_id == query})
    assert len(found) == 40 and right >= 36
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<DOUBLE>"), F.lit(True)).count() == 0


def test_neighbours_are_found_among_many_lists(spark):
    vectors = np.random.default_rng(6).normal(size=(10_000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(neighbours.CentroidGraph.fit(unit, 8).centroids) > 1_000
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, list_size=8).collect()
    score = unit[::50] @ unit.T
    score[np.arange(200), np.arange(0, 10_000, 50)] = -2
    best = np.argsort(-score, axis=1)[:, :5]
    assert sum(row.vec_id in best[row.query_id // 50] for row in found) >= 0.9 * best.size


def test_judging_many_texts_takes_no_more_room_than_judging_some():
    words = [f"w{i}" for i in range(300)]
    judge = quality.TextClassifier({w.encode(): i for i, w in enumerate(words)}, np.ones(len(quality._KINDS) + 6), np.ones(300), 0.0)
    texts = [" ".join(words)] * 5_000
    tracemalloc.start()
    judge.log_odds(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000  # the telling words of all texts at once take 36 MB and more
