"""Repeated passages, aligned tokens and spelling variants against plain Python on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import spelling_variants, token_alignment

SCHEMA = "doc_id BIGINT, text STRING, n_bytes STRING, kept INT, groups STRING, word INT, n STRING"


def letters(seed: int, n: int, alphabet: str = "abcdef é") -> str:
    return "".join(random.Random(seed).choices(alphabet, k=n))


@pytest.fixture(scope="module")
def rows():
    """Null and repeated ids, null, empty and long texts, copies, shared passages, one long run, and clashing columns."""
    shared = letters(0, 90)
    texts = [(5, letters(1, 300)), (3, letters(1, 300)), (None, letters(1, 300)), (7, None), (8, ""), (9, "short"),
             (1, letters(2, 80) + shared), (2, shared[5:80] + letters(3, 100)), (2, letters(4, 50) + shared), (4, shared),
             (11, letters(5, 40_000, "xyz ")), (12, "-" * 5_000), (13, "a" + "-" * 400), (14, "ab" * 300), (15, " \n\t ")]
    return [(i, t, "x", 1, None, 2, "y") for i, t in texts]


def without_repeats(texts: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    data = [(i, (t or "").encode()) for i, t in texts]
    for i, t in data:
        for at in range(len(t) - length + 1):
            if i is not None:
                first[t[at:at + length]] = min(i, first.get(t[at:at + length], i))
    found = []
    for i, t in data:
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - length + 1):
            if i is not None and first[t[at:at + length]] < i:
                gone[at:at + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).tolist()
        found.append((i, len(t), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return found


def test_groups_end_where_both_sides_end():
    rng = random.Random(7)
    for _ in range(300):
        n, share = rng.randint(1, 60), rng.random()
        a, b = ([i for i in range(1, n) if rng.random() < share] + [n] for _ in range(2))
        b = rng.choice([a, b, sorted({*a, rng.randint(1, n)})])
        common = [0, *sorted({*a} & {*b})]
        sizes = [[sum(low < end <= high for end in ends) for low, high in zip(common, common[1:])] for ends in (a, b)]
        assert [s.tolist() for s in token_alignment.align(np.array(a), np.array(b))] == sizes


def test_large_groups_link_all_pairs():
    a, b = np.arange(300) % 7, np.arange(200) % 5
    pairs, times = token_alignment.Alignment(a, b, np.array([300]), np.array([200])).links()
    expected = Counter((int(x) << 32) + int(y) for x in a for y in b)
    assert dict(zip(pairs.tolist(), times.tolist())) == expected


def test_tokens_of_both_vocabularies_give_the_text_back(spark, rows):
    texts = [row[1] for row in rows] + ["Ünï ✓ two  spaces", "<|endoftext|> </s> plain", "a ▁ b", " lead", "tab\tnew\n\nline "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = {row.doc_id: row for row in token_alignment.align_tokens(table).collect()}
    assert sorted(found) == list(range(len(texts)))
    folder = os.environ["TOKENIZER_DIR"]
    both = token_alignment.two_vocabularies(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    counts = Counter(pair for row in found.values() for pair in {(a, b) for g in row.groups for a in g.a for b in g.b})
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for i, text in enumerate(texts):
        row = found[i]
        joined = [(b"".join(both.bytes_a[t] for t in g.a), b"".join(both.bytes_b[t] for t in g.b)) for g in row.groups]
        assert all(a == b for a, b in joined)
        # A text that holds the sign for a space can't be told from one with spaces.
        assert b"".join(a for a, _ in joined).decode() == (" " + text if text and "▁" not in text else "")
        links = [(a, b) for g in row.groups for a in g.a for b in g.b]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (
            sum(len(g.a) for g in row.groups), sum(len(g.b) for g in row.groups), len(row.groups), len(links))
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == best[link[0]] for link in links)


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("part_words", [40_000, 20])
def test_words_lead_to_their_frequent_forms(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part_words)
    rng = random.Random(8)
    words = {letters(rng.random(), rng.randint(1, 6), "abcé"): 10 ** rng.randint(0, 4) + rng.randint(0, 3) for _ in range(400)}
    words |= {"z" * 3_000: 50, "z" * 3_001: 4}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b is not None and words[b] >= 10 * words[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    got = spelling_variants.spelling_variants(spark.createDataFrame(list(words.items()), "word STRING, n BIGINT"))
    assert {tuple(r) for r in got.collect()} == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_words_of_documents_are_counted(spark, rows):
    table = spark.createDataFrame([*rows, (20, "Straße ÉCOLE école Word wORD", *rows[0][2:])], SCHEMA)
    counts = {r.word: r.n for r in spelling_variants.corpus_words(table, 4).collect()}
    # Only A-Z are lower-cased.
    assert [counts[word] for word in ("word", "straße", "école", "École")] == [2, 1, 1, 1]
