"""Spelling variants against a comparison of all words with all words."""

from __future__ import annotations

import random

import pytest

from logweave.llm import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def variants_by_trial(counts, ratio=5):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return rows


@pytest.fixture(scope="module")
def counts():
    draw, made = random.Random(11), {}
    stems = ["".join(draw.choice("abcé") for _ in range(draw.choice([4, 5, 6, 7, 8, 9, 16, 17, 33, 70]))) for _ in range(40)]
    for stem in stems + ["aaaaaa", "aaaaaaa", "aaaaaaaa"]:
        for _ in range(12):
            word = list(stem)
            for _ in range(draw.choice([0, 1, 1, 2])):
                at = draw.randrange(len(word))
                word[at:at + draw.choice([0, 1])] = draw.choice(["", "a", "é", "b"])
            if len(word) >= 4 and len("".join(word)) >= 4:
                made["".join(word)] = draw.choice([5, 5, 6, 30, 31, 200, 5000])
    return made


def test_variants_equal_a_trial_of_all_pairs(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants.group_variants(words).collect()
    expected = variants_by_trial(counts)
    assert len(found) == len(counts) and {tuple(r) for r in found} == expected
    assert len({r[2] for r in expected}) < len(expected) and any(r[1] and r[1] != r[2] for r in expected)
    assert not spelling_variants.group_variants(words.limit(0)).collect()


def test_words_are_counted_over_all_texts(table):
    docs = table([(1, "Letter, letter-LETTER Élan élan_letters" + " letter" * 3), (2, None), (3, ""), (3, "letter"), (3, "letter"),
                  (4, "short " * 9), (5, "numb3rs " * 9 + "Über" * 50_000)])
    counted = {r.word: r.n for r in spelling_variants.count_words(docs).collect()}
    assert counted == {"letter": 8}
    assert {r.word: r.n for r in spelling_variants.count_words(docs, 4, 1).collect()} == {
        "letter": 8, "letters": 1, "short": 9, "numb": 9, "Élan": 1, "élan": 1, "Über" * 50_000: 1}
