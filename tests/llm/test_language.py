"""Language profiles: against a plain version with dictionaries, and on documents that they did not learn from."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm import language
from logweave.llm.common import read_columns

SYLLABLES = {"north": "ka lo mi nu re".split(), "south": "éa sch ou thi ж".split(), "east": "ka sch zz mi ou".split()}


def speech(name, seed, words=60):
    draw = random.Random(f"{name}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[name], [5, 4, 3, 2, 1], k=draw.randint(1, 4))) for _ in range(words))


def plain_grams(text):
    letters = "".join(c if c.isalpha() else " " for c in (text or "").lower())
    words = [f" {w} " for w in letters.split()]
    return Counter(w[i:i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1) if w[i:i + n] != " ")


def test_grams_equal_a_plain_count():
    texts = ["", None, "Ab  ab-ÀB!", "x", speech("south", 1), " 12 \n", "Straße " * 3]
    owner, codes, counts = language.gram_counts(texts)
    code = lambda g: sum((1 if c == " " else ord(c)) << (18 * s) for c, s in zip(g, {1: [2], 2: [2, 0], 3: [2, 1, 0]}[len(g)]))
    for i, text in enumerate(texts):
        expected = {code(g): n for g, n in plain_grams(text).items()}
        assert dict(zip(codes[owner == i].tolist(), counts[owner == i].tolist())) == expected


def test_the_least_out_of_place_profile_wins(spark):
    rows = [(name, speech(name, i)) for name in SYLLABLES for i in range(30)]
    size = 40
    profiles = language.learn_profiles(spark.createDataFrame(rows, "lang string, text string").repartition(4), size)

    def ranked(counts):  # equal counts: as the codes are ordered
        key = lambda g: tuple({1: (g[:1], "", ""), 2: (g[0], "", g[1:]), 3: tuple(g)}[len(g)])
        code = lambda g: tuple(0 if c == "" else 1 if c == " " else ord(c) for c in key(g))
        return {g: r for r, g in enumerate(sorted(counts, key=lambda g: (-counts[g], code(g)))[:size])}

    learned = {name: ranked(sum((plain_grams(t) for n, t in rows if n == name), Counter())) for name in SYLLABLES}
    texts = [speech(name, 1000 + i, 1 + i) for i in range(30) for name in SYLLABLES]
    names, scores = profiles.identify(texts)
    for text, name, score in zip(texts, names, scores):
        own = ranked(plain_grams(text))
        distance = {n: sum(abs(r - p[g]) if g in p else size for g, r in own.items()) for n, p in learned.items()}
        assert distance[name] == min(distance.values())
        assert score == pytest.approx(1 - distance[name] / (size * len(own)))
    assert sum(n == m for n, m in zip(names, list(SYLLABLES) * 30)) >= 80


def test_texts_without_letters_have_no_language(spark, table):
    profiles = language.learn_profiles(spark.createDataFrame([(n, speech(n, 1)) for n in SYLLABLES], "lang string, text string"))
    docs = table([(1, None), (2, ""), (3, "12 !?"), (4, speech("north", 7)), (4, speech("north", 7)), (None, "ж " * 400_000)])
    found = language.identify_languages(docs, profiles).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [
        (0, "south"), (1, "und"), (2, "und"), (3, "und"), (4, "north"), (4, "north")]
    assert all(0 <= r.score <= 1 for r in found) and not language.identify_languages(docs.limit(0), profiles).collect()
    nothing = language.learn_profiles(docs.limit(0).select("lang", "text"))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_training_takes_as_much_from_each_language(spark):
    rows = [(i, "common" if i % 100 else "rare", "x") for i in range(5000)] + [(9000, None, "x"), (None, "rare", "x"), (9001, "rare", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    taken = {r.lang: r["count"] for r in language.training_texts(docs, 40, 60).groupBy("lang").count().collect()}
    assert sum(taken.values()) == 60 and abs(taken["common"] - taken["rare"]) <= 15


def test_held_out_documents_are_recognised(spark, data_root):
    base = f"{data_root}/sf0.01"
    documents = read_columns(spark, base, "documents", "doc_id", "lang")
    judged = language.document_languages(spark, base).join(documents, "doc_id").where("held_out")
    right, total = judged.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right / total > 0.97


def test_held_out_languages_are_never_read(spark, data_root, monkeypatch):
    """With every held-out language wrong, the result stays the same."""
    base = f"{data_root}/sf0.001"
    before = sorted(map(tuple, language.document_languages(spark, base).collect()))
    read = lambda *args: read_columns(*args).withColumn("lang", F.when(~language.held_out(), F.col("lang")).otherwise("wrong"))
    monkeypatch.setattr(language, "read_columns", read)
    assert sorted(map(tuple, language.document_languages(spark, base).collect())) == before
