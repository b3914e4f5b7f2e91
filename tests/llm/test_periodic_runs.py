"""Periodic runs against a version that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logweave.llm import periodic_runs


def runs_by_trial(words, least_words, least_repeats):
    found, n = [], len(words)
    for period in range(1, n):
        equal = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                run, length = words[start:i + period], i - start + period
                shorter = any(run[q:] == run[:-q] for q in range(1, period))
                if length >= max(least_words, least_repeats * period) and not shorter:
                    found.append([start, length, period])
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least_words, least_repeats", [(24, 3), (10, 3), (3, 3), (30, 4)])
def test_runs_equal_a_trial_of_all_periods(least_words, least_repeats):
    draw = random.Random(least_words)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(draw.randint(0, 5)):
            unit = [draw.choice("abcdefghijklmnop"[:draw.randint(1, 16)]) for _ in range(draw.randint(1, 40))]
            words += (unit * draw.randint(1, 12))[:draw.randint(10, 150)]
        texts.append(words)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    codes = np.array([ord(w) for t in texts for w in t], dtype=np.uint64)
    found = periodic_runs.find_runs(owner, codes, least_words, least_repeats)
    first = np.searchsorted(owner, np.arange(len(texts)))
    expected = [[s + first[i], n, p] for i, t in enumerate(texts) for s, n, p in runs_by_trial(t, least_words, least_repeats)]
    assert expected and found.tolist() == expected


def test_rare_words_split_segments_until_nothing_changes():
    # c splits the text; then d is too rare in both halves
    words = list("ababab" * 4 + "d" + "abab" + "c" + "abab" + "dd" + "x" * 30)
    places, segment = periodic_runs.surviving_segments(np.zeros(len(words), int), np.array([ord(w) for w in words], np.uint64))
    assert [(places[segment == s].min(), places[segment == s].max()) for s in np.unique(segment)] == [(0, 23), (36, 65)]


def test_only_the_first_period_stays(table):
    spam = "buy now " * 20
    docs = table([(1, f"so  {spam}\tthen\nit ends"), (2, "one two"), (3, None), (4, ""), (5, " \n"), (2, "one two"), (None, spam)])
    result = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(result) == 6 and periodic_runs.collapse_runs(docs).count() == 7
    assert result[1].collapsed == "so buy now then it ends" and result[1].n_words == 44
    assert [tuple(r) for r in result[1].runs] == [(1, 40, 2)]
    assert result[2].collapsed == "one two" and result[None].collapsed == "buy now"
    assert all(result[i].collapsed == "" and result[i].runs == [] and result[i].n_words == 0 for i in (3, 4, 5))
    assert not periodic_runs.collapse_runs(docs.limit(0)).collect()


def test_a_very_long_text_is_scanned_whole(table):
    draw = random.Random(5)
    words = [draw.choice("abcdefgh") for _ in range(300_000)]
    row = periodic_runs.collapse_runs(table([(1, " ".join(words + ["x", "y"] * 200_000))])).first()
    assert tuple(row.runs[-1]) == (300_000, 400_000, 2) and row.collapsed.endswith("x y")


def test_figures_name_the_run_that_repeats_most(table):
    text = "a b c " * 9 + "stop " + "d e " * 13 + "stop2 " + "f g " * 13
    row = periodic_runs.run_figures(table([(1, text), (2, None)])).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 28, 26, 2, 13000) and row[1][:6] == (2, 0, None, None, None, None)
