"""Host names split into words, against every possible split."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from logweave.llm.url_filter import UrlModel


def all_splits(name):
    for cuts in itertools.product([False, True], repeat=len(name) - 1):
        parts, start = [], 0
        for end, cut in enumerate(cuts, 1):
            if cut:
                parts.append(name[start:end])
                start = end
        yield (*parts, name[start:])


def test_split_is_the_likeliest_of_all():
    rng = random.Random(5)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.uniform(1, 12) for _ in range(25)}
    model = UrlModel(words, {}, 0.0)

    def likelihood(parts):
        return math.fsum(words.get(w, -12.0 - 2.5 * len(w)) for w in parts)

    for _ in range(60):
        name = "".join(rng.choices("abcd", k=rng.randint(1, 11)))
        found = model.split(name)
        assert "".join(found) == name
        assert likelihood(found) == pytest.approx(max(map(likelihood, all_splits(name))))
