"""Stretches of a text that say the same few words over and over.

A word that belongs to such a run occurs in it once for each repeat. Words that occur more rarely
in their segment of a text thus lie in no run and split the segment; the parts are judged again by
their own counts until nothing splits. What survives, little of an ordinary text, is scanned
for the lags at which it equals itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import map_columns
from logweave.llm.hashing import BASE, mix, prefix_hash, span_hash, text_runs

#: A run has so many words and repeats its period so often, at least (3 repeats or more).
LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Splitting ends early where a pass finds fewer than one rare word in so many; the scan is exact on any segment.
PATIENCE = 256

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
RUNS = "array<struct<start: long, length: long, period: long>>"


def _parts(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of its part for each place, and the parts' sizes; ``breaks`` marks where parts begin."""
    number = np.cumsum(breaks) - 1
    return number, np.bincount(number)


def surviving_segments(owner: np.ndarray, words: np.ndarray, least_words: int = LEAST_WORDS,
                       least_repeats: int = LEAST_REPEATS) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in a run, in order, and the number of each one's segment.

    ``owner`` numbers the text of each word, in order; a segment lies within one text.
    """
    _, words = np.unique(words, return_inverse=True)
    kinds = int(words.max(initial=0)) + 1
    places, segment = np.arange(len(words)), owner
    kept = [places[:0]]
    while len(places):
        begins = np.concatenate([[True], (np.diff(places) != 1) | (np.diff(segment) != 0)])
        segment, sizes = _parts(begins)
        long = sizes[segment] >= least_words
        places, segment = places[long], segment[long]
        _, word, count = np.unique(segment * kinds + words[places], return_inverse=True, return_counts=True)
        rare = count[word] < least_repeats
        split = np.bincount(segment, rare, minlength=len(sizes))[segment] > 0
        if rare.sum() * PATIENCE < split.sum():
            split[:] = False
        kept.append(places[~split])
        places, segment = places[split & ~rare], segment[split & ~rare]
    places = np.sort(np.concatenate(kept))
    if not len(places):
        return places, places
    begins = np.concatenate([[True], (np.diff(places) != 1) | (np.diff(owner[places]) != 0)])
    return places, _parts(begins)[0]


def find_runs(owner: np.ndarray, words: np.ndarray, least_words: int = LEAST_WORDS,
              least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Every run of several texts as rows of start, length and smallest period, by start and period.

    A run is as long as it can be, has ``least_words`` words and repeats its period ``least_repeats`` times
    at least. Where a stretch no shorter than the period returns within a run, it first does so one period
    later. So for stretches of 16, 32, 64 and more words, the distance to the next equal stretch gives
    the lags, and places in a row with one lag are one run. The work grows with n log(n)².
    """
    places, segment = surviving_segments(owner, words, least_words, least_repeats)
    size = min(max(least_words - p, (least_repeats - 1) * p) for p in range(1, least_words + 1))
    grams, width, least, found = mix(words[places]), 1, 0, []
    while True:
        while width < size:  # stretches twice as long, or up to the wanted size where that is less
            step = min(width, size - width)
            whole = np.flatnonzero(segment[:-step] == segment[step:]) if step < len(places) else places[:0]
            # both halves lie in the segment: places that lack a whole stretch were left out before
            near = places[np.minimum(whole + step, len(places) - 1)] - places[whole] == step
            whole = whole[near]
            grams, places, segment = mix(grams[whole] * BASE + grams[whole + step]), places[whole], segment[whole]
            width += step
        if not len(places):
            break
        order = np.lexsort((grams, segment))
        same = (np.diff(grams[order]) == 0) & (np.diff(segment[order]) == 0)
        lag = np.zeros(len(places), dtype=np.int64)
        lag[order[:-1][same]] = np.diff(places[order])[same]
        begins = np.concatenate([[True], (np.diff(lag) != 0) | (np.diff(places) != 1) | (np.diff(segment) != 0)])
        _, steps = _parts(begins)
        start, period = places[begins], lag[begins]
        length = steps - 1 + width + period
        good = (period > least) & (period <= width) & (length >= np.maximum(least_words, least_repeats * period))
        found.append(np.stack([start, length, period], 1)[good])
        least, size = width, 2 * width
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_texts(texts: Sequence[str | None]) -> tuple[list[int], list[list[dict]], list[str]]:
    """Number of words, runs and collapsed text of each text."""
    totals, all_runs, collapsed = [], [], []
    for part in text_runs(texts):
        coded = [(t or "").encode("utf-8", "replace") for t in texts[part]]
        raw = np.frombuffer(b"\n".join(coded), dtype=np.uint8)
        edge = np.flatnonzero(np.diff(np.concatenate([[True], _BLANK[raw], [True]]).astype(np.int8)))
        words = span_hash(prefix_hash(raw), edge[::2], edge[1::2])
        owner = np.searchsorted(np.cumsum([len(c) + 1 for c in coded]), edge[::2], "right")
        first = np.searchsorted(owner, np.arange(len(coded) + 1))
        runs = find_runs(owner, words)
        cut = np.searchsorted(runs[:, 0], first)
        for i, text in enumerate(coded):
            own, said = runs[cut[i]:cut[i + 1]] - [first[i], 0, 0], text.split()
            totals.append(len(said))
            all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
            if len(own):
                keep = np.ones(len(said), dtype=bool)
                for s, n, p in own.tolist():
                    keep[s + p:s + n] = False
                said = [said[k] for k in np.flatnonzero(keep)]
            collapsed.append(b" ".join(said).decode("utf-8", "replace"))
    return totals, all_runs, collapsed


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text for every row of ``documents``.

    Words are what stands between ASCII white space. ``runs`` lists start (a word's number, from 0), length and period of
    every run of :data:`LEAST_WORDS` words or more, by start and period. ``collapsed`` keeps the first period
    of each run and all words outside runs, joined by one space.

    Null, empty and blank texts have no words, no runs and an empty result. Repeated rows stay, other columns are
    ignored, and an empty table gives an empty result. Whole texts are read: the work of a very long one grows
    little faster than its length.
    """
    return map_columns(documents.select("doc_id", "text"), lambda ids, texts: (ids, *collapse_texts(texts)),
                       f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_figures(documents: DataFrame) -> DataFrame:
    """One row of figures for every document, to compare releases of a corpus without its texts: the number of
    runs, the run that repeats most often (equal ones: the first, then the shorter period), and digests."""
    def stronger(a, b):
        """Compares length / period without rounding."""
        here, there = a.length * b.period, b.length * a.period
        return (F.when(here != there, F.when(here > there, -1).otherwise(1))
                .otherwise(F.signum(F.when(a.start != b.start, a.start - b.start).otherwise(a.period - b.period)).cast("int")))

    line = lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string"))
    top = F.get(F.array_sort("runs", stronger), F.lit(0))
    return (collapse_runs(documents).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
