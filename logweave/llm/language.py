"""Language of documents by rank-order profiles of letter n-grams.

Each language has a profile: its most frequent n-grams of one to three letters, by rank. A document is
ranked the same way, over its whole text, and gets the language whose profile is the least out of
place: the sum, over the document's n-grams, of how far each one's rank is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.common import map_columns, read_columns
from logweave.llm.hashing import text_runs

#: N-grams of a profile.
PROFILE_SIZE = 300
#: Documents that profiles are made from: so many of a language, and so many of all languages, at most.
LANGUAGE_ROWS = 1_000
TRAINING_ROWS = 20_000
UNKNOWN = "und"
SCHEMA = "doc_id long, held_out boolean, lang_pred string, score double"

#: Bits of one letter in the code of an n-gram; there are no letters above.
_BITS = 18
_GAP = 1


@cache
def _letters() -> np.ndarray:
    """Each code point that is a letter as itself, all others as a gap."""
    return np.array([i if chr(i).isalpha() else _GAP for i in range(1 << _BITS)], dtype=np.uint64)


def gram_counts(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, code and count of the different n-grams of up to 1,000 texts, by text and code.

    Texts are put in lower case. N-grams of two and three letters may begin or end with the edge of a word.
    """
    coded = [(t or "").lower().encode("utf-32-le", "replace") for t in texts]
    points = np.frombuffer(b" \0\0\0".join([b"", *coded, b""]), dtype=np.uint32)
    letters = _letters()[np.minimum(points, (1 << _BITS) - 1)]
    owner = np.repeat(np.arange(len(coded), dtype=np.uint64), [len(c) // 4 + 1 for c in coded])
    owner = np.concatenate([np.zeros(1, np.uint64), owner])  # the gap after a text is its own
    inside = letters != _GAP
    used = inside | np.concatenate([[True], inside[:-1]])  # one gap between words
    letters, owner, inside = letters[used], owner[used] << np.uint64(3 * _BITS), inside[used]
    first, second = letters << np.uint64(2 * _BITS), letters << np.uint64(_BITS)
    keys = np.concatenate([
        (owner | first)[inside],
        owner[1:] | first[:-1] | letters[1:],
        (owner[1:-1] | first[:-2] | second[1:-1] | letters[2:])[inside[1:-1]]])
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(3 * _BITS)).astype(np.int64), (keys & np.uint64((1 << 3 * _BITS) - 1)).astype(np.int64), counts


def ranked_grams(texts: Sequence[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, code and rank (from 0) of each text's ``size`` most frequent n-grams; equal counts go by code."""
    owner, codes, counts = gram_counts(texts)
    order = np.lexsort((codes, -counts, owner))
    owner, codes = owner[order], codes[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return owner[rank < size], codes[rank < size], rank[rank < size]


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks`` holds a row for each of ``languages`` and a column for each of ``grams`` (codes, sorted): the rank of an n-gram
    in a profile, or ``size`` where the profile lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """Language of each text, and how well the text is in place in that profile: 1 for the same order, 0 for no common n-gram."""
        names, scores = [], []
        for part in text_runs(texts):
            owner, codes, rank = ranked_grams(texts[part], self.size)
            n = len(texts[part])
            known = np.minimum(np.searchsorted(self.grams, codes), len(self.grams) - 1)
            found = self.grams[known] == codes
            total = np.bincount(owner, minlength=n)
            places = np.stack([
                np.bincount(owner, np.where(found & (own < self.size), np.abs(own - rank), self.size), minlength=n)
                for own in self.ranks[:, known]])
            best = places.argmin(0)
            closeness = 1 - places.min(0) / (self.size * np.maximum(total, 1))
            names += [self.languages[b] if t else UNKNOWN for b, t in zip(best, total)]
            scores += np.where(total > 0, np.clip(closeness, 0, 1), 0.0).tolist()
        return names, scores


def held_out():
    """True for the third of the documents that no profile may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_texts(documents: DataFrame, per_language: int = LANGUAGE_ROWS, most: int = TRAINING_ROWS) -> DataFrame:
    """``(lang, text)`` of a fixed choice of documents with a language, ``most`` rows at the most.

    Each language deals its documents into ``per_language`` slots by a hash of the id and gives one of each slot. Where there are
    too many languages for all of that, each gives the same number. Only the chosen ids are sent to all tasks.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(per_language)).alias("slot")
    chosen = (documents.where("doc_id is not null and lang is not null and text is not null").groupBy("lang", slot)
              .agg(F.min("doc_id").alias("doc_id")).orderBy("slot", "lang").limit(most).select("doc_id", "lang"))
    return documents.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")


def learn_profiles(training: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Profiles from rows of ``lang`` and ``text``. N-grams are counted and ranked in Spark; ``size`` of each language reach the driver."""
    def count(langs, texts):
        names = sorted(set(langs))
        joined = ["\n".join(t for own, t in zip(langs, texts) if own == name) for name in names]
        out = [[], [], []]
        for part in text_runs(joined):
            owner, codes, counts = gram_counts(joined[part])
            for column, values in zip(out, ([names[part][o] for o in owner], codes.tolist(), counts.tolist())):
                column += values
        return tuple(out)

    counted = map_columns(training.select("lang", "text"), count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("rank", rank).where(F.col("rank") <= size).select("lang", "gram", "rank").toPandas()
    languages, own = np.unique(rows["lang"].to_numpy(dtype=object), return_inverse=True)
    grams, at = np.unique(rows["gram"].to_numpy(dtype=np.int64), return_inverse=True)
    ranks = np.full((len(languages), len(grams)), size)
    ranks[own, at] = rows["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), grams, ranks, size)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """One row per row of ``documents``: ``lang_pred`` and a ``score`` from 0 to 1 (higher: closer to the profile).

    Texts that are null or have no letter get ``und`` and 0, and so does every text if no profile was learned. Whole texts are read, however
    long. Repeated rows stay; other columns are ignored; an empty table gives an empty result.
    """
    def identify(ids, texts, out):
        if not profiles.languages:
            return ids, out, [UNKNOWN] * len(ids), [0.0] * len(ids)
        return ids, out, *profiles.identify(texts)

    return map_columns(documents.select("doc_id", "text", held_out()), identify, SCHEMA)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every stored document; profiles are learned only from documents that are not held out."""
    documents = read_columns(spark, base_dir, "documents", "doc_id", "text", "lang")
    return identify_languages(documents, learn_profiles(training_texts(documents.where(~held_out()))))
