"""Near-duplicate documents by weighted MinHash with darts.

Every document is a set of word shingles, each of weight 1 however often it occurs, as documents
are compared by their sets. Random darts fall on the plane of weight
and rank of each shingle; where they fall depends on the shingle alone. A document keeps the
darts below its weights, deals them over the coordinates of its signature and keeps the
earliest of each. Documents that agree in a band of coordinates are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import map_columns, read_columns, saved, unused_name
from logweave.llm.components import connected_components
from logweave.llm.hashing import BASE, mix, shingles, text_runs

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: 16 bands of 4: a pair at the least similarity is missed once in 5,000 times.
BANDS, BAND_SIZE = 16, 4
#: Documents compared in one task hold about this many shingles at most; larger groups are cut in blocks.
BLOCK_SHINGLES = 400_000

#: Limits between 0, 1, 2 and more darts in a region: a Poisson distribution of mean 1 over 64-bit hashes.
_POISSON = np.array([int(sum(math.exp(-1.0) / math.factorial(i) for i in range(k + 1)) * 2**64) for k in range(9)], dtype=np.uint64)


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Weighted MinHash signatures of several weighted sets, ``size`` coordinates each (a power of 2 up to 256).

    ``owner`` numbers the set of each element; every set has one at least. Two signatures agree in a
    coordinate with the probability of the sets' weighted Jaccard similarity. The plane of each
    element is cut into regions of area 1: bands of weight (0 to 1, 1 to 2, 2 to 4 and so on) times
    slices of rank. About ``size * (ln(size) + 2)`` darts count for a set, however many elements it has.
    """
    total = np.bincount(owner, weights)
    out = np.zeros((len(total), size), dtype=np.uint64)
    reach = size * (np.log(size) + 2) / total
    while len(owner):
        found = []
        low, high = 0.0, 1.0
        while (inside := weights > low).any():
            own, limit, of = elements[inside], weights[inside], owner[inside]
            at, part = _counted(np.ceil(reach[of] * (high - low)).astype(np.int64))
            region = mix(own[at] ^ mix(part.astype(np.uint64) + _tag(int(high))))
            thrown, number = _counted(np.searchsorted(_POISSON, region))
            # the bits of a dart are its rank (32), its weight (24) and its coordinate (8)
            dart = mix(region[thrown] + number.astype(np.uint64) * BASE)
            at, part = at[thrown], part[thrown]
            rank = (part + (dart >> np.uint64(32)) * 2.0 ** -32) / (high - low)
            weight = low + (high - low) * ((dart >> np.uint64(8)) & np.uint64(0xFFFFFF)) * 2.0 ** -24
            taken = (rank < reach[of[at]]) & (weight < limit[at])
            found.append((of[at[taken]], rank[taken], dart[taken]))
            low, high = high, 2 * high
        sets, rank, dart = (np.concatenate(x) for x in zip(*found))
        place = sets * size + ((dart & np.uint64(255)) % np.uint64(size)).astype(np.int64)
        order = np.lexsort((rank, place))
        place, dart = place[order], dart[order]
        earliest = np.flatnonzero(np.diff(place, prepend=-1))
        out.ravel()[place[earliest]] = dart[earliest]
        # where a coordinate got no dart, look at later ones too
        short = np.bincount(place[earliest] // size, minlength=len(total)) < size
        again = short[owner]
        owner, elements, weights = owner[again], elements[again], weights[again]
        reach = reach * 2
    return out


def _counted(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, with a running number from 0."""
    at = np.repeat(np.arange(len(counts)), counts)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)


def _tag(number: int) -> np.uint64:
    return np.uint64(number * 0xD1B54A32D192ED03 % 2**64)


def signature_bands(texts: Sequence[str | None]) -> list[list[int]]:
    """One hash for each band of each text's signature; texts without words have none."""
    out: list[list[int]] = []
    for run in text_runs(texts):
        owner, elements, _ = shingles(texts[run], SHINGLE_WORDS)
        worded, owner = np.unique(owner, return_inverse=True)
        made: list[list[int]] = [[] for _ in texts[run]]
        signatures = dart_signatures(owner, elements, np.ones(len(elements)), BANDS * BAND_SIZE)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(worded), BANDS))
        for column in np.moveaxis(signatures.reshape(-1, BANDS, BAND_SIZE), 2, 0):
            bands = mix(bands + column)
        for i, row in zip(worded.tolist(), bands.view(np.int64).tolist()):
            made[i] = row
        out += made
    return out


def shingle_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """Sorted hashes of the different shingles of each text."""
    out: list[np.ndarray] = []
    for run in text_runs(texts):
        owner, elements, _ = shingles(texts[run], SHINGLE_WORDS)
        ends = np.searchsorted(owner, np.arange(len(texts[run]) + 1))
        out += [elements[a:b].view(np.int64) for a, b in zip(ends, ends[1:])]
    return out


def similar_groups(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Number of each set's group, where groups are joined by pairs of Jaccard similarity ``least``.

    Exact. A set is compared with all sets outside its group at once; sets of the largest group
    need no comparison among themselves, so many copies of one text cost little.
    """
    n = len(sets)
    group, open_ = np.arange(n), np.ones(n, dtype=bool)
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    node = 0
    while True:
        open_[node] = False
        left, right = np.searchsorted(values, sets[node]), np.searchsorted(values, sets[node], "right")
        spans = right - left
        at = np.repeat(left - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        common = np.bincount(owner[at], minlength=n)
        near = common >= least * (sizes + sizes[node] - common) - 1e-9
        joined = np.unique(group[near])
        group[np.isin(group, joined)] = joined[0]
        largest = np.bincount(group).argmax()
        rest = np.flatnonzero(open_ & (group != largest))
        if not len(rest):
            return group
        node = rest[0]


def _verified_links(groups: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all similar documents of each cell."""
    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("doc_id")
        ids = cell["doc_id"].to_numpy()
        found = similar_groups([np.asarray(s, dtype=np.int64) for s in cell["shingles"]], LEAST_SIMILARITY)
        _, first, place = np.unique(found, return_index=True, return_inverse=True)
        return pd.DataFrame({"a": ids, "b": ids[first[place]]}).query("a != b")

    return groups.groupBy("family", "i", "j").applyInPandas(link, "a long, b long")


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for each document: classes are joined by pairs of documents whose
    sets of five-word shingles have a Jaccard similarity of 0.8 or more, and named by their smallest
    id. A text of fewer words is one shingle.

    Null, empty and wordless texts are alone in their class. Repeated rows give one row. Other
    columns are ignored; an empty table gives an empty result. No task holds a whole group: equal
    texts are first put together by hash, and candidate families are compared block by block.
    """
    signed = saved(map_columns(
        documents.select("doc_id", "text", F.unhex(F.md5("text"))),
        lambda ids, texts, keys: (ids, keys, signature_bands(texts), [len(t or "") for t in texts]),
        "doc_id long, text_key binary, bands array<long>, size long"))
    worded = signed.where(F.size("bands") > 0)
    texts = saved(worded.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"),
                                                 F.first("size").alias("size")))
    cards = texts.select(F.explode("bands").alias("bucket"), "first")
    hubs = cards.groupBy("bucket").agg(F.min("first").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = cards.join(hubs, "bucket").select(F.col("first").alias("a"), F.col("hub").alias("b"))
    families = connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    sized = families.join(texts.select(F.col("first").alias("doc_id"), "size"), "doc_id")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("size") / (6 * BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = (sized.join(blocks, "family")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
              .select("doc_id", "family", "blocks", "block"))
    shingled = map_columns(
        documents.select("doc_id", "text").join(placed, "doc_id").select("doc_id", "family", "blocks", "block", "text"),
        lambda ids, families, blocks, block, texts: (ids, families, blocks, block, shingle_sets(texts)),
        "doc_id long, family long, blocks int, block int, shingles array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (shingled.withColumn("other", other)
             .select("doc_id", "family", "shingles", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    classes = connected_components(_verified_links(cells))

    member = worded.join(texts.select("text_key", "first"), "text_key").groupBy("doc_id").agg(F.min("first").alias("first"))
    classed = member.join(classes, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "first").alias("class_id"))
    return classed.union(signed.where(F.size("bands") == 0).select("doc_id", F.col("doc_id").alias("class_id")).distinct())


def document_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near duplicates of every stored document."""
    return duplicate_classes(read_columns(spark, base_dir, "documents", "doc_id", "text"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with only the document of the smallest id of each class, and all columns.

    Rows with the same id are one document and give one row; rows without an id are told apart by their text.
    """
    others = duplicate_classes(documents).where("doc_id != class_id").select("doc_id")
    text_key = unused_name(documents, "text_key")
    kept = documents.join(others, "doc_id", "left_anti").withColumn(text_key, F.when(F.col("doc_id").isNull(), F.md5("text")))
    return kept.dropDuplicates(["doc_id", text_key]).select(*documents.columns)
