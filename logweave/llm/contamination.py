"""Documents that hold benchmark items, also with other numbers, names or units.

Words that a question can be re-asked with are replaced by typed placeholders: numbers, units
after a number, and capitalised words within a sentence. Windows of five such tokens are joined
by hash, and so are windows with the names left in as lower-case words: a copy with other line breaks
or letter case marks other words as names. Where windows match, the words behind the placeholders must fit together: each
value of the item stands for one value of the document throughout, and the other way round.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import map_columns, read_columns, saved
from logweave.llm.hashing import mix, prefix_hash, span_hash, text_runs, window_hashes

WINDOW_WORDS = 5
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.8
#: Most benchmark windows that are sent to every task, to pass on only windows that can match (8 bytes each).
MOST_SENT = 2_000_000
UNITS = """mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hrs ms seconds minutes hours days weeks months years
    meters metres kilometers kilometres centimeters miles feet inches grams kilograms pounds ounces liters litres gallons
    dollars euros cents percent degrees mph kmh kph usd eur""".split()

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 13, 17))
_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_UPPER = np.array([65 <= b < 91 for b in range(256)])
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_POINT = np.array([chr(b) in ".," for b in range(256)])
_STOP = np.array([chr(b) in ".!?:;|\n\"()" for b in range(256)])  # a capital after one of these marks no name

#: Capitals beyond ASCII whose small letter has as many bytes, so that words keep their places.
_CAPITALS = re.compile("[%s]" % "".join(c for c in map(chr, range(128, 0x10000)) if c != c.lower() and len(c.encode()) == len(c.lower().encode())))


def _spans_hash(words: Sequence[str]) -> np.ndarray:
    raw = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    return span_hash(prefix_hash(raw), ends - [len(w) for w in words], ends)


_UNIT_HASHES = _spans_hash(UNITS)


def template_tokens(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of its text, token hash and replaced value (0: the word itself stands) for each word."""
    coded = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = b"\n".join(coded)
    small = joined.lower() if joined.isascii() else b"\n".join(
        c.lower() if c.isascii() else _CAPITALS.sub(lambda m: m[0].lower(), c.decode()).encode().lower() for c in coded)
    raw = np.frombuffer(joined, dtype=np.uint8)
    digit = _DIGIT[raw]
    inner = np.zeros(len(raw), dtype=bool)  # a point or comma within a number
    inner[1:-1] = _POINT[raw[1:-1]] & digit[:-2] & digit[2:]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], _GAP[raw] & ~inner, [True]]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    words = span_hash(prefix_hash(np.frombuffer(small, dtype=np.uint8)), start, end)
    owner = np.searchsorted(np.cumsum([len(c) + 1 for c in coded]), start, "right")
    stops = np.concatenate([[0], np.cumsum(_STOP[raw])])
    before = np.concatenate([[0], end[:-1]]) if len(start) else end
    number = digit[start]
    name = _UPPER[raw[start]] & (stops[start] == stops[before]) & (np.diff(owner, prepend=-1) == 0)
    unit = np.concatenate([[False], number[:-1]])[:len(start)] & np.isin(words, _UNIT_HASHES)
    kinds = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    return owner, np.where(kinds > 0, kinds, words), np.where(kinds > 0, words, np.uint64(0))


def _windows(frame: DataFrame, known: np.ndarray | None, short: Sequence[int] | None = None) -> DataFrame:
    """``(id, at, window, slots, size)`` for the windows of each text, with and without placeholders for names.

    Only windows in ``known`` are returned, if it is given. Exact words are also hashed in windows of each of the ``short`` sizes, or,
    if that is None, in one window for each text that is itself so short; ``size`` is 0 for all other windows.
    """
    def cut(ids, texts):
        out: tuple[list, ...] = ([], [], [], [], [])
        for run in text_runs(texts):
            owner, tokens, values = template_tokens(texts[run])
            exact = np.where(values > 0, values, tokens)
            places, hashes = window_hashes(owner, tokens, WINDOW_WORDS)
            _, named = window_hashes(owner, np.where(tokens == _NAME, values, tokens), WINDOW_WORDS)
            other = named != hashes
            found = [(places, hashes, 0), (places[other], named[other], 0)]
            words = np.bincount(owner)[owner] if len(owner) else owner
            for size in range(1, WINDOW_WORDS) if short is None else short:
                places, hashes = window_hashes(owner, exact, size)
                whole = words[places] == size if short is None else words[places] >= size
                found.append((places[whole], mix(hashes[whole] + np.uint64(size)), size))
            sizes = np.concatenate([np.full(len(p), size) for p, _, size in found])
            places = np.concatenate([p for p, _, _ in found])
            hashes = np.concatenate([h for _, h, _ in found]).view(np.int64)
            if known is not None and len(places):
                hit = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
                places, hashes, sizes = places[hit], hashes[hit], sizes[hit]
            firsts = np.searchsorted(owner, owner[places])
            slot = np.minimum(places[:, None] + np.arange(WINDOW_WORDS), max(len(owner) - 1, 0))
            same = (places[:, None] + np.arange(WINDOW_WORDS) == slot) & (owner[slot] == owner[places][:, None]) & (sizes == 0)[:, None]
            out[0].extend(ids[run][i] for i in owner[places].tolist())
            out[1].extend((places - firsts).tolist())
            out[2].extend(hashes.tolist())
            out[3].extend(np.where(same, values[slot].view(np.int64), 0).tolist())
            out[4].extend(sizes.tolist())
        return out

    return map_columns(frame, cut, "id long, at int, window long, slots array<long>, size int")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, share, verbatim)`` for every document that holds a benchmark item.

    ``share`` is the part of the item's windows found in the document, 0.8 or more; ``verbatim`` is
    false where values were changed. Items of fewer than five words are found wherever their exact words stand,
    and with changed values only in texts that consist of them. Null and empty texts match nothing; repeated rows change nothing; other columns
    are ignored; an empty table on either side gives an empty result.

    Benchmark windows up to a fixed number are sent to all tasks as a filter; beyond it all
    windows of the documents are joined. The result is the same.
    """
    texts = benchmark.select("item_id", "text").distinct()
    # within a document the first word of an item isn't the first of its text, so its capital may mark a name
    inner = _windows(texts.select("item_id", F.concat(F.lit("a "), "text")), None)
    items = saved(_windows(texts, None).union(inner.where("at > 0").withColumn("at", F.col("at") - 1)).distinct())
    keys = items.select("window").distinct().limit(MOST_SENT + 1).toPandas()["window"].to_numpy(dtype=np.int64)
    if not len(keys):
        keys = np.zeros(1, dtype=np.int64)
    known = np.sort(keys) if len(keys) <= MOST_SENT else None
    short = [r["size"] for r in items.select("size").distinct().collect() if r["size"]]
    found = (_windows(documents.select("doc_id", "text"), known, short).drop("size")
             .withColumnsRenamed({"id": "doc_id", "at": "doc_at", "slots": "doc_slots"}))
    # where only the item marks a name, the windows match by the word itself
    pairs = F.transform(F.filter(F.arrays_zip("slots", "doc_slots"), lambda s: s["slots"] != 0), lambda s: F.struct(
        s["slots"].alias("slots"), F.when(s["doc_slots"] == 0, s["slots"]).otherwise(s["doc_slots"]).alias("doc_slots")))
    # windows of one occurrence of an item are as far apart in the document as in the item
    occurrences = (found.join(items, "window")
                   .groupBy("doc_id", F.col("id").alias("item_id"), (F.col("doc_at") - F.col("at")).alias("shift"))
                   .agg(F.collect_set("at").alias("places"),
                        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values")))
    one_to_one = ((F.size(F.array_distinct("values.slots")) == F.size("values"))
                  & (F.size(F.array_distinct("values.doc_slots")) == F.size("values")))
    changed = F.exists("values", lambda v: v["slots"] != v["doc_slots"])
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("at").alias("windows"))
    return (occurrences.where(one_to_one).groupBy("doc_id", "item_id")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"),
                 (~F.bool_or(changed)).alias("verbatim"))
            .join(sizes, "item_id").withColumn("share", F.col("held") / F.col("windows"))
            .where(F.col("share") >= LEAST_SHARE).select("doc_id", "item_id", "share", "verbatim"))


def document_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items held by stored documents."""
    return benchmark_leaks(read_columns(spark, base_dir, "documents", "doc_id", "text"),
                           read_columns(spark, base_dir, "benchmark", "item_id", "text"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item, with all columns."""
    leaks = benchmark_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
