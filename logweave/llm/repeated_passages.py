"""Removal of passages that occur before, by a family of suffix arrays that grows level by level.

Every byte covered by a string of 100 bytes that also starts earlier in the corpus is removed.

Sorting all suffixes of a corpus would multiply it, so only some are indexed, chosen by
content: of the 24-byte strings inside any 100 bytes, the one of the smallest hash is the anchor.
Equal strings have their anchors at the same place, so they meet wherever they stand. A first pass
finds the anchors that occur more than once; most don't. Suffixes from the others, with the text
around them, are dealt over shards by their first bytes. In a shard, new batches get sorted suffix
arrays and are scanned against the sorted levels before them; levels of equal size are merged, so
there are never more than the logarithm of their number.

Documents are shuffled once, into slices by a hash of their id; all passes read that shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from logweave.llm.common import read_columns, unused_name
from logweave.llm.hashing import mix, powers, prefix_hash, span_hash, text_runs

MATCH_BYTES = 100
HEAD_BYTES = 24
#: Starts of a match that can share an anchor, and the bytes kept before and after an anchor.
REACH = MATCH_BYTES - HEAD_BYTES + 1
RECORD_BYTES = REACH - 1 + MATCH_BYTES
#: Text whose suffixes one shard holds, and the least number of shards.
SHARD_TEXT_BYTES, LEAST_SHARDS = 8_000_000, 64
#: Text of one slice of documents.
SLICE_TEXT_BYTES, LEAST_SLICES = 4_000_000, 64
BATCH_SUFFIXES = 16_384


def anchored_runs(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut all starts of 100-byte strings into runs with the same anchor.

    ``raw`` holds whole texts up to ``ends``. Returns the first start, the last start and the anchor of
    each run, and the prefix hash of ``raw``.
    """
    prefix = prefix_hash(raw)
    none = np.zeros(0, dtype=np.int64)
    count = len(raw) - MATCH_BYTES + 1
    if count <= 0:
        return none, none, none, prefix
    at = np.arange(len(raw) - HEAD_BYTES + 1)
    # the hash above, the place below: equal hashes are decided for the first one
    low = (span_hash(prefix, at, at + HEAD_BYTES) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= REACH:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:count], low[REACH - width:REACH - width + count])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(raw) + 1, dtype=bool)
    for end in ends.tolist():  # no string crosses into the next text
        inside[max(end - MATCH_BYTES + 1, 0):end] = False
    starts = np.flatnonzero(inside[:count])
    anchor = anchor[starts]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)])[:len(starts)]
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(starts)]])[:len(first)] - 1
    return starts[first], starts[last], anchor[first], prefix


@dataclass
class SliceRuns:
    """Runs of 100-byte strings with one anchor in a slice of documents, without those that occur
    before within the slice; ``repeats`` has the ranges of these."""

    raw: np.ndarray
    ids: np.ndarray  # of the document, as all that follow, for each run
    first: np.ndarray  # start of its first string
    last: np.ndarray
    anchor: np.ndarray
    begin: np.ndarray  # start of its document
    head: np.ndarray  # hash of the bytes at the anchor
    repeats: tuple[np.ndarray, np.ndarray]  # documents, and start and end in them


def slice_runs(documents: pa.Table) -> Iterator[SliceRuns]:
    """Runs of the documents, some million bytes at a time."""
    ids, texts = documents["doc_id"].to_pylist(), documents["text"].to_pylist()
    # one document of each (id, text), in the order of ids: a repeated row isn't an earlier text
    pairs = sorted({(i, (t or "").encode("utf-8", "surrogatepass")) for i, t in zip(ids, texts) if i is not None})
    ids, texts = np.array([i for i, _ in pairs], dtype=np.int64), [t for _, t in pairs]
    for part in text_runs(texts):
        raw = np.frombuffer(b"".join(texts[part]), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in texts[part]])
        first, last, anchor, prefix = anchored_runs(raw, ends)
        owner = np.searchsorted(ends, first, "right")
        begin = np.concatenate([[0], ends])[owner]
        whole = mix(span_hash(prefix, first, last + MATCH_BYTES) + (anchor - first).astype(np.uint64))
        fresh = np.zeros(len(first), dtype=bool)
        fresh[np.unique(whole, return_index=True)[1]] = True
        old = ~fresh
        repeats = ids[part][owner[old]], np.stack([first[old] - begin[old], last[old] + MATCH_BYTES - begin[old]], 1)
        first, last, anchor, owner, begin = (x[fresh] for x in (first, last, anchor, owner, begin))
        yield SliceRuns(raw, ids[part][owner], first, last, anchor, begin,
                        mix(span_hash(prefix, anchor, anchor + HEAD_BYTES)), repeats)


def _by_shard(head: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its heads."""
    home = (head % np.uint64(shards)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
        if len(part):
            yield int(home[part[0]]), part


def _table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


HEADS = pa.schema([("shard", pa.int32()), ("slice", pa.int32()), ("once", pa.binary()), ("often", pa.binary())])
SHARED = pa.schema([("slice", pa.int32()), ("heads", pa.binary())])
PARTS = pa.schema([("shard", pa.int32()), ("suffixes", pa.int32()), ("ids", pa.binary()), ("places", pa.binary()),
                   ("records", pa.binary())])


def _slice_heads(documents: pa.Table, shards: int) -> pa.Table:
    """Different heads of a slice by shard, those that it holds once apart from the others."""
    if not documents.num_rows:
        return HEADS.empty_table()
    heads, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(r.head for r in slice_runs(documents))]), return_counts=True)
    number = documents.column(documents.num_columns - 1)[0].as_py()
    return _table([(shard, number, heads[part][counts[part] == 1].tobytes(), heads[part][counts[part] > 1].tobytes())
                   for shard, part in _by_shard(heads, shards)], HEADS)


def _shared_heads(parts: pa.Table) -> pa.Table:
    """For each slice, its heads that occur more than once in the corpus."""
    once = [np.frombuffer(b, dtype=np.uint64) for b in parts["once"].to_pylist()]
    often = [np.frombuffer(b, dtype=np.uint64) for b in parts["often"].to_pylist()]
    heads, counts = np.unique(np.concatenate([*once, *often, *often]), return_counts=True)
    shared = heads[counts > 1]
    return _table([(number, np.concatenate([b, a[np.isin(a, shared)]]).tobytes())
                   for number, a, b in zip(parts["slice"].to_pylist(), once, often)], SHARED)


def _slice_suffixes(documents: pa.Table, shared: pa.Table, shards: int) -> pa.Table:
    """Suffixes of a slice with shared heads, by shard. Repeats found on the spot have a shard below 0
    and the removed ranges instead of suffixes."""
    known = np.unique(np.frombuffer(b"".join(shared["heads"].to_pylist()), dtype=np.uint64))
    rows: list[tuple] = []
    column = np.arange(RECORD_BYTES, dtype=np.int16)
    for runs in slice_runs(documents) if documents.num_rows else ():
        ids, ranges = runs.repeats
        if len(ids):
            rows.append((-1 - documents.column(documents.num_columns - 1)[0].as_py() % shards, 0, ids.tobytes(), ranges.tobytes(), b""))
        wanted = np.flatnonzero(np.isin(runs.head, known))
        padded = np.concatenate([np.zeros(REACH - 1, np.uint8), runs.raw, np.zeros(MATCH_BYTES, np.uint8)])
        views = np.lib.stride_tricks.sliding_window_view(padded, RECORD_BYTES)
        for shard, part in _by_shard(runs.head[wanted], shards):
            part = wanted[part]
            first, last, anchor = runs.first[part], runs.last[part], runs.anchor[part]
            left = (REACH - 1 - (anchor - first)).astype(np.int16)  # column of the first start
            size = (last - first).astype(np.int16)
            needed = (column >= left[:, None]) & (column < (left + size + MATCH_BYTES)[:, None])
            places = np.stack([first - runs.begin[part], left, size], 1).astype(np.int64)
            rows.append((shard, len(part), runs.ids[part].tobytes(), places.tobytes(),
                         pa.compress((views[anchor] * needed).tobytes(), "zstd", asbytes=True)))  # zeros pack well
    return _table(rows, PARTS)


class SuffixFamily:
    """Sorted levels of suffixes, all earlier in the corpus than the next batch."""

    def __init__(self, records: np.ndarray, left: np.ndarray, size: np.ndarray):
        self.records, self.left, self.size = records, left, size
        self.heads = np.ascontiguousarray(records[:, REACH - 1:REACH - 1 + HEAD_BYTES]).view(f"S{HEAD_BYTES}").ravel()
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []  # batches in it, sorted heads, their rows

    def add(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index a batch; returns ``(row, start)`` of its 100-byte strings that occur before."""
        order = np.argsort(self.heads[rows], kind="stable")
        rows, heads = rows[order], self.heads[rows][order]
        same = heads[1:] == heads[:-1]
        shared = np.concatenate([[False], same])[:len(rows)] | np.concatenate([same, [False]])[:len(rows)]
        earlier = []
        for _, known, known_rows in self.levels:
            low, high = np.searchsorted(known, heads), np.searchsorted(known, heads, "right")
            shared |= high > low
            marks = np.bincount(low, minlength=len(known) + 1) - np.bincount(high, minlength=len(known) + 1)
            earlier.append(known_rows[np.cumsum(marks)[:-1] > 0])
        found = self._repeats(np.sort(np.concatenate([*earlier, rows[shared]])), rows.min())
        self.levels.append((1, heads, rows))
        while len(self.levels) > 1 and self.levels[-1][0] >= self.levels[-2][0]:
            (a, heads_a, rows_a), (b, heads_b, rows_b) = self.levels.pop(-2), self.levels.pop()
            heads, rows = np.concatenate([heads_a, heads_b]), np.concatenate([rows_a, rows_b])
            order = np.argsort(heads, kind="stable")  # merges two sorted runs
            self.levels.append((a + b, heads[order], rows[order]))
        return found

    def _repeats(self, rows: np.ndarray, new_from: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, start)`` of the strings that aren't the first of their kind among ``rows``, which are in
        the order of the corpus; only those of rows from ``new_from`` on."""
        keys, owners, starts = [], [], []
        column = np.arange(REACH)
        for part in np.array_split(rows, len(rows) // 8192 + 1):
            prefix = prefix_hash(self.records[part])
            key = mix((prefix[:, MATCH_BYTES:] - prefix[:, :REACH]) * powers(REACH)[1][:REACH])
            valid = (column >= self.left[part][:, None]) & (column <= (self.left + self.size)[part][:, None])
            row, start = np.nonzero(valid)
            keys.append(key[valid])
            owners.append(part[row])
            starts.append(start)
        key, owner, start = (np.concatenate(x) for x in (keys, owners, starts))
        again = np.ones(len(key), dtype=bool)
        again[np.unique(key, return_index=True)[1]] = False
        again &= owner >= new_from
        return owner[again], start[again]


def _shard_repeats(parts: pd.DataFrame) -> pd.DataFrame:
    """Removed ranges ``(doc_id, start, end)`` found in one shard."""
    ids = np.frombuffer(b"".join(parts["ids"]), dtype=np.int64)
    if parts["shard"].iloc[0] < 0:
        places = np.frombuffer(b"".join(parts["places"]), dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"doc_id": ids, "start": places[:, 0], "end": places[:, 1]})
    first, left, size = np.frombuffer(b"".join(parts["places"]), dtype=np.int64).reshape(-1, 3).T
    records = np.frombuffer(b"".join(
        pa.decompress(packed, n * RECORD_BYTES, "zstd", asbytes=True) for packed, n in zip(parts["records"], parts["suffixes"])
    ), dtype=np.uint8).reshape(-1, RECORD_BYTES)
    order = np.lexsort((first, ids))
    ids, first, left, size, records = ids[order], first[order], left[order], size[order], records[order]
    copy = np.zeros(len(ids), dtype=bool)  # of the same place, from a repeated row
    copy[1:] = (ids[1:] == ids[:-1]) & (first[1:] == first[:-1])
    copy[copy] = (records[copy] == records[np.flatnonzero(copy) - 1]).all(1)
    rows = np.flatnonzero(~copy)
    family = SuffixFamily(records, left, size)
    found = [family.add(rows[i:i + BATCH_SUFFIXES]) for i in range(0, len(rows), BATCH_SUFFIXES)]
    row, column = (np.concatenate(x) for x in zip(*found))
    start = first[row] + column - left[row]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(row))[:len(begin)] - 1
    return pd.DataFrame({"doc_id": ids[row[begin]], "start": start[begin], "end": start[last] + MATCH_BYTES})


def rewrite_documents(documents: DataFrame, rewrite: Callable[[pa.Table, list], pa.Table], schema: StructType) -> DataFrame:
    """Apply ``rewrite`` to slices of ``documents`` with the list of removed runs of each row.

    Removed are all UTF-8 bytes covered by a string of 100 bytes that starts earlier too, in a document of
    a smaller id or before in the same one. Rows without an id are handed on untouched.
    """
    total = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(LEAST_SHARDS, -(-total // SHARD_TEXT_BYTES))
    number = F.pmod(F.xxhash64("doc_id"), F.lit(max(LEAST_SLICES, -(-total // SLICE_TEXT_BYTES)))).cast("int")
    slice_ = unused_name(documents, "slice")  # stays the last column
    sliced = documents.withColumn(slice_, number)
    heads = sliced.groupBy(slice_).applyInArrow(lambda t: _slice_heads(t, shards), from_arrow_schema(HEADS))
    shared = heads.groupBy("shard").applyInArrow(_shared_heads, from_arrow_schema(SHARED))
    parts = (sliced.groupBy(slice_).cogroup(shared.groupBy("slice"))
             .applyInArrow(lambda t, known: _slice_suffixes(t, known, shards), from_arrow_schema(PARTS)))
    ranges = parts.groupBy("shard").applyInPandas(_shard_repeats, "doc_id long, start long, end long").withColumn("slice", number)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        by_id: dict[int, list] = {}
        for i, start, end in zip(*(found[c].to_pylist() for c in ("doc_id", "start", "end"))):
            by_id.setdefault(i, []).append((start, end))
        return rewrite(table.drop_columns([slice_]), [removed_runs(by_id.get(i, ())) for i in table["doc_id"].to_pylist()])

    return sliced.groupBy(slice_).cogroup(ranges.groupBy("slice")).applyInArrow(cut, schema)


def removed_runs(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def without_runs(raw: bytes, runs: Sequence[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for start, end in runs:
        kept.append(raw[at:start])
        at = end
    return b"".join([*kept, raw[at:]])


def passage_removal(documents: DataFrame) -> DataFrame:
    """What is removed from each document: its size, removed bytes, number of removed runs and the digest
    of what is left.

    Null texts count as empty. Rows repeated with their id are one document; each gets a row. Other
    columns are ignored; an empty table gives an empty result.
    """
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")

    def measure(table: pa.Table, runs: list) -> pa.Table:
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in table["text"].to_pylist()]
        return _table([(i, len(t), sum(b - a for a, b in r), len(r), hashlib.sha256(without_runs(t, r)).hexdigest())
                       for i, t, r in zip(table["doc_id"].to_pylist(), raw, runs)], to_arrow_schema(schema))

    return rewrite_documents(documents.select("doc_id", "text"), measure, schema)


def document_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of all stored documents."""
    return passage_removal(read_columns(spark, base_dir, "documents", "doc_id", "text"))


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of their texts, and all columns; ``n_chars``, if there is
    one, follows the text. Documents of which nothing is left are dropped. Where a cut goes through a character,
    what remains of the character goes too."""
    schema = documents.schema

    def cut(table: pa.Table, runs: list) -> pa.Table:
        kept = [without_runs(t.encode("utf-8", "surrogatepass"), r).decode("utf-8", "ignore") if r else t
                for t, r in zip(table["text"].to_pylist(), runs)]
        changed = pa.array([bool(r) for r in runs], pa.bool_())
        for name, values in (("text", kept), ("n_chars", [len(t or "") for t in kept])):
            if name in table.column_names:
                field = table.schema.field(name)
                values = pc.if_else(changed, pa.array(values, field.type), table[name])
                table = table.set_column(table.column_names.index(name), field, values)
        return table.filter(pa.array([bool(t) or not r for t, r in zip(kept, runs)], pa.bool_()))

    return rewrite_documents(documents, cut, schema)
