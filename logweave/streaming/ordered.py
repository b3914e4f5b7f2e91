"""Keyed state that sees the rows of a stream in the order of their event time.

Rows arrive out of order, within a micro-batch and across batches. Each key keeps the rows that the watermark
has not passed yet, sorted, and hands them to its state function once nothing earlier can arrive any more. So
the result is the same however the stream was cut into batches, as long as no row is later than the watermark's delay.

:func:`replay_delay` measures the delay that a stored table needs to be replayed without losing a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: State function: gets the key, its memory (None at first) and sorted rows; returns the new memory and rows of output.
Advance = Callable[[tuple, tuple | None, pd.DataFrame], tuple[tuple, pd.DataFrame]]


def _pack(rows: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pandas(rows, preserve_index=False)
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes | None) -> list[pd.DataFrame]:
    return [pa.ipc.open_stream(packed).read_pandas()] if packed else []


def in_event_order(stream: DataFrame, keys: Sequence[str], time_ms: str, order: Sequence[str], advance: Advance,
                   memory: str, output: str, descending: Sequence[str] = (), preview: bool = False,
                   idle_ms: int | None = None, forget: Callable[[tuple, tuple], pd.DataFrame] | None = None) -> DataFrame:
    """Apply ``advance`` to the rows of each key in the order of ``time_ms``, then ``order``.

    ``stream`` has a watermark on its event time, which ``time_ms`` repeats in milliseconds, and no nulls in the columns it sends here.
    ``memory`` and ``output`` are the schemas of a key's memory and of the result. Columns in ``descending`` sort the other way round. Rows
    that are equal in ``time_ms`` and ``order`` are copies, and count once.

    By default rows are answered once, when the watermark has passed them. With ``preview``, each call instead returns what the
    answer would be with all rows so far, so a keyed table stays up to date between two moves of the watermark.

    With ``idle_ms``, a key without rows for more than that time is removed from the state; the first field of its memory must be
    the time of its last row, and ``forget`` returns the last output of the key.
    """
    by = [time_ms, *order]
    rising = [c not in descending for c in by]

    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs()
        *known, waiting = state.get if state.exists else (None,)
        known = tuple(known) if known and known[0] is not None else None
        frames = _unpack(waiting) + ([] if state.hasTimedOut else [c for c in chunks if len(c)])
        rest, answer = None, None
        if frames:
            rows = pd.concat(frames, ignore_index=True).sort_values(by, ascending=rising, kind="stable")
            rows = rows.drop_duplicates(by, ignore_index=True)
            passed = rows[time_ms].to_numpy() <= now
            ready, rest = rows[passed], rows[~passed].reset_index(drop=True)
            if len(ready):
                known, answer = advance(key, known, ready.reset_index(drop=True))
            if preview and len(rest):
                _, answer = advance(key, known, rest)
        waits = rest is not None and len(rest) > 0
        if not waits and known is not None and idle_ms is not None and known[0] + idle_ms < now:
            state.remove()
            answer = forget(key, known) if forget else answer
        else:
            empty = (None,) * memory.count(",") + (None,)
            state.update((*(known or empty), _pack(rest) if waits else None))
            if waits:
                state.setTimeoutTimestamp(max(int(rest[time_ms].iloc[0]), now + 1))
            elif idle_ms is not None:
                state.setTimeoutTimestamp(max(int(known[0]) + idle_ms, now + 1))
        if answer is not None and len(answer):
            yield answer

    return stream.groupBy(*keys).applyInPandasWithState(
        run, output, f"{memory}, waiting BINARY", "update" if preview else "append", GroupStateTimeout.EventTimeTimeout)


def newest_of_each(events: DataFrame, key: Sequence[str], kinds: Sequence[str], answered: str | None = None,
                   descending: Sequence[str] = ()) -> DataFrame:
    """Join live streams of different kinds: for each event, the newest payload of every kind up to and including it.

    ``events`` is the union of the streams, with a watermark on ``event_ts`` and the columns ``key``, ``at`` (event time in
    milliseconds), ``side`` and ``event_id`` (which order events of one time), ``kind`` and ``payload`` (text). Returns the key, ``at``,
    ``event_id`` and a text column for each kind, null before the first event of that kind. With ``answered`` only events of that kind give a
    row; the others are only remembered. Later events are never applied backwards, and what a key remembers survives a restart.
    """
    types = dict(events.dtypes)
    names = [*key, "at", "event_id", *kinds]

    def advance(own: tuple, known: tuple | None, rows: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
        before = dict(zip(kinds, (known or (0,) + (None,) * len(kinds))[1:]))
        out, payload = rows[["at", "event_id"]].copy(), rows["payload"].tolist()
        for kind in kinds:
            last = np.maximum.accumulate(np.where(rows["kind"] == kind, np.arange(len(rows)), -1))
            out[kind] = [payload[i] if i >= 0 else before[kind] for i in last]
        memory = (int(rows["at"].iloc[-1]), *(out[kind].iloc[-1] for kind in kinds))
        for name, value in zip(key, own):
            out[name] = value
        return memory, (out if answered is None else out[(rows["kind"] == answered).to_numpy()])[names]

    columns = [*key, "event_ts", "at", "side", "event_id", "kind", "payload"]
    schema = ", ".join([*(f"{c} {types[c]}" for c in (*key, "at", "event_id")), *(f"{k} STRING" for k in kinds)])
    return in_event_order(events.select(*columns), key, "at", ["side", "event_id"], advance,
                          "at LONG, " + ", ".join(f"{k} STRING" for k in kinds), schema, descending=descending)


def replay_delay(table: DataFrame, time_ms, least_ms: int = 0) -> str:
    """Watermark delay with which a stored table can be streamed file by file without losing a row.

    That is the furthest that a row lies behind an earlier file, files being read in the order in which they were last changed; those of one time
    can come in any order. One pass over one column, reduced to a row for each such time; a table of one file needs none.
    """
    if len(table.inputFiles()) < 2:
        return f"{least_ms} milliseconds"
    changed = F.col("_metadata.file_modification_time")
    files = (table.select(changed.alias("changed"), F.col("_metadata.file_path").alias("path"), time_ms.alias("t"))
             .groupBy("changed", "path").agg(F.min("t").alias("low"), F.max("t").alias("high")))
    times = files.groupBy("changed").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.count("*").alias("files"))
    before = F.max("high").over(Window.orderBy("changed").rowsBetween(Window.unboundedPreceding, -1))
    reach = F.when(F.col("files") > 1, F.greatest("high", before)).otherwise(before)
    behind = times.select((reach - F.col("low")).alias("behind")).agg(F.max("behind")).first()[0]
    return f"{max(least_ms, behind or 0)} milliseconds"
