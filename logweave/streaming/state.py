"""Custom keyed state for streams (``applyInPandasWithState``)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logweave.streaming.ordered import in_event_order

EXPIRING_OUTPUT = "user_id STRING, cnt LONG, last_ms LONG, live BOOLEAN"


def expiring_counts_stream(stream: DataFrame, ttl_ms: int = 100_000) -> DataFrame:
    """Running count per ``user_id`` that restarts after a gap of more than ``ttl_ms``, over a stream with an ``event_ts`` watermark.

    Records are counted in the order of (``event_ms``, ``log_id``), copies once. Each micro-batch returns the current count of the users it
    touches, ``live`` being true. A user is removed from the state when the watermark is more than ``ttl_ms`` past the last record, with
    a last row whose ``live`` is false.
    """
    def advance(key: tuple, known: tuple | None, rows: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
        t = rows["event_ms"].to_numpy()
        last, cnt = known or (int(t[0]) - ttl_ms - 1, 0)
        resets = np.flatnonzero(np.diff(t, prepend=last) > ttl_ms)
        memory = (int(t[-1]), int(len(t) - resets[-1] if len(resets) else cnt + len(t)))
        return memory, current(key, memory, True)

    def current(key: tuple, known: tuple, live: bool = False) -> pd.DataFrame:
        return pd.DataFrame({"user_id": [key[0]], "cnt": [known[1]], "last_ms": [known[0]], "live": [live]})

    return in_event_order(stream.select("user_id", "event_ts", "event_ms", "log_id"), ["user_id"], "event_ms", ["log_id"], advance,
                          "last_ms LONG, cnt LONG", EXPIRING_OUTPUT, preview=True, idle_ms=ttl_ms, forget=current)


COUNT_WINDOW_OUTPUT = "sensor_id STRING, group_no LONG, last_time_s LONG, temp_sum DOUBLE"
COUNT_WINDOW_STATE = "group_no LONG, n LONG, s DOUBLE, has_value BOOLEAN"


def count_window_summer(n: int, order_cols: list[str]):
    """State function for count windows on a stream: sums every ``n`` consecutive readings
    of a key and emits only full groups; the unfinished group waits in state. Readings of
    one micro-batch are taken in ``order_cols`` order, batches in arrival order."""
    def _fn(key, pdfs, state: GroupState):
        rows = pd.concat(list(pdfs)).sort_values(order_cols, na_position="first", kind="mergesort")
        group_no, cnt, total, has = state.get if state.exists else (1, 0, 0.0, False)
        out = []
        for t, v in zip(rows["time_s"].tolist(), rows["temperature"].tolist()):
            cnt += 1
            if v is not None and v == v:
                total += float(v)
                has = True
            if cnt == n:
                out.append((key[0], group_no, t, total if has else None))
                group_no, cnt, total, has = group_no + 1, 0, 0.0, False
        state.update((group_no, cnt, total, has))
        yield pd.DataFrame(out, columns=["sensor_id", "group_no", "last_time_s", "temp_sum"])
    return _fn


def count_windows_stream(stream: DataFrame, n: int = 5) -> DataFrame:
    order = ["time_s", "temperature", "name", "location"]
    return (stream.groupBy("sensor_id")
            .applyInPandasWithState(count_window_summer(n, order), COUNT_WINDOW_OUTPUT, COUNT_WINDOW_STATE,
                                    "append", GroupStateTimeout.NoTimeout))
