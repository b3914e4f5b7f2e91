"""Epoch-aligned, half-open event-time windows on epoch-millisecond columns, in batch form.

Windows are computed arithmetically on BIGINT milliseconds, which is exact and stays in
generated code. A sliding window assigns each row to ``size / slide`` windows through one
``explode`` of a small array, then groups with map-side partial aggregation. The stream
forms of these operators live in ``logweave.streaming``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.columns import col_


def window_start(t, size_ms: int) -> Column:
    return F.floor(col_(t) / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)


def with_tumbling(df: DataFrame, t: str, size_ms: int, start: str = "window_start_ms",
                  end: str = "window_end_ms") -> DataFrame:
    s = window_start(t, size_ms)
    return df.withColumn(start, s).withColumn(end, F.col(start) + F.lit(size_ms))


def with_sliding(df: DataFrame, t: str, size_ms: int, slide_ms: int,
                 start: str = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    """One row per (input row, window holding it); windows start every ``slide_ms``."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    n = size_ms // slide_ms
    last = window_start(t, slide_ms)
    offsets = F.array(*[F.lit(i * slide_ms) for i in range(n)])
    return (df.withColumn(start, F.explode(F.transform(offsets, lambda o: last - o)))
            .withColumn(end, F.col(start) + F.lit(size_ms)))


def window_sum(df: DataFrame, t: str, keys: Sequence[str], value: str | None, size_ms: int,
               slide_ms: int | None = None, count_col: str = "records",
               sum_col: str = "traffic") -> DataFrame:
    """Row count and sum of non-null ``value`` per key and window (tumbling or sliding)."""
    win = (with_sliding(df, t, size_ms, slide_ms) if slide_ms and slide_ms != size_ms
           else with_tumbling(df, t, size_ms))
    aggs = [F.count(F.lit(1)).alias(count_col)]
    if value is not None:
        aggs.append(F.sum(value).alias(sum_col))
    return win.groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggs)


def salted_window_count(df: DataFrame, t: str, keys: Sequence[str], size_ms: int, salt_of: str,
                        buckets: int = 16, out: str = "pv") -> DataFrame:
    """Rows per key and window counted in two steps: first per (window, key, salt), where
    the salt is a hash bucket of ``salt_of``, then summed per (window, key). A hot window
    or key is spread over ``buckets`` groups in the first step. (Spark's partial
    aggregation already combines counts map-side; the salted form also splits the final
    step and keeps per-group state small in custom aggregates.)"""
    w = with_tumbling(df, t, size_ms).withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(buckets)))
    first = w.groupBy("window_start_ms", "window_end_ms", *keys, "__salt").agg(F.count(F.lit(1)).alias("__n"))
    return first.groupBy("window_start_ms", "window_end_ms", *keys).agg(F.sum("__n").alias(out))
