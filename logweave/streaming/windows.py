"""Event-time windowed aggregates on streams, published once per window when it closes.

``start_windowed`` builds the common job shape: watermark on the event-time column, end
marker removal, optional row filter (kept above the watermark), optional dedup of
redelivered records (bounded by the watermark), a grouped aggregate in append mode, and a
replay-safe ``foreachBatch`` sink. ``run_windowed`` replays a stored table through it to
the end of input (closing every window) and returns the published rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import new_run_dir
from logweave.sources.tables import files_per_batch, load_table, stream_table
from logweave.streaming.ordered import replay_delay
from logweave.streaming.runner import before_end_marker, data_filter, marked_source, run_bounded
from logweave.streaming.sinks import idempotent_append, read_batches


def start_windowed(stream: DataFrame, ts_col: str, delay: str, group_cols: Sequence[Column],
                   aggs: Sequence[Column], select_cols: Sequence[Column], out_dir: str, checkpoint: str,
                   row_filter: Column | None = None, dedup_cols: Sequence[str] | None = None,
                   prepare: Callable[[DataFrame], DataFrame] | None = None,
                   finish: Callable[[DataFrame, int], DataFrame] | None = None,
                   available_now: bool = True):
    live = stream.withWatermark(ts_col, delay)
    if row_filter is not None:
        live = live.where(data_filter(row_filter, ts_col))
    live = live.where(before_end_marker(ts_col))
    if dedup_cols:
        live = live.dropDuplicates([*dedup_cols, ts_col])
    if prepare:
        live = prepare(live)
    result = live.groupBy(*group_cols).agg(*aggs).select(*select_cols)
    w = (result.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(idempotent_append(out_dir, finish)))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()


def to_ms(delay: str) -> float:
    """Milliseconds of a watermark delay such as ``30 minutes``."""
    return pd.Timedelta(delay).total_seconds() * 1000


def run_windowed(spark: SparkSession, base_dir: str, table: str, label: str, out_schema: str,
                 ts_col: str, marker_col: str, with_ts: Callable[[DataFrame], DataFrame], unit: str = "ms",
                 **job) -> DataFrame:
    """Replay ``table`` as a stream through ``start_windowed`` and return the published rows.

    ``with_ts`` adds the event-time TIMESTAMP column ``ts_col``; ``marker_col`` is the stored
    column that carries the end-of-input marker's time."""
    run = new_run_dir(spark, label)
    out, ck = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    stored = load_table(spark, base_dir, table)
    files = files_per_batch(stored)
    if files is not None:  # state must wait for rows that lie far behind in the order of the files
        job["delay"] = replay_delay(stored, F.unix_millis(with_ts(stored)[ts_col]), int(to_ms(job["delay"])))
    src = marked_source(spark, stream_table(spark, base_dir, table, files), run)
    stream = with_ts(src)
    run_bounded(spark, lambda: start_windowed(stream, ts_col, out_dir=out, checkpoint=ck, **job),
                src.schema, run, marker_col, unit=unit, marker_first=files is None)
    return read_batches(spark, out, out_schema)


def s_ts(col: str, out: str = "event_ts") -> Callable[[DataFrame], DataFrame]:
    """Event time from an epoch-second column."""
    return lambda df: df.withColumn(out, F.timestamp_seconds(col))


def start_incremental(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], out_dir: str,
                      checkpoint: str, available_now: bool = True):
    """Stateless windowed aggregation for mergeable measures (counts, sums, maxima): each
    micro-batch writes its partial aggregates under its batch id; readers merge them.

    Late rows simply add to their (already published) window, so the merged result always
    equals the aggregate over everything delivered; a replayed batch id overwrites its own
    partials, so nothing is added twice; and no aggregate state is kept between batches."""
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(idempotent_append(out_dir, lambda b, _i: partial(b))))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()


def with_event_time(stream: DataFrame, ms_col: str, delay: str, out: str = "event_ts") -> DataFrame:
    """Event time from an epoch-millisecond column with a watermark ``delay`` behind the
    largest time seen ("0 seconds" for in-order input)."""
    return stream.withColumn(out, F.timestamp_millis(ms_col)).withWatermark(out, delay)


def processing_time_sums(stream: DataFrame, value: str, size: str, slide: str | None = None,
                         keys: Sequence[str] = (), arrival: str | None = None) -> DataFrame:
    """Sums over windows of processing time: of the ``arrival`` column when given (repeatable,
    for replays and tests), else of the time each row is processed. With no ``keys`` the
    sums are over all rows together."""
    t = F.col(arrival) if arrival else F.current_timestamp()
    w = F.window(t, size, slide) if slide else F.window(t, size)
    return (stream.groupBy(w.alias("w"), *keys)
            .agg(F.count(F.lit(1)).alias("records"), F.sum(value).alias(value)))
