"""Running streaming jobs over stored tables to completion.

A production job reads an unbounded source and never ends. To run the same job over a
bounded table (a backfill, a replay, a test) it is started with an ``availableNow``
trigger: it processes everything present, runs the no-data batch that closes windows the
watermark has passed, and stops. Windows still open at the end of a bounded input are
closed by an end-of-input marker: one row whose event time lies far in the future, fed
through a second source after the data. It moves the watermark past every window; the job
removes it right after ``withWatermark`` (the filter references the event-time column,
so the optimizer keeps it above the watermark).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.streaming.fs import entries, make_folder, rename

# Event time of the end-of-input marker: 2100-01-01T00:00:00Z.
END_MARKER_MS = 4_102_444_800_000


def before_end_marker(ts_col: str):
    """Predicate that removes the end-of-input marker; apply it after ``withWatermark``."""
    return F.col(ts_col) < F.timestamp_millis(F.lit(END_MARKER_MS))


def data_filter(cond, ts_col: str):
    """A row filter for use between ``withWatermark`` and the marker removal.

    The optimizer pushes predicates that do not reference the event-time column below the
    watermark, where they would drop the marker before it moves the watermark. Writing the
    filter as ``cond OR <is marker>`` ties it to the event-time column, keeping it above;
    ``before_end_marker`` then removes the marker.
    """
    return cond | ~before_end_marker(ts_col)


def marked_source(spark: SparkSession, data: DataFrame, run_dir: str) -> DataFrame:
    """The data stream united with an (initially empty) end-marker stream of the same schema."""
    marker_dir = os.path.join(run_dir, "end_marker")
    make_folder(spark, marker_dir)
    marker = spark.readStream.schema(data.schema).parquet(marker_dir)
    return data.unionByName(marker)


def write_end_marker(spark: SparkSession, schema, run_dir: str, time_col: str, unit: str = "ms") -> None:
    """Publish the end-of-input marker: all columns null except the event time (a
    timestamp, or a number of ``unit`` 'ms' or 's' since the epoch)."""
    from pyspark.sql.types import LongType, TimestampType
    value = None
    for f in schema.fields:
        if f.name == time_col:
            if isinstance(f.dataType, TimestampType):
                value = F.timestamp_millis(F.lit(END_MARKER_MS))
            elif isinstance(f.dataType, LongType):
                value = F.lit(END_MARKER_MS if unit == "ms" else END_MARKER_MS // 1000)
    if value is None:
        raise ValueError(f"no epoch-ms or timestamp column {time_col!r} for the end marker")
    row = spark.range(1).select(*[
        (value if f.name == time_col else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])
    row.coalesce(1).write.mode("append").parquet(os.path.join(run_dir, "end_marker"))


def run_available(start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query built with an ``availableNow`` trigger and wait until it has read all its input,
    however long that takes. State is partitioned by the session's ``spark.sql.shuffle.partitions``; a
    stream keeps the number of its first start."""
    q = start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def run_daily(table: DataFrame, time_col: str, run_dir: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Replay a stored table as its source delivered it: one UTC day of ``time_col`` lands at a time and
    the job, restarted from its checkpoint, reads it as one micro-batch. The table is written
    once, split by day."""
    spark = table.sparkSession
    staged, landed = os.path.join(run_dir, "staged"), os.path.join(run_dir, "landed")
    table.withColumn("__day", F.date_format(time_col, "yyyy-MM-dd")).write.partitionBy("__day").parquet(staged)
    make_folder(spark, landed)
    stream = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true").parquet(landed)
    for day in entries(spark, staged, "__day="):
        rename(spark, os.path.join(staged, f"__day={day}"), os.path.join(landed, day))
        run_available(lambda: start(stream))


def run_bounded(spark: SparkSession, start: Callable[[], StreamingQuery], schema, run_dir: str | Sequence[str],
                time_col: str, drain: bool = True, unit: str = "ms", marker_first: bool = False) -> None:
    """Run a job over all available input, then (``drain``) close its remaining windows.

    With ``marker_first`` the end marker is published before the run. That is only right
    when the data source has no rate limit, so all data and the marker are read in the
    first micro-batch (the watermark moves only after it); the job then runs once. A
    rate-limited source needs the default: data first, then the marker in a second run.
    ``run_dir`` is the folder of the marked source, or one for each of several sources."""
    folders = [run_dir] if isinstance(run_dir, str) else run_dir
    if drain and marker_first:
        for folder in folders:
            write_end_marker(spark, schema, folder, time_col, unit)
        run_available(start)
        return
    run_available(start)
    if drain:
        for folder in folders:
            write_end_marker(spark, schema, folder, time_col, unit)
        run_available(start)
