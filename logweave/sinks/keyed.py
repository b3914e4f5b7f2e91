"""Keyed tables on plain files, written from micro-batches: upserts (last value wins),
counter increments and a hash-store mirror.

Each start of a query writes into a numbered run folder, and each micro-batch into a folder of its
own below it. Readers take, per key, the value of the newest run and batch (``max_by``, a
partially aggregated hash aggregate). A batch that is replayed after a failure writes the same
values again, and a query that starts over with a new checkpoint replaces the values of earlier
runs without touching their files.

Folders are merged in levels: eight batches into one folder that is sorted by key, eight of those into the next, and so on.
A reader opens the largest merged folders and the few batches after them, so what it reads grows with the number
of keys and not with the table's age. A merged folder appears under its name only when it is complete; what it replaces
stays for readers that have it open, and is no longer read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.streaming.fs import entries, last_number, rename, size_of
from logweave.streaming.sinks import batch_folder

RUN_COL = "__run"
BATCH_COL = "__batch"
#: Folders that are merged into one of the next level.
FAN_IN = 8
MERGED_FILE_BYTES = 128 * 1024 * 1024


def _rank(order: Sequence[str], by_batch: bool) -> Column:
    return F.struct(*([RUN_COL, BATCH_COL] if by_batch else []), *order)


def _newest(rows: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """The row of largest ``rank`` of each key."""
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("__v"))
    return newest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def _live_folders(spark: SparkSession, run_dir: str, first: int = 0, last: float = float("inf")) -> list[str]:
    """The fewest folders that hold the batches ``first`` to ``last`` of a run."""
    ranges = sorted((tuple(map(int, name.split("-"))) for name in entries(spark, run_dir, "merged=")), key=lambda r: (r[0], -r[1]))
    chosen, upto = [], first - 1
    for low, high in ranges:
        if low > upto and high <= last:
            chosen.append((low, high))
            upto = high
    single = [b for b in map(int, entries(spark, run_dir, "batch="))
              if first <= b <= last and not any(low <= b <= high for low, high in chosen)]
    return [os.path.join(run_dir, f"merged={low:012d}-{high:012d}") for low, high in chosen] + [batch_folder(run_dir, b) for b in single]


def _merge(spark: SparkSession, run_dir: str, batch_id: int, keys: Sequence[str], rank: Column, removed: str | None) -> None:
    """Merge every level that ``batch_id`` completes."""
    size = FAN_IN
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        name = f"merged={first:012d}-{batch_id:012d}"
        folders = _live_folders(spark, run_dir, first, batch_id)
        if len(folders) > 1:
            rows = _newest(spark.read.parquet(*folders), keys, rank)
            if removed and first == 0 and run_dir.endswith("run=000000"):
                rows = rows.where(f"not coalesce({removed}, false)")  # nothing older is left that a marker could hide
            files = max(1, -(-size_of(spark, folders) // MERGED_FILE_BYTES))
            made = os.path.join(run_dir, f"_merging-{uuid.uuid4().hex[:12]}")
            rows.repartitionByRange(files, *keys).sortWithinPartitions(*keys).write.parquet(made)
            rename(spark, made, os.path.join(run_dir, name))
        size *= FAN_IN


def upsert_writer(out_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None, keys: Sequence[str] = (),
                  order: Sequence[str] = (), by_batch: bool = True, removed: str | None = None):
    """``foreachBatch`` function that upserts each batch's rows into the keyed table.

    With ``keys`` the table is merged in levels as it grows; ``order`` and ``by_batch`` must then be those that it is read with. ``removed``
    is a condition for rows that mark a deleted key. Markers hide older values, and stay as long as there can be any: where the newest batch wins,
    until they are merged with the first batch.
    """
    run = None

    def _write(batch: DataFrame, batch_id: int) -> None:
        nonlocal run
        spark = batch.sparkSession
        if run is None:
            last = last_number(spark, out_dir, "run=")
            run = 0 if last is None else last + 1
        rows, run_dir = transform(batch, batch_id) if transform else batch, os.path.join(out_dir, f"run={run:06d}")
        (rows.withColumn(RUN_COL, F.lit(run).cast("bigint")).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(batch_folder(run_dir, batch_id)))
        if keys:
            _merge(spark, run_dir, batch_id, keys, _rank(order, by_batch), removed if by_batch else None)
    return _write


def stored_rows(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows of an upsert table before the newest of each key is chosen."""
    runs = [os.path.join(out_dir, f"run={run}") for run in entries(spark, out_dir, "run=")]
    folders = [folder for run in runs for folder in _live_folders(spark, run)]
    schema = f"{schema}, {RUN_COL} BIGINT, {BATCH_COL} BIGINT"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_upserted(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str,
                  order: Sequence[str] = (), by_batch: bool = True) -> DataFrame:
    """Current state of an upsert table: per key, the row of the newest batch (ties inside a
    batch broken by ``order``), or with ``by_batch=False`` the row largest along ``order``
    whichever batch wrote it (for sources that may redeliver older records later)."""
    return _newest(stored_rows(spark, out_dir, schema), keys, _rank(order, by_batch)).drop(RUN_COL, BATCH_COL)


def upsert_batch(target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Batch form of the upsert: the latest row per key over old and new rows."""
    both = target.unionByName(updates, allowMissingColumns=True)
    values = [c for c in both.columns if c not in keys]
    latest = both.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def hash_rows(df: DataFrame, key: str, field_cols: Sequence[str], value_col: str, sep: str = "_") -> DataFrame:
    """Rows of a hash store (key, field, value): the field joins ``field_cols`` with ``sep``
    and the value is text, as a Redis ``HSET`` would store them."""
    return df.select(F.lit(key).alias("key"), F.concat_ws(sep, *[F.col(c) for c in field_cols]).alias("field"),
                     F.col(value_col).cast("string").alias("value"))
