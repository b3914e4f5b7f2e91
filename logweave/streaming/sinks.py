"""Replay-safe micro-batch sinks.

Each micro-batch is written into its own ``batch=<id>`` folder with overwrite, so a batch
that is re-run after a failure (same id, same input, from the checkpoint) replaces its
earlier attempt instead of adding to it. Readers see the union of all batch folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame


def batch_folder(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"batch={batch_id:012d}")


def idempotent_append(out_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                      partition_by: list[str] | None = None):
    """A ``foreachBatch`` function appending each batch's result exactly once."""
    def _write(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch, batch_id) if transform else batch
        w = result.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(batch_folder(out_dir, batch_id))
    return _write


def read_batches(spark, out_dir: str, schema) -> DataFrame:
    """All published batches of an ``idempotent_append`` sink."""
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(out_dir))
