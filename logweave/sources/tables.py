"""Readers for the stored Parquet tables, batch and streaming.

Each table is one Parquet file (or folder) named ``<table>.parquet`` under a base folder.
Readers always pass the table's explicit schema, so column pruning and filter pushdown
reach the scan and nothing is inferred at run time.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from logweave.schemas import TABLES
from logweave.streaming.fs import size_of


def use_utc(spark: SparkSession) -> None:
    """Days, hours and report keys of every job are UTC; rendering a timestamp as a date or
    text follows the session time zone, so the readers pin it to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of a stored table with its declared schema (session time zone UTC)."""
    use_utc(spark)
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


#: Files of a stored table that a replay reads in one micro-batch.
REPLAY_FILES = 64


def files_per_batch(table: DataFrame, max_bytes: int | None = None) -> int | None:
    """Rate limit for replaying a stored table; None where all its files fit in one micro-batch. With ``max_bytes``, files of average size
    come to no more than that in a micro-batch, but to one file at least."""
    files = table.inputFiles()
    most = REPLAY_FILES
    if max_bytes and len(files) > 1:
        folders = sorted({unquote(os.path.dirname(f)) for f in files})
        most = max(1, min(most, max_bytes * len(files) // max(1, size_of(table.sparkSession, folders))))
    return most if len(files) > most else None


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as an unbounded file stream.

    A table stored as a folder streams its files in arrival order; a table stored as a
    single file is picked out of its base folder by name, so the stream carries only it.
    """
    use_utc(spark)
    schema = TABLES[name]
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
