"""Outputs of topic readers that are stored together with the consumed offsets.

Each micro-batch is one commit: a folder with the batch's outputs and, per topic partition, the
next offset to read. It is written under a staging name and published by one rename, so outputs
and offsets appear together or not at all. A batch first drops every record below the stored
offsets. A batch that is delivered again, a restart from the checkpoint and a restart with a new
checkpoint therefore add nothing twice, and no state is kept in the stream. Records of a topic
partition must arrive in offset order, as topics deliver them; copies may follow at any time. One
writer at a time may use an output folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.streaming.fs import last_number, rename

OFFSETS_SCHEMA = "topic STRING, group_id STRING, partition_id INT, next_offset BIGINT"
PARTITION = ["topic", "partition_id"]


def _folder(out_dir: str, number: int) -> str:
    return os.path.join(out_dir, f"commit={number:012d}")


def stored_offsets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Where each topic partition resumes: the offsets of the newest commit, none before the first."""
    last = last_number(spark, out_dir, "commit=")
    if last is None:
        return spark.createDataFrame([], OFFSETS_SCHEMA)
    return spark.read.schema(OFFSETS_SCHEMA).parquet(os.path.join(_folder(out_dir, last), "offsets"))


def unread_records(batch: DataFrame, offsets: DataFrame) -> DataFrame:
    """The batch's records at or past the stored offsets, one row per topic position."""
    return (batch.join(offsets.select(*PARTITION, "next_offset"), PARTITION, "left")
            .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .drop("next_offset").dropDuplicates([*PARTITION, "offset"]))


def commit_writer(out_dir: str, group_id: str, outputs: Callable[[DataFrame], dict[str, DataFrame]]):
    """``foreachBatch`` function that commits the named ``outputs`` of the unread records with their
    offsets. A write that fails raises, so the query fails instead of skipping the batch."""
    def _write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        offsets = stored_offsets(spark, out_dir)
        records = unread_records(batch, offsets).persist()
        try:
            staging = os.path.join(out_dir, f"_staging-{uuid.uuid4().hex}")
            for name, rows in outputs(records).items():
                rows.write.parquet(os.path.join(staging, name))
            read = (records.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("next_offset"))
                    .withColumn("group_id", F.lit(group_id)))
            (offsets.unionByName(read).groupBy("topic", "group_id", "partition_id")
             .agg(F.max("next_offset").alias("next_offset")).coalesce(1)
             .write.parquet(os.path.join(staging, "offsets")))
            last = last_number(spark, out_dir, "commit=")
            rename(spark, staging, _folder(out_dir, 0 if last is None else last + 1))
        finally:
            records.unpersist()
    return _write


def read_committed(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """The output ``name`` of all commits."""
    if last_number(spark, out_dir, "commit=") is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "commit=*", name))
