"""The access stream as files: one series of rolled text files for each business line."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import norm_key
from logweave.plans.access_common import COPY_WAIT, WHOLE_RECORD_BYTES, access_replay, arrival_disorder_ms, first_deliveries
from logweave.session import new_run_dir
from logweave.sinks.archive import Rolling, archive_writer, finish_archive, read_manifest
from logweave.streaming.runner import run_available


def archive_lines(records: DataFrame) -> DataFrame:
    """Access records as lines of id and url; those without a business line go to ``-``."""
    biz = norm_key("biz")
    return records.select(F.when(biz != "", biz).otherwise("-").alias("route"), "arrival_ts", F.col("log_id").alias("line_id"),
                          F.concat(F.col("log_id").cast("string"), F.lit("\t"), F.coalesce("url", F.lit(""))).alias("line"))


def start_access_archive(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, wait: str = COPY_WAIT,
                         rolling: Rolling = Rolling(), delay_ms: int = 0):
    """Archive the access stream, each record once. ``delay_ms`` is how far records may arrive out of order."""
    w = (first_deliveries(stream, "biz", "url", wait=wait).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(archive_writer(out_dir, archive_lines, rolling, delay_ms)))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def access_archive_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the stored access log and list the files: number per business line, first and last arrival, records and bytes."""
    run = new_run_dir(spark, "access_archive")
    out = os.path.join(run, "out")
    stream, wait = access_replay(spark, base_dir, WHOLE_RECORD_BYTES)
    behind = arrival_disorder_ms(spark, base_dir)
    run_available(lambda: start_access_archive(stream, out, os.path.join(run, "checkpoint"), wait=wait, delay_ms=behind))
    finish_archive(spark, out)
    return read_manifest(spark, out).withColumnRenamed("route", "biz")
