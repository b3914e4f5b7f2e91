"""Event-time window jobs as streams: tumbling and sliding sums, window means and maxima,
sliding region counts, hourly unique visitors, sensor sessions and the late-row side
output. Each ``(spark, base_dir)`` function replays a stored table through the stream job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import norm_key, norm_upper
from logweave.operators.scan import running_aggregate
from logweave.operators.windows import window_start, with_sliding, with_tumbling
from logweave.plans.access_common import COPY_WAIT, access_replay, first_deliveries
from logweave.session import new_run_dir
from logweave.sources.tables import files_per_batch, load_table, stream_table
from logweave.streaming.runner import run_available
from logweave.streaming.sinks import read_batches
from logweave.streaming.windows import run_windowed, s_ts, start_incremental


def _incremental(spark: SparkSession, base_dir: str, table: str, label: str, partial, partial_schema: str,
                 columns: list[str], dedup: bool = False):
    run = new_run_dir(spark, label)
    out, ck = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    if dedup:
        stream, wait = access_replay(spark, base_dir)
        stream = first_deliveries(stream, *columns, wait=wait)
    else:
        stream = stream_table(spark, base_dir, table, files_per_batch(load_table(spark, base_dir, table))).select(*columns)
    run_available(lambda: start_incremental(stream, partial, out, ck))
    return read_batches(spark, out, partial_schema)


# ---------------------------------------------------------------- access windows

def _domain_window_partials(size_ms: int, slide_ms: int | None = None):
    def partial(batch: DataFrame) -> DataFrame:
        r = batch.select(norm_key("domain").alias("domain"), "event_ms", "traffic")
        w = with_sliding(r, "event_ms", size_ms, slide_ms) if slide_ms else with_tumbling(r, "event_ms", size_ms)
        return (w.groupBy("domain", "window_start_ms", "window_end_ms")
                .agg(F.count(F.lit(1)).alias("records"), F.sum("traffic").alias("traffic")))
    return partial


def _merge_domain_windows(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("domain", "window_start_ms", "window_end_ms")
            .agg(F.sum("records").alias("records"), F.sum("traffic").alias("traffic")))


DOMAIN_WINDOW_SCHEMA = "domain STRING, window_start_ms BIGINT, window_end_ms BIGINT, records BIGINT, traffic BIGINT"


def tumbling_traffic_sum(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """Traffic per domain and 5-second window over the access stream (late records too)."""
    parts = _incremental(spark, base_dir, "access_log", "tumbling", _domain_window_partials(size_ms),
                         DOMAIN_WINDOW_SCHEMA, ["event_ms", "domain", "traffic"], dedup=True)
    return _merge_domain_windows(parts)


def sliding_traffic_sum(spark: SparkSession, base_dir: str, size_ms: int = 6000, slide_ms: int = 2000) -> DataFrame:
    parts = _incremental(spark, base_dir, "access_log", "sliding", _domain_window_partials(size_ms, slide_ms),
                         DOMAIN_WINDOW_SCHEMA, ["event_ms", "domain", "traffic"], dedup=True)
    return _merge_domain_windows(parts)


def province_sliding_views(spark: SparkSession, base_dir: str, size_ms: int = 3_600_000,
                           slide_ms: int = 600_000) -> DataFrame:
    """Sliding one-hour access counts per province over the access stream."""
    def partial(batch: DataFrame) -> DataFrame:
        r = batch.where(F.col("province").isNotNull()).select("event_ms", norm_upper("province").alias("province"))
        return (with_sliding(r, "event_ms", size_ms, slide_ms).groupBy("window_end_ms", "province")
                .agg(F.count(F.lit(1)).alias("cnt")))
    parts = _incremental(spark, base_dir, "access_log", "province_views", partial,
                         "window_end_ms BIGINT, province STRING, cnt BIGINT", ["event_ms", "province"], dedup=True)
    return parts.groupBy("window_end_ms", "province").agg(F.sum("cnt").alias("cnt"))


def hourly_visitors(batch: DataFrame, size_ms: int = 3_600_000) -> DataFrame:
    """Each visitor once per window; a null visitor keeps windows of anonymous visits."""
    return batch.select((window_start("event_ms", size_ms) + F.lit(size_ms)).alias("window_end_ms"), "user_id").distinct()


def unique_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct visitors per hour window. Each micro-batch writes its distinct (window, visitor)
    pairs, which are merged and counted when read: late visitors count, and the stream keeps no
    visitor in state."""
    pairs = _incremental(spark, base_dir, "access_log", "unique_visitors", hourly_visitors,
                         "window_end_ms BIGINT, user_id STRING", ["event_ms", "user_id"]).distinct()
    return pairs.groupBy("window_end_ms").agg(F.count("user_id").alias("uv"))


# ---------------------------------------------------------------- sensor windows

def sensor_window_average(spark: SparkSession, base_dir: str, size_ms: int = 3000) -> DataFrame:
    """Mean temperature per sensor and 3-second window over the sensor stream. Partial sums
    and counts per micro-batch merge exactly, so readings that arrive after the window was
    first published (later than the 10-second wait) still count."""
    def partial(batch: DataFrame) -> DataFrame:
        r = batch.where(F.col("temperature").isNotNull()).withColumn("t_ms", F.col("time_s") * 1000)
        return (with_tumbling(r, "t_ms", size_ms).groupBy("sensor_id", "window_start_ms", "window_end_ms")
                .agg(F.sum("temperature").alias("s"), F.count("temperature").alias("n")))
    parts = _incremental(spark, base_dir, "sensor_readings", "sensor_avg", partial,
                         "sensor_id STRING, window_start_ms BIGINT, window_end_ms BIGINT, s DOUBLE, n BIGINT",
                         ["sensor_id", "time_s", "temperature"])
    merged = parts.groupBy("sensor_id", "window_start_ms", "window_end_ms").agg(
        F.sum("s").alias("s"), F.sum("n").alias("readings"))
    return merged.select("sensor_id", "window_start_ms", "window_end_ms",
                         (F.col("s") / F.col("readings")).alias("avg_temp"), "readings")


def window_max_temperature(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    def partial(batch: DataFrame) -> DataFrame:
        r = batch.where(F.col("temperature").isNotNull()).withColumn("t_ms", F.col("time_s") * 1000)
        return (with_tumbling(r, "t_ms", size_ms).groupBy("window_start_ms", "window_end_ms")
                .agg(F.max("temperature").alias("max_temp")))
    parts = _incremental(spark, base_dir, "sensor_readings", "sensor_max", partial,
                         "window_start_ms BIGINT, window_end_ms BIGINT, max_temp DOUBLE", ["time_s", "temperature"])
    return parts.groupBy("window_start_ms", "window_end_ms").agg(F.max("max_temp").alias("max_temp"))


def sensor_sessions(spark: SparkSession, base_dir: str, gap_s: int = 5, delay: str = "30 minutes") -> DataFrame:
    """Sessions per sensor on the stream with ``session_window``: a reading less than
    ``gap_s`` after the session's latest reading extends it; a session is published when
    the watermark passes its end. Spark merges sessions whose bounds touch, so the window
    gap is one millisecond short of ``gap_s``: readings exactly ``gap_s`` apart start a new
    session. The reported end is the last reading plus ``gap_s``."""
    gap = f"{gap_s * 1000 - 1} milliseconds"
    return run_windowed(
        spark, base_dir, "sensor_readings", "sensor_sessions",
        "sensor_id STRING, session_start_s BIGINT, session_end_s BIGINT, readings BIGINT, temp_sum DOUBLE",
        ts_col="event_ts", marker_col="time_s", with_ts=s_ts("time_s"), unit="s", delay=delay,
        group_cols=["sensor_id", F.session_window("event_ts", gap).alias("w")],
        aggs=[F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temp_sum"),
              F.max("time_s").alias("last_s")],
        select_cols=["sensor_id", F.unix_seconds(F.col("w.start")).alias("session_start_s"),
                     (F.col("last_s") + F.lit(gap_s)).alias("session_end_s"), "readings", "temp_sum"],
        row_filter=F.col("sensor_id").isNotNull())


# ---------------------------------------------------------------- late rows

def late_split_writer(out_dir: str, size_ms: int = 5000, chunk_ms: int = 1000):
    """Per micro-batch, in arrival order: a record is late when its window end is at most the
    largest event time of all records that arrived before it, in earlier batches (the stored
    high-water mark) or earlier in this batch. Late records go to the side output; on-time
    records add to the window sums; the batch's new high-water mark is stored with them.
    All three are written under the batch id, so a replayed batch rewrites them."""
    def _write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = F.lit(None).cast("bigint")
        if batch_id > 0:
            hwm = (spark.read.schema("hwm BIGINT, batch_id BIGINT").option("recursiveFileLookup", "true")
                   .option("pathGlobFilter", "*.parquet").parquet(os.path.join(out_dir, "hwm"))
                   .where(F.col("batch_id") < batch_id).agg(F.max("hwm")))
            prior = hwm.scalar()
        r = (batch.select("log_id", "event_ms", "arrival_ts", "traffic", norm_key("domain").alias("domain"))
             .withColumn("arrival_us", F.unix_micros("arrival_ts"))
             .withColumn("window_end_ms", window_start("event_ms", size_ms) + F.lit(size_ms)))
        r = r.persist()  # the scan below reads the batch several times
        seen = running_aggregate(r, [], ["arrival_us", "log_id"], "event_ms", "seen", "max", chunk_ms * 1000,
                                 inclusive=False)
        flagged = (seen.withColumn("seen", F.greatest("seen", prior))
                   .withColumn("late", F.coalesce(F.col("window_end_ms") <= F.col("seen"), F.lit(False)))
                   .persist())
        try:
            folder = f"batch={batch_id:012d}"
            (flagged.where("late").select("log_id", "event_ms", "domain", "window_end_ms")
             .write.mode("overwrite").parquet(os.path.join(out_dir, "late", folder)))
            (flagged.where(~F.col("late")).groupBy("domain", "window_end_ms")
             .agg(F.count(F.lit(1)).alias("records"), F.sum("traffic").alias("traffic"))
             .write.mode("overwrite").parquet(os.path.join(out_dir, "sums", folder)))
            (flagged.agg(F.greatest(F.max("event_ms"), prior).alias("hwm"))
             .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(os.path.join(out_dir, "hwm", folder)))
        finally:
            flagged.unpersist()
            r.unpersist()
    return _write


def start_late_split(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, wait: str = COPY_WAIT):
    w = (first_deliveries(stream, "event_ms", "domain", "traffic", wait=wait).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(late_split_writer(out_dir)))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()


def _late_run(spark: SparkSession, base_dir: str) -> str:
    run = new_run_dir(spark, "late_split")
    out, ck = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    stream, wait = access_replay(spark, base_dir)
    run_available(lambda: start_late_split(stream, out, ck, wait=wait))
    return out


def late_access_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output of records that arrived after their 5-second window had closed."""
    return read_batches(spark, os.path.join(_late_run(spark, base_dir), "late"),
                        "log_id BIGINT, event_ms BIGINT, domain STRING, window_end_ms BIGINT")


def ontime_window_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window sums per domain from on-time records only; late ones went to the side output."""
    parts = read_batches(spark, os.path.join(_late_run(spark, base_dir), "sums"),
                         "domain STRING, window_end_ms BIGINT, records BIGINT, traffic BIGINT")
    return (parts.groupBy("domain", "window_end_ms")
            .agg(F.sum("records").alias("records"), F.sum("traffic").alias("traffic")))


