"""Sensor-reading jobs: alert routing, event-time window averages and maxima, sessions,
count windows, a seeded sample and the delimited export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.ranking import sample_n
from logweave.operators.scan import running_count, session_starts
from logweave.operators.udf import WeightedMeanAccumulator, aggregate_custom
from logweave.operators.windows import with_tumbling
from logweave.session import new_run_dir
from logweave.sinks.files import create_delimited_table, write_delimited, write_routed
from logweave.sources.tables import load_table
from logweave.schemas import SENSOR_READINGS

SENSOR_ALERT_SPLIT_SQL = """
SELECT sensor_id, time_s, temperature,
       CASE WHEN temperature IS NULL THEN 'unknown' WHEN temperature <= 39.0 THEN 'normal' ELSE 'alert' END AS route
FROM sensor_readings
"""

SENSOR_WINDOW_AVERAGE_SQL = """
SELECT sensor_id, (time_s // 3) * 3000 AS window_start_ms, (time_s // 3) * 3000 + 3000 AS window_end_ms,
       avg(temperature) AS avg_temp, count(temperature) AS readings
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY 1, 2, 3
"""

WINDOW_MAX_TEMPERATURE_SQL = """
SELECT (time_s // 5) * 5000 AS window_start_ms, (time_s // 5) * 5000 + 5000 AS window_end_ms,
       max(temperature) AS max_temp
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY 1, 2
"""

SENSOR_SESSIONS_SQL = """
WITH r AS (
  SELECT sensor_id, time_s, temperature,
         lag(time_s) OVER (PARTITION BY sensor_id ORDER BY time_s) AS prev
  FROM sensor_readings
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR time_s - prev >= 5 THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY time_s ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT sensor_id, min(time_s) AS session_start_s, max(time_s) + 5 AS session_end_s,
       count(*) AS readings, sum(temperature) AS temp_sum
FROM s GROUP BY sensor_id, sid
"""

SENSOR_COUNT_WINDOWS_SQL = """
WITH r AS (
  SELECT sensor_id, time_s, temperature,
         row_number() OVER (PARTITION BY sensor_id ORDER BY time_s, temperature NULLS FIRST, name,
                            location NULLS FIRST) AS rn
  FROM sensor_readings
)
SELECT sensor_id, (rn - 1) // 5 + 1 AS group_no, max(time_s) AS last_time_s, sum(temperature) AS temp_sum
FROM r GROUP BY 1, 2 HAVING count(*) = 5
"""

DELIMITED_TABLE_EXPORT_SQL = "SELECT sensor_id, temperature, name, time_s, location FROM sensor_readings"

ALERT_LIMIT = 39.0

# Column comments of the exported sensor table.
SENSOR_COMMENTS = {
    "sensor_id": "sensor id", "temperature": "degrees, empty when missing", "name": "sensor name",
    "time_s": "event time, epoch seconds", "location": "location, empty when missing",
}


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "sensor_readings")


def split_by_threshold(df: DataFrame, col: str, limit: float = ALERT_LIMIT) -> DataFrame:
    """Route 'normal' at or below ``limit``, 'alert' above it, 'unknown' when missing."""
    route = (F.when(F.col(col).isNull(), "unknown").when(F.col(col) <= limit, "normal").otherwise("alert"))
    return df.withColumn("route", route)


def sensor_alert_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings routed to a normal output and an alert side output, each its own folder."""
    routed = split_by_threshold(readings(spark, base_dir).select("sensor_id", "time_s", "temperature"),
                                "temperature")
    out = out_dir or os.path.join(new_run_dir(spark, "sensor_routes"), "routes")
    write_routed(routed, out, "route")
    return spark.read.parquet(out).select("sensor_id", "time_s", "temperature", "route")


def _ms(df: DataFrame) -> DataFrame:
    return df.withColumn("t_ms", F.col("time_s") * F.lit(1000))


def sensor_window_average(spark: SparkSession, base_dir: str, size_ms: int = 3000) -> DataFrame:
    """Mean of non-null temperatures per sensor and 3-second event-time window."""
    r = _ms(readings(spark, base_dir).where(F.col("temperature").isNotNull()))
    w = with_tumbling(r, "t_ms", size_ms)
    return (w.groupBy("sensor_id", "window_start_ms", "window_end_ms")
            .agg(F.avg("temperature").alias("avg_temp"), F.count("temperature").alias("readings")))


def window_max_temperature(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    r = _ms(readings(spark, base_dir).where(F.col("temperature").isNotNull()))
    w = with_tumbling(r, "t_ms", size_ms)
    return w.groupBy("window_start_ms", "window_end_ms").agg(F.max("temperature").alias("max_temp"))


def sensor_sessions(spark: SparkSession, base_dir: str, gap_s: int = 5) -> DataFrame:
    """Sessions per sensor: a reading less than ``gap_s`` after the previous one joins the
    session; the session ends ``gap_s`` after its last reading."""
    r = readings(spark, base_dir).select("sensor_id", "time_s", "temperature")
    s = session_starts(r, ["sensor_id"], ["time_s"], "time_s", gap_s, "session_start_s", chunk_size=3600)
    return (s.groupBy("sensor_id", "session_start_s")
            .agg((F.max("time_s") + F.lit(gap_s)).alias("session_end_s"),
                 F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temp_sum")))


def count_windows(df: DataFrame, keys, order, value: str, time_col: str, n: int = 5,
                  chunk_size: int = 3600) -> DataFrame:
    """Sum of ``value`` over every ``n`` consecutive rows per key; an unfinished last group
    is never emitted. Row positions come from a chunked running count."""
    pos = running_count(df, keys, order, "__pos", chunk_size)
    grouped = pos.withColumn("group_no", ((F.col("__pos") - 1) / F.lit(n)).cast("bigint") + 1)
    return (grouped.groupBy(*keys, "group_no")
            .agg(F.count(F.lit(1)).alias("__n"), F.max(time_col).alias("last_time_s"),
                 F.sum(value).alias("temp_sum"))
            .where(F.col("__n") == n).drop("__n"))


def sensor_count_windows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    r = readings(spark, base_dir)
    order = ["time_s", F.col("temperature").asc_nulls_first(), "name", F.col("location").asc_nulls_first()]
    return count_windows(r, ["sensor_id"], order, "temperature", "time_s", n).select(
        "sensor_id", "group_no", "last_time_s", "temp_sum")


SENSOR_TIME_WEIGHTED_AVERAGE_SQL = """
WITH s AS (
  SELECT sensor_id, CAST(make_timestamp(time_s * 1000000) AS DATE) AS day, time_s, avg(DISTINCT temperature) AS t
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
), h AS (
  SELECT *, lead(time_s) OVER (PARTITION BY sensor_id, day ORDER BY time_s) - time_s AS held FROM s
)
SELECT sensor_id, day, CAST(sum(held) AS BIGINT) AS held_s, sum(t * held) / sum(held) AS avg_temp
FROM h WHERE held IS NOT NULL GROUP BY 1, 2
"""


def sensor_time_weighted_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor and UTC day, each reading weighted by the seconds until the sensor's next
    one of that day. Readings of one second count as one, so a sensor's day has at most 86,400."""
    day = F.to_date(F.timestamp_seconds("time_s")).alias("day")
    seconds = (readings(spark, base_dir).where(F.col("temperature").isNotNull())
               .select("sensor_id", day, "time_s", "temperature").distinct()
               .groupBy("sensor_id", "day", "time_s").agg(F.avg("temperature").alias("temperature")))
    following = F.lead("time_s").over(Window.partitionBy("sensor_id", "day").orderBy("time_s"))
    held = seconds.withColumn("held_s", following - F.col("time_s")).where(F.col("held_s").isNotNull())
    means = aggregate_custom(held, ["sensor_id", "day"], ["temperature", "held_s"], WeightedMeanAccumulator(), "held")
    return means.select("sensor_id", "day", F.col("held.weight").cast("bigint").alias("held_s"),
                        F.col("held.mean").alias("avg_temp"))


def sample_sensor_rows(spark: SparkSession, base_dir: str, n: int = 2, seed: int = 10) -> DataFrame:
    """Exactly ``n`` readings drawn without replacement, repeatable for ``seed``."""
    r = readings(spark, base_dir)
    return sample_n(r, n, seed, r.columns)


def delimited_table_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           table: str = "sensor_readings_export") -> DataFrame:
    """Export every reading as headerless comma-separated text in a catalog table with
    column comments, replacing the previous export; returns the export read back."""
    r = readings(spark, base_dir)
    out = out_dir or os.path.join(new_run_dir(spark, "sensor_export"), "csv")
    create_delimited_table(r, table, out, SENSOR_COMMENTS)
    return read_delimited_export(spark, out)


def export_readings(df: DataFrame, path: str) -> None:
    write_delimited(df, path)


def read_delimited_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the table's schema: an empty unquoted field is null (the
    parser reports it as a character that never occurs in text) and a quoted "" is ''."""
    return (spark.read.schema(SENSOR_READINGS).option("sep", ",").option("header", "false")
            .option("nullValue", "\u0000").option("emptyValue", "").csv(path))
