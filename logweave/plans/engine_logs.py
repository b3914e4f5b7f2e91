"""Job-run figures from Spark's own event logs: run time, CPU, GC, spill, memory and
shuffle per stage, read as JSON lines and aggregated like any other table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.scan import previous_value, running_aggregate
from logweave.sources.tables import load_table

APPLICATION_UTILIZATION_SQL = """
WITH e AS (SELECT file_name AS app_id, CASE WHEN json_valid(line) THEN line END AS e FROM file_lines WHERE folder = 'event_logs'),
t AS (SELECT app_id, CAST(json_extract_string(e, '$."Task Info"."Launch Time"') AS BIGINT) AS a,
             CAST(json_extract_string(e, '$."Task Info"."Finish Time"') AS BIGINT) AS b
      FROM e WHERE json_extract_string(e, '$.Event') LIKE '%TaskEnd'),
k AS (SELECT *, max(b) OVER (PARTITION BY app_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM t WHERE b > a),
c AS (SELECT app_id, moment, sum(sum(d)) OVER (PARTITION BY app_id ORDER BY moment) AS running
      FROM (SELECT app_id, a AS moment, 1 AS d FROM k UNION ALL SELECT app_id, b, -1 FROM k) GROUP BY 1, 2)
SELECT app_id, count(*) AS tasks, min(a) AS started_ms, max(b) AS ended_ms,
       sum(greatest(0, b - greatest(a, coalesce(reached, a)))) AS busy_ms, sum(b - a) AS task_ms,
       (SELECT max(running) FROM c WHERE c.app_id = k.app_id) AS peak_tasks
FROM k GROUP BY app_id
"""

# The event-log fields the summary needs (Spark's JSON listener format).
TASK_END_SCHEMA = """
`Event` STRING, `Stage ID` INT, `Stage Attempt ID` INT,
`Task Info` STRUCT<`Task ID`: BIGINT, `Launch Time`: BIGINT, `Finish Time`: BIGINT, `Failed`: BOOLEAN>,
`Task Metrics` STRUCT<
  `Executor Run Time`: BIGINT, `Executor CPU Time`: BIGINT, `JVM GC Time`: BIGINT,
  `Memory Bytes Spilled`: BIGINT, `Disk Bytes Spilled`: BIGINT, `Peak Execution Memory`: BIGINT,
  `Input Metrics`: STRUCT<`Bytes Read`: BIGINT, `Records Read`: BIGINT>,
  `Shuffle Read Metrics`: STRUCT<`Remote Bytes Read`: BIGINT, `Local Bytes Read`: BIGINT, `Total Records Read`: BIGINT>,
  `Shuffle Write Metrics`: STRUCT<`Shuffle Bytes Written`: BIGINT, `Shuffle Records Written`: BIGINT>>
"""


def read_event_logs(spark: SparkSession, event_log_dir: str, file_glob: str = "*") -> DataFrame:
    """``(app, line)`` of uncompressed event logs, single-file or rolling (one folder per application)."""
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob).text(event_log_dir)
            .select(F.col("_metadata.file_name").alias("app"), F.col("value").alias("line")))


def summarize_tasks(lines: DataFrame) -> DataFrame:
    """Per (application, stage, attempt): tasks, failed tasks, wall span, run and CPU time, GC time, spill,
    peak memory, input and shuffle volumes. ``lines`` has the ``app`` and one JSON event per ``line``;
    lines cut off or of other events are left out, missing figures count as unknown."""
    ev = (lines.where(F.col("line").contains("SparkListenerTaskEnd"))
          .select("app", F.from_json("line", TASK_END_SCHEMA).alias("e")).select("app", "e.*")
          .where((F.col("Event") == "SparkListenerTaskEnd") & F.col("`Stage ID`").isNotNull()))
    m, i = F.col("`Task Metrics`"), F.col("`Task Info`")
    return (ev.groupBy("app", F.col("`Stage ID`").alias("stage_id"), F.col("`Stage Attempt ID`").alias("attempt"))
            .agg(F.count(F.lit(1)).alias("tasks"),
                 F.count(F.when(i["Failed"], 1)).alias("failed_tasks"),
                 (F.max(i["Finish Time"]) - F.min(i["Launch Time"])).alias("span_ms"),
                 F.sum(m["Executor Run Time"]).alias("run_ms"),
                 (F.sum(m["Executor CPU Time"]) / F.lit(1_000_000)).cast("bigint").alias("cpu_ms"),
                 F.sum(m["JVM GC Time"]).alias("gc_ms"),
                 F.sum(m["Memory Bytes Spilled"]).alias("memory_spill_bytes"),
                 F.sum(m["Disk Bytes Spilled"]).alias("disk_spill_bytes"),
                 F.max(m["Peak Execution Memory"]).alias("peak_memory_bytes"),
                 F.sum(m["Input Metrics"]["Bytes Read"]).alias("input_bytes"),
                 F.sum(m["Input Metrics"]["Records Read"]).alias("input_records"),
                 F.sum(m["Shuffle Read Metrics"]["Remote Bytes Read"] + m["Shuffle Read Metrics"]["Local Bytes Read"]).alias("shuffle_read_bytes"),
                 F.sum(m["Shuffle Write Metrics"]["Shuffle Bytes Written"]).alias("shuffle_write_bytes")))


def task_metrics_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures per stage of all stored job runs."""
    logs = load_table(spark, base_dir, "file_lines").where(F.col("folder") == "event_logs")
    return summarize_tasks(logs.select(F.col("file_name").alias("app"), "line"))


def utilization(lines: DataFrame) -> DataFrame:
    """Per application (``app``): its tasks, when the first began and the last ended, the time with any task running, the summed time of
    all tasks, and most tasks at once. ``lines`` is as for :func:`summarize_tasks`; tasks without a positive running time are left out.

    Launches and finishes are summed per millisecond and then scanned in order, in chunks of a minute, so a long run is no single task.
    """
    info = F.col("e.`Task Info`")
    tasks = (lines.where(F.col("line").contains("TaskEnd")).select("app", F.from_json("line", TASK_END_SCHEMA).alias("e"))
             .where(F.col("e.Event").endswith("TaskEnd"))
             .select("app", info["Launch Time"].alias("launch"), info["Finish Time"].alias("finish")).where("finish > launch"))
    moments = (tasks.selectExpr("app", "inline(array(struct(launch AS at, 1L AS change, 1L AS tasks, finish - launch AS ms),"
                                       " struct(finish AS at, -1L AS change, 0L AS tasks, 0L AS ms)))")
               .groupBy("app", "at").agg(*[F.sum(c).alias(c) for c in ("change", "tasks", "ms")]))
    scanned = running_aggregate(previous_value(moments, ["app"], ["at"], "at", "before"), ["app"], ["at"], "change", "running")
    busy = F.when(F.col("running") - F.col("change") > 0, F.col("at") - F.col("before")).otherwise(0)
    return scanned.groupBy("app").agg(
        F.sum("tasks").alias("tasks"), F.min("at").alias("started_ms"), F.max("at").alias("ended_ms"),
        F.sum(busy).alias("busy_ms"), F.sum("ms").alias("task_ms"), F.max("running").alias("peak_tasks"))


def application_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each stored application run used its cluster."""
    logs = load_table(spark, base_dir, "file_lines").where(F.col("folder") == "event_logs")
    return utilization(logs.select(F.col("file_name").alias("app"), "line")).withColumnRenamed("app", "app_id")
