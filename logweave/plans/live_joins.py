"""Jobs that join live streams with each other, on keyed state that all of them share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import norm_key, snake_case
from logweave.plans.access_enrich import clean_owners
from logweave.plans.metrics import HDFS_FIELDS, YARN_FIELDS, bean_figures, first_bean
from logweave.session import new_run_dir
from logweave.sources.tables import files_per_batch, load_table, stream_table
from logweave.streaming.ordered import newest_of_each, replay_delay
from logweave.streaming.runner import before_end_marker, data_filter, marked_source, run_bounded
from logweave.streaming.sinks import idempotent_append, read_batches

#: Figures of the status feed by kind of snapshot.
STATUS_FIGURES = {"hdfs": ("PercentUsed", "MissingBlocks"), "yarn": ("AppsRunning", "AppsPending")}

CLUSTER_STATUS_FEED_SQL = """
WITH s AS (
  SELECT snapshot_id, cluster, create_time, kind, TRY_CAST(payload AS JSON) AS doc FROM metric_snapshots WHERE NOT is_deleted
), f AS (
  SELECT *, max(CASE kind WHEN 'hdfs' THEN create_time * 1000000000 + snapshot_id END) OVER w AS h,
         max(CASE kind WHEN 'yarn' THEN create_time * 1000000000 + snapshot_id END) OVER w AS y
  FROM s WINDOW w AS (PARTITION BY cluster ORDER BY create_time, snapshot_id)
)
SELECT f.snapshot_id, f.cluster, f.create_time,
       h.snapshot_id AS hdfs_id, TRY_CAST(json_extract_string(h.doc, '$.beans[0].PercentUsed') AS DOUBLE) AS percent_used,
       TRY_CAST(json_extract_string(h.doc, '$.beans[0].MissingBlocks') AS BIGINT) AS missing_blocks,
       y.snapshot_id AS yarn_id, TRY_CAST(json_extract_string(y.doc, '$.beans[0].AppsRunning') AS INTEGER) AS apps_running,
       TRY_CAST(json_extract_string(y.doc, '$.beans[0].AppsPending') AS INTEGER) AS apps_pending
FROM f LEFT JOIN s h ON h.snapshot_id = f.h % 1000000000 LEFT JOIN s y ON y.snapshot_id = f.y % 1000000000
"""


def _start(result: DataFrame, out_dir: str, checkpoint: str, available_now: bool):
    w = result.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(idempotent_append(out_dir))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()


# ---------------------------------------------------------------- cluster status

STATUS_SCHEMA = "cluster STRING, at BIGINT, event_id BIGINT, hdfs STRING, yarn STRING"


def status_events(snapshots: DataFrame, kind: str, delay: str) -> DataFrame:
    """One kind of the snapshot feed as events, its figures as JSON text with the snapshot's id."""
    fields = [f for f in (*HDFS_FIELDS, *YARN_FIELDS) if f[0] in STATUS_FIGURES[kind]]
    live = (snapshots.withColumn("event_ts", F.timestamp_seconds("create_time")).withWatermark("event_ts", delay)
            .where(data_filter((F.col("kind") == kind) & ~F.col("is_deleted"), "event_ts")).where(before_end_marker("event_ts")))
    return live.withColumn("bean", first_bean(fields)).select("*", *bean_figures(fields)).select(
        "cluster", "event_ts", (F.col("create_time") * 1000).alias("at"), F.lit(0).alias("side"), F.col("snapshot_id").alias("event_id"),
        F.lit(kind).alias("kind"), F.to_json(F.struct("snapshot_id", *(snake_case(f) for f, _ in fields))).alias("payload"))


def start_status_feed(storage: DataFrame, scheduler: DataFrame, out_dir: str, checkpoint: str, delay: str = "10 minutes",
                      available_now: bool = True):
    """Join the live storage and scheduler feeds of all clusters. A snapshot is answered when both feeds are ``delay`` past it."""
    events = status_events(storage, "hdfs", delay).unionByName(status_events(scheduler, "yarn", delay))
    return _start(newest_of_each(events, ["cluster"], ["hdfs", "yarn"]), out_dir, checkpoint, available_now)


def read_status_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Snapshots of either kind with the newest figures of both."""
    rows = read_batches(spark, out_dir, STATUS_SCHEMA)
    hdfs = F.from_json("hdfs", "snapshot_id BIGINT, percent_used DOUBLE, missing_blocks BIGINT")
    yarn = F.from_json("yarn", "snapshot_id BIGINT, apps_running INT, apps_pending INT")
    return rows.withColumn("hdfs", hdfs).withColumn("yarn", yarn).select(
        F.col("event_id").alias("snapshot_id"), "cluster", (F.col("at") / 1000).cast("bigint").alias("create_time"),
        F.col("hdfs.snapshot_id").alias("hdfs_id"), "hdfs.percent_used", "hdfs.missing_blocks",
        F.col("yarn.snapshot_id").alias("yarn_id"), "yarn.apps_running", "yarn.apps_pending")


def cluster_status_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """At every snapshot of either feed, the newest storage and scheduler figures of its cluster."""
    run = new_run_dir(spark, "status_feed")
    out, checkpoint = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    snapshots = load_table(spark, base_dir, "metric_snapshots")
    delay = replay_delay(snapshots, F.col("create_time") * 1000)
    folders, files = [os.path.join(run, kind) for kind in STATUS_FIGURES], files_per_batch(snapshots)
    feeds = [marked_source(spark, stream_table(spark, base_dir, "metric_snapshots", files), folder) for folder in folders]
    run_bounded(spark, lambda: start_status_feed(*feeds, out, checkpoint, delay), snapshots.schema, folders, "create_time",
                unit="s", marker_first=files is None)
    return read_status_feed(spark, out)


# ---------------------------------------------------------------- domain owners

OWNED_SCHEMA = "domain STRING, part INT, at BIGINT, event_id STRING, owner STRING"


def start_owner_enrichment(records: DataFrame, changes: DataFrame, out_dir: str, checkpoint: str, delay: str = "2 hours",
                           parts: int = 16, available_now: bool = True):
    """Give each record of a live access stream the owner of its domain by a second live stream, of owner changes.

    A busy domain's records are dealt over ``parts`` keys, and each change goes to all of them, so no task holds a whole domain. Changes
    are few, and there may be none for weeks: they don't move the watermark, wait for nothing and are never too late. One that arrives
    after its time applies to the records that are still waiting, and to all later ones.
    """
    domain = norm_key("domain")
    accessed = (records.withColumn("event_ts", F.timestamp_millis("event_ms")).withWatermark("event_ts", delay)
                .where(before_end_marker("event_ts")).select(
        domain.alias("domain"), F.pmod(F.xxhash64("log_id"), F.lit(parts)).cast("int").alias("part"), "event_ts",
        F.col("event_ms").alias("at"), F.lit(1).alias("side"), F.col("log_id").cast("string").alias("event_id"),
        F.lit("record").alias("kind"), F.lit("").alias("payload")))
    changed = clean_owners(changes).select(
        "domain", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(None).cast("timestamp").alias("event_ts"),
        F.col("updated_ms").alias("at"), F.lit(0).alias("side"), F.col("owner_id").alias("event_id"),
        F.lit("owner").alias("kind"), F.col("owner_id").alias("payload"))
    # of changes at one time the smaller owner comes last, and stays
    owned = newest_of_each(accessed.unionByName(changed), ["domain", "part"], ["owner"], answered="record", descending=["event_id"])
    return _start(owned, out_dir, checkpoint, available_now)


def read_owned_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """``log_id``, ``event_ms``, ``domain`` and ``owner_id``, null before the domain's first owner."""
    return read_batches(spark, out_dir, OWNED_SCHEMA).select(
        F.col("event_id").cast("bigint").alias("log_id"), F.col("at").alias("event_ms"), "domain", F.col("owner").alias("owner_id"))
