"""Cluster metric snapshots: flatten stored JSON responses into typed rows, daily storage
figures, as-of lookups for hour marks and range listings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import snake_case
from logweave.operators.scan import with_index
from logweave.session import new_run_dir
from logweave.sources.tables import load_table

# Storage metrics of the first bean of an hdfs response, in order, with their types.
HDFS_FIELDS = [
    ("Total", "bigint"), ("DfsUsed", "bigint"), ("PercentUsed", "double"), ("Free", "bigint"),
    ("NonDfsUsedSpace", "bigint"), ("TotalFiles", "bigint"), ("TotalBlocks", "bigint"),
    ("MissingBlocks", "bigint"), ("BlockPoolUsedSpace", "bigint"), ("NumLiveDataNodes", "int"),
    ("NumDeadDataNodes", "int"), ("VolumeFailuresTotal", "bigint"),
]

# Scheduler metrics of the first bean of a yarn response, in order, with their types.
YARN_FIELDS = [
    ("NumActiveNMs", "int"), ("NumLostNMs", "int"), ("NumUnhealthyNMs", "int"), ("AppsSubmitted", "int"),
    ("AppsRunning", "int"), ("AppsPending", "int"), ("AppsCompleted", "int"), ("AppsKilled", "int"),
    ("AppsFailed", "int"), ("AllocatedMB", "int"), ("AvailableMB", "int"), ("PendingMB", "int"),
    ("ReservedMB", "int"), ("ActiveUsers", "int"), ("MemHeapUsedM", "double"),
]


def _flatten_sql(kind: str, fields) -> str:
    duck = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}
    cols = ",\n       ".join(
        f"TRY_CAST(json_extract_string(TRY_CAST(payload AS JSON), '$.beans[0].{f}') AS {duck[t]}) AS {snake_case(f)}"
        for f, t in fields)
    return f"""
SELECT snapshot_id, cluster, create_time, is_deleted,
       {cols}
FROM metric_snapshots WHERE kind = '{kind}'
"""


HDFS_SNAPSHOT_FLATTEN_SQL = _flatten_sql("hdfs", HDFS_FIELDS)
YARN_SNAPSHOT_FLATTEN_SQL = _flatten_sql("yarn", YARN_FIELDS)

CLUSTER_STORAGE_DAILY_SQL = f"""
SELECT cluster, CAST(to_timestamp(create_time) AS DATE) AS day, count(*) AS snapshots,
       max(percent_used) AS max_percent_used, max(missing_blocks) AS max_missing_blocks
FROM ({HDFS_SNAPSHOT_FLATTEN_SQL}) WHERE NOT is_deleted GROUP BY 1, 2
"""

STORAGE_FULL_FORECAST_SQL = f"""
WITH s AS (SELECT * FROM ({HDFS_SNAPSHOT_FLATTEN_SQL}) WHERE NOT is_deleted AND dfs_used IS NOT NULL AND free IS NOT NULL),
g AS (SELECT cluster, count(*) AS snapshots, regr_slope(dfs_used, create_time) * 86400 AS growth_per_day,
             arg_max(free, (create_time, snapshot_id)) AS free
      FROM s GROUP BY 1 HAVING count(DISTINCT create_time) > 1)
SELECT *, CASE WHEN growth_per_day >= 1 THEN free / growth_per_day END AS days_left FROM g
"""

SNAPSHOT_AS_OF_HOURS_SQL = """
WITH s AS (SELECT * FROM metric_snapshots WHERE NOT is_deleted),
b AS (SELECT cluster, kind, min(create_time) AS lo, max(create_time) AS hi FROM s GROUP BY 1, 2),
p AS (
  SELECT cluster, kind, unnest(range(CAST(ceil(lo / 3600.0) AS BIGINT) * 3600, hi + 1, 3600)) AS probe_time FROM b
)
SELECT p.cluster, p.kind, p.probe_time,
       (SELECT arg_max(snapshot_id, create_time * 1000000000 + snapshot_id) FROM s
        WHERE s.cluster = p.cluster AND s.kind = p.kind AND s.create_time <= p.probe_time) AS snapshot_id,
       (SELECT max(create_time) FROM s
        WHERE s.cluster = p.cluster AND s.kind = p.kind AND s.create_time <= p.probe_time) AS create_time
FROM p
"""

SNAPSHOTS_IN_RANGE_SQL = """
SELECT row_number() OVER (ORDER BY create_time, snapshot_id) AS pos, snapshot_id, cluster, kind, create_time
FROM metric_snapshots WHERE NOT is_deleted AND create_time BETWEEN 1772496000 AND 1772582399
"""


def first_bean(fields):
    """The first bean of a stored response, each of ``fields`` as text."""
    beans = f"beans ARRAY<STRUCT<{', '.join(f'{f}: STRING' for f, _t in fields)}>>"
    return F.get(F.from_json("payload", beans)["beans"], F.lit(0))


def bean_figures(fields) -> list:
    """Typed columns of ``fields`` from the column ``bean``."""
    return [F.col(f"bean.{f}").try_cast(t).alias(snake_case(f)) for f, t in fields]


def flatten_metric_snapshots(snapshots: DataFrame, kind: str, fields) -> DataFrame:
    """Typed metrics from the first bean of each stored JSON response of one kind.

    Each payload is parsed once, with all fields as text, whether they were written as numbers or
    strings; ``try_cast`` then gives the typed value, and a missing field, empty beans or
    unparsable JSON all give null instead of failing the job.
    """
    s = snapshots.where(F.col("kind") == kind).withColumn("bean", first_bean(fields))
    return s.select("snapshot_id", "cluster", "create_time", "is_deleted", *bean_figures(fields))


def _store(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Store flattened rows as a table keyed by snapshot id (clustered by the key)."""
    out = os.path.join(new_run_dir(spark, label), "table")
    df.repartition("snapshot_id").sortWithinPartitions("snapshot_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def hdfs_snapshot_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    flat = flatten_metric_snapshots(load_table(spark, base_dir, "metric_snapshots"), "hdfs", HDFS_FIELDS)
    return _store(spark, flat, "hdfs_metrics")


def yarn_snapshot_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    flat = flatten_metric_snapshots(load_table(spark, base_dir, "metric_snapshots"), "yarn", YARN_FIELDS)
    return _store(spark, flat, "yarn_metrics")


def cluster_storage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    flat = flatten_metric_snapshots(load_table(spark, base_dir, "metric_snapshots"), "hdfs", HDFS_FIELDS)
    live = flat.where(~F.col("is_deleted"))
    return (live.groupBy("cluster", F.to_date(F.timestamp_seconds("create_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("snapshots"), F.max("percent_used").alias("max_percent_used"),
                 F.max("missing_blocks").alias("max_missing_blocks")))


def storage_full_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days until each cluster's storage is full, by the straight line that fits its used bytes best. Null where use doesn't grow."""
    flat = flatten_metric_snapshots(load_table(spark, base_dir, "metric_snapshots"), "hdfs", HDFS_FIELDS)
    growth = (flat.where("NOT is_deleted AND dfs_used IS NOT NULL AND free IS NOT NULL").groupBy("cluster")
              .agg(F.count(F.lit(1)).alias("snapshots"), (F.regr_slope("dfs_used", "create_time") * 86_400).alias("growth_per_day"),
                   F.max_by("free", F.struct("create_time", "snapshot_id")).alias("free"),
                   (F.min("create_time") < F.max("create_time")).alias("spans_time"))
              .where("spans_time").drop("spans_time"))
    return growth.withColumn("days_left", F.when(F.col("growth_per_day") >= 1, F.col("free") / F.col("growth_per_day")))


def snapshot_as_of(snapshots: DataFrame, probes: DataFrame, keys, time_col: str = "create_time",
                   probe_col: str = "probe_time", bucket_s: int = 3600) -> DataFrame:
    """Newest snapshot at or before each probe time, per key (an as-of join).

    Both sides are cut into time buckets. A probe first takes the best snapshot of its own
    bucket at or before it (an equi-join on key and bucket). Otherwise it takes the last
    snapshot of the nearest earlier bucket: per-bucket summaries of both sides (one row per
    key and bucket, small next to the data) are merged and a running maximum carries the
    latest snapshot forward. Ties at one time go to the larger snapshot id.
    """
    from pyspark.sql import Window
    snap = snapshots.withColumn("__b", F.floor(F.col(time_col) / bucket_s).cast("bigint"))
    probe = probes.withColumn("__b", F.floor(F.col(probe_col) / bucket_s).cast("bigint"))
    order = F.struct(F.col(time_col), F.col("snapshot_id"))
    same = (probe.join(snap.select(*keys, "__b", time_col, "snapshot_id"), [*keys, "__b"], "inner")
            .where(F.col(time_col) <= F.col(probe_col))
            .groupBy(*keys, probe_col).agg(F.max(order).alias("__in")))
    last = snap.groupBy(*keys, "__b").agg(F.max(order).alias("__last"))
    probe_buckets = probe.select(*keys, "__b").distinct().withColumn("__last", F.lit(None).cast(last.schema["__last"].dataType))
    merged = last.unionByName(probe_buckets).groupBy(*keys, "__b").agg(F.max("__last").alias("__last"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = merged.select(*keys, "__b", F.max("__last").over(before).alias("__before"))
    res = (probe.join(same, [*keys, probe_col], "left").join(carry, [*keys, "__b"], "left")
           .withColumn("__best", F.coalesce("__in", "__before")))
    return res.select(*keys, probe_col, F.col("__best.snapshot_id").alias("snapshot_id"),
                      F.col(f"__best.{time_col}").alias(time_col))


def hour_probes(live: DataFrame, keys, time_col: str = "create_time", step: int = 3600) -> DataFrame:
    """Every multiple of ``step`` seconds from the first to the last snapshot per key."""
    b = live.groupBy(*keys).agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi"))
    first = (F.ceil(F.col("lo") / F.lit(step)) * F.lit(step)).cast("bigint")
    seq = F.when(first <= F.col("hi"), F.sequence(first, F.col("hi").cast("bigint"), F.lit(step).cast("bigint")))
    return b.select(*keys, F.explode(F.coalesce(seq, F.array().cast("array<bigint>"))).alias("probe_time"))


def snapshot_as_of_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_table(spark, base_dir, "metric_snapshots").where(~F.col("is_deleted"))
    live = s.select("cluster", "kind", "create_time", "snapshot_id")
    probes = hour_probes(live, ["cluster", "kind"])
    return snapshot_as_of(live, probes, ["cluster", "kind"]).select(
        "cluster", "kind", "probe_time", "snapshot_id", "create_time")


def snapshots_between(snapshots: DataFrame, lo: int, hi: int) -> DataFrame:
    live = snapshots.where(~F.col("is_deleted") & F.col("create_time").between(lo, hi))
    return with_index(live.select("snapshot_id", "cluster", "kind", "create_time"),
                      ["create_time", "snapshot_id"], out="pos")


def snapshots_in_range(spark: SparkSession, base_dir: str, lo: int = 1772496000,
                       hi: int = 1772582399) -> DataFrame:
    r = snapshots_between(load_table(spark, base_dir, "metric_snapshots"), lo, hi)
    return r.select("pos", "snapshot_id", "cluster", "kind", "create_time")
