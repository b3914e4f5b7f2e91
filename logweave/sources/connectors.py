"""Sources backed by Spark's own connectors: catalog tables, JDBC range scans, sockets,
Kafka topics and literal rows or number sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, name: str, partition: dict | None = None) -> DataFrame:
    """Catalog scan with optional partition values (pruned at planning time)."""
    df = spark.table(name)
    for k, v in (partition or {}).items():
        df = df.where(F.col(k) == F.lit(v))
    return df


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int = 10, properties: dict | None = None) -> DataFrame:
    """Parallel JDBC scan: ``column`` is split into ``partitions`` ranges between the
    bounds. Every row is read exactly once; rows outside the bounds fall into the edge
    ranges and rows with a null key into the first one."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded lines from a text socket (``value``), for demos and tests only."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_topic(spark: SparkSession, servers: str, topics: str, start: str = "earliest",
               schema: str | None = None) -> DataFrame:
    """Records of Kafka topics with their positions: topic, partition_id, offset,
    record_ts, record_key and payload (text), or the payload parsed as CSV by ``schema``.
    Offsets are kept by the query's checkpoint; ``start`` applies to a fresh checkpoint."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", start).load())
    out = raw.select("topic", F.col("partition").alias("partition_id"), "offset",
                     F.col("timestamp").alias("record_ts"), F.col("key").cast("string").alias("record_key"),
                     F.col("value").cast("string").alias("payload"))
    if schema:
        out = out.withColumn("record", F.from_csv("payload", schema))
    return out


def from_collection(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A table from literal rows."""
    return spark.createDataFrame(rows, schema)


def number_sequence(spark: SparkSession, start: int, end: int, step: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """A parallel number sequence ``id`` in [start, end)."""
    return spark.range(start, end, step, partitions)
