"""Sinks backed by Spark's own connectors: JDBC tables and Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, batch: int = 10_000, properties: dict | None = None,
               mode: str = "append") -> None:
    """Batched inserts, one connection per partition (at-least-once on task retries)."""
    props = dict(properties or {})
    props["batchsize"] = str(batch)
    df.write.jdbc(url, table, mode=mode, properties=props)


def topic_rows(df: DataFrame, key: str | None, value_cols) -> DataFrame:
    """Kafka's record shape: ``key`` (optional) and ``value`` as CSV text of the columns."""
    value = F.concat_ws(",", *[F.col(c).cast("string") for c in value_cols])
    cols = [value.alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def write_topic(stream: DataFrame, servers: str, topic: str, checkpoint: str):
    """Relay a stream with ``key``/``value`` columns to a Kafka topic."""
    return (stream.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
