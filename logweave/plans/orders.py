"""Order-line jobs: a join of two tables that are stored partitioned by the join key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import new_run_dir
from logweave.sinks.bucketed import read_bucketed, store_bucketed
from logweave.sources.tables import table_path, use_utc

COPARTITIONED_JOIN_SQL = """
SELECT o.o_orderkey, o.o_custkey, l.l_linenumber, l.l_extendedprice,
       sum(l.l_extendedprice) OVER (PARTITION BY o.o_orderkey) AS order_revenue
FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey
"""


def store_orders(spark: SparkSession, base_dir: str, folder: str, buckets: int) -> None:
    """Store orders and their lines below ``folder``, both in buckets of the order key."""
    use_utc(spark)
    orders = spark.read.parquet(table_path(base_dir, "orders")).select("o_orderkey", "o_custkey")
    lines = (spark.read.parquet(table_path(base_dir, "lineitem"))
             .select(F.col("l_orderkey").alias("o_orderkey"), "l_linenumber", "l_extendedprice"))
    store_bucketed(orders, os.path.join(folder, "orders"), "o_orderkey", buckets)
    store_bucketed(lines, os.path.join(folder, "lines"), "o_orderkey", buckets)


def join_stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their order and its revenue. Equal buckets meet in one task, so neither
    the join nor the sum per order moves a row, however often the stored tables are joined."""
    orders, lines = (read_bucketed(spark, os.path.join(folder, name)) for name in ("orders", "lines"))
    lines = lines.withColumn("order_revenue", F.sum("l_extendedprice").over(Window.partitionBy("o_orderkey")))
    return (orders.hint("merge").join(lines, "o_orderkey")
            .select("o_orderkey", "o_custkey", "l_linenumber", "l_extendedprice", "order_revenue"))


def copartitioned_join(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Order lines joined to their orders, with each order's revenue, from tables stored for that join."""
    folder = new_run_dir(spark, "orders")
    store_orders(spark, base_dir, folder, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return join_stored_orders(spark, folder)
