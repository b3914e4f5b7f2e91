"""Per-micro-batch stream jobs: counts inside each batch only, SQL run on each batch, and
grouped sums published as a changelog of add and retract rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import norm_key, tokens
from logweave.session import new_run_dir
from logweave.sources.tables import load_table
from logweave.streaming.runner import run_daily
from logweave.streaming.sinks import batch_folder, idempotent_append, read_batches

# The per-batch statement of ``sql_per_batch``: traffic per normalised domain.
DOMAIN_BATCH_SQL = """
SELECT lower(trim(domain)) AS domain, count(*) AS records, sum(traffic) AS traffic
FROM {view} GROUP BY lower(trim(domain))
"""


def _start(df: DataFrame, fn, checkpoint: str, mode: str = "append"):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(fn).trigger(availableNow=True).start())


def batch_word_counts(batch: DataFrame, batch_id: int) -> DataFrame:
    """Word counts of one micro-batch only, tagged with its batch id."""
    words = batch.select(F.explode(tokens("payload", ",")).alias("word"))
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "word", "cnt"))


def batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts within each micro-batch of the words topic, one per day of appended records, not
    carried across batches."""
    run = new_run_dir(spark, "batch_counts")
    out, ck = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    words = load_table(spark, base_dir, "topic_records").where(F.col("topic") == "words").select("record_ts", "payload")
    run_daily(words, "record_ts", run, lambda s: _start(s, idempotent_append(out, batch_word_counts), ck))
    return read_batches(spark, out, "batch_id BIGINT, word STRING, cnt BIGINT")


def sql_on_batch(sql_template: str, view: str = "micro_batch"):
    """``foreachBatch`` transform that runs a SQL statement over the batch as a temp view
    (in the batch's own session, so concurrent queries never see each other's views)."""
    def _run(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.createOrReplaceTempView(view)
        res = batch.sparkSession.sql(sql_template.format(view=view))
        return res.select(F.lit(batch_id).cast("bigint").alias("batch_id"), *res.columns)
    return _run


def sql_per_batch(spark: SparkSession, base_dir: str, sql_template: str = DOMAIN_BATCH_SQL) -> DataFrame:
    """Run a SQL aggregate on each micro-batch of the access stream, one per day of arrival; publish
    each result."""
    run = new_run_dir(spark, "sql_per_batch")
    out, ck = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    access = load_table(spark, base_dir, "access_log")
    run_daily(access, "arrival_ts", run, lambda s: _start(s, idempotent_append(out, sql_on_batch(sql_template)), ck))
    return read_batches(spark, out, "batch_id BIGINT, domain STRING, records BIGINT, traffic BIGINT")


def changelog_writer(out_dir: str, key: str, value: str):
    """``foreachBatch`` function that publishes how each micro-batch changes the sum of ``value`` per
    ``key``: a 'retract' row of the old sum, if there was one, and an 'add' row of the new one. The batch
    is summed first, so a hot key costs one row per task, and added to the sums stored by the
    batch before. Keys whose sum stays the same give no rows."""
    sums_schema = f"`{key}` STRING, old BIGINT, new BIGINT"

    def _write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sums = os.path.join(out_dir, "sums")
        both = batch.groupBy(key).agg(F.lit(None).cast("bigint").alias("old"), F.sum(value).alias("more"))
        if batch_id > 0:
            before = spark.read.schema(sums_schema).parquet(batch_folder(sums, batch_id - 1))
            both = both.unionByName(before.select(key, F.col("new").alias("old"), F.lit(None).cast("bigint").alias("more")))
        (both.groupBy(key).agg(F.max("old").alias("old"), F.sum("more").alias("more"))
         .select(key, "old", (F.coalesce("old", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("new"))
         .write.mode("overwrite").parquet(batch_folder(sums, batch_id)))
        changed = (spark.read.schema(sums_schema).parquet(batch_folder(sums, batch_id))
                   .where(~F.col("old").eqNullSafe(F.col("new"))))
        rows = F.explode(F.array(F.struct(F.lit("retract").alias("op"), F.col("old").alias("value")),
                                 F.struct(F.lit("add").alias("op"), F.col("new").alias("value"))))
        (changed.select(key, rows.alias("c")).where(F.col("c.value").isNotNull())
         .select("c.op", key, "c.value", F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").parquet(batch_folder(os.path.join(out_dir, "changes"), batch_id)))
    return _write


def aggregate_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic sums per normalised domain as add and retract rows, one step per day of arrival."""
    run = new_run_dir(spark, "changelog")
    out, ck = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    access = load_table(spark, base_dir, "access_log").select("arrival_ts", norm_key("domain").alias("domain"), "traffic")
    run_daily(access, "arrival_ts", run, lambda s: _start(s, changelog_writer(out, "domain", "traffic"), ck))
    return read_batches(spark, os.path.join(out, "changes"), "op STRING, domain STRING, value BIGINT, batch_id BIGINT")
