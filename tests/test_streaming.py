"""Stream jobs equal their batch form over several micro-batches, and restarts or replayed
batches change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from logweave.plans import behaviors as B
from logweave.plans.micro_batches import changelog_writer
from logweave.schemas import ACCESS_LOG, BEHAVIORS
from logweave.sinks.keyed import read_upserted, upsert_writer
from logweave.sources.tables import load_table
from logweave.streaming.runner import marked_source, run_available, run_bounded
from logweave.streaming.sinks import read_batches
from logweave.streaming.windows import start_incremental


def _split_table(src: str, dest: str, parts: int) -> None:
    """Copy a stored table into ``parts`` files in its stored (arrival) order."""
    t = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(dest, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_hot_items_stream_equals_batch_over_three_batches(spark, sf, scratch):
    src_dir = os.path.join(scratch, "behaviors")
    _split_table(os.path.join(sf, "behaviors.parquet"), src_dir, 3)
    stream = spark.readStream.schema(BEHAVIORS).option("maxFilesPerTrigger", 1).parquet(src_dir)
    run = os.path.join(scratch, "run")
    os.makedirs(run)
    out, ck = os.path.join(run, "out"), os.path.join(run, "ck")
    src = marked_source(spark, stream, run)
    def start():
        return B.start_hot_items_stream(src, out, ck)

    run_bounded(spark, start, src.schema, run, "event_ts")
    ranked = os.path.join(out, "ranked")
    got = read_batches(spark, ranked, B.HOT_ITEMS_SCHEMA)
    batches = {r[0] for r in got.select(F.input_file_name()).collect()}
    assert len({b.split("batch=")[1][:12] for b in batches}) >= 2
    con = oracle.duck_connection(sf)
    ok, msg = oracle.compare(got, con, B.HOT_ITEMS_TOP3_SQL)
    assert ok, msg
    before = got.count()
    run_available(start)  # restart from the checkpoint: nothing is published twice
    assert read_batches(spark, ranked, B.HOT_ITEMS_SCHEMA).count() == before


def test_actions_of_closed_windows_go_to_the_side_output(spark, scratch):
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    at = lambda minutes: day + dt.timedelta(minutes=minutes)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")

    def deliver(*rows):
        spark.createDataFrame([(u, p, None, b, t) for u, p, b, t in rows], BEHAVIORS).coalesce(1).write.mode("append").parquet(src)
        run_available(lambda: B.start_hot_items_stream(spark.readStream.schema(BEHAVIORS).parquet(src), out, os.path.join(scratch, "ck")))

    deliver(("u", "p1", "pv", at(0)), ("v", "p2", "pv", at(125)))
    deliver(("w", "p3", "PV ", at(5)), ("w", "p4", "pv", at(100)), ("w", "p5", None, at(1)))  # two hours late, and 25 minutes late
    deliver(("x", "p6", "pv", at(600)))
    late = read_batches(spark, os.path.join(out, "late"), BEHAVIORS)
    assert [r.product_id for r in late.collect()] == ["p3"]
    ranked = read_batches(spark, os.path.join(out, "ranked"), B.HOT_ITEMS_SCHEMA).groupBy("product_id").count()
    assert {tuple(r) for r in ranked.collect()} == {("p1", 10), ("p2", 10), ("p4", 10)}


def test_upserts_of_a_new_run_replace_earlier_ones(spark, scratch):
    out = os.path.join(scratch, "out")
    first, second = upsert_writer(out), upsert_writer(out)
    for batch_id, cnt in enumerate([1, 2, 5]):
        first(spark.createDataFrame([("a", cnt)], "word STRING, cnt BIGINT"), batch_id)
    second(spark.createDataFrame([("a", 3)], "word STRING, cnt BIGINT"), 0)
    assert [tuple(r) for r in read_upserted(spark, out, ["word"], "word STRING, cnt BIGINT").collect()] == [("a", 3)]


def test_late_split_over_batches_equals_batch(spark, sf, scratch):
    from logweave.plans import access_windows as AW
    from logweave.plans import stream_windows as W
    src_dir = os.path.join(scratch, "access")
    _split_table(os.path.join(sf, "access_log.parquet"), src_dir, 4)
    stream = spark.readStream.schema(ACCESS_LOG).option("maxFilesPerTrigger", 1).parquet(src_dir)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_available(lambda: W.start_late_split(stream, out, ck))
    late = read_batches(spark, os.path.join(out, "late"),
                        "log_id BIGINT, event_ms BIGINT, domain STRING, window_end_ms BIGINT")
    assert late.select(F.input_file_name()).distinct().count() >= 2
    con = oracle.duck_connection(sf)
    ok, msg = oracle.compare(late, con, AW.LATE_ACCESS_ROWS_SQL)
    assert ok, msg


def test_incremental_window_sums_count_late_rows_across_batches(spark, sf, scratch):
    from logweave.plans import sensors as SN
    from logweave.schemas import SENSOR_READINGS
    src_dir = os.path.join(scratch, "sensors")
    _split_table(os.path.join(sf, "sensor_readings.parquet"), src_dir, 3)
    stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(src_dir)

    def partial(b):
        r = b.where(F.col("temperature").isNotNull()).withColumn("w", F.floor(F.col("time_s") / 5) * 5000)
        return r.groupBy("w").agg(F.max("temperature").alias("m"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_available(lambda: start_incremental(stream, partial, out, ck))
    got = (read_batches(spark, out, "w BIGINT, m DOUBLE").groupBy("w").agg(F.max("m").alias("max_temp"))
           .select(F.col("w").alias("window_start_ms"), (F.col("w") + 5000).alias("window_end_ms"), "max_temp"))
    ok, msg = oracle.compare(got, oracle.duck_connection(sf), SN.WINDOW_MAX_TEMPERATURE_SQL)
    assert ok, msg


def test_changelog_adds_and_retracts(spark, scratch):
    write = changelog_writer(scratch, "domain", "traffic")
    batches = [[("a", 5), ("b", 1)], [("a", 2), ("a", None), ("b", None), (None, 4)]]
    for batch_id in (0, 1, 1):  # the second batch is replayed
        write(spark.createDataFrame(batches[batch_id], "domain STRING, traffic BIGINT"), batch_id)
    changes = read_batches(spark, os.path.join(scratch, "changes"), "op STRING, domain STRING, value BIGINT, batch_id BIGINT")
    assert sorted(map(tuple, changes.collect()), key=repr) == sorted([
        ("add", "a", 5, 0), ("add", "b", 1, 0), ("retract", "a", 5, 1), ("add", "a", 7, 1), ("add", None, 4, 1)], key=repr)


@pytest.mark.parametrize("as_of", [False, True])
def test_owner_enrichment_on_a_stream(spark, sf, scratch, as_of):
    from logweave.plans import access_enrich as AE
    src_dir = os.path.join(scratch, "access")
    _split_table(os.path.join(sf, "access_log.parquet"), src_dir, 2)
    stream = (spark.readStream.schema(ACCESS_LOG).option("maxFilesPerTrigger", 1).parquet(src_dir)
              .withColumn("__ts", F.timestamp_millis("event_ms")).withWatermark("__ts", "2 hours")
              .dropDuplicates(["log_id", "__ts"]).drop("__ts"))
    enriched = AE.enrich_owner_stream(stream, load_table(spark, sf, "domain_owners"), as_of=as_of)
    name = f"owners_{int(as_of)}"
    q = (enriched.writeStream.format("memory").queryName(name).outputMode("append").trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(scratch, "ck")).start())
    q.awaitTermination()
    sql = AE.OWNER_ASOF_ENRICHMENT_SQL if as_of else AE.DOMAIN_OWNER_LOOKUP_SQL
    ok, msg = oracle.compare(spark.sql(f"SELECT * FROM {name}"), oracle.duck_connection(sf), sql)
    assert ok, msg
