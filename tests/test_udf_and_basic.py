"""User-function operators and small building blocks against their built-in equivalents."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logweave.operators.basic import connect, intersect, lookup_key, path_engagement, union_all
from logweave.operators.cells import standing_cells
from logweave.operators.udf import (MeanAccumulator, aggregate_custom, flat_map_rows, lookup_with_client,
                                    map_rows, partition_profile, process_window)


def _df(spark):
    rows = [("hot", 1, 10.0), ("hot", 2, None), ("hot", 3, 30.0), ("a", 1, 5.0), ("b", 7, 1.0), ("hot", 4, 2.0)]
    return spark.createDataFrame(rows, "k STRING, t LONG, v DOUBLE").repartition(3)


def test_map_rows_equals_builtin(spark):
    df = _df(spark)
    got = map_rows(df, lambda s: s * 2, "double", "v", "w").select("t", "w").collect()
    want = df.select("t", (F.col("v") * 2).alias("w")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_aggregate_custom_equals_avg(spark):
    df = _df(spark)
    got = {r["k"]: r["m"] for r in aggregate_custom(df, ["k"], "v", MeanAccumulator(), "m").collect()}
    want = {r["k"]: r["m"] for r in df.groupBy("k").agg(F.avg("v").alias("m")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)


def test_flat_map_and_process_window(spark):
    df = _df(spark)
    fm = flat_map_rows(df, lambda b: b.loc[b.index.repeat(b["t"] % 2 + 0)][["k"]], "k string")
    assert fm.count() == df.where(F.col("t") % 2 == 1).count()
    pw = process_window(df, ["k"], "t", 2,
                        lambda g, s, e: pd.DataFrame({"k": [g["k"].iloc[0]], "start": [s], "n": [len(g)]}),
                        "k string, start long, n long")
    want = df.groupBy("k", (F.floor(F.col("t") / 2) * 2).alias("start")).count().collect()
    assert sorted((r["k"], r["start"], r["n"]) for r in pw.collect()) == sorted(
        (r["k"], r["start"], r["count"]) for r in want)


def test_lookup_with_client_resolves_each_key(spark):
    df = _df(spark)

    def open_client():
        return {"hot": "H", "a": "A"}  # an in-process stand-in for a remote service

    got = lookup_with_client(df, "k", open_client, lambda c, k: c[k], "name string").collect()
    assert {(r["k"], r["name"]) for r in got} == {("hot", "H"), ("a", "A"), ("b", None)}
    assert len(got) == df.count()


@pytest.mark.parametrize("blocking", [True, False])
def test_calls_that_never_return_are_given_up(spark, scratch, blocking):
    """A third of the calls hang; more of them than there are calls at once."""
    import asyncio
    import threading
    import time
    df = spark.createDataFrame([(str(i % 90),) for i in range(300)] + [(None,)], "k string").repartition(2)

    def ask_blocking(client, k):
        if int(k) % 3 == 0:
            threading.Event().wait()
        if int(k) % 3 == 1:
            raise KeyError(k)
        return "v" + k

    async def ask(client, k):
        return await asyncio.Event().wait() if int(k) % 3 == 0 else ask_blocking(client, k)

    def close(client):
        open(f"{scratch}/closed-{time.monotonic_ns()}", "w").close()

    started = time.monotonic()
    got = lookup_with_client(df, "k", dict, ask_blocking if blocking else ask, "name string", max_workers=5, timeout_s=0.3, outcome="said",
                             close_client=close).collect()
    assert time.monotonic() - started < 20 and len(got) == 301 and os.listdir(scratch)
    for r in got:
        expected = (None, None) if r.k is None else [(None, "timeout"), (None, "failed"), ("v" + r.k, "answered")][int(r.k) % 3]
        assert (r["name"], r.said) == expected


def test_calls_that_hang_are_waited_for_together(spark):
    """One call in ten hangs. Rows come in batches of ten, but calls of several batches run at once."""
    import asyncio
    import time
    df = spark.createDataFrame([(str(i),) for i in range(200)], "k string").repartition(1)

    async def ask(_client, k):
        return await asyncio.Event().wait() if int(k) % 10 == 0 else "v" + k

    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 10)
    try:
        started = time.monotonic()
        got = lookup_with_client(df.coalesce(1), "k", dict, ask, "name string").collect()
        assert time.monotonic() - started < 8
    finally:
        spark.conf.set(size, before)
    assert {r.k: r["name"] for r in got} == {str(i): None if i % 10 == 0 else f"v{i}" for i in range(200)}


def test_set_ops_and_lookup(spark):
    df = _df(spark)
    assert union_all(df, df).count() == 2 * df.count()
    c = connect(df.select("k"), df.select("t"), "side", "keys", "times")
    assert set(c.columns) == {"k", "t", "side"} and c.count() == 2 * df.count()
    assert {r["k"] for r in intersect(df.select("k"), df.where("k <> 'a'").select("k")).collect()} == {"hot", "b"}
    assert lookup_key(df, "k", ["a", "b"]).count() == 2
    assert lookup_key(df, "k", df.where("k = 'hot'").select("k")).count() == 4
    assert sum(r["rows"] for r in partition_profile(df).collect()) == df.count()


def test_path_engagement_counts_segments(spark):
    rows = [("u1", "a|b|a", 1, 0), ("u1", "b", 2, 1)]
    df = spark.createDataFrame(rows, "id STRING, path STRING, imp INT, clk INT")
    got = {(r["id"], r["segment"]): (r["imp"], r["clk"]) for r in path_engagement(df, "id", "path", ["imp", "clk"]).collect()}
    assert got == {("u1", "a"): (2, 0), ("u1", "b"): (3, 1)}


def test_cell_mutations(spark):
    cells = spark.createDataFrame(
        [("r1", "info", "name", "x", 1, "put"), ("r1", "info", "name", "y", 3, "put"),
         ("r2", "info", "name", "z", 1, "put")],
        "row_key STRING, family STRING, qualifier STRING, value STRING, version LONG, op STRING")
    muts = spark.createDataFrame([("r2", None, None, None, 2, "delete"), ("r1", "info", "money", "5", 4, "put")],
                                 "row_key STRING, family STRING, qualifier STRING, value STRING, version LONG, op STRING")
    got = {(r["row_key"], r["qualifier"]): r["value"] for r in standing_cells(cells.unionByName(muts)).collect()}
    assert got == {("r1", "name"): "y", ("r1", "money"): "5"}


def test_parse_records_and_drop_malformed(spark):
    from logweave.operators.basic import drop_malformed, parse_records
    # Made-up traffic lines: a trailing tab, a CR, a short line and a '-' number.
    rows = [(1, " 1700000000000\t138\tdev\t1.2.3.4\t10\t20\t200\t\r"), (2, "x\t139"), (3, "1\t150\tdev\t-\t5\t200")]
    df = spark.createDataFrame(rows, "id LONG, line STRING")
    p = parse_records(df, "line", [("phone", 2, "string"), ("up", -3, "bigint"), ("down", -2, "bigint")],
                      strip_trailing_sep=True).collect()
    got = {r["id"]: (r["phone"], r["up"], r["down"]) for r in p}
    assert got[1] == ("138", 10, 20)
    assert got[3] == ("150", None, 5)
    ok, bad = drop_malformed(spark.createDataFrame([("1,a,2",), ("1,a,2,,",), ("1,a",), ("",)], "p STRING"), "p", 3)
    assert ok.count() == 2 and bad.count() == 2


def test_normalize_event_time(spark):
    from logweave.functions.columns import normalize_event_time
    df = spark.createDataFrame([("2026-03-01 00:00:01",), ("",), ("bad",)], "t STRING")
    got = [r[0] for r in df.select(normalize_event_time("t", empty_as_zero=True)).collect()]
    assert got == [1772323201000, 0, None]


def test_secondary_sort_keeps_groups_together(spark):
    from logweave.operators.basic import secondary_sort
    rows = [(i % 3, float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "g INT, price DOUBLE")
    out = secondary_sort(df, ["g"], [F.col("price").desc()]).collect()
    assert [(r["g"], r["price"]) for r in out] == sorted(((g, p) for g, p in rows), key=lambda x: (x[0], -x[1]))


def test_count_windows_stream_equals_batch(spark, scratch):
    import os
    from logweave.plans.sensors import count_windows
    from logweave.schemas import SENSOR_READINGS
    from logweave.streaming.state import count_windows_stream
    rows = [("s1", float(i) if i != 3 else None, "n", 100 + i, None) for i in range(12)] + \
           [("s2", 1.0, "n", 5, "x")] * 5
    src = spark.createDataFrame(rows, SENSOR_READINGS)
    path = os.path.join(scratch, "in")
    src.coalesce(1).write.parquet(path)
    stream = spark.readStream.schema(SENSOR_READINGS).parquet(path)
    q = (count_windows_stream(stream).writeStream.format("memory").queryName("cw")
         .outputMode("append").trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(scratch, "ck")).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM cw").collect())
    order = ["time_s", F.col("temperature").asc_nulls_first(), "name", F.col("location").asc_nulls_first()]
    want = sorted(tuple(r) for r in count_windows(src, ["sensor_id"], order, "temperature", "time_s").select(
        "sensor_id", "group_no", "last_time_s", "temp_sum").collect())
    assert got == want


def test_delimited_export_round_trip(spark, scratch):
    import os
    from logweave.plans.sensors import export_readings, read_delimited_export
    from logweave.schemas import SENSOR_READINGS
    # Made-up readings with nulls, an empty text and a repeated row.
    rows = [("1", 38.5, "a", 10, None), ("1", 38.5, "a", 10, None), ("2", None, "", 11, "x")]
    df = spark.createDataFrame(rows, SENSOR_READINGS)
    path = os.path.join(scratch, "export")
    export_readings(df, path)
    export_readings(df, path)  # a second export replaces the first
    back = read_delimited_export(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_upsert_batch_and_hash_rows(spark):
    from logweave.sinks.keyed import hash_rows, upsert_batch
    old = spark.createDataFrame([("k1", 1, 10), ("k2", 5, 20)], "k STRING, v LONG, t LONG")
    new = spark.createDataFrame([("k1", 2, 11), ("k2", 9, 19), ("k3", 3, 1)], "k STRING, v LONG, t LONG")
    got = {r["k"]: r["v"] for r in upsert_batch(old, new, ["k"], ["t"]).collect()}
    assert got == {"k1": 2, "k2": 5, "k3": 3}
    h = hash_rows(spark.createDataFrame([("2026030101", "AN", 4)], "hour_key STRING, province STRING, cnt LONG"),
                  "province-stat", ["hour_key", "province"], "cnt").collect()
    assert [tuple(r) for r in h] == [("province-stat", "2026030101_AN", "4")]


def test_partition_filter_is_pruned(spark, scratch):
    import os
    from logweave.sinks.files import write_partitions
    from logweave.sources.connectors import read_table
    rows = [(i, f"2026-03-0{1 + i % 3}") for i in range(30)]
    df = spark.createDataFrame(rows, "id LONG, dt STRING")
    path = os.path.join(scratch, "events")
    write_partitions(df, path, ["dt"])
    write_partitions(df.where("dt = '2026-03-02'").withColumn("id", F.col("id") + 100), path, ["dt"])
    spark.sql(f"CREATE TABLE IF NOT EXISTS pruning_check (id BIGINT, dt STRING) USING parquet "
              f"PARTITIONED BY (dt) LOCATION '{path}'")
    spark.sql("ALTER TABLE pruning_check RECOVER PARTITIONS")
    one = read_table(spark, "pruning_check", {"dt": "2026-03-02"})
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-03-02" in plan
    assert sorted(r["id"] for r in one.collect()) == sorted(i + 100 for i, d in rows if d == "2026-03-02")
    assert spark.table("pruning_check").where("dt <> '2026-03-02'").count() == 20


def test_join_plans(spark, data_root):
    import os
    from logweave.plans.catalog import customer_nation_lookup
    from logweave.plans.orders import copartitioned_join
    base = os.path.join(data_root, "sf0.01")
    old = spark.conf.get("spark.sql.adaptive.enabled")
    old_bc = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = copartitioned_join(spark, base)._jdf.queryExecution().executedPlan().toString()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_bc)
        shuffles = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln and "ReusedExchange" not in ln]
        assert not shuffles, plan  # both tables are stored in buckets of the join key
        lookup = customer_nation_lookup(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in lookup  # the reduced nation table is under the size threshold
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_bc)


def test_command_line_runner(spark, data_root, scratch):
    import os
    from logweave.__main__ import main
    out = os.path.join(scratch, "cli")
    assert main(["logweave.plans.access_reports:traffic_by_domain", os.path.join(data_root, "sf0.01"),
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_processing_time_sums_on_arrival_column(spark):
    from logweave.streaming.windows import processing_time_sums
    rows = [("2026-03-01 00:00:01", 5), ("2026-03-01 00:00:04", 7), ("2026-03-01 00:00:06", 1)]
    df = spark.createDataFrame(rows, "t STRING, traffic LONG").withColumn("arrival", F.to_timestamp("t"))
    got = sorted((r["records"], r["traffic"]) for r in processing_time_sums(df, "traffic", "5 seconds",
                                                                          arrival="arrival").collect())
    assert got == [(1, 1), (2, 12)]


def test_lookup_with_client_times_out_to_null(spark):
    import time as _time
    df = spark.createDataFrame([("fast",), ("slow",), ("boom",)], "k STRING")

    def resolve(_client, k):
        # An in-process stand-in for a remote service: one slow key, one failing key.
        if k == "slow":
            _time.sleep(0.5)
        if k == "boom":
            raise RuntimeError("service error")
        return k.upper()

    got = {r["k"]: r["v"] for r in lookup_with_client(df, "k", lambda: None, resolve, "v string",
                                                      timeout_s=0.1).collect()}
    assert got == {"fast": "FAST", "slow": None, "boom": None}
