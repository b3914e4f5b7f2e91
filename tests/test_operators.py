"""Operators checked against brute-force versions on small rows built here, including a
hot key, nulls, ties and repeated rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.functions.columns import ipv4_to_long, is_valid_ipv4, snake_case
from logweave.operators.joins import interval_lookup, range_lookup
from logweave.operators.ranking import sample_n, top_n_per_group
from logweave.operators.scan import running_aggregate, running_count, session_starts, with_index


def _events(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c"])
        t = rnd.randrange(0, 50_000)
        v = None if rnd.random() < 0.1 else rnd.randrange(-5, 100)
        rows.append((i, key, t, v))
    return spark.createDataFrame(rows, "id LONG, k STRING, t LONG, v LONG")


@pytest.mark.parametrize("how", ["sum", "max"])
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregate_matches_plain_window(spark, how, inclusive):
    df = _events(spark)
    got = running_aggregate(df, ["k"], ["t", "id"], "v", "r", how, chunk_size=1000, inclusive=inclusive)
    agg = F.sum if how == "sum" else F.max
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding,
                                                               0 if inclusive else -1)
    want = df.withColumn("r", agg("v").over(w))
    if how == "sum":
        want = want.withColumn("r", F.coalesce("r", F.lit(0)))
    g = {r["id"]: r["r"] for r in got.collect()}
    e = {r["id"]: r["r"] for r in want.collect()}
    assert g == e


def test_running_count_and_global_scan(spark):
    df = _events(spark)
    got = {r["id"]: r["n"] for r in running_count(df, [], ["t", "id"], "n", chunk_size=500).collect()}
    ordered = sorted(df.collect(), key=lambda r: (r["t"], r["id"]))
    assert got == {r["id"]: i + 1 for i, r in enumerate(ordered)}


@pytest.mark.parametrize("strict", [False, True])
def test_session_starts_brute_force(spark, strict):
    df = _events(spark)
    got = {r["id"]: r["s"] for r in
           session_starts(df, ["k"], ["t", "id"], "t", 300, "s", strict=strict, chunk_size=2000).collect()}
    want = {}
    for k in {r["k"] for r in df.collect()}:
        rows = sorted((r for r in df.collect() if r["k"] == k), key=lambda r: (r["t"], r["id"]))
        start, prev = None, None
        for r in rows:
            gap = None if prev is None else r["t"] - prev
            if prev is None or (gap > 300 if strict else gap >= 300):
                start = r["t"]
            want[r["id"]] = start
            prev = r["t"]
    assert got == want


def test_with_index_is_dense_and_ordered(spark):
    df = _events(spark).repartition(5)
    got = with_index(df, [F.col("t").desc(), F.col("id").asc()], out="pos", partitions=4).collect()
    ordered = sorted(df.collect(), key=lambda r: (-r["t"], r["id"]))
    assert sorted((r["pos"], r["id"]) for r in got) == [(i + 1, r["id"]) for i, r in enumerate(ordered)]


def test_top_n_keeps_separate_places_for_ties(spark):
    rows = [("o1", 10.0), ("o1", 3.0), ("o1", 1.0), ("o2", 80.0), ("o2", 60.0), ("o2", 60.0), ("o3", 5.0)]
    df = spark.createDataFrame(rows, "o STRING, price DOUBLE")
    got = top_n_per_group(df, ["o"], [F.col("price").desc()], 2).collect()
    assert sorted((r["o"], r["price"], r["rnk"]) for r in got) == [
        ("o1", 3.0, 2), ("o1", 10.0, 1), ("o2", 60.0, 2), ("o2", 80.0, 1), ("o3", 5.0, 1)]
    plan = top_n_per_group(df, ["o"], [F.col("price").desc()], 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_sample_is_exact_repeatable_and_without_replacement(spark):
    rows = [("1", 1.0), ("1", 1.0), ("2", None), ("3", 3.0), ("4", 4.0)]
    df = spark.createDataFrame(rows, "s STRING, v DOUBLE")
    a = sample_n(df, 2, 10, df.columns).collect()
    b = sample_n(df, 2, 10, df.columns).collect()
    assert len(a) == 2 and sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert len(sample_n(df, 9, 10, df.columns).collect()) == 5


def test_ipv4_rules(spark):
    # Made-up addresses covering valid, out-of-range, short and blank forms.
    cases = [("1.2.3.4", True), (" 10.0.0.255 ", True), ("256.1.1.1", False), ("10.0.0", False),
             ("-", False), ("", False), (None, False), ("unknown", False), ("1.2.3.4.5", False)]
    df = spark.createDataFrame(cases, "ip STRING, ok BOOLEAN")
    got = df.select("ip", "ok", is_valid_ipv4("ip").alias("v"), ipv4_to_long("ip").alias("n")).collect()
    for r in got:
        assert r["v"] == r["ok"], r
    assert [r["n"] for r in got if r["ip"] == "1.2.3.4"] == [16909060]


def test_range_lookup_brute_force(spark):
    rnd = random.Random(3)
    ranges, start = [], 0
    for i in range(40):
        start += rnd.randrange(1, 200_000)
        end = start + rnd.randrange(0, 300_000)
        ranges.append((i, start, end))
        start = end + 1
    facts = [(j, rnd.randrange(0, start + 1000)) for j in range(300)] + [(999, None)]
    r = spark.createDataFrame(ranges, "rid LONG, lo LONG, hi LONG")
    f = spark.createDataFrame(facts, "fid LONG, n LONG")
    got = {x["fid"]: x["rid"] for x in range_lookup(f, "n", r, "lo", "hi", ["rid"]).collect()}
    for fid, n in facts:
        want = next((rid for rid, lo, hi in ranges if n is not None and lo <= n <= hi), None)
        assert got[fid] == want


def test_interval_lookup_brute_force(spark):
    dim = [("x", 10, "o2"), ("x", 10, "o1"), ("x", 20, "o3"), ("y", 5, "o4"), ("x", 20, "o3")]
    facts = [(1, "x", 9), (2, "x", 10), (3, "x", 15), (4, "x", 20), (5, "x", 99), (6, "y", 1), (7, "z", 50)]
    d = spark.createDataFrame(dim, "k STRING, t LONG, owner STRING")
    f = spark.createDataFrame(facts, "id LONG, k STRING, et LONG")
    got = {r["id"]: r["owner"] for r in interval_lookup(f, d, "k", "et", "t", "owner").collect()}
    assert got == {1: None, 2: "o1", 3: "o1", 4: "o3", 5: "o3", 6: None, 7: None}


def test_snake_case_names():
    assert snake_case("NumActiveNMs") == "num_active_nms"
    assert snake_case("AllocatedMB") == "allocated_mb"
    assert snake_case("MemHeapUsedM") == "mem_heap_used_m"
    assert snake_case("NonDfsUsedSpace") == "non_dfs_used_space"


def test_page_moves_across_chunks_equal_a_plain_scan(spark):
    from logweave.plans.access_windows import page_moves
    # Made-up visits: times repeat, skip whole chunks and lie exactly one gap apart.
    times = {"u": [0, 5, 5, 9, 10, 19, 39, 40, 61, 81, 82], "v": [3], "w": [9, 10]}
    rows = [(u, i, t, f"s{(i * 7) % 3}") for u, ts in times.items() for i, t in enumerate(ts)]
    want = []
    for u in times:
        own = [r for r in rows if r[0] == u]
        for this, after in zip(own, [*own[1:], None]):
            want.append((this[3], after[3] if after and after[2] - this[2] < 20 else ""))
    df = spark.createDataFrame(rows, "user_id STRING, log_id LONG, event_ms LONG, section STRING")
    got = [tuple(r) for r in page_moves(df, gap_ms=20, chunk_ms=10).collect()]
    assert sorted(got) == sorted(want)


def test_copies_are_removed_by_a_hash_aggregate(spark, data_root):
    import os

    from logweave.plans.access_reports import traffic_by_domain
    plan = traffic_by_domain(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
