"""Property tests: results do not depend on the number of partitions, and a salted count
equals the plain one."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import oracle
from logweave.operators.scan import running_aggregate
from logweave.operators.windows import salted_window_count, window_sum
from logweave.plans import access_reports as AR
from logweave.plans import access_windows as AW

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 5000),
              st.one_of(st.none(), st.integers(-10, 100))),
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 7), chunk=st.sampled_from([50, 400, 10_000]))
def test_running_sum_independent_of_partitions_and_chunks(spark, rows, parts, chunk):
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)],
                               "id LONG, k STRING, t LONG, v LONG").repartition(parts)
    got = {r["id"]: r["r"] for r in running_aggregate(df, ["k"], ["t", "id"], "v", "r", "sum", chunk).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        total = 0
        for i, (kk, t, v) in sorted(((i, r) for i, r in enumerate(rows) if r[0] == k), key=lambda x: (x[1][1], x[0])):
            total += v or 0
            want[i] = total
    assert got == want


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_reports_independent_of_shuffle_partitions(spark, data_root, partitions):
    base = os.path.join(data_root, "sf0.01")
    con = oracle.duck_connection(base)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for fn, sql in [(AR.top_urls_per_site, AR.TOP_URLS_PER_SITE_SQL),
                        (AW.running_max_traffic, AW.RUNNING_MAX_TRAFFIC_SQL),
                        (AW.user_sessions, AW.USER_SESSIONS_SQL)]:
            ok, msg = oracle.compare(fn(spark, base), con, sql)
            assert ok, msg
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_salted_count_equals_plain(spark, data_root):
    from logweave.plans.access_common import access_records
    r = access_records(spark, os.path.join(data_root, "sf0.01"))
    plain = window_sum(r, "event_ms", [], None, 1000, count_col="pv").select("window_end_ms", "pv")
    salted = salted_window_count(r, "event_ms", [], 1000, "log_id").select("window_end_ms", "pv")
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    assert salted.agg(F.sum("pv")).first()[0] == r.count()
