"""Queries whose result is not stated by SQL, checked by accuracy bounds, exact
recomputation or properties."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

import oracle
from logweave.plans import access_reports as AR
from logweave.plans import micro_batches as MB
from logweave.plans import sensors as S
from logweave.plans import text as X
from logweave.plans import topics as T


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_visitors_within_five_percent(spark, base):
    got = {r["day"]: r["uv_est"] for r in AR.approx_unique_visitors(spark, base).collect()}
    exact = oracle.duck_connection(base).sql(AR.APPROX_UNIQUE_VISITORS_SQL).fetchall()
    assert set(got) == {d for d, _ in exact}
    for day, uv in exact:
        assert abs(got[day] - uv) <= 0.05 * uv


def test_sample_rows_are_exact_and_repeatable(spark, base):
    a = sorted(map(tuple, S.sample_sensor_rows(spark, base).collect()), key=repr)
    b = sorted(map(tuple, S.sample_sensor_rows(spark, base).collect()), key=repr)
    table = spark.read.parquet(os.path.join(base, "sensor_readings.parquet"))
    assert len(a) == min(2, table.count()) and a == b
    rows = [tuple(r) for r in table.collect()]
    for r in a:
        assert r in rows


def test_batch_counts_add_up_to_word_totals(spark, base):
    batches = MB.batch_counts(spark, base)
    assert batches.select("batch_id").distinct().count() > 1
    per_batch = batches.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    words = T.word_counts(T.topic_stream(spark, base, "words"))
    assert per_batch.exceptAll(words).count() == 0 and words.exceptAll(per_batch).count() == 0


def test_sql_per_batch_adds_up(spark, base):
    per_batch = MB.sql_per_batch(spark, base).groupBy("domain").agg(F.sum("records").alias("records"))
    con = oracle.duck_connection(base)
    want = con.sql("SELECT lower(trim(domain)) AS domain, count(*) AS records FROM access_log GROUP BY 1").fetchall()
    assert sorted(map(tuple, per_batch.collect()), key=repr) == sorted(want, key=repr)


def test_changelog_final_adds_equal_totals(spark, base):
    log = MB.aggregate_changelog(spark, base).persist()
    ops = {r["op"]: r["n"] for r in log.groupBy("op").agg(F.count("*").alias("n")).collect()}
    assert ops["add"] > ops["retract"] > 0
    last = (log.where("op = 'add'").groupBy("domain").agg(F.max_by("value", "batch_id").alias("value")))
    con = oracle.duck_connection(base)
    want = con.sql("SELECT lower(trim(domain)) AS domain, coalesce(sum(traffic), 0) AS value "
                   "FROM access_log GROUP BY 1").fetchall()
    assert sorted(map(tuple, last.collect()), key=repr) == sorted(want, key=repr)


def test_starting_offsets_from_commits(spark, base):
    resume = T.consumer_resume_offsets(spark, base)
    groups = [r[0] for r in resume.select("group_id").distinct().collect()]
    if not groups:
        pytest.skip("no commits")
    got = json.loads(T.starting_offsets_json(resume, groups[0]))
    con = oracle.duck_connection(base)
    want = con.sql(f"SELECT topic, partition_id, max(\"offset\") FROM offset_commits WHERE group_id = '{groups[0]}' "
                   "GROUP BY 1, 2").fetchall()
    assert got == {t: {str(p): o for tt, p, o in want if tt == t} for t in {w[0] for w in want}}
