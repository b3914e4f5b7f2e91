"""Rules of single jobs on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logweave.operators.ranking import sample_n
from logweave.plans import access_windows, catalog, engine_logs, exports, text


def test_retention_compares_all_levels(spark):
    names = [f"dt=2026-03-01/h=1/m=2/p={p}" for p in (1, 9, 10, 2, 7)] + ["dt=2026-02-28/h=9"]
    parts = spark.createDataFrame([("d", "t", n) for n in names], "db_name string, tbl_name string, part_name string")
    kept = catalog.retention_actions(parts).where("action = 'keep'").collect()
    assert {r.part_name[-2:] for r in kept} == {"=9", "10", "=7"}


def test_late_rows_follow_the_microsecond_of_arrival(spark):
    at = lambda us: dt.datetime(2026, 3, 1, 0, 1, 0, us)
    base = 1_772_323_200_000
    rows = [(2, base + 9_000, at(100)), (1, base + 1_000, at(900))]  # the later one came second, within a millisecond
    logs = spark.createDataFrame(rows, "log_id long, event_ms long, arrival_ts timestamp")
    assert {r.log_id: r.late for r in access_windows.late_flags(logs).collect()} == {1: True, 2: False}


def test_anonymous_records_move_the_clock(spark):
    logs = spark.createDataFrame([("u", 1, 0), ("v", 2, 150_000), (None, 3, 200_000)], "user_id string, log_id long, event_ms long")
    assert [r.user_id for r in access_windows.expiring_counts(logs).collect()] == ["v"]


def test_a_sample_depends_on_the_rows_alone(spark):
    rows = spark.range(500).select((F.col("id") % 90).alias("a"))
    draws = {tuple(sorted(r.a for r in sample_n(rows.repartition(n), 5, 10, ["a"]).collect())) for n in (1, 3, 8)}
    assert len(draws) == 1


def test_variants_of_variants_are_followed(spark):
    variants = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "y")], "variant string, term string")
    assert {tuple(r) for r in text.final_terms(variants).collect()} == {("a", "d"), ("b", "d"), ("c", "d"), ("x", "y")}


def test_legacy_lines_are_decoded(spark):
    lines = spark.createDataFrame([(1, "　 车辆 ab ".encode("gbk")), (2, "车辆".encode("gbk")[:3]), (3, b"")], "line_id long, raw binary")
    got = {r.line_id: r.text for r in text.decode_lines(lines).collect()}
    assert got[1] == "车辆 ab" and got[2].startswith("车") and got[3] == ""


def test_file_names_choose_the_layout(spark):
    lines = [("emp_1.txt", " 7\tAda\tclerk\t\t2020-01-02\t10.5\t\t20\r"), ("emp_1.txt", "x\tBo\tclerk\t1\t2020-01-02\t1\t1\t20"),
             ("emp_1.txt", "8\tCy"), ("dept_1.txt", "20\tSales\tRome"), ("other.txt", "1\t2\t3")]
    got = exports.typed_lines(spark.createDataFrame(lines, "file_name string, line string")).collect()
    assert [(r.kind, r.emp_no, r.dept_no, r.reject) for r in got] == [
        ("emp", 7, 20, None), ("emp", None, 20, "type"), ("emp", 8, None, "fields"), ("dept", None, 20, None)]


def test_task_figures_come_from_whole_events(spark):
    # a made-up event log with a failed task and a cut-off last line
    event = ('{"Event":"SparkListenerTaskEnd","Stage ID":3,"Stage Attempt ID":0,"Task Info":{"Launch Time":10,"Finish Time":%d,"Failed":%s},'
             '"Task Metrics":{"Executor Run Time":5,"Executor CPU Time":2000000}}')
    lines = [event % (20, "false"), event % (40, "true"), event[:60], '{"Event":"SparkListenerApplicationStart"}']
    got = engine_logs.summarize_tasks(spark.createDataFrame([("a", x) for x in lines], "app string, line string")).collect()
    assert [(r.stage_id, r.tasks, r.failed_tasks, r.span_ms, r.run_ms, r.cpu_ms) for r in got] == [(3, 2, 1, 30, 10, 4)]
