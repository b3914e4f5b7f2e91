"""Write-side behaviour of jobs: replacing reruns, catalog retention, ingest restarts and
replays, and CSV rejects."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

import oracle
from logweave.plans import access_reports as AR
from logweave.plans import catalog as C
from logweave.plans import topics as T
from logweave.sources.files import read_quoted_csv


def test_routed_rerun_replaces_previous_result(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "routes")
    AR.domain_routed_lines(spark, base, out_dir=out)
    again = AR.domain_routed_lines(spark, base, out_dir=out)
    assert again.count() == spark.read.parquet(os.path.join(base, "access_log.parquet")).count()
    assert {r["route"] for r in again.select("route").distinct().collect()} == {"match", "other"}


def test_retention_drops_marked_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    days = ["2026-3-1", "2026-03-02", "20260303", "2026-03-10", "2026-2-28"]
    for d in days:
        spark.createDataFrame([(1,)], "v INT").write.parquet(os.path.join(path, f"day={d}"))
    spark.sql("CREATE DATABASE IF NOT EXISTS retention_check")
    spark.sql(f"CREATE TABLE retention_check.t (v INT, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{path}'")
    spark.sql("ALTER TABLE retention_check.t RECOVER PARTITIONS")
    listing = spark.createDataFrame([("retention_check", "t", f"day={d}") for d in days],
                                    "db_name STRING, tbl_name STRING, part_name STRING")
    actions = C.retention_actions(listing, keep=3)
    assert {r["part_name"] for r in actions.where("action = 'drop'").collect()} == {"day=2026-3-1", "day=2026-2-28"}
    plan = C.drop_partitions(spark, actions, dry_run=True)
    assert len(plan) == 2 and spark.sql("SHOW PARTITIONS retention_check.t").count() == 5
    C.drop_partitions(spark, actions, dry_run=False)
    left = {r[0] for r in spark.sql("SHOW PARTITIONS retention_check.t").collect()}
    assert left == {"day=2026-03-02", "day=20260303", "day=2026-03-10"}


def test_quoted_csv_rejects(spark, scratch):
    from pyspark.sql.types import _parse_datatype_string
    path = os.path.join(scratch, "in.csv")
    # Made-up CSV rows: quoted commas and a newline, padding, a null, and a bad number.
    with open(path, "w") as f:
        f.write(' "id" , "name" , "note" \n')
        f.write(' "1" , "a, b" , "two\nlines" \n')
        f.write(' "2" ,, "" \n')
        f.write(' "x3" , "c" , "d" \n')
    rows, rejects = read_quoted_csv(spark, path, _parse_datatype_string("id BIGINT, name STRING, note STRING"))
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "a, b", "two\nlines"), (2, None, "")]
    bad = rejects.collect()
    assert len(bad) == 1 and "x3" in bad[0]["raw"]
