"""Joins of two live streams, cut into micro-batches in different ways."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logweave.plans import access_enrich, live_joins
from logweave.sources.tables import load_table, stream_table
from logweave.streaming.ordered import replay_delay
from logweave.streaming.runner import marked_source, run_available, run_bounded, write_end_marker


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def split(frame, folder, name, files, *order):
    """Store ``frame`` as a table of several files, in the order of ``order``, or shuffled."""
    path = os.path.join(folder, f"{name}.parquet")
    frame = frame.repartitionByRange(files, *order) if order else frame.repartition(files)
    frame.write.parquet(path)
    return folder


@pytest.mark.parametrize("shuffled", [False, True])
def test_status_feed_is_the_same_in_many_batches(spark, data_root, scratch, monkeypatch, shuffled):
    base = f"{data_root}/sf0.01"
    whole = rows(live_joins.cluster_status_feed(spark, base))
    table = load_table(spark, base, "metric_snapshots")
    assert len(whole) == table.where("not is_deleted").count() > 100
    monkeypatch.setattr("logweave.sources.tables.REPLAY_FILES", 2)
    parts = split(table, scratch, "metric_snapshots", 6, *([] if shuffled else ["create_time"]))
    assert rows(live_joins.cluster_status_feed(spark, parts)) == whole


def test_owners_of_a_second_stream(spark, data_root, scratch):
    """Owner changes in one stream and records in the other give the owners in force at each record's time."""
    base = f"{data_root}/sf0.001"
    logs = load_table(spark, base, "access_log").dropDuplicates(["log_id"])
    split(logs, scratch, "access_log", 5, "event_ms")
    owners = load_table(spark, base, "domain_owners")
    split(owners, scratch, "domain_owners", 3, "updated_ms")
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    delay = replay_delay(load_table(spark, scratch, "access_log"), F.col("event_ms"))
    stream = marked_source(spark, stream_table(spark, scratch, "access_log", 1), scratch)
    changes = stream_table(spark, scratch, "domain_owners")
    run_bounded(spark, lambda: live_joins.start_owner_enrichment(stream, changes, out, checkpoint, delay, parts=3),
                logs.schema, scratch, "event_ms")
    found = live_joins.read_owned_records(spark, out)
    assert rows(found) == rows(access_enrich.owner_asof_enrichment(spark, base))
    assert found.where("owner_id is null").count() and found.where("owner_id is not null").count()


def test_an_owner_counts_from_its_change_on_and_outlives_a_restart(spark, scratch):
    access, change = "log_id long, event_ms long, domain string", "owner_id string, domain string, updated_ms long"

    def land(name, schema, data):
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    land("log", access, [(1, 1000, "a"), (2, 5000, " A"), (3, 5000, "b")])
    land("own", change, [("7", "a", 4000), ("6", "a", 4000), ("", "b", 10)])
    records, owners = (spark.readStream.schema(s).parquet(f"{scratch}/{n}") for n, s in (("log", access), ("own", change)))
    start = lambda: live_joins.start_owner_enrichment(marked, owners, f"{scratch}/out", f"{scratch}/ck", "1 second", parts=2)
    marked = marked_source(spark, records, scratch)
    run_available(start)
    land("log", access, [(4, 9000, "a"), (5, 9500, "b"), (6, 4500, "a")])
    land("own", change, [("8", "a", 9000), ("9", "b", 9501)])
    run_available(start)
    write_end_marker(spark, records.schema, scratch, "event_ms")
    run_available(start)
    found = {r.log_id: r.owner_id for r in live_joins.read_owned_records(spark, f"{scratch}/out").collect()}
    assert found == {1: None, 2: "6", 3: None, 4: "8", 5: None, 6: "6"}
