"""Pairs of large groups and the use of a cluster by overlapping tasks, on rows built here."""

from __future__ import annotations

import json
import os

import pytest

import oracle
from logweave.plans.behaviors import pairs_in_group
from logweave.plans.engine_logs import utilization
from logweave.plans.metrics import STORAGE_FULL_FORECAST_SQL, storage_full_forecast


def test_blocks_of_a_large_group_give_every_pair_once(spark):
    rows = [("a", i) for i in range(40)] + [("b", 1), ("b", 2), ("c", 1)]
    frame = spark.createDataFrame(rows, "g STRING, item LONG")
    expected = sorted((g, x, y) for g, x in rows for h, y in rows if g == h and x != y)
    for block_rows in (7, 1_000):
        assert sorted(map(tuple, pairs_in_group(frame, ["g"], "item", "other", block_rows).collect())) == expected


def test_overlapping_tasks_count_once_as_busy_time(spark):
    def task(launch, finish, event="SparkListenerTaskEnd"):
        return json.dumps({"Event": event, "Stage ID": 0, "Task Info": {"Launch Time": launch, "Finish Time": finish}})

    hour = 3_600_000
    lines = [task(0, 100), task(50, 150), task(150, 200), task(hour, 3 * hour), task(hour, 3 * hour), task(5, 5), task(7, None),
             task(0, 9 * hour, "SparkListenerTaskStart"), task(0, 9 * hour)[:-4], "", None]
    found = utilization(spark.createDataFrame([("x", line) for line in lines], "app STRING, line STRING")).collect()
    assert [tuple(r) for r in found] == [("x", 5, 0, 3 * hour, 200 + 2 * hour, 250 + 4 * hour, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_storage_forecast_matches_sql(spark, data_root, folder):
    """Slopes differ in their last digits, so figures are compared by their relative size."""
    base = os.path.join(data_root, folder)
    expected = oracle.duck_connection(base).sql(STORAGE_FULL_FORECAST_SQL).fetchall()
    found = storage_full_forecast(spark, base).collect()
    assert len(found) == len(expected) > 0
    for own, other in zip(sorted(map(tuple, found)), sorted(expected)):
        assert own[0] == other[0] and own[1:] == pytest.approx(other[1:], rel=1e-9)
