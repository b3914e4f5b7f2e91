"""Tables kept on files: buckets for joins, levels of keyed tables, and the cell store."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logweave.plans import behaviors, orders
from logweave.schemas import BEHAVIORS
from logweave.sinks import bucketed, keyed
from logweave.sinks.cells import mutation_writer, read_cells
from logweave.sources.tables import load_table


def test_stored_buckets_join_without_an_exchange(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    orders.store_orders(spark, base, scratch, 4)
    joined = orders.join_stored_orders(spark, scratch)
    assert joined.count() == spark.read.parquet(f"{base}/lineitem.parquet").count()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    for name in ("orders", "lines"):  # as another session would find them
        spark.sql(f"DROP TABLE {bucketed._catalog_name(os.path.join(scratch, name))}")
    again = orders.join_stored_orders(spark, scratch)
    assert "Exchange" not in again._jdf.queryExecution().executedPlan().toString() and again.exceptAll(joined).isEmpty()


@pytest.mark.parametrize("by_batch", [True, False])
def test_fifty_batches_are_read_from_few_folders(spark, scratch, by_batch):
    schema = "word STRING, cnt BIGINT, gone BOOLEAN"
    options = {"keys": ["word"], "order": ["cnt"], "by_batch": by_batch}
    merged, plain = (os.path.join(scratch, n) for n in ("merged", "plain"))
    levels = keyed.upsert_writer(merged, removed="gone", **options)
    single = keyed.upsert_writer(plain)
    last, largest = {}, {}
    for batch_id in range(50):
        rows = [(f"w{(batch_id * k) % 11}", (7 * batch_id * k) % 100, (batch_id + k) % 9 == 0) for k in (1, 3)]
        rows = list({r[0]: r for r in rows}.values())
        frame = spark.createDataFrame(rows, schema).coalesce(1)
        for write in (levels, single):
            write(frame, batch_id)
        if batch_id in (7, 30):
            levels(frame, batch_id)  # replayed after a failure
        last |= {r[0]: r for r in rows}
        for r in rows:
            largest[r[0]] = max(largest.get(r[0], r), r, key=lambda x: x[1])
    read = lambda folder: keyed.read_upserted(spark, folder, ["word"], schema, ["cnt"], by_batch).where("not gone")
    expected = {r for r in (last if by_batch else largest).values() if not r[2]}
    assert {tuple(r)[:2] for r in read(plain).collect()} == {tuple(r)[:2] for r in read(merged).collect()} == {r[:2] for r in expected}
    stored = keyed.stored_rows(spark, merged, schema)
    assert len(stored.inputFiles()) <= 9 < len(keyed.stored_rows(spark, plain, schema).inputFiles())


CELLS = "row_key STRING, family STRING, qualifier STRING, value STRING, version LONG, op STRING"


def test_an_older_put_after_a_delete_stays_gone(spark, scratch):
    write = mutation_writer(scratch)
    batches = [[("r", "info", "name", "x", 1, "put"), ("s", "info", "name", "z", 1, "put")], [("r", None, None, None, 5, "delete")],
               [("r", "info", "name", "late", 4, "put"), ("r", "info", "money", "5", 6, "put"), ("r", "info", "money", "5", None, "other")]]
    for batch_id, rows in enumerate(batches + batches[::-1]):
        write(spark.createDataFrame(rows, CELLS), batch_id)
    read = lambda **rows: sorted((r.row_key, r.qualifier, r.value) for r in read_cells(spark, scratch, version="LONG", **rows).collect())
    assert read() == [("r", "money", "5"), ("s", "name", "z")]
    assert read(rows=spark.createDataFrame([("s",), ("s",), ("t",)], "row_key STRING")) == [("s", "name", "z")]


def test_interests_are_read_back_by_key(spark, scratch):
    at = lambda hour: dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc)
    rows = [("u", "p", None, "cart", at(1)), ("u", "p", None, " FAV", at(4)), ("u", "p", None, "buy", at(3)), ("v", "p", None, "cart", at(2)),
            ("v", "q", None, "pv", at(2))]
    actions = spark.createDataFrame(rows, BEHAVIORS)
    write = mutation_writer(scratch, ["user_id", "product_id"])
    for batch_id in (0, 1):
        write(behaviors.interest_mutations(actions), batch_id)
    assert {tuple(r)[:3] for r in behaviors.read_interests(spark, scratch).collect()} == {("u", "p", "fav"), ("v", "p", "cart")}
    asked = spark.createDataFrame([("u", "p")], "user_id STRING, product_id STRING")
    assert [tuple(r)[:3] for r in behaviors.read_interests(spark, scratch, asked).collect()] == [("u", "p", "fav")]
