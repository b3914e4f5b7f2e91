"""Lookups and enrichment joins.

Dimension tables are reduced to one row per key before they are joined, so a lookup never
multiplies fact rows. No join here forces a broadcast of a table whose size is unknown:
the planner compares the (reduced) dimension with ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a sort-merge join beyond it. Reduced dimensions are saved before a large table is joined
to them, as adaptive execution splits a hot key only where both sides are plain shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.columns import col_
from logweave.session import saved


def latest_per_key(dim: DataFrame, keys: Sequence[str], order: Sequence, values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is largest along ``order``.

    ``max_by`` over a struct is a plain hash aggregate with map-side partial
    aggregation, so a key with many rows never gathers in one task.
    """
    ordering = F.struct(*[col_(c) for c in order])
    payload = F.struct(*[F.col(v) for v in values])
    red = dim.groupBy(*keys).agg(F.max_by(payload, ordering).alias("__v"))
    return red.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str], values: dict[str, object],
           how: str = "left") -> DataFrame:
    """Left join of a fact table to a dimension already unique on ``on``, which is saved first.

    ``values`` maps dimension columns to the default used when there is no match.
    """
    joined = fact.join(saved(dim), on=list(on), how=how)
    for name, default in values.items():
        if default is not None:
            joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(default)))
    return joined


def exclude_keys(df: DataFrame, blocked: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key is not in ``blocked`` (left anti join on distinct keys)."""
    keys = blocked.select(*on).distinct()
    return df.join(keys, on=list(on), how="left_anti")


def range_lookup(fact: DataFrame, num_col: str, ranges: DataFrame, start: str, end: str,
                 values: Sequence[str], bucket_bits: int = 16) -> DataFrame:
    """Attach the values of the range with ``start <= num <= end`` (ranges do not overlap).

    A range join becomes an equi-join on a coarse bucket (``num >> bucket_bits``): each
    range is listed once per bucket it covers, each fact row probes only its own bucket,
    and the exact bounds are checked after the match. Facts without a match keep nulls.
    """
    exploded = (ranges
                .withColumn("__b", F.explode(F.sequence(F.shiftright(F.col(start), bucket_bits),
                                                         F.shiftright(F.col(end), bucket_bits))))
                .select("__b", F.col(start).alias("__lo"), F.col(end).alias("__hi"), *values))
    probe = fact.withColumn("__b", F.shiftright(F.col(num_col), bucket_bits))
    cond = ((probe["__b"] == exploded["__b"])
            & (probe[num_col] >= exploded["__lo"]) & (probe[num_col] <= exploded["__hi"]))
    return probe.join(exploded, cond, "left").drop("__b", "__lo", "__hi")


def interval_lookup(fact: DataFrame, dim: DataFrame, key: str, fact_time: str,
                    dim_time: str, value: str, tie_order=None) -> DataFrame:
    """As-of lookup: the dimension row of the same key with the largest ``dim_time`` not
    after ``fact_time``; null before the first one.

    The change log is turned into validity intervals [from, next_from) per key (a window
    over the small dimension only); facts then join on key plus an interval test, which
    plans as an equi-join with a condition.
    """
    tie = tie_order if tie_order is not None else F.col(value)
    one_per_time = (dim.groupBy(key, dim_time)
                    .agg(F.min_by(F.col(value), tie).alias(value)))
    w = Window.partitionBy(key).orderBy(dim_time)
    intervals = (one_per_time
                 .withColumn("__to", F.lead(dim_time).over(w))
                 .select(F.col(key).alias("__k"), F.col(dim_time).alias("__from"), "__to",
                         F.col(value).alias("__val")))
    intervals = saved(intervals)
    cond = ((fact[key] == intervals["__k"]) & (fact[fact_time] >= intervals["__from"])
            & (intervals["__to"].isNull() | (fact[fact_time] < intervals["__to"])))
    return (fact.join(intervals, cond, "left")
            .withColumnRenamed("__val", value)
            .drop("__k", "__from", "__to"))


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_val: str, right_val: str,
                  left_out: str, right_out: str) -> DataFrame:
    """Per key, the sorted distinct values of each side; a missing side is an empty list."""
    lv = left.groupBy(key).agg(F.sort_array(F.collect_set(left_val)).alias(left_out))
    rv = right.groupBy(key).agg(F.sort_array(F.collect_set(right_val)).alias(right_out))
    empty = F.array().cast("array<string>")
    return (lv.join(rv, on=key, how="full")
            .withColumn(left_out, F.coalesce(F.col(left_out), empty))
            .withColumn(right_out, F.coalesce(F.col(right_out), empty)))


def point_in_boxes(points: DataFrame, boxes: DataFrame, lon: str, lat: str, label: str, key: str,
                   cell_deg: float = 1.0, default: str = "") -> DataFrame:
    """Label each point (unique on ``key``) with the box holding it (``default`` when none).

    Boxes (min_lon, max_lon, min_lat, max_lat, label) are listed once per grid cell they
    cover; a point probes only its own cell, and the exact bounds are tested after the
    equi-join. Where boxes overlap, the smallest box wins, then the smaller label."""
    def cell(c):
        return F.floor(F.col(c) / F.lit(cell_deg)).cast("bigint")
    b = (boxes
         .withColumn("__cx", F.explode(F.sequence(cell("min_lon"), cell("max_lon"))))
         .withColumn("__cy", F.explode(F.sequence(cell("min_lat"), cell("max_lat"))))
         .withColumn("__area", (F.col("max_lon") - F.col("min_lon")) * (F.col("max_lat") - F.col("min_lat")))
         .select("__cx", "__cy", "min_lon", "max_lon", "min_lat", "max_lat", "__area",
                 F.col(label).alias("__label")))
    p = points.withColumn("__cx", cell(lon)).withColumn("__cy", cell(lat))
    cond = ((p["__cx"] == b["__cx"]) & (p["__cy"] == b["__cy"])
            & (p[lon] >= b["min_lon"]) & (p[lon] <= b["max_lon"])
            & (p[lat] >= b["min_lat"]) & (p[lat] <= b["max_lat"]))
    hits = (p.select(key, "__cx", "__cy", lon, lat).join(b, cond)
            .groupBy(key).agg(F.min(F.struct("__area", "__label")).alias("__best")))
    return (p.join(hits, key, "left")
            .withColumn(label, F.coalesce(F.col("__best.__label"), F.lit(default)))
            .drop("__cx", "__cy", "__best"))
