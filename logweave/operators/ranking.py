"""Grouped top-N, global top-k, ordered limits and seeded samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.columns import col_


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence, n: int,
                    out: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows per group along ``order`` with gap-free ranks 1..n.

    ``row_number`` against a literal ``n`` lets the optimizer insert a partial window
    group limit before the shuffle, so each map task forwards at most ``n`` rows per
    group, however large one group is. Equal values take separate places.
    """
    w = Window.partitionBy(*group).orderBy(*[col_(c) for c in order])
    return (df.withColumn(out, F.row_number().over(w))
            .where(F.col(out) <= F.lit(n)))


def top_k(df: DataFrame, order: Sequence, k: int, out: str = "rnk") -> DataFrame:
    """Global top-k: a bounded sort-and-limit, then ranks over the k survivors."""
    order_cols = [col_(c) for c in order]
    head = df.orderBy(*order_cols).limit(k)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order_cols)))


def sample_n(df: DataFrame, n: int, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Exactly ``n`` rows (all if fewer), without replacement, repeatable for a seed.

    Equal rows are counted and numbered, and each gets a seeded hash of its columns and its number;
    the ``n`` smallest hashes win. So the draw depends on the rows alone, not on files or splits.
    """
    keys = [F.col(c) for c in key_cols]
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    each = counted.withColumn("__i", F.explode(F.sequence(F.lit(1), F.least("__n", F.lit(n)))))
    return each.orderBy(F.xxhash64(F.lit(seed), *keys, "__i"), *keys, "__i").limit(n).drop("__n", "__i")
