"""Wide-column cell stores as tables: rows written as (row_key, family, qualifier, value)
cells, and bulk put and delete mutations applied to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_cells(df: DataFrame, row_key: str, family: str, columns: Sequence[str], version: str) -> DataFrame:
    """One cell per (row, column): values as text, tagged with a version column."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return df.select(F.col(row_key).cast("string").alias("row_key"), F.lit(family).alias("family"),
                     cells.alias("c"), F.col(version).alias("version")).select(
        "row_key", "family", "c.qualifier", "c.value", "version")


def standing_cells(mutations: DataFrame, row: Sequence[str] = ("row_key",)) -> DataFrame:
    """Cells that stand after all puts and row deletes, in whatever order and however often they come.

    ``mutations`` has the row's key columns ``row``, ``family``, ``qualifier``, ``value``, ``version`` and ``op``: a 'put' of a cell, or a
    'delete' of all cells of its row up to its version. Of puts with one version the largest value stays.
    """
    puts = mutations.where("op = 'put'").groupBy(*row, "family", "qualifier").agg(F.max(F.struct("version", "value")).alias("cell"))
    deletes = mutations.where("op = 'delete'").groupBy(*row).agg(F.max("version").alias("deleted"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"d.{c}")) for c in row]
    return (puts.alias("p").join(deletes.alias("d"), same, "left").where("deleted is null or cell.version > deleted")
            .select(*[f"p.{c}" for c in row], "family", "qualifier", "cell.value", "cell.version"))
