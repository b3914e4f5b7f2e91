"""A wide-column cell store on a keyed table, changed by puts and row deletes.

Of every cell the newest put is stored, and of every row its last delete. Deletes stay in the table, so an older put that
arrives after a delete doesn't bring its cell back, and mutations can be applied again in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.cells import standing_cells
from logweave.sinks.keyed import stored_rows, upsert_writer


def mutation_writer(table_dir: str, row: Sequence[str] = ("row_key",)):
    """``foreachBatch`` function that applies the mutations of a batch; see :func:`standing_cells` for their columns."""
    cell = [*row, "op", "family", "qualifier"]

    def newest(mutations: DataFrame, _batch_id: int) -> DataFrame:
        put = F.col("op") == "put"
        known = mutations.where(F.col("op").isin("put", "delete")).select(
            *row, "op", F.when(put, F.col("family")).alias("family"), F.when(put, F.col("qualifier")).alias("qualifier"),
            F.when(put, F.col("value")).alias("value"), "version")
        return known.groupBy(*cell).agg(F.max(F.struct("version", "value")).alias("cell")).select(*cell, "cell.value", "cell.version")

    return upsert_writer(table_dir, newest, cell, ["version", "value"], by_batch=False)


def read_cells(spark: SparkSession, table_dir: str, row_schema: str = "row_key STRING", version: str = "TIMESTAMP",
               rows: DataFrame | None = None) -> DataFrame:
    """Standing cells of the store, or only those of the row keys in ``rows``."""
    stored = stored_rows(spark, table_dir, f"{row_schema}, op STRING, family STRING, qualifier STRING, value STRING, version {version}")
    row = [part.split()[0] for part in row_schema.split(",")]
    if rows is not None:
        stored = stored.join(rows.select(*row).distinct(), row, "left_semi")
    return standing_cells(stored, row)
