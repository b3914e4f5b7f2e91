"""Helpers shared by the corpus operators: table reads, Arrow batch mapping, label samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweave.session import work_root
from logweave.sources.tables import load_table

#: Rows handed to a Python function at once; keeps a batch of very long texts small.
SLICE_ROWS = 512


def read_columns(spark: SparkSession, base_dir: str, table: str, *columns: str) -> DataFrame:
    return load_table(spark, base_dir, table).select(*columns)


def map_columns(frame: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply ``function`` to slices of Arrow batches.

    It gets one Python list per input column and returns one list per column of ``schema``.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                made = function(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(made, target)], schema=target)

    return frame.mapInArrow(run, schema)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(text, label)`` of at most ``most`` labelled documents, chosen by a hash of the id.

    The bound keeps what a model is fitted on small on a table of any size; the choice is
    the same on every run. Only the chosen ids, ``most`` at the most, are sent to all tasks; texts stay
    where they are read.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``frame`` has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once to the shared checkpoint folder and go on from the files, so that
    later steps neither repeat its work nor depend on what single executors hold."""
    work_root(frame.sparkSession)
    return frame.checkpoint()
