"""Records of quoted CSV files, also where fields hold line breaks, with each file read by many tasks.

Whether a line break ends a record depends on the number of quotes before it in the file. So a first pass counts the quotes of each
block of a file, which tells for every block whether it begins inside a field. The second pass puts lines together to records block by
block; only records that cross from one block to the next are moved. Quotes must be written as the format asks: in quoted fields only, inner ones doubled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of a file that one task reads.
BLOCK_BYTES = 64 << 20
_SCHEMA = "file STRING, block BIGINT, step INT, opens BOOLEAN, whole BOOLEAN, first BOOLEAN, record STRING"
_ARROW = pa.schema([("file", pa.string()), ("block", pa.int64()), ("step", pa.int32()), ("opens", pa.bool_()), ("whole", pa.bool_()),
                    ("first", pa.bool_()), ("record", pa.string())])


def _lines(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Lines with the file and block that they begin in. Both passes must see the same blocks, so their size is fixed in a session
    of its own; by default it would follow the number of cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return (session.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"))


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of ``(file, block, inside, value)`` rows in reading order; ``inside`` tells that the block begins within a field.

    A record that begins or ends in another block comes out in parts: ``opens`` marks the part with its beginning."""
    at, quotes, fresh, parts, opened, first = None, 0, True, [], False, False

    def row(text: str, opens: bool, whole: bool, step: int, first: bool) -> pa.RecordBatch:
        values = (*at, step, opens, whole, first, text)
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _ARROW)], schema=_ARROW)

    for batch in batches:
        files, blocks, inside = (batch.column(i) for i in range(3))
        starts = np.asarray(blocks)
        names = np.asarray(files.dictionary_encode().indices)
        edges = [0, *(np.flatnonzero((np.diff(starts) != 0) | (np.diff(names) != 0)) + 1), len(starts)]
        for low, high in zip(edges, edges[1:]):
            if low == high:
                continue
            here = (files[low].as_py(), int(starts[low]))
            if here != at:
                if parts:
                    yield row("\n".join(parts), opened, False, 1, first)
                at, quotes, fresh, parts, opened, first = here, int(inside[low].as_py()), here[1] == 0, [], False, False
            values = batch.column(3).slice(low, high - low)
            after = quotes + np.cumsum(np.asarray(pc.count_substring(values, '"')))
            before = np.concatenate([[quotes], after[:-1]])
            quotes = int(after[-1]) % 2
            single = (before % 2 == 0) & (after % 2 == 0)
            for i in np.flatnonzero(~single):
                if before[i] % 2 == 0:
                    opened, first = True, fresh and i == 0
                parts.append(values[i].as_py())
                if after[i] % 2 == 0:
                    yield row("\n".join(parts), opened, opened, 0, first)
                    parts, opened, first = [], False, False
            lines = values.filter(pa.array(single))
            if len(lines):
                n = len(lines)
                leads = np.zeros(n, dtype=bool)
                leads[0] = fresh and single[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at[0]] * n, pa.string()), pa.array(np.full(n, at[1])), pa.array(np.zeros(n, dtype=np.int32)),
                     pa.array(np.ones(n, dtype=bool)), pa.array(np.ones(n, dtype=bool)), pa.array(leads), lines.cast(pa.string())], schema=_ARROW)
            fresh = False
    if parts:
        yield row("\n".join(parts), opened, False, 1, first)


def csv_records(spark: SparkSession, path: str, header: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every record of the files below ``path`` as its text (``record``), without blank lines and, with ``header``, without the first of each file."""
    lines = _lines(spark, path, block_bytes)
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(F.regexp_count("value", F.lit('"'))).alias("quotes"))
    # one short row for each block that begins within a field, so it fits every task
    within = blocks.withColumn("inside", F.sum("quotes").over(in_file) % 2 == 1).where("inside").select("file", "block", "inside")
    found = (lines.join(F.broadcast(within), ["file", "block"], "left")
             .select("file", "block", F.coalesce("inside", F.lit(False)).alias("inside"), "value").mapInArrow(_assemble, _SCHEMA))
    # two parts of a block at the most
    order = Window.partitionBy("file").orderBy("block", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossing = (found.where("NOT whole").withColumn("number", F.sum(F.col("opens").cast("int")).over(order))
                .groupBy("file", "number").agg(F.max("first").alias("first"), F.array_sort(F.collect_list(F.struct("block", "step", "record"))).alias("parts"))
                .select("first", F.array_join("parts.record", "\n").alias("record")))
    records = found.where("whole").select("first", "record").union(crossing)
    kept = records.where(~F.col("first")) if header else records
    return kept.where(F.col("record").rlike(r"\S")).select(F.regexp_replace("record", r"\r\z", "").alias("record"))
