"""Ordered scans (running totals, running maxima, row numbers, session starts) that stay
parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into one task. These
operators cut each key's order into chunks (an epoch-aligned bucket of the first order
column), scan each chunk on its own, and add a carry computed from the chunk totals of all
earlier chunks. The chunk table has one row per (key, chunk), so it is small next to the
data, and the per-chunk scan is spread over as many tasks as there are chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.columns import col_

_CHUNK = "__chunk"
_CARRY = "__carry"


def _chunk_col(order_first: str, chunk_size) -> Column:
    return F.floor(F.col(order_first) / F.lit(chunk_size)).cast("bigint")


def _carry(chunk_totals: DataFrame, keys: list, agg, fanout: int = 3600) -> DataFrame:
    """Aggregate of all earlier chunks of the same key, for each chunk.

    With keys, a window per key over its chunks. Without keys (one global order) a single
    window over every chunk would run in one task, so the carry is built in two levels:
    chunks are grouped into super-chunks of ``fanout``; a window per super-chunk gives the
    carry inside it, and a window over the (few) super-chunk totals the carry between them.
    """
    if keys:
        before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        return chunk_totals.select(*keys, _CHUNK, agg("__chunk_val").over(before).alias(_CARRY))
    sup = chunk_totals.withColumn("__super", F.floor(F.col(_CHUNK) / F.lit(fanout)).cast("bigint"))
    inside = Window.partitionBy("__super").orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    local = sup.withColumn("__in_super", agg("__chunk_val").over(inside))
    supers = sup.groupBy("__super").agg(agg("__chunk_val").alias("__super_val"))
    across = Window.orderBy("__super").rowsBetween(Window.unboundedPreceding, -1)
    super_carry = supers.select("__super", agg("__super_val").over(across).alias("__super_carry"))
    if agg is F.sum:
        total = F.coalesce("__super_carry", F.lit(0)) + F.coalesce("__in_super", F.lit(0))
        total = F.when(F.col("__super_carry").isNull() & F.col("__in_super").isNull(), F.lit(None)).otherwise(total)
    else:
        total = F.greatest("__super_carry", "__in_super")
    return (local.join(super_carry, "__super", "left")
            .select(_CHUNK, total.alias(_CARRY)))


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                      out: str, how: str = "sum", chunk_size: int = 60_000,
                      inclusive: bool = True) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` per key along ``order``.

    ``order`` must fully order the rows of a key and start with a numeric column whose
    bucket of ``chunk_size`` defines the chunks. With ``inclusive=False`` the current row is
    left out (the value "before" it). Sums ignore nulls and start at 0; maxima are null
    until the first non-null value.
    """
    keys = list(keys)
    order = list(order)
    agg = F.sum if how == "sum" else F.max
    with_chunk = df.withColumn(_CHUNK, _chunk_col(order[0], chunk_size))
    upper = Window.currentRow if inclusive else -1
    inner_w = (Window.partitionBy(*keys, _CHUNK).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upper))
    scanned = with_chunk.withColumn("__inner", agg(value).over(inner_w))
    # Chunk totals come from the rows already partitioned by (key, chunk): no new shuffle.
    chunk_totals = scanned.groupBy(*keys, _CHUNK).agg(agg(value).alias("__chunk_val"))
    carry = _carry(chunk_totals, keys, agg)
    joined = scanned.join(carry, on=[*keys, _CHUNK], how="left")
    if how == "sum":
        total = F.coalesce(F.col(_CARRY), F.lit(0)) + F.coalesce(F.col("__inner"), F.lit(0))
    else:
        total = F.greatest(F.col(_CARRY), F.col("__inner"))
    return joined.withColumn(out, total).drop(_CHUNK, _CARRY, "__inner")


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
                  chunk_size: int = 60_000) -> DataFrame:
    """1-based position of each row within its key along ``order``."""
    return running_aggregate(df.withColumn("__one", F.lit(1)), keys, order, "__one", out,
                             "sum", chunk_size).drop("__one").withColumn(out, F.col(out).cast("bigint"))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   out: str, chunk_size: int = 60_000) -> DataFrame:
    """``out`` = ``value`` of the previous row of the same key (null for the first row).

    Within a chunk this is ``lag``; the first row of a chunk takes the last value of the
    nearest earlier non-empty chunk. Requires ``value`` to be non-decreasing along ``order``
    (it is used for time columns), so a chunk's last value is its maximum.
    """
    keys = list(keys)
    order = list(order)
    with_chunk = df.withColumn(_CHUNK, _chunk_col(order[0], chunk_size))
    last_of_chunk = with_chunk.groupBy(*keys, _CHUNK).agg(F.max(value).alias("__last"))
    prev_chunk = Window.partitionBy(*keys).orderBy(_CHUNK)
    carry = last_of_chunk.select(*keys, _CHUNK, F.lag("__last").over(prev_chunk).alias(_CARRY))
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    lagged = with_chunk.withColumn("__lag", F.lag(value).over(w))
    return (lagged.join(carry, on=[*keys, _CHUNK], how="left")
            .withColumn(out, F.coalesce(F.col("__lag"), F.col(_CARRY)))
            .drop(_CHUNK, _CARRY, "__lag"))


def session_starts(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                   gap, out: str = "session_start", strict: bool = False,
                   chunk_size: int = 3_600_000) -> DataFrame:
    """Gaps and islands: ``out`` is the start time of the session holding each row.

    A row opens a new session when it comes ``gap`` or more after the previous row of its
    key (more than ``gap`` when ``strict``); ``order`` starts with ``time_col``. One
    shuffle partitions the rows by (key, time chunk); inside a chunk, ``lag`` finds the
    openings and a running maximum carries the latest one. A per-chunk summary (first and
    last time, latest inner opening; one row per key and chunk) decides whether each
    chunk's first row opens a session and carries the latest opening of earlier chunks.
    """
    keys = list(keys)
    order = list(order)
    c = df.withColumn(_CHUNK, _chunk_col(order[0], chunk_size))
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def opens(later, earlier):
        d = later - earlier
        return (d > F.lit(gap)) if strict else (d >= F.lit(gap))
    lagged = c.withColumn("__lag", F.lag(time_col).over(w))
    rows = (lagged.withColumn("__open_in", F.when(F.col("__lag").isNotNull() & opens(F.col(time_col), F.col("__lag")),
                                                  F.col(time_col)))
            .withColumn("__run_in", F.max("__open_in").over(upto)))
    summary = rows.groupBy(*keys, _CHUNK).agg(F.min(time_col).alias("__first"), F.max(time_col).alias("__last"),
                                              F.max("__open_in").alias("__max_in"))
    cw = Window.partitionBy(*keys).orderBy(_CHUNK)
    prev_last = F.lag("__last").over(cw)
    chunk_tbl = (summary
                 .withColumn("__first_open", F.when(prev_last.isNull() | opens(F.col("__first"), prev_last),
                                                    F.col("__first")))
                 .withColumn("__chunk_open", F.greatest("__first_open", "__max_in"))
                 .withColumn(_CARRY, F.max("__chunk_open").over(cw.rowsBetween(Window.unboundedPreceding, -1)))
                 .select(*keys, _CHUNK, "__first_open", _CARRY))
    res = rows.join(chunk_tbl, [*keys, _CHUNK], "left")
    return (res.withColumn(out, F.greatest(_CARRY, "__first_open", "__run_in"))
            .drop(_CHUNK, _CARRY, "__lag", "__open_in", "__run_in", "__first_open"))


def with_index(df: DataFrame, order: Sequence, out: str = "idx", start: int = 1,
               partitions: int | None = None) -> DataFrame:
    """Global row number along ``order`` without a single-partition window.

    Rows are range-partitioned on the order and sorted within each partition. A row's
    number is its offset inside its partition plus the row count of all earlier
    partitions; that count table has one row per partition, so it is broadcast safely.
    The range partitioner samples its input, and an input fed by a shuffle has no fixed
    row order, so the partitioned rows are checkpointed once (to the session's
    checkpoint folder) and both the counts and the numbering read that same copy.
    ``order`` must be a total order (add tie-breakers), so the numbering is repeatable.
    """
    from logweave.session import work_root
    work_root(df.sparkSession)
    order_cols = [col_(c) for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = (ranged.withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    local = (tagged.withColumn("__local", F.col("__mid") - (F.col("__pid").cast("bigint") * F.lit(1 << 33)))
             .checkpoint(eager=True))
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (local.join(F.broadcast(offsets), "__pid")
            .withColumn(out, (F.col("__off") + F.col("__local") + F.lit(start)).cast("bigint"))
            .drop("__pid", "__mid", "__local", "__off"))
