"""Product-behaviour (clickstream) jobs: hot items per sliding window, behaviour counts per
product and the top purchased categories per day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import norm_key, ts_to_ms
from logweave.operators.ranking import top_n_per_group
from logweave.operators.windows import window_start, with_sliding
from logweave.session import new_run_dir
from logweave.sinks.cells import mutation_writer, read_cells
from logweave.sources.tables import files_per_batch, load_table, stream_table
from logweave.streaming.fs import make_folder
from logweave.streaming.ordered import replay_delay
from logweave.streaming.runner import marked_source, run_bounded
from logweave.streaming.sinks import batch_folder, read_batches

HOT_WINDOW_MS = 10 * 60 * 1000
HOT_SLIDE_MS = 60 * 1000
HOT_TOP_N = 3

HOT_ITEMS_TOP3_SQL = """
WITH b AS (
  SELECT lower(trim(behavior)) AS behavior, product_id,
         epoch_ms(event_ts) AS t
  FROM behaviors WHERE behavior IS NOT NULL
), w AS (
  SELECT (t // 60000 + i) * 60000 AS window_end_ms, behavior, product_id
  FROM b, range(1, 11) AS s(i)
), c AS (
  SELECT window_end_ms, behavior, product_id, count(*) AS cnt FROM w GROUP BY ALL
)
SELECT window_end_ms, behavior, product_id, cnt,
       CAST(row_number() OVER (PARTITION BY window_end_ms, behavior
                               ORDER BY cnt DESC, product_id) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 3
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH r AS ({HOT_ITEMS_TOP3_SQL})
SELECT window_end_ms, behavior, CAST(count(*) AS INTEGER) AS items,
       'window end: ' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No.' || rnk || ' product=' || product_id || ' behavior=' || behavior || ' cnt=' || cnt,
                  chr(10) ORDER BY rnk) AS report
FROM r GROUP BY window_end_ms, behavior
"""

PRODUCT_BEHAVIOR_COUNTS_SQL = """
WITH b AS (SELECT product_id, lower(trim(behavior)) AS b FROM behaviors)
SELECT product_id,
       count(*) FILTER (WHERE b = 'pv') AS pv, count(*) FILTER (WHERE b = 'cart') AS cart,
       count(*) FILTER (WHERE b = 'fav') AS fav, count(*) FILTER (WHERE b = 'buy') AS buy
FROM b WHERE b IN ('pv', 'cart', 'fav', 'buy') GROUP BY product_id
"""

HOT_CATEGORIES_DAILY_SQL = """
WITH c AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, category_id, count(*) AS buys
  FROM behaviors WHERE lower(trim(behavior)) = 'buy' AND category_id IS NOT NULL GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY buys DESC, category_id) AS INTEGER) AS rnk,
       category_id, buys
FROM c QUALIFY rnk <= 3
"""


# ---------------------------------------------------------------- hot items (batch core)

def hot_item_counts(behaviors: DataFrame, size_ms: int = HOT_WINDOW_MS,
                    slide_ms: int = HOT_SLIDE_MS) -> DataFrame:
    """Actions per (window end, behaviour, product) over sliding event-time windows.

    Rows are first counted per (slide bucket, behaviour, product), with map-side partial
    aggregation, so a hot product collapses to one row per minute before anything moves;
    only those counts are fanned out to the ``size / slide`` windows that contain the
    bucket and summed per window."""
    b = (behaviors.where(F.col("behavior").isNotNull())
         .select(norm_key("behavior").alias("behavior"), "product_id",
                 window_start(ts_to_ms("event_ts"), slide_ms).alias("t")))
    per_slide = b.groupBy("t", "behavior", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return (with_sliding(per_slide, "t", size_ms, slide_ms)
            .groupBy("window_end_ms", "behavior", "product_id")
            .agg(F.sum("n").alias("cnt")))


def rank_hot_items(counts: DataFrame, n: int = HOT_TOP_N) -> DataFrame:
    """Top ``n`` products per (window end, behaviour): count desc, then product id."""
    ranked = top_n_per_group(counts, ["window_end_ms", "behavior"],
                             [F.col("cnt").desc(), F.col("product_id").asc()], n)
    return ranked.select("window_end_ms", "behavior", "product_id", "cnt",
                         F.col("rnk").cast("int").alias("rnk"))


def hot_items_batch(behaviors: DataFrame, n: int = HOT_TOP_N) -> DataFrame:
    return rank_hot_items(hot_item_counts(behaviors), n)


# ---------------------------------------------------------------- hot items (stream job)

MINUTES_SCHEMA = "minute_ms BIGINT, behavior STRING, product_id STRING, n BIGINT"
CLOCK_SCHEMA = "high_ms BIGINT, open ARRAY<STRUCT<batch_id: BIGINT, first: BIGINT, last: BIGINT>>"


def hot_items_writer(out_dir: str, n: int = HOT_TOP_N, delay_ms: int = 1_800_000, size_ms: int = 600_000, slide_ms: int = 60_000):
    """``foreachBatch`` function that ranks each sliding window once, when the stream is ``delay_ms`` past its end.

    A micro-batch adds its counts per minute, and a clock: the latest event time so far, and which batches hold minutes of windows that are
    still open. Windows that the clock has passed since the last batch are then summed from those minutes. Actions whose last window
    is closed already go to the side output ``late``. All of it is stored by batch id, so a replayed batch rewrites its own files.
    """
    def _write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"batch={batch_id:012d}"
        high, held = 0, []
        if batch_id:
            high, held = spark.read.schema(CLOCK_SCHEMA).parquet(batch_folder(os.path.join(out_dir, "clock"), batch_id - 1)).first()
        closed = high - delay_ms
        minute = F.floor(ts_to_ms("event_ts") / slide_ms).cast("bigint") * slide_ms
        own = batch_folder(os.path.join(out_dir, "minutes"), batch_id)
        # rows without a behaviour aren't counted, but they move the clock
        (batch.where("event_ts is not null").groupBy(minute.alias("minute_ms"), norm_key("behavior").alias("behavior"), "product_id")
         .agg(F.count("*").alias("n"), F.max(ts_to_ms("event_ts")).alias("high_ms")).write.mode("overwrite").parquet(own))
        live, late = F.col("behavior").isNotNull(), F.col("minute_ms") + size_ms <= closed
        found = spark.read.schema(f"{MINUTES_SCHEMA}, high_ms BIGINT").parquet(own).agg(
            F.coalesce(F.max("high_ms"), F.lit(0)).alias("high"), F.count_if(live & late).alias("late"),
            F.min(F.when(live & ~late, F.col("minute_ms"))).alias("first"), F.max(F.when(live & ~late, F.col("minute_ms"))).alias("last")).first()
        if found["late"]:
            batch.where(live & (minute + size_ms <= closed)).write.mode("overwrite").parquet(os.path.join(out_dir, "late", folder))
        high = max(high, found["high"])
        held = [tuple(h) for h in held] + ([(batch_id, found["first"], found["last"])] if found["last"] is not None else [])
        still_open = [h for h in held if h[2] + size_ms > high - delay_ms]
        spark.createDataFrame([(high, still_open)], CLOCK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "clock", folder))

        touched = [batch_folder(os.path.join(out_dir, "minutes"), h[0]) for h in held if h[1] < high - delay_ms]
        if not touched:
            return
        minutes = spark.read.schema(MINUTES_SCHEMA).parquet(*touched).where(
            live & (F.col("minute_ms") + size_ms > closed) & (F.col("minute_ms") < high - delay_ms))
        ends = F.explode(F.sequence(F.col("minute_ms") + slide_ms, F.col("minute_ms") + size_ms, F.lit(slide_ms)))
        windows = (minutes.groupBy("minute_ms", "behavior", "product_id").agg(F.sum("n").alias("n"))
                   .withColumn("window_end_ms", ends).where((F.col("window_end_ms") > closed) & (F.col("window_end_ms") <= high - delay_ms))
                   .groupBy("window_end_ms", "behavior", "product_id").agg(F.sum("n").alias("cnt")))
        rank_hot_items(windows, n).write.mode("overwrite").parquet(os.path.join(out_dir, "ranked", folder))
    return _write


def start_hot_items_stream(stream: DataFrame, out_dir: str, checkpoint: str, n: int = HOT_TOP_N,
                           available_now: bool = True, delay_ms: int = 1_800_000):
    """Top products of every sliding window of a behaviour stream, and a side output of actions later than ``delay_ms``."""
    for output in ("ranked", "late"):
        make_folder(stream.sparkSession, os.path.join(out_dir, output))
    writer = (stream.select("event_ts", "behavior", "product_id", "user_id", "category_id").writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(hot_items_writer(out_dir, n, delay_ms)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


HOT_ITEMS_SCHEMA = "window_end_ms BIGINT, behavior STRING, product_id STRING, cnt BIGINT, rnk INT"


def hot_items_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every minute, the three products with most actions per behaviour over the last ten
    minutes of event time, computed by the streaming job over the behaviours table."""
    run = new_run_dir(spark, "hot_items")
    out, ck = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    stored = load_table(spark, base_dir, "behaviors")
    files, delay = files_per_batch(stored), replay_delay(stored, ts_to_ms("event_ts"), 1_800_000)
    src = marked_source(spark, stream_table(spark, base_dir, "behaviors", files), run)
    run_bounded(spark, lambda: start_hot_items_stream(src, out, ck, delay_ms=int(delay.split()[0])), src.schema, run, "event_ts",
                marker_first=files is None)
    return read_batches(spark, os.path.join(out, "ranked"), HOT_ITEMS_SCHEMA)


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One printable text block per (window end, behaviour) listing the ranked products."""
    ranked = hot_items_batch(load_table(spark, base_dir, "behaviors"))
    return format_ranking(ranked)


def format_ranking(ranked: DataFrame) -> DataFrame:
    line = F.format_string("No.%d product=%s behavior=%s cnt=%d",
                           F.col("rnk"), F.col("product_id"), F.col("behavior"), F.col("cnt"))
    grouped = (ranked.groupBy("window_end_ms", "behavior")
               .agg(F.sort_array(F.collect_list(F.struct("rnk", line.alias("line")))).alias("lines")))
    header = F.concat(F.lit("window end: "),
                      F.date_format(F.timestamp_millis("window_end_ms"), "yyyy-MM-dd HH:mm:ss"))
    return grouped.select(
        "window_end_ms", "behavior", F.size("lines").cast("int").alias("items"),
        F.array_join(F.concat(F.array(header), F.transform("lines", lambda s: s["line"])), "\n").alias("report"))


# ---------------------------------------------------------------- per-product and per-day

def product_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each product was viewed, carted, favourited and bought (one pass, pivoted
    by conditional counts)."""
    b = load_table(spark, base_dir, "behaviors").select("product_id", norm_key("behavior").alias("b"))
    kinds = ["pv", "cart", "fav", "buy"]
    return (b.where(F.col("b").isin(kinds)).groupBy("product_id")
            .agg(*[F.count(F.when(F.col("b") == k, 1)).alias(k) for k in kinds]))


def hot_categories_daily(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` categories with most purchases per UTC day."""
    b = load_table(spark, base_dir, "behaviors")
    buys = (b.where((norm_key("behavior") == "buy") & F.col("category_id").isNotNull())
            .groupBy(F.to_date("event_ts").alias("day"), "category_id")
            .agg(F.count(F.lit(1)).alias("buys")))
    ranked = top_n_per_group(buys, ["day"], [F.col("buys").desc(), F.col("category_id").asc()], n)
    return ranked.select("day", F.col("rnk").cast("int").alias("rnk"), "category_id", "buys")


BEHAVIOR_FUNNEL_DAILY_SQL = """
WITH b AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, user_id, lower(trim(behavior)) AS b FROM behaviors
  WHERE lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')
), u AS (
  SELECT day, user_id, bool_or(b = 'pv') AS viewed, bool_or(b = 'cart') AS carted, bool_or(b = 'buy') AS bought
  FROM b GROUP BY 1, 2
)
SELECT day, count(*) FILTER (WHERE viewed) AS viewers, count(*) FILTER (WHERE carted) AS carters,
       count(*) FILTER (WHERE bought) AS buyers, count(*) FILTER (WHERE viewed AND bought) AS viewed_and_bought,
       CASE WHEN count(*) FILTER (WHERE viewed) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE viewed AND bought)) / count(*) FILTER (WHERE viewed) END AS view_to_buy
FROM u GROUP BY day
"""


def behavior_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: users who viewed, carted and bought, and the share of viewers who also
    bought that day. One grouped pass per (day, user) sets the flags; a second sums them."""
    b = (load_table(spark, base_dir, "behaviors")
         .select(F.to_date("event_ts").alias("day"), "user_id", norm_key("behavior").alias("b"))
         .where(F.col("b").isin("pv", "cart", "fav", "buy")))
    u = b.groupBy("day", "user_id").agg(
        F.max((F.col("b") == "pv").cast("int")).alias("viewed"),
        F.max((F.col("b") == "cart").cast("int")).alias("carted"),
        F.max((F.col("b") == "buy").cast("int")).alias("bought"))
    d = u.groupBy("day").agg(
        F.sum("viewed").cast("bigint").alias("viewers"), F.sum("carted").cast("bigint").alias("carters"),
        F.sum("bought").cast("bigint").alias("buyers"),
        F.sum(F.col("viewed") * F.col("bought")).cast("bigint").alias("viewed_and_bought"))
    return d.withColumn("view_to_buy", F.when(F.col("viewers") > 0, F.col("viewed_and_bought") / F.col("viewers")))


PRODUCTS_VIEWED_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT user_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, product_id FROM behaviors WHERE lower(trim(behavior)) = 'pv'),
p AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS together
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.day = b.day AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other_id) AS rnk, other_id, together
FROM p QUALIFY rnk <= 3
"""

VISITOR_INTEREST_CELLS_SQL = """
WITH m AS (SELECT user_id, product_id, lower(trim(behavior)) AS op, event_ts FROM behaviors),
d AS (SELECT user_id, product_id, max(event_ts) AS gone FROM m WHERE op = 'buy' GROUP BY 1, 2)
SELECT m.user_id, m.product_id, op AS cell, max(event_ts) AS put_ts
FROM m LEFT JOIN d ON m.user_id = d.user_id AND m.product_id = d.product_id
WHERE op IN ('cart', 'fav') AND (gone IS NULL OR event_ts > gone) GROUP BY 1, 2, 3
"""


def pairs_in_group(rows: DataFrame, group: list[str], item: str, other: str, block_rows: int = 1_000) -> DataFrame:
    """Ordered pairs of different ``item`` values of a group. A large group is cut into blocks of about ``block_rows`` items, and each
    block meets each block under a key of its own, so the pairs of one group are made by many tasks."""
    sizes = rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks")).where("blocks > 1")
    cut = (rows.join(sizes, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
           .withColumn("own", F.pmod(F.xxhash64(item), "blocks")).withColumn("met", F.explode(F.expr("sequence(0L, blocks - 1)"))))
    left = cut.select(*group, item, F.col("own").alias("block"), F.col("met").alias("with_block"))
    right = cut.select(*group, F.col(item).alias(other), F.col("met").alias("block"), F.col("own").alias("with_block"))
    return left.join(right, [*group, "block", "with_block"]).where(F.col(item) != F.col(other)).select(*group, item, other)


def products_viewed_together(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """For each product, the ``n`` others most often viewed by the same visitor on the same day. Products
    meet within one visitor's day only, and their counts are summed before the shuffle."""
    kind = F.lower(F.trim("behavior"))
    views = (load_table(spark, base_dir, "behaviors").where(kind == "pv")
             .select("user_id", F.to_date("event_ts").alias("day"), "product_id").distinct())
    pairs = pairs_in_group(views, ["user_id", "day"], "product_id", "other_id")
    counts = pairs.groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("together"))
    return top_n_per_group(counts, ["product_id"], [F.desc("together"), "other_id"], n).select("product_id", "rnk", "other_id", "together")


INTEREST_ROW = "user_id STRING, product_id STRING"


def interest_mutations(behaviors: DataFrame) -> DataFrame:
    """Actions as changes of the cell store: carted and favourited products are put, a purchase deletes the row."""
    kind = F.lower(F.trim("behavior"))
    return behaviors.where(kind.isin("cart", "fav", "buy")).select(
        "user_id", "product_id", F.lit("interest").alias("family"), kind.alias("qualifier"), F.lit("1").alias("value"),
        F.col("event_ts").alias("version"), F.when(kind == "buy", "delete").otherwise("put").alias("op"))


def read_interests(spark: SparkSession, table_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Standing interests, of all visitors or of the pairs (``user_id``, ``product_id``) in ``rows``."""
    cells = read_cells(spark, table_dir, INTEREST_ROW, rows=rows)
    return cells.select("user_id", "product_id", F.col("qualifier").alias("cell"), F.col("version").alias("put_ts"))


def visitor_interest_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carted and favourited products per visitor, read back from the cell store that all actions were applied to."""
    out = os.path.join(new_run_dir(spark, "interest_cells"), "cells")
    mutation_writer(out, ["user_id", "product_id"])(interest_mutations(load_table(spark, base_dir, "behaviors")), 0)
    return read_interests(spark, out)
