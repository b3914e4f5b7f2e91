"""Jobs over records read from message topics: sales parsing, upserts and folds, word
counts, offset bookkeeping, relays and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import is_decimal_text, strip_trailing, tokens
from logweave.operators.ranking import top_n_per_group
from logweave.operators.scan import with_index
from logweave.operators.scan import running_aggregate
from logweave.sources.tables import load_table

# SQL forms shared by the statements below.
SALES_FIELDS_SQL = """
SELECT topic, partition_id, "offset", record_ts, payload,
       string_split(regexp_replace(payload, ',+$', ''), ',') AS f
FROM (SELECT DISTINCT * FROM topic_records WHERE topic = 'sales')
"""

SALES_CHECKED_SQL = f"""
SELECT *, CASE WHEN len(f) <> 3 THEN 'arity'
               WHEN trim(f[1]) = '' OR trim(f[1]) = '0' THEN 'id'
               WHEN NOT regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'money'
          END AS reason
FROM ({SALES_FIELDS_SQL})
"""

VALID_SALES_SQL = f"""
SELECT partition_id, "offset", record_ts, trim(f[1]) AS id, trim(f[2]) AS name,
       trim(f[3]) AS money_text, CAST(trim(f[3]) AS DOUBLE) AS money
FROM ({SALES_CHECKED_SQL}) WHERE reason IS NULL
"""

SALES_IDEMPOTENT_INGEST_SQL = f"""
SELECT id, name, money, partition_id, "offset" FROM ({VALID_SALES_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_ts DESC, partition_id DESC, "offset" DESC) = 1
"""

SALES_REJECTS_SQL = f"""
SELECT partition_id, "offset", payload, reason FROM ({SALES_CHECKED_SQL}) WHERE reason IS NOT NULL
"""

SALES_TOTALS_BY_NAME_SQL = f"""
SELECT name, count(*) AS ids, sum(money) AS total FROM ({SALES_IDEMPOTENT_INGEST_SQL}) GROUP BY name
"""

SALES_FOLD_BY_NAME_SQL = f"""
SELECT name, sum(money) + 13 * count(DISTINCT partition_id) AS folded, count(DISTINCT partition_id) AS shards
FROM ({VALID_SALES_SQL}) GROUP BY name
"""

SALES_GLOBAL_FOLD_SQL = f"""
WITH m AS (SELECT partition_id, greatest(10, max(money)) AS m FROM ({VALID_SALES_SQL}) GROUP BY 1)
SELECT 10 + coalesce(sum(m), 0) AS result, count(*) AS shards FROM m
"""

SALES_SECONDARY_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY CAST(id AS DECIMAL(38, 0)), money DESC, partition_id, "offset") AS position,
       id, name, money
FROM ({VALID_SALES_SQL})
"""

TOP_SALES_PER_NAME_SQL = f"""
SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY money DESC, record_ts, partition_id, "offset") AS INTEGER) AS rnk,
       id, money
FROM ({VALID_SALES_SQL}) QUALIFY rnk <= 2
"""

SALES_CELL_STORE_SQL = f"""
WITH w AS ({VALID_SALES_SQL}),
cells AS (
  SELECT id AS row_key, 'info' AS family, 'name' AS qualifier, name AS value, record_ts, partition_id, "offset" FROM w
  UNION ALL
  SELECT id, 'info', 'money', money_text, record_ts, partition_id, "offset" FROM w
)
SELECT row_key, family, qualifier, value FROM cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                           ORDER BY record_ts DESC, partition_id DESC, "offset" DESC) = 1
"""

WORD_COUNT_SQL = """
WITH t AS (SELECT lower(trim(unnest(string_split(payload, ',')))) AS word FROM topic_records WHERE topic = 'words')
SELECT word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY word
"""



CONSUMER_RESUME_OFFSETS_SQL = """
SELECT topic, group_id, partition_id, max("offset") AS resume_offset, count(*) AS commits
FROM offset_commits GROUP BY 1, 2, 3
"""

BATCH_OFFSET_RANGES_SQL = """
SELECT topic, partition_id, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS records,
       max("offset") + 1 - min("offset") - count(DISTINCT "offset") AS gaps
FROM topic_records GROUP BY 1, 2
"""


# ---------------------------------------------------------------- sales parsing

def topic_stream(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Records of one topic as delivered (redeliveries included)."""
    return load_table(spark, base_dir, "topic_records").where(F.col("topic") == topic)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a redelivered record repeats every column."""
    return records.distinct()


def check_sales(records: DataFrame) -> DataFrame:
    """Split ``id,name,money`` payloads and classify each: ``reason`` is null for a valid
    record, else 'arity', 'id' or 'money' (the first rule that fails). Trailing commas are
    removed before splitting; an id of '0' is an id error; money must be decimal text."""
    fields = F.split(strip_trailing("payload", ","), ",")
    rid, name, money = (F.trim(F.element_at(fields, i)) for i in (1, 2, 3))
    reason = (F.when(F.size(fields) != 3, "arity")
              .when((rid == "") | (rid == "0"), "id")
              .when(~is_decimal_text(money), "money"))
    return (records.withColumn("__f", fields)
            .withColumn("reason", reason)
            .withColumn("id", F.when(F.size(fields) == 3, rid))
            .withColumn("name", F.when(F.size(fields) == 3, name))
            .withColumn("money_text", F.when(F.size(fields) == 3, money))
            .withColumn("money", F.when(F.col("reason").isNull(), F.col("money_text").cast("double")))
            .drop("__f"))


def valid_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = check_sales(distinct_records(topic_stream(spark, base_dir, "sales")))
    return checked.where(F.col("reason").isNull())


def latest_sales(valid: DataFrame) -> DataFrame:
    """One row per sale id: the valid record with the largest (record_ts, partition, offset).
    ``max_by`` aggregates partially on the map side, so a much-updated id stays cheap."""
    order = F.struct("record_ts", "partition_id", "offset")
    win = valid.groupBy("id").agg(F.max_by(F.struct("name", "money", "money_text", "partition_id", "offset",
                                                   "record_ts"), order).alias("w"))
    return win.select("id", "w.name", "w.money", "w.money_text", "w.partition_id", "w.offset", "w.record_ts")


def sales_idempotent_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detail table after upserting every valid sales record: latest record per id."""
    return latest_sales(valid_sales(spark, base_dir)).select("id", "name", "money", "partition_id", "offset")


def sales_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine: malformed sales records with their position and the reason."""
    checked = check_sales(distinct_records(topic_stream(spark, base_dir, "sales")))
    return checked.where(F.col("reason").isNotNull()).select("partition_id", "offset", "payload", "reason")


def sales_totals_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = latest_sales(valid_sales(spark, base_dir))
    return latest.groupBy("name").agg(F.count(F.lit(1)).alias("ids"), F.sum("money").alias("total"))


def fold_by_key(df: DataFrame, keys, value: str, zero: float, shard: str) -> DataFrame:
    """``aggregateByKey``-style fold with sum: the seed enters once per (key, shard) and not
    in the merge, so the result is sum(value) + zero * shards. Expressed as two grouped
    aggregates over a logical shard column, it does not depend on physical partitioning."""
    per_shard = df.groupBy(*keys, shard).agg((F.sum(value) + F.lit(zero)).alias("__p"))
    return per_shard.groupBy(*keys).agg(F.sum("__p").alias("folded"), F.count(F.lit(1)).alias("shards"))


def global_fold(df: DataFrame, value: str, zero: float, shard: str) -> DataFrame:
    """``aggregate``-style global fold with (max, sum): the seed enters every shard's max
    and once more in the final sum."""
    per_shard = df.groupBy(shard).agg(F.greatest(F.max(value), F.lit(zero)).alias("__m"))
    return per_shard.agg((F.lit(zero) + F.coalesce(F.sum("__m"), F.lit(0.0))).alias("result"),
                         F.count(F.lit(1)).alias("shards"))


def sales_fold_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    v = valid_sales(spark, base_dir)
    return fold_by_key(v, ["name"], "money", 13.0, "partition_id").select(
        "name", F.col("folded").cast("double").alias("folded"), "shards")


def sales_global_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_fold(valid_sales(spark, base_dir), "money", 10.0, "partition_id")


def sales_secondary_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records grouped by id (numeric order), amount descending within an id, and
    numbered in that order by a distributed range-partitioned index."""
    v = valid_sales(spark, base_dir).withColumn("__idn", F.col("id").cast("decimal(38,0)"))
    idx = with_index(v, [F.col("__idn").asc(), F.col("money").desc(), F.col("partition_id").asc(),
                         F.col("offset").asc()], out="position")
    return idx.select("position", "id", "name", "money")


def top_sales_per_name(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    v = valid_sales(spark, base_dir)
    r = top_n_per_group(v, ["name"], [F.col("money").desc(), F.col("record_ts").asc(),
                                      F.col("partition_id").asc(), F.col("offset").asc()], n)
    return r.select("name", F.col("rnk").cast("int").alias("rnk"), "id", "money")


def sales_cells(valid: DataFrame) -> DataFrame:
    """Each valid record as two cells under its id, family 'info'; per cell the latest
    write wins (largest record_ts, partition, offset)."""
    cells = valid.select(
        F.col("id").alias("row_key"), F.lit("info").alias("family"),
        F.explode(F.array(F.struct(F.lit("name").alias("q"), F.col("name").alias("v")),
                          F.struct(F.lit("money").alias("q"), F.col("money_text").alias("v")))).alias("c"),
        "record_ts", "partition_id", "offset")
    order = F.struct("record_ts", "partition_id", "offset")
    return (cells.groupBy("row_key", "family", F.col("c.q").alias("qualifier"))
            .agg(F.max_by("c.v", order).alias("value")))


def sales_cell_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_cells(valid_sales(spark, base_dir))


# ---------------------------------------------------------------- words

def word_counts(records: DataFrame, lower: bool = False) -> DataFrame:
    """Token counts of comma-separated payloads: tokens trimmed, empties dropped."""
    words = records.select(F.explode(tokens("payload", ",", lower)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch count of case-folded words over every delivered words payload."""
    return word_counts(topic_stream(spark, base_dir, "words"), lower=True)


# ---------------------------------------------------------------- offsets and relays

def consumer_resume_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume point per (topic, group, partition): the largest offset ever committed, so a
    later rewind does not move it back."""
    c = load_table(spark, base_dir, "offset_commits")
    return (c.groupBy("topic", "group_id", "partition_id")
            .agg(F.max("offset").alias("resume_offset"), F.count(F.lit(1)).alias("commits")))


def offset_ranges(records: DataFrame) -> DataFrame:
    """From and until offset per topic partition, distinct records and missing offsets."""
    r = (records.groupBy("topic", "partition_id")
         .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
              F.countDistinct("offset").alias("records")))
    return r.withColumn("gaps", F.col("until_offset") - F.col("from_offset") - F.col("records"))


def batch_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return offset_ranges(load_table(spark, base_dir, "topic_records"))


def union_topics(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two streams of the same record type; repeats stay."""
    return a.unionByName(b)


def starting_offsets_json(resume: DataFrame, group_id: str) -> str:
    """Kafka ``startingOffsets`` for one consumer group from stored resume points
    (``consumer_resume_offsets``): ``{"topic": {"partition": offset}}``. The result has one
    entry per topic partition, a size bounded by the topics' partition counts."""
    import json
    rows = (resume.where(F.col("group_id") == group_id)
            .select("topic", "partition_id", "resume_offset").collect())
    out: dict = {}
    for r in rows:
        out.setdefault(r["topic"], {})[str(r["partition_id"])] = int(r["resume_offset"])
    return json.dumps(out, sort_keys=True)


CONSUMER_LAG_AT_COMMIT_SQL = """
SELECT c.commit_id, c.topic, c.group_id, c.partition_id, c.commit_ts, max(r."offset") + 1 AS end_offset,
       max(r."offset") + 1 - c."offset" AS lag
FROM offset_commits c LEFT JOIN topic_records r
  ON r.topic = c.topic AND r.partition_id = c.partition_id AND r.record_ts <= c.commit_ts
GROUP BY c.commit_id, c.topic, c.group_id, c.partition_id, c.commit_ts, c."offset"
"""


def consumer_lag_at_commit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each consumer group was behind its topic partition at every offset commit.

    Records and commits are put in one time order per topic partition, where a running maximum of the
    record offsets gives the end of the partition at each commit; chunks of an hour are scanned in parallel."""
    keys = ["topic", "partition_id"]
    records = (load_table(spark, base_dir, "topic_records").groupBy(*keys, "record_ts")
               .agg(F.max("offset").alias("end")).select(*keys, F.unix_micros("record_ts").alias("us"), F.lit(-1).cast("bigint").alias("seq"), "end"))
    commits = load_table(spark, base_dir, "offset_commits")
    marks = commits.select(*keys, F.unix_micros("commit_ts").alias("us"), F.col("commit_id").alias("seq"),
                           F.lit(None).cast("bigint").alias("end"), F.lit(True).alias("is_commit"), "commit_id", "group_id", "commit_ts", "offset")
    seen = running_aggregate(records.unionByName(marks, allowMissingColumns=True), keys, ["us", "is_commit", "seq"], "end", "last", "max",
                             chunk_size=3_600_000_000)
    return seen.where("is_commit").select("commit_id", "topic", "group_id", "partition_id", "commit_ts",
                                          (F.col("last") + 1).alias("end_offset"), (F.col("last") + 1 - F.col("offset")).alias("lag"))
