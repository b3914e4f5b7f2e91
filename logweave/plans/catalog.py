"""Catalog jobs over partition listings: typed partition values, retention, inventories and
reporting periods; plus small lookup and positional-pairing jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.scan import with_index
from logweave.sources.tables import load_table

PART_DATE_SQL = """
CASE WHEN regexp_full_match(split_part(split_part(part_name, '/', 1), '=', 2), '[0-9]{8}')
     THEN strptime(split_part(split_part(part_name, '/', 1), '=', 2), '%Y%m%d')::DATE
     ELSE strptime(split_part(split_part(part_name, '/', 1), '=', 2), '%Y-%m-%d')::DATE END
"""

PARTITION_RETENTION_SQL = f"""
SELECT db_name, tbl_name, part_name,
       CASE WHEN row_number() OVER (PARTITION BY db_name, tbl_name
              ORDER BY {PART_DATE_SQL} DESC,
                       TRY_CAST(split_part(split_part(part_name, '/', 2), '=', 2) AS BIGINT) DESC NULLS LAST,
                       TRY_CAST(split_part(split_part(part_name, '/', 3), '=', 2) AS BIGINT) DESC NULLS LAST) <= 3
            THEN 'keep' ELSE 'drop' END AS action
FROM table_partitions
"""

PARTITION_INVENTORY_SQL = """
SELECT db_name, tbl_name,
       array_to_string(list_transform(string_split(part_name, '/'), lambda x: split_part(x, '=', 1)), ',') AS part_keys,
       row_number() OVER (PARTITION BY db_name, tbl_name ORDER BY create_time, part_id) AS seq,
       part_name, create_time, location
FROM table_partitions
"""

PARTITION_PREVIOUS_MONTH_SQL = f"""
SELECT part_id, {PART_DATE_SQL} AS part_date,
       CAST(date_trunc('month', {PART_DATE_SQL}) - INTERVAL 1 MONTH AS DATE) AS prev_month
FROM table_partitions
"""

CUSTOMER_NATION_LOOKUP_SQL = """
SELECT c.c_custkey, c.c_name, c.c_nationkey, coalesce(n.n_name, '') AS n_name
FROM customer c LEFT JOIN (SELECT n_nationkey, max(n_name) AS n_name FROM nation GROUP BY 1) n
  ON c.c_nationkey = n.n_nationkey
"""

ZIP_ROWS_BY_POSITION_SQL = """
WITH l AS (SELECT range_id, row_number() OVER (ORDER BY range_id) AS idx FROM ip_ranges),
     r AS (SELECT part_id, row_number() OVER (ORDER BY part_id) AS idx FROM table_partitions)
SELECT idx, range_id, part_id FROM l JOIN r USING (idx)
"""


def partition_levels(part_name: str = "part_name") -> Column:
    """The ``col=value`` levels of a partition path, in order."""
    return F.split(F.col(part_name), "/")


def level_value(i: int, part_name: str = "part_name") -> Column:
    lv = F.element_at(partition_levels(part_name), i)
    return F.when(F.size(partition_levels(part_name)) >= i, F.substring_index(lv, "=", -1))


def partition_date(part_name: str = "part_name") -> Column:
    """Typed date of the first level: yyyyMMdd, yyyy-MM-dd or not zero-padded yyyy-M-d."""
    v = level_value(1, part_name)
    return F.when(v.rlike(r"^[0-9]{8}$"), F.to_date(v, "yyyyMMdd")).otherwise(F.to_date(v, "yyyy-M-d"))


def partition_sort_key(part_name: str = "part_name") -> Column:
    """Typed, level-by-level order of a partition: its date, then all further levels, by number
    where they are numbers and else by text."""
    levels = partition_levels(part_name)
    value = lambda level: F.substring_index(level, "=", -1)
    rest = F.transform(F.slice(levels, F.lit(2), F.size(levels)),
                       lambda x: F.struct(value(x).try_cast("bigint").alias("number"), value(x).alias("text")))
    return F.struct(partition_date(part_name).alias("date"), rest.alias("rest"))


def retention_actions(parts: DataFrame, keep: int = 3) -> DataFrame:
    """'keep' for the newest ``keep`` partitions of each table by typed value, else 'drop'.
    The window holds one row per partition of a table, which is catalog-sized."""
    w = Window.partitionBy("db_name", "tbl_name").orderBy(partition_sort_key().desc())
    return parts.withColumn("action", F.when(F.row_number().over(w) <= keep, "keep").otherwise("drop"))


def partition_retention(spark: SparkSession, base_dir: str, keep: int = 3) -> DataFrame:
    """Dry run of partition retention: the action for every partition."""
    p = load_table(spark, base_dir, "table_partitions")
    return retention_actions(p, keep).select("db_name", "tbl_name", "part_name", "action")


def drop_partitions(spark: SparkSession, actions: DataFrame, dry_run: bool = True) -> list[str]:
    """Apply retention to the catalog: ``ALTER TABLE ... DROP PARTITION`` for each 'drop'.
    The statements are catalog operations issued by the driver (one per partition);
    ``dry_run`` only returns them."""
    todo = actions.where(F.col("action") == "drop").select("db_name", "tbl_name", "part_name")
    stmts = []
    for r in todo.toLocalIterator():
        spec = ", ".join(f"{kv.split('=', 1)[0]}='{kv.split('=', 1)[1]}'" for kv in r["part_name"].split("/"))
        stmts.append(f"ALTER TABLE {r['db_name']}.{r['tbl_name']} DROP IF EXISTS PARTITION ({spec})")
    if not dry_run:
        for s in stmts:
            spark.sql(s)
    return stmts


def partition_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: its table's key names in order and its number by creation time."""
    p = load_table(spark, base_dir, "table_partitions")
    keys = F.array_join(F.transform(partition_levels(), lambda x: F.substring_index(x, "=", 1)), ",")
    w = Window.partitionBy("db_name", "tbl_name").orderBy("create_time", "part_id")
    return p.select("db_name", "tbl_name", keys.alias("part_keys"),
                    F.row_number().over(w).cast("bigint").alias("seq"), "part_name", "create_time", "location")


def partition_previous_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The previous reporting month of each partition date: first day of the month before."""
    p = load_table(spark, base_dir, "table_partitions")
    d = partition_date()
    return p.select("part_id", d.alias("part_date"), F.add_months(F.trunc(d, "month"), -1).alias("prev_month"))


def customer_nation_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer with its nation name; a missing nation gives ''. The nation table is
    reduced to one row per key (largest name) first, so no customer is ever repeated."""
    c = load_table(spark, base_dir, "customer").select("c_custkey", "c_name", "c_nationkey")
    n = (load_table(spark, base_dir, "nation").groupBy("n_nationkey")
         .agg(F.max("n_name").alias("n_name")))
    j = c.join(n, c["c_nationkey"] == n["n_nationkey"], "left")
    return j.select("c_custkey", "c_name", "c_nationkey", F.coalesce("n_name", F.lit("")).alias("n_name"))


def zip_rows(left: DataFrame, left_order, right: DataFrame, right_order) -> DataFrame:
    """Pair rows by position (first with first) up to the shorter side. Each side gets a
    distributed global index; the pairing is then an equi-join on it."""
    li = with_index(left, left_order, out="idx")
    ri = with_index(right, right_order, out="idx")
    return li.join(ri, "idx")


def zip_rows_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    l = load_table(spark, base_dir, "ip_ranges").select("range_id")
    r = load_table(spark, base_dir, "table_partitions").select("part_id")
    return zip_rows(l, ["range_id"], r, ["part_id"]).select("idx", "range_id", "part_id")
