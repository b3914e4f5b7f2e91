"""Batch reports over the access log: totals per domain and site, URL segments, top
records, first arrivals, quality figures, routing and per-visitor questions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.columns import is_valid_ipv4, ms_to_date, norm_key, norm_upper
from logweave.operators.ranking import top_k, top_n_per_group
from logweave.plans.access_common import ACCESS_RECORDS_SQL, access_records
from logweave.session import new_run_dir
from logweave.sinks.files import write_routed
from logweave.sources.tables import load_table

R = f"({ACCESS_RECORDS_SQL})"

TRAFFIC_BY_DOMAIN_SQL = f"""
SELECT lower(trim(domain)) AS domain, count(*) AS records, sum(traffic) AS traffic
FROM {R} GROUP BY 1
"""

HITS_PER_SITE_SQL = "SELECT domain AS site, count(*) AS hits FROM access_log GROUP BY 1"

URL_SEGMENT_COUNTS_SQL = f"""
WITH s AS (
  SELECT lower(trim(domain)) AS site, traffic,
         unnest(string_split(split_part(url, '?', 1), '/')) AS segment
  FROM {R}
)
SELECT site, segment, count(*) AS hits, sum(traffic) AS traffic
FROM s WHERE segment <> '' GROUP BY 1, 2
"""

DISTINCT_ACCESS_RECORDS_SQL = ACCESS_RECORDS_SQL

TOP_K_TRAFFIC_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY traffic DESC, log_id) AS INTEGER) AS rnk, log_id, domain, traffic
FROM {R} WHERE traffic IS NOT NULL ORDER BY traffic DESC, log_id LIMIT 3
"""

FIRST_ARRIVALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY arrival_ts, log_id) AS INTEGER) AS pos, log_id, arrival_ts, domain
FROM {R} ORDER BY arrival_ts, log_id LIMIT 10
"""

DOMAIN_ROUTED_LINES_SQL = """
SELECT log_id, domain, CASE WHEN contains(domain, 'shop') THEN 'match' ELSE 'other' END AS route
FROM access_log
"""

TOP_URLS_PER_SITE_SQL = f"""
WITH c AS (SELECT lower(trim(domain)) AS site, url, count(*) AS cnt FROM {R} GROUP BY 1, 2)
SELECT site, url, cnt, CAST(row_number() OVER (PARTITION BY site ORDER BY cnt DESC, url) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 2
"""

APPROX_UNIQUE_VISITORS_SQL = f"""
SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, CAST(count(DISTINCT user_id) AS DOUBLE) AS uv_est
FROM {R} GROUP BY 1
"""

HOT_DOMAIN_RECORDS_SQL = f"""
WITH r AS (SELECT *, lower(trim(domain)) AS d FROM {R}),
     top AS (SELECT d FROM r GROUP BY d ORDER BY count(*) DESC, d LIMIT 1)
SELECT log_id, d AS domain, event_ms, user_id, url, traffic FROM r WHERE d IN (SELECT d FROM top)
"""

USERS_ACTIVE_BOTH_DAYS_SQL = """
SELECT user_id FROM access_log
WHERE user_id IS NOT NULL AND CAST(epoch_ms(event_ms) AS DATE) IN (DATE '2026-03-02', DATE '2026-03-03')
GROUP BY user_id HAVING count(DISTINCT CAST(epoch_ms(event_ms) AS DATE)) = 2
"""

PROVINCE_CODE_NAMES_SQL = f"""
SELECT log_id, upper(trim(province)) AS code,
       CASE upper(trim(province)) WHEN 'AN' THEN 'Anvale' WHEN 'BO' THEN 'Borel'
                                  WHEN 'CE' THEN 'Cestra' ELSE '-' END AS province_name
FROM {R}
"""

VALID_IP_SQL = ("(regexp_full_match(trim(ip), '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}') "
                "AND TRY_CAST(split_part(trim(ip), '.', 1) AS INTEGER) <= 255 "
                "AND TRY_CAST(split_part(trim(ip), '.', 2) AS INTEGER) <= 255 "
                "AND TRY_CAST(split_part(trim(ip), '.', 3) AS INTEGER) <= 255 "
                "AND TRY_CAST(split_part(trim(ip), '.', 4) AS INTEGER) <= 255)")

IP_PARSE_REJECTS_SQL = f"""
SELECT log_id, ip, CASE WHEN ip IS NULL THEN 'null' ELSE 'format' END AS reason
FROM {R} WHERE ip IS NULL OR NOT coalesce({VALID_IP_SQL}, false)
"""

ACCESS_QUALITY_DAILY_SQL = f"""
WITH raw AS (SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, count(*) AS rows FROM access_log GROUP BY 1),
rec AS (
  SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, count(*) AS records,
         count(*) FILTER (WHERE epoch_us(arrival_ts) - event_ms * 1000 > 60000000) AS late,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user,
         count(*) FILTER (WHERE ip IS NULL OR NOT coalesce({VALID_IP_SQL}, false)) AS bad_ip,
         count(*) FILTER (WHERE traffic IS NULL OR traffic < 0) AS bad_traffic
  FROM {R} GROUP BY 1
)
SELECT raw.day, rows, records, rows - records AS duplicates, late, null_user, bad_ip, bad_traffic
FROM raw JOIN rec USING (day)
"""

ACCESS_BEHAVIOR_CONNECT_SQL = """
SELECT 'access' AS source, user_id, event_ms, domain AS item FROM access_log
UNION ALL
SELECT 'behavior' AS source, user_id, epoch_ms(event_ts) AS event_ms, product_id AS item FROM behaviors
"""

BIZ_ROUTE_SPLIT_SQL = f"""
SELECT log_id,
       CASE WHEN biz = 'a' THEN 'topica' WHEN biz = 'b' THEN 'topicb' ELSE 'files' END AS route,
       strftime(epoch_ms(event_ms // 900000 * 900000), '%Y-%m-%d--%H%M') AS bucket
FROM {R}
"""

# Literal code-to-name map of the province report: code, name.
PROVINCE_NAMES = {"AN": "Anvale", "BO": "Borel", "CE": "Cestra"}


def traffic_by_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record count and total traffic per normalised domain (partial + final aggregate)."""
    r = access_records(spark, base_dir, "domain", "traffic")
    return (r.groupBy(norm_key("domain").alias("domain"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("traffic").alias("traffic")))


def hits_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per site exactly as logged: every delivered line counts, no cleaning."""
    return (load_table(spark, base_dir, "access_log").groupBy(F.col("domain").alias("site"))
            .agg(F.count(F.lit(1)).alias("hits")))


def url_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and traffic per (site, path segment); each segment counts on its own."""
    r = access_records(spark, base_dir, "domain", "url", "traffic")
    path = F.substring_index("url", "?", 1)
    segs = F.filter(F.split(path, "/"), lambda s: s != F.lit(""))
    exploded = r.select(norm_key("domain").alias("site"), "traffic", F.explode(segs).alias("segment"))
    return (exploded.groupBy("site", "segment")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("traffic")))


def distinct_access_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The access log with redelivered copies removed, all columns as stored."""
    return access_records(spark, base_dir)


def top_k_traffic(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` records with the largest traffic (ties to the smaller log id)."""
    r = access_records(spark, base_dir, "domain", "traffic").where(F.col("traffic").isNotNull())
    t = top_k(r.select("log_id", "domain", "traffic"),
              [F.col("traffic").desc(), F.col("log_id").asc()], k)
    return t.select(F.col("rnk").cast("int").alias("rnk"), "log_id", "domain", "traffic")


def first_arrivals(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records received, by arrival time then log id."""
    r = access_records(spark, base_dir, "arrival_ts", "domain")
    t = top_k(r, [F.col("arrival_ts").asc(), F.col("log_id").asc()], n, out="pos")
    return t.select(F.col("pos").cast("int").alias("pos"), "log_id", "arrival_ts", "domain")


def route_by_substring(df: DataFrame, col: str, needle: str, hit: str = "match",
                       miss: str = "other") -> DataFrame:
    return df.withColumn("route", F.when(F.col(col).contains(needle), hit).otherwise(miss))


def domain_routed_lines(spark: SparkSession, base_dir: str, needle: str = "shop",
                        out_dir: str | None = None) -> DataFrame:
    """Every delivered line routed by whether its domain contains ``needle``; each route
    is written to its own folder, replacing the previous result."""
    lines = load_table(spark, base_dir, "access_log").select("log_id", "domain")
    routed = route_by_substring(lines, "domain", needle)
    out = out_dir or os.path.join(new_run_dir(spark, "domain_routes"), "routes")
    write_routed(routed, out, "route")
    return spark.read.parquet(out).select("log_id", "domain", "route")


def top_urls_per_site(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` most visited URLs per site; ties go to the smaller URL."""
    r = access_records(spark, base_dir, "domain", "url")
    counts = (r.groupBy(norm_key("domain").alias("site"), "url")
              .agg(F.count(F.lit(1)).alias("cnt")))
    ranked = top_n_per_group(counts, ["site"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("site", "url", "cnt", F.col("rnk").cast("int").alias("rnk"))


def approx_unique_visitors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per UTC day with HyperLogLog++ sketches: constant memory
    per group and mergeable partials, so no visitor list is ever shuffled."""
    logs = load_table(spark, base_dir, "access_log")
    return (logs.groupBy(ms_to_date("event_ms").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_est")))


def hot_domain_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the busiest domain (most records; ties to the smaller domain)."""
    top = (access_records(spark, base_dir, "domain").groupBy(norm_key("domain").alias("domain"))
           .agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("domain").asc()).limit(1).select("domain"))
    lines = load_table(spark, base_dir, "access_log").select(
        "log_id", norm_key("domain").alias("domain"), "event_ms", "user_id", "url", "traffic")
    # The key table holds exactly one row, so broadcasting it is always safe. Other domains go before copies do.
    return lines.join(F.broadcast(top), "domain", "left_semi").select(lines.columns).distinct()


def _day_bounds_ms(day: str) -> tuple[int, int]:
    d = dt.datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
    start = int(d.timestamp() * 1000)
    return start, start + 86_400_000


def users_active_both_days(spark: SparkSession, base_dir: str, first: str = "2026-03-02",
                           second: str = "2026-03-03") -> DataFrame:
    """Visitors seen on both UTC days. The day ranges are pushed to the scan as bounds on
    ``event_ms``; one grouped pass then checks both days per visitor."""
    a0, a1 = _day_bounds_ms(first)
    b0, b1 = _day_bounds_ms(second)
    logs = load_table(spark, base_dir, "access_log").select("user_id", "event_ms")
    in_a = (F.col("event_ms") >= a0) & (F.col("event_ms") < a1)
    in_b = (F.col("event_ms") >= b0) & (F.col("event_ms") < b1)
    both = (logs.where(F.col("user_id").isNotNull() & (in_a | in_b))
            .groupBy("user_id").agg(F.max(in_a.cast("int")).alias("a"), F.max(in_b.cast("int")).alias("b")))
    return both.where((F.col("a") == 1) & (F.col("b") == 1)).select("user_id")


def map_codes(df: DataFrame, col: str, mapping: dict[str, str], out: str, default: str = "-") -> DataFrame:
    """Code to name from a literal map; unmapped codes and nulls get ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(out, F.coalesce(F.try_element_at(m, F.col(col)), F.lit(default)))


def province_code_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province codes of each record replaced by names from a fixed map; '-' otherwise."""
    r = access_records(spark, base_dir, "province").select("log_id", norm_upper("province").alias("code"))
    return map_codes(r, "code", PROVINCE_NAMES, "province_name")


def ip_parse_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose IP cannot be used for region lookup, with the reason."""
    r = access_records(spark, base_dir, "ip")
    bad = r.where(~is_valid_ipv4("ip"))
    return bad.withColumn("reason", F.when(F.col("ip").isNull(), "null").otherwise("format"))


def access_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: deliveries, distinct records, duplicates, late arrivals (more than a
    minute after the event) and records with unusable user, IP or traffic.

    One pass groups deliveries by ``log_id`` (copies collapse map-side and the copy count
    is kept), a second, tiny aggregate sums per day.
    """
    logs = load_table(spark, base_dir, "access_log")
    per_record = logs.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("event_ms").alias("event_ms"),
        F.first("arrival_ts").alias("arrival_ts"), F.first("user_id").alias("user_id"),
        F.first("ip").alias("ip"), F.first("traffic").alias("traffic"))
    late = (F.unix_micros("arrival_ts") - F.col("event_ms") * 1000) > 60_000_000
    bad_traffic = F.col("traffic").isNull() | (F.col("traffic") < 0)
    daily = per_record.groupBy(ms_to_date("event_ms").alias("day")).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_user"),
        F.count(F.when(~is_valid_ipv4("ip"), 1)).alias("bad_ip"),
        F.count(F.when(bad_traffic, 1)).alias("bad_traffic"))
    return daily.select("day", F.col("rows").cast("bigint").alias("rows"), "records",
                        (F.col("rows") - F.col("records")).cast("bigint").alias("duplicates"),
                        "late", "null_user", "bad_ip", "bad_traffic")


def connect_streams(access: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Two record shapes mapped onto one tagged shape and merged; repeats stay."""
    a = access.select(F.lit("access").alias("source"), "user_id", "event_ms", F.col("domain").alias("item"))
    b = behaviors.select(F.lit("behavior").alias("source"), "user_id",
                         F.unix_millis("event_ts").alias("event_ms"), F.col("product_id").alias("item"))
    return a.unionByName(b)


def access_behavior_connect(spark: SparkSession, base_dir: str) -> DataFrame:
    return connect_streams(load_table(spark, base_dir, "access_log"), load_table(spark, base_dir, "behaviors"))


def biz_routes(records: DataFrame) -> DataFrame:
    """Route per record: business line 'a' and 'b' exactly to their topics, the rest to files,
    with the 15-minute file bucket of the event time."""
    route = (F.when(F.col("biz") == "a", "topica").when(F.col("biz") == "b", "topicb").otherwise("files"))
    bucket = F.date_format(F.timestamp_millis(F.floor(F.col("event_ms") / 900_000).cast("bigint") * 900_000),
                           "yyyy-MM-dd--HHmm")
    return records.withColumn("route", route).withColumn("bucket", bucket)


def biz_route_split(spark: SparkSession, base_dir: str) -> DataFrame:
    r = biz_routes(access_records(spark, base_dir, "event_ms", "biz"))
    return r.select("log_id", "route", "bucket")


STATUS_MIX_DAILY_SQL = f"""
SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, lower(trim(domain)) AS domain, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) AS error_rate
FROM {R} GROUP BY 1, 2
"""

NEW_VISITORS_DAILY_SQL = """
WITH v AS (SELECT DISTINCT CAST(epoch_ms(event_ms) AS DATE) AS day, user_id FROM access_log WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM v GROUP BY 1)
SELECT v.day, count(*) AS visitors, count(*) FILTER (WHERE v.day = f.first_day) AS new_visitors,
       count(*) FILTER (WHERE v.day > f.first_day) AS returning_visitors
FROM v JOIN f USING (user_id) GROUP BY v.day
"""


def status_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and normalised domain: requests, client (4xx) and server (5xx) errors and
    the error rate, for spotting failing sites day by day."""
    r = access_records(spark, base_dir, "event_ms", "domain", "status")
    s = F.col("status")
    return (r.groupBy(ms_to_date("event_ms").alias("day"), norm_key("domain").alias("domain"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(s.between(400, 499), 1)).alias("client_errors"),
                 F.count(F.when(s.between(500, 599), 1)).alias("server_errors"))
            .withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests")))


def visitor_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visitor's days with the visitor's first day. A visitor is one row with the set of their days
    on the way, so the log is shuffled once and not joined with itself."""
    logs = load_table(spark, base_dir, "access_log").where(F.col("user_id").isNotNull())
    visitors = (logs.select("user_id", ms_to_date("event_ms").alias("day")).groupBy("user_id")
                .agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days")))
    return visitors.select("user_id", "first_day", F.explode("days").alias("day"))


def new_visitors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: distinct visitors, those seen for the first time that day, and returning ones."""
    return (visitor_days(spark, base_dir).groupBy("day")
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_visitors"),
                 F.count(F.when(F.col("day") > F.col("first_day"), 1)).alias("returning_visitors")))


PEAK_MINUTE_DAILY_SQL = f"""
WITH m AS (
  SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, lower(trim(domain)) AS domain,
         (event_ms // 60000) * 60000 AS minute_ms, count(*) AS records
  FROM {R} GROUP BY 1, 2, 3
)
SELECT day, domain, minute_ms, records FROM m
QUALIFY row_number() OVER (PARTITION BY day, domain ORDER BY records DESC, minute_ms) = 1
"""


def peak_minute_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and normalised domain: the busiest minute (most records; ties to the
    earlier minute) and its record count, for capacity planning. Counts per minute are
    partially aggregated; the top-1 per group keeps a partial group limit before its
    shuffle."""
    r = access_records(spark, base_dir, "event_ms", "domain")
    per_min = (r.groupBy(ms_to_date("event_ms").alias("day"), norm_key("domain").alias("domain"),
                         (F.floor(F.col("event_ms") / 60000) * 60000).cast("bigint").alias("minute_ms"))
               .agg(F.count(F.lit(1)).alias("records")))
    top = top_n_per_group(per_min, ["day", "domain"], [F.col("records").desc(), F.col("minute_ms").asc()], 1)
    return top.select("day", "domain", "minute_ms", "records")


VISITOR_COHORT_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(to_timestamp(event_ms / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day
           FROM access_log WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS visitors FROM d JOIN f USING (user_id) GROUP BY 1, 2)
SELECT *, visitors / max(visitors) OVER (PARTITION BY cohort_day) AS share FROM n
"""


def visitor_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many came back one, two or more days later.

    All visitors of a cohort are there on its first day, which gives the size for the shares."""
    back = (visitor_days(spark, base_dir).withColumnRenamed("first_day", "cohort_day")
            .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after")).agg(F.count(F.lit(1)).alias("visitors")))
    size = F.max("visitors").over(Window.partitionBy("cohort_day"))
    return back.withColumn("share", F.col("visitors") / size)


SITE_HOURLY_BASELINE_SQL = f"""
WITH r AS (SELECT lower(trim(domain)) AS site, event_ms // 86400000 AS day, event_ms // 3600000 % 24 AS hour FROM {R}),
g AS (SELECT site, hour, day FROM (SELECT DISTINCT site, hour FROM r), (SELECT DISTINCT day FROM r)),
c AS (SELECT site, hour, day, count(r.site) AS records FROM g LEFT JOIN r USING (site, hour, day) GROUP BY 1, 2, 3)
SELECT a.site, make_timestamptz((a.day * 24 + a.hour) * 3600000000) AS hour_start, a.records, median(b.records) AS usual,
       a.records - median(b.records) AS excess
FROM c a LEFT JOIN c b ON a.site = b.site AND a.hour = b.hour AND a.day <> b.day GROUP BY 1, 2, 3
"""


def site_hourly_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests of each site and hour beside the median of the same hour on all other days; days without requests count as 0.

    A site's hour of day becomes one row with a count for each day. In the sorted counts, leaving out a day only shifts the
    middle, so no day is compared with every other.
    """
    hourly = (access_records(spark, base_dir, "domain", "event_ms")
              .groupBy(norm_key("domain").alias("site"), F.floor(F.col("event_ms") / 3_600_000).alias("at")).agg(F.count(F.lit(1)).alias("records"))
              .select("site", F.floor(F.col("at") / 24).alias("day"), F.pmod("at", F.lit(24)).alias("hour"), "records"))
    days = sorted(r.day for r in hourly.select("day").distinct().collect())  # a few hundred a year
    by_day = F.map_from_entries(F.collect_list(F.struct("day", "records")))
    counts = F.transform(F.array(*map(F.lit, days)).cast("array<bigint>"), lambda d: F.coalesce(F.col("by_day")[d], F.lit(0)))
    rows = (hourly.groupBy("site", "hour").agg(by_day.alias("by_day")).withColumn("counts", counts)
            .select("site", "hour", F.array_sort("counts").alias("ranked"),
                    F.explode(F.arrays_zip(F.array(*map(F.lit, days)).cast("array<bigint>").alias("day"), F.col("counts").alias("records"))).alias("d"))
            .select("site", "hour", "ranked", "d.day", "d.records"))
    own = F.array_position("ranked", F.col("records")) - 1

    def other(place: int):
        """The count at ``place`` among the other days."""
        return F.get("ranked", F.when(own <= place, place + 1).otherwise(place).cast("int"))

    others = len(days) - 1
    usual = (other((others - 1) // 2) + other(others // 2)) / 2 if others > 0 else F.lit(None).cast("double")
    return (rows.withColumn("usual", usual)
            .select("site", F.timestamp_seconds((F.col("day") * 24 + F.col("hour")) * 3600).alias("hour_start"), "records", "usual",
                    (F.col("records") - F.col("usual")).alias("excess")))
