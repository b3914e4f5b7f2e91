"""Time-ordered access jobs in batch form: running totals per domain, sessions, lateness,
event-time and arrival-time windows, unique visitors and the daily partition rewrite."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.columns import norm_key, norm_upper
from logweave.operators.scan import running_aggregate, session_starts
from logweave.operators.windows import window_start, window_sum, with_sliding
from logweave.plans.access_common import ACCESS_RECORDS_SQL, access_records
from logweave.session import new_run_dir
from logweave.sinks.files import write_partitions, write_routed
from logweave.sources.tables import load_table

R = f"({ACCESS_RECORDS_SQL})"

RUNNING_TRAFFIC_SPLIT_SQL = f"""
SELECT log_id, lower(trim(domain)) AS domain,
       coalesce(sum(traffic) OVER w, 0) AS running_traffic,
       CASE WHEN coalesce(sum(traffic) OVER w, 0) > 6000 THEN 'above' ELSE 'normal' END AS label
FROM {R}
WINDOW w AS (PARTITION BY lower(trim(domain)) ORDER BY event_ms, log_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MAX_TRAFFIC_SQL = f"""
SELECT log_id, lower(trim(domain)) AS domain,
       max(traffic) OVER (PARTITION BY lower(trim(domain)) ORDER BY event_ms, log_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
FROM {R}
"""

USER_SESSIONS_SQL = f"""
WITH r AS (
  SELECT user_id, log_id, event_ms, lower(trim(domain)) AS domain,
         lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, log_id) AS prev
  FROM {R} WHERE user_id IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ms - prev >= 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_ms, log_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT user_id, min(event_ms) AS session_start_ms, max(event_ms) AS session_end_ms,
       count(*) AS records, count(DISTINCT domain) AS sites
FROM s GROUP BY user_id, sid
"""

LATE_FLAGS_SQL = f"""
SELECT log_id, event_ms, lower(trim(domain)) AS domain, traffic,
       (event_ms // 5000) * 5000 + 5000 AS window_end_ms,
       max(event_ms) OVER (ORDER BY arrival_ts, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
FROM {R}
"""

LATE_ACCESS_ROWS_SQL = f"""
SELECT log_id, event_ms, domain, window_end_ms FROM ({LATE_FLAGS_SQL}) WHERE window_end_ms <= seen
"""

ONTIME_WINDOW_TRAFFIC_SQL = f"""
SELECT domain, window_end_ms, count(*) AS records, sum(traffic) AS traffic
FROM ({LATE_FLAGS_SQL}) WHERE seen IS NULL OR window_end_ms > seen GROUP BY 1, 2
"""

TUMBLING_TRAFFIC_SUM_SQL = f"""
SELECT lower(trim(domain)) AS domain, (event_ms // 5000) * 5000 AS window_start_ms,
       (event_ms // 5000) * 5000 + 5000 AS window_end_ms, count(*) AS records, sum(traffic) AS traffic
FROM {R} GROUP BY 1, 2, 3
"""

SLIDING_TRAFFIC_SUM_SQL = f"""
WITH w AS (
  SELECT lower(trim(domain)) AS domain, traffic, (event_ms // 2000 - i) * 2000 AS window_start_ms
  FROM {R}, range(0, 3) AS s(i)
)
SELECT domain, window_start_ms, window_start_ms + 6000 AS window_end_ms, count(*) AS records, sum(traffic) AS traffic
FROM w GROUP BY 1, 2
"""

ARRIVAL_WINDOW_TRAFFIC_SQL = f"""
SELECT (epoch_us(arrival_ts) // 5000000) * 5000 + 5000 AS window_end_ms, count(*) AS records, sum(traffic) AS traffic
FROM {R} GROUP BY 1
"""

UNIQUE_VISITORS_HOURLY_SQL = """
SELECT (event_ms // 3600000) * 3600000 + 3600000 AS window_end_ms, count(DISTINCT user_id) AS uv
FROM access_log GROUP BY 1
"""

PROVINCE_SLIDING_VIEWS_SQL = f"""
WITH w AS (
  SELECT upper(trim(province)) AS province, (event_ms // 600000 - i) * 600000 + 3600000 AS window_end_ms
  FROM {R}, range(0, 6) AS s(i) WHERE province IS NOT NULL
)
SELECT window_end_ms, province, count(*) AS cnt FROM w GROUP BY 1, 2
"""

EXPIRING_USER_COUNTS_SQL = f"""
WITH r AS (
  SELECT user_id, log_id, event_ms,
         lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, log_id) AS prev
  FROM {R} WHERE user_id IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ms - prev > 100000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_ms, log_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
), g AS (
  SELECT user_id, sid, count(*) AS cnt, max(event_ms) AS last_ms FROM s GROUP BY 1, 2
), last AS (
  SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sid DESC) = 1
)
SELECT user_id, cnt, last_ms FROM last
WHERE last_ms >= (SELECT max(event_ms) FROM access_log) - 100000
"""

DAILY_ACCESS_PARTITION_SQL = f"""
SELECT log_id, event_ms, user_id, upper(trim(province)) AS province, lower(trim(domain)) AS domain,
       url, traffic, '2026-03-03' AS dt
FROM {R} WHERE CAST(epoch_ms(event_ms) AS DATE) = DATE '2026-03-03'
"""

RUNNING_THRESHOLD = 6000


def _domain_records(spark, base_dir, *cols) -> DataFrame:
    return access_records(spark, base_dir, "event_ms", "domain", *cols).withColumn("domain", norm_key("domain"))


def running_traffic(records: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """Running traffic per domain along (event_ms, log_id), as a chunked scan."""
    return running_aggregate(records, ["domain"], ["event_ms", "log_id"], "traffic",
                             "running_traffic", "sum", chunk_ms)


def split_running_total(records: DataFrame, limit: int = RUNNING_THRESHOLD) -> DataFrame:
    r = running_traffic(records)
    return r.withColumn("label", F.when(F.col("running_traffic") > limit, "above").otherwise("normal"))


def running_traffic_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running traffic per domain for each record, labelled 'above' past 6000 bytes; each
    label is written to its own output."""
    labelled = (split_running_total(_domain_records(spark, base_dir, "traffic"))
                .select("log_id", "domain", F.col("running_traffic").cast("bigint").alias("running_traffic"), "label"))
    out = out_dir or os.path.join(new_run_dir(spark, "running_split"), "labels")
    write_routed(labelled, out, "label")
    return spark.read.parquet(out).select("log_id", "domain", "running_traffic", "label")


def running_max_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest single-record traffic so far per domain, for each record."""
    r = running_aggregate(_domain_records(spark, base_dir, "traffic"), ["domain"], ["event_ms", "log_id"],
                          "traffic", "running_max", "max")
    return r.select("log_id", "domain", "running_max")


def user_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Visits per user: a new visit starts 30 minutes or more after the previous request."""
    r = _domain_records(spark, base_dir, "user_id").where(F.col("user_id").isNotNull())
    s = session_starts(r, ["user_id"], ["event_ms", "log_id"], "event_ms", gap_ms, "session_start_ms")
    return (s.groupBy("user_id", "session_start_ms")
            .agg(F.max("event_ms").alias("session_end_ms"), F.count(F.lit(1)).alias("records"),
                 F.countDistinct("domain").alias("sites")))


VISIT_PAGE_FLOW_SQL = f"""
WITH n AS (
  SELECT event_ms, coalesce(list_filter(string_split(split_part(url, '?', 1), '/'), lambda s: s <> '')[1], '/') AS section,
         user_id, log_id
  FROM {R} WHERE user_id IS NOT NULL
), m AS (
  SELECT section, event_ms, lead(event_ms) OVER w AS next_ms, lead(section) OVER w AS next_section
  FROM n WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, log_id)
)
SELECT section AS from_section, CASE WHEN next_ms - event_ms < 1800000 THEN next_section ELSE '' END AS to_section,
       count(*) AS moves
FROM m GROUP BY 1, 2
"""


def page_moves(records: DataFrame, gap_ms: int = 1_800_000, chunk_ms: int = 3_600_000) -> DataFrame:
    """Each record's move from its ``section`` to that of the visitor's next record, or to '' when that comes
    ``gap_ms`` or more later or never.

    Visitors are cut into chunks of time, so a very busy one is spread over many tasks. Only the
    first and last record of a chunk are ordered once more, over all chunks of the visitor."""
    page = F.struct("event_ms", "section")
    inside = Window.partitionBy("user_id", F.floor(F.col("event_ms") / chunk_ms)).orderBy("event_ms", "log_id")
    rows = (records.withColumn("next", F.lead(page).over(inside))
            .withColumn("opens", F.lag("log_id").over(inside).isNull()))
    edges = rows.where(F.col("opens") | F.col("next").isNull()).withColumn(
        "after", F.lead(page).over(Window.partitionBy("user_id").orderBy("event_ms", "log_id")))
    last = edges.where(F.col("next").isNull()).withColumn("next", F.col("after"))
    both = rows.where(F.col("next").isNotNull()).select("event_ms", "section", "next").unionByName(
        last.select("event_ms", "section", "next"))
    same_visit = F.col("next.event_ms") - F.col("event_ms") < gap_ms
    return both.select(F.col("section").alias("from_section"),
                       F.when(same_visit, F.col("next.section")).otherwise("").alias("to_section"))


def visit_page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where visitors go next: moves between site sections (first URL path segments) within a visit;
    a visit's last page moves to ''."""
    segments = F.filter(F.split(F.substring_index("url", "?", 1), "/"), lambda s: s != "")
    records = (access_records(spark, base_dir, "user_id", "event_ms", "url").where(F.col("user_id").isNotNull())
               .select("user_id", "log_id", "event_ms", F.coalesce(F.get(segments, F.lit(0)), F.lit("/")).alias("section")))
    return page_moves(records).groupBy("from_section", "to_section").agg(F.count(F.lit(1)).alias("moves"))


def late_flags(records: DataFrame, size_ms: int = 5000, chunk_ms: int = 1000) -> DataFrame:
    """Flag records whose event-time window had closed when they arrived: their window end
    is at most the largest event time among all records that arrived earlier (zero delay).
    The arrival-ordered running maximum is a global chunked scan on arrival time."""
    r = (records.withColumn("arrival_us", F.unix_micros("arrival_ts"))
         .withColumn("window_end_ms", window_start("event_ms", size_ms) + F.lit(size_ms)))
    seen = running_aggregate(r, [], ["arrival_us", "log_id"], "event_ms", "seen", "max",
                             chunk_ms * 1000, inclusive=False)
    return seen.withColumn("late", F.coalesce(F.col("window_end_ms") <= F.col("seen"), F.lit(False)))


def late_access_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output: records that arrived after their 5-second window had closed."""
    f = late_flags(_domain_records(spark, base_dir, "arrival_ts"))
    return f.where("late").select("log_id", "event_ms", "domain", "window_end_ms")


def ontime_window_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic per domain and 5-second window from on-time records only."""
    f = late_flags(_domain_records(spark, base_dir, "arrival_ts", "traffic"))
    return (f.where(~F.col("late")).groupBy("domain", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("traffic").alias("traffic")))


def tumbling_traffic_sum(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    r = _domain_records(spark, base_dir, "traffic")
    return window_sum(r, "event_ms", ["domain"], "traffic", size_ms).select(
        "domain", "window_start_ms", "window_end_ms", "records", "traffic")


def sliding_traffic_sum(spark: SparkSession, base_dir: str, size_ms: int = 6000,
                        slide_ms: int = 2000) -> DataFrame:
    r = _domain_records(spark, base_dir, "traffic")
    return window_sum(r, "event_ms", ["domain"], "traffic", size_ms, slide_ms).select(
        "domain", "window_start_ms", "window_end_ms", "records", "traffic")


def arrival_window_traffic(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """Traffic over 5-second windows of arrival time (in place of processing time, so the
    result is repeatable), over all domains together."""
    r = access_records(spark, base_dir, "arrival_ts", "traffic").select(F.unix_millis("arrival_ts").alias("arrival_ms"), "traffic")
    return window_sum(r, "arrival_ms", [], "traffic", size_ms).select("window_end_ms", "records", "traffic")


def page_view_counts_batch(records: DataFrame, size_ms: int = 1000) -> DataFrame:
    return window_sum(records, "event_ms", [], None, size_ms, count_col="pv").select("window_end_ms", "pv")


def unique_visitors_hourly(spark: SparkSession, base_dir: str, size_ms: int = 3_600_000) -> DataFrame:
    """Exact distinct visitors per 1-hour window, labelled by window end. Distinct users are
    found by grouping (window, user) first, so no per-window user set is ever built."""
    logs = load_table(spark, base_dir, "access_log").select("event_ms", "user_id")
    w = logs.withColumn("window_end_ms", window_start("event_ms", size_ms) + F.lit(size_ms))
    pairs = w.groupBy("window_end_ms", "user_id").agg(F.lit(1).alias("_"))
    return pairs.groupBy("window_end_ms").agg(F.count("user_id").alias("uv"))


def province_sliding_views(spark: SparkSession, base_dir: str, size_ms: int = 3_600_000,
                           slide_ms: int = 600_000) -> DataFrame:
    r = (access_records(spark, base_dir, "event_ms", "province").where(F.col("province").isNotNull())
         .select("event_ms", norm_upper("province").alias("province")))
    w = with_sliding(r, "event_ms", size_ms, slide_ms)
    return w.groupBy("window_end_ms", "province").agg(F.count(F.lit(1)).alias("cnt"))


def expiring_counts(records: DataFrame, ttl_ms: int = 100_000) -> DataFrame:
    """Live per-user counts at the end of the input: a gap of more than ``ttl_ms`` resets a
    user's count; users idle for more than ``ttl_ms`` at the end are dropped. Records without a
    user aren't counted, but move the clock."""
    s = session_starts(records.where(F.col("user_id").isNotNull()), ["user_id"], ["event_ms", "log_id"], "event_ms", ttl_ms,
                       "session_start", strict=True)
    per_session = s.groupBy("user_id", "session_start").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("event_ms").alias("last_ms"))
    latest = per_session.groupBy("user_id").agg(
        F.max_by(F.struct("cnt", "last_ms"), "session_start").alias("s"))
    end_ms = records.agg(F.max("event_ms")).scalar()
    return (latest.where(F.col("s.last_ms") >= end_ms - F.lit(ttl_ms))
            .select("user_id", F.col("s.cnt").alias("cnt"), F.col("s.last_ms").alias("last_ms")))


def expiring_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return expiring_counts(access_records(spark, base_dir, "user_id", "event_ms"))


def daily_access_partition(spark: SparkSession, base_dir: str, run_date: str = "2026-03-03",
                           out_dir: str | None = None) -> DataFrame:
    """Rewrite one day's partition of cleaned access records. The day bounds are pushed to
    the scan, so only row groups of that day are read; only partition ``dt`` is replaced."""
    d = dt.datetime.strptime(run_date, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
    lo = int(d.timestamp() * 1000)
    hi = lo + 86_400_000
    logs = load_table(spark, base_dir, "access_log")
    day = (logs.where((F.col("event_ms") >= lo) & (F.col("event_ms") < hi))
           .select("log_id", "event_ms", "user_id", norm_upper("province").alias("province"),
                   norm_key("domain").alias("domain"), "url", "traffic", F.lit(run_date).alias("dt")).distinct())
    out = out_dir or os.path.join(new_run_dir(spark, "access_daily"), "access_detail")
    write_partitions(day, out, ["dt"])
    return (spark.read.parquet(out).where(F.col("dt").cast("string") == run_date)
            .select("log_id", "event_ms", "user_id", "province", "domain", "url", "traffic",
                    F.col("dt").cast("string").alias("dt")))


LITERAL_ROWS_SQL = f"""
WITH b AS (SELECT min(event_ms) // 3600000 AS lo, max(event_ms) // 3600000 AS hi FROM access_log),
h AS (SELECT unnest(range(lo, hi + 1)) * 3600000 AS hour_start_ms FROM b),
c AS (SELECT (event_ms // 3600000) * 3600000 AS hour_start_ms, count(*) AS records FROM {R} GROUP BY 1)
SELECT h.hour_start_ms, coalesce(c.records, 0) AS records FROM h LEFT JOIN c USING (hour_start_ms)
"""


def hour_series(spark: SparkSession, lo_ms: int, hi_ms: int, size_ms: int = 3_600_000) -> DataFrame:
    """A parallel number sequence as a table: every window start from ``lo_ms`` to ``hi_ms``."""
    first, last = lo_ms // size_ms, hi_ms // size_ms
    return spark.range(first, last + 1).select((F.col("id") * F.lit(size_ms)).alias("hour_start_ms"))


def literal_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """A dense hourly series built with ``spark.range`` over the span of the access log, with
    the record count of each hour (0 for hours without records)."""
    r = access_records(spark, base_dir, "event_ms")
    bounds = load_table(spark, base_dir, "access_log").agg(F.min("event_ms"), F.max("event_ms")).first()
    series = hour_series(spark, bounds[0], bounds[1])
    counts = (r.groupBy(window_start("event_ms", 3_600_000).alias("hour_start_ms"))
              .agg(F.count(F.lit(1)).alias("records")))
    return (series.join(counts, "hour_start_ms", "left")
            .select("hour_start_ms", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


SESSION_BOUNCE_DAILY_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL})
SELECT CAST(epoch_ms(session_start_ms) AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE records = 1) AS bounces,
       (count(*) FILTER (WHERE records = 1)) / count(*) AS bounce_rate,
       avg(records) AS avg_records
FROM s GROUP BY 1
"""


def session_bounce_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of session start: visits, single-request visits (bounces), the bounce
    rate and the mean requests per visit, from the 30-minute sessions."""
    s = user_sessions(spark, base_dir)
    return (s.groupBy(F.to_date(F.timestamp_millis("session_start_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("records") == 1, 1)).alias("bounces"),
                 F.avg("records").alias("avg_records"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
            .select("day", "sessions", "bounces", "bounce_rate", "avg_records"))
