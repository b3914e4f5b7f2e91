"""Enrichment of access records from dimension tables: IP ranges to regions, domains to
their owners (current and as of the event time), block lists, and reports built on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import hour_key, ipv4_to_long, ms_to_date, norm_key
from logweave.operators.joins import exclude_keys, interval_lookup, lookup, range_lookup
from logweave.plans.access_common import ACCESS_RECORDS_SQL, access_records
from logweave.plans.access_reports import VALID_IP_SQL
from logweave.operators.udf import lookup_with_client
from logweave.session import new_run_dir
from logweave.sinks.files import write_partitions, write_routed
from logweave.sources.tables import load_table

R = f"({ACCESS_RECORDS_SQL})"

IP_REGION_ENRICHMENT_SQL = f"""
WITH r AS (
  SELECT log_id, event_ms, lower(trim(domain)) AS domain,
         CASE WHEN coalesce({VALID_IP_SQL}, false) THEN
           CAST(split_part(trim(ip), '.', 1) AS BIGINT) * 16777216 + CAST(split_part(trim(ip), '.', 2) AS BIGINT) * 65536
           + CAST(split_part(trim(ip), '.', 3) AS BIGINT) * 256 + CAST(split_part(trim(ip), '.', 4) AS BIGINT)
         END AS n, traffic
  FROM {R}
), j AS (
  SELECT r.*, g.province AS p, g.city AS c FROM r LEFT JOIN ip_ranges g ON r.n BETWEEN g.start_num AND g.end_num
)
SELECT log_id, event_ms, domain, coalesce(p, '-') AS province,
       CASE WHEN p IS NULL OR c IS NULL OR c = '' THEN '-' ELSE c END AS city
FROM j
"""

PROVINCE_CITY_TRAFFIC_SQL = f"""
WITH e AS ({IP_REGION_ENRICHMENT_SQL})
SELECT e.province, e.city, count(*) AS records, sum(r.traffic) AS traffic
FROM e JOIN {R} r USING (log_id) GROUP BY 1, 2
"""

NESTED_REGION_ROUTES_SQL = f"""
WITH e AS ({IP_REGION_ENRICHMENT_SQL})
SELECT log_id, 'province=' || province AS route FROM e WHERE province <> '-'
UNION ALL
SELECT log_id, 'province=AN/city=' || city FROM e WHERE province = 'AN' AND city <> '-'
"""

PROVINCE_HOURLY_HITS_SQL = f"""
WITH e AS ({IP_REGION_ENRICHMENT_SQL})
SELECT strftime(epoch_ms(event_ms), '%Y%m%d%H') AS hour_key, province, count(*) AS cnt FROM e GROUP BY 1, 2
"""

CLEAN_OWNERS_SQL = """
SELECT lower(trim(domain)) AS domain, owner_id, updated_ms FROM domain_owners
WHERE domain IS NOT NULL AND lower(trim(domain)) <> '' AND owner_id <> ''
"""

CURRENT_OWNERS_SQL = f"""
SELECT domain, first(owner_id ORDER BY updated_ms DESC, owner_id) AS owner_id FROM ({CLEAN_OWNERS_SQL}) GROUP BY domain
"""

DOMAIN_OWNER_LOOKUP_SQL = f"""
SELECT r.log_id, r.event_ms, lower(trim(r.domain)) AS domain, coalesce(o.owner_id, '-') AS owner_id
FROM {R} r LEFT JOIN ({CURRENT_OWNERS_SQL}) o ON lower(trim(r.domain)) = o.domain
"""

OWNER_ASOF_ENRICHMENT_SQL = f"""
WITH r AS (SELECT log_id, event_ms, lower(trim(domain)) AS domain FROM {R}),
o AS ({CLEAN_OWNERS_SQL})
SELECT r.log_id, r.event_ms, r.domain,
       (SELECT first(o.owner_id ORDER BY o.updated_ms DESC, o.owner_id) FROM o
        WHERE o.domain = r.domain AND o.updated_ms <= r.event_ms) AS owner_id
FROM r
"""

OWNER_DAILY_TRAFFIC_SQL = f"""
WITH r AS (SELECT log_id, event_ms, traffic, lower(trim(domain)) AS domain FROM {R})
SELECT o.owner_id, CAST(epoch_ms(r.event_ms) AS DATE) AS day, count(*) AS records,
       sum(r.traffic) AS traffic, count(DISTINCT r.domain) AS domains
FROM r JOIN ({CURRENT_OWNERS_SQL}) o ON r.domain = o.domain GROUP BY 1, 2
"""

DAILY_DOMAIN_REPORT_SQL = f"""
WITH r AS (SELECT *, lower(trim(domain)) AS d FROM {R}),
agg AS (
  SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, d AS domain, count(*) AS pv,
         count(DISTINCT user_id) AS uv, sum(traffic) AS traffic
  FROM r GROUP BY 1, 2
),
b AS (SELECT DISTINCT lower(trim(domain)) AS domain FROM blocked_domains)
SELECT agg.day, agg.domain, pv, uv, traffic, coalesce(o.owner_id, '-') AS owner_id,
       b.domain IS NOT NULL AS blocked
FROM agg LEFT JOIN ({CURRENT_OWNERS_SQL}) o USING (domain) LEFT JOIN b USING (domain)
"""


OWNER_BLOCK_COGROUP_SQL = """
WITH o AS (
  SELECT lower(trim(domain)) AS domain, owner_id FROM domain_owners
  WHERE domain IS NOT NULL AND lower(trim(domain)) <> ''
), b AS (
  SELECT lower(trim(domain)) AS domain, reason FROM blocked_domains
  WHERE domain IS NOT NULL AND lower(trim(domain)) <> ''
), k AS (SELECT domain FROM o UNION SELECT domain FROM b)
SELECT k.domain,
  coalesce((SELECT list(DISTINCT owner_id ORDER BY owner_id) FROM o WHERE o.domain = k.domain AND owner_id <> ''), []) AS owners,
  coalesce((SELECT list(DISTINCT reason ORDER BY reason) FROM b WHERE b.domain = k.domain AND reason IS NOT NULL), []) AS reasons
FROM k
"""


# ---------------------------------------------------------------- IP regions

def with_ip_region(records: DataFrame, ranges: DataFrame, default: str = "-") -> DataFrame:
    """Attach province and city of the record's IP; '-' for invalid, null or unmatched
    IPs, and a '-' city where the range has none."""
    probe = records.withColumn("__ipn", ipv4_to_long("ip"))
    rng = ranges.select("start_num", "end_num", F.col("province").alias("__prov"),
                        F.col("city").alias("__city"))
    j = range_lookup(probe, "__ipn", rng, "start_num", "end_num", ["__prov", "__city"])
    city = F.when(F.col("__prov").isNull() | F.col("__city").isNull() | (F.col("__city") == ""),
                  F.lit(default)).otherwise(F.col("__city"))
    return (j.withColumn("region_province", F.coalesce("__prov", F.lit(default)))
            .withColumn("region_city", city)
            .drop("__ipn", "__prov", "__city"))


def service_regions(records: DataFrame, open_client, ask, close_client=None, timeout_s: float = 1.0) -> DataFrame:
    """``log_id``, ``province``, ``city`` and ``outcome`` of each record, by a service that takes one IP address per call.

    Only valid addresses are asked for, each once. ``outcome`` is 'answered', 'timeout' (the call was given up), 'failed' or
    'invalid'; province and city are '-' where there is no answer. ``ask`` gets the client that ``open_client`` made and an address."""
    asked = records.select("log_id", F.when(ipv4_to_long("ip").isNotNull(), F.trim("ip")).alias("ip"))
    found = lookup_with_client(asked, "ip", open_client, ask, "province string, city string", timeout_s=timeout_s,
                               outcome="outcome", close_client=close_client)
    return found.select("log_id", F.coalesce("province", F.lit("-")).alias("province"), F.coalesce("city", F.lit("-")).alias("city"),
                        F.coalesce("outcome", F.lit("invalid")).alias("outcome"))


def _enriched(spark, base_dir) -> DataFrame:
    r = access_records(spark, base_dir, "event_ms", "domain", "ip", "traffic")
    return with_ip_region(r, load_table(spark, base_dir, "ip_ranges"))


def ip_region_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with the province and city of its IP, '-' where the lookup fails."""
    e = _enriched(spark, base_dir)
    return e.select("log_id", "event_ms", norm_key("domain").alias("domain"),
                    F.col("region_province").alias("province"), F.col("region_city").alias("city"))


def province_city_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and traffic per IP-derived (province, city), the '-' groups included."""
    e = _enriched(spark, base_dir)
    return (e.groupBy(F.col("region_province").alias("province"), F.col("region_city").alias("city"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("traffic").alias("traffic")))


def region_routes(enriched: DataFrame, nested_province: str = "AN") -> DataFrame:
    """Route rows by province, and rows of one province further by city; a row lands in
    its parent and its child route, unmatched rows in none."""
    parent = F.concat(F.lit("province="), F.col("province"))
    child = F.when((F.col("province") == nested_province) & (F.col("city") != "-"),
                   F.concat(F.lit(f"province={nested_province}/city="), F.col("city")))
    routes = F.filter(F.array(parent, child), lambda r: r.isNotNull())
    return (enriched.where(F.col("province") != "-")
            .select("log_id", F.explode(routes).alias("route")))


def nested_region_routes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Province routes, and city routes inside one province, each written to its own output."""
    routed = region_routes(ip_region_enrichment(spark, base_dir))
    out = out_dir or os.path.join(new_run_dir(spark, "region_routes"), "routes")
    write_routed(routed, out, "route")
    return spark.read.parquet(out).select("log_id", F.col("route").cast("string"))


def province_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _enriched(spark, base_dir)
    return (e.groupBy(hour_key("event_ms").alias("hour_key"), F.col("region_province").alias("province"))
            .agg(F.count(F.lit(1)).alias("cnt")))


# ---------------------------------------------------------------- domain owners

def clean_owners(owners: DataFrame) -> DataFrame:
    """Owner change log with normalised domains; rows without a domain or owner dropped."""
    d = norm_key("domain")
    return (owners.where(F.col("domain").isNotNull() & (d != "") & (F.col("owner_id") != ""))
            .select(d.alias("domain"), "owner_id", "updated_ms"))


def current_owners(owners: DataFrame) -> DataFrame:
    """One owner per domain: the latest change; same-time ties go to the smaller id.
    ``min_by`` over (-updated_ms, owner_id) is a partially aggregated hash aggregate."""
    c = clean_owners(owners)
    return c.groupBy("domain").agg(
        F.min_by("owner_id", F.struct((-F.col("updated_ms")).alias("t"), F.col("owner_id"))).alias("owner_id"))


def _owned(spark, base_dir) -> DataFrame:
    r = (access_records(spark, base_dir, "event_ms", "traffic", "user_id", "domain")
         .withColumn("domain", norm_key("domain")))
    return lookup(r, current_owners(load_table(spark, base_dir, "domain_owners")), ["domain"],
                  {"owner_id": "-"})


def domain_owner_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with its domain's current owner, '-' where the domain has none. The
    owner table is read once per run and reduced to one row per domain before the join."""
    return _owned(spark, base_dir).select("log_id", "event_ms", "domain", "owner_id")


def owner_daily_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, traffic and active domains per owner and UTC day."""
    o = _owned(spark, base_dir).where(F.col("owner_id") != "-")
    return (o.groupBy("owner_id", ms_to_date("event_ms").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("traffic").alias("traffic"),
                 F.countDistinct("domain").alias("domains")))


def owner_asof_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with the owner in force at its event time (an as-of lookup); null before
    the first change of its domain; later changes never apply backwards."""
    r = access_records(spark, base_dir, "event_ms", "domain").withColumn("domain", norm_key("domain"))
    owners = clean_owners(load_table(spark, base_dir, "domain_owners"))
    j = interval_lookup(r, owners, "domain", "event_ms", "updated_ms", "owner_id")
    return j.select("log_id", "event_ms", "domain", "owner_id")


def blocked_keys(blocked: DataFrame) -> DataFrame:
    return blocked.select(norm_key("domain").alias("domain")).distinct()


def daily_domain_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (UTC day, domain): page views, unique visitors, traffic, current owner and block
    flag. Written partitioned by day, replacing only the days computed."""
    o = _owned(spark, base_dir)
    agg = (o.groupBy(ms_to_date("event_ms").alias("day"), "domain", "owner_id")
           .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"),
                F.sum("traffic").alias("traffic")))
    flags = blocked_keys(load_table(spark, base_dir, "blocked_domains")).withColumn("blocked", F.lit(True))
    report = (agg.join(flags, "domain", "left")
              .withColumn("blocked", F.coalesce("blocked", F.lit(False)))
              .select("day", "domain", "pv", "uv", "traffic", "owner_id", "blocked"))
    out = out_dir or os.path.join(new_run_dir(spark, "domain_report"), "report")
    write_partitions(report, out, ["day"])
    return (spark.read.parquet(out)
            .select(F.col("day").cast("date"), "domain", "pv", "uv", "traffic", "owner_id", "blocked"))


def blocklist_filter(records: DataFrame, blocked: DataFrame) -> DataFrame:
    """Rows whose normalised domain is not blocked; works on a stream (stream-static anti
    join) as well as on a table."""
    r = records.select("log_id", "event_ms", norm_key("domain").alias("domain"), "user_id")
    return exclude_keys(r, blocked_keys(blocked), ["domain"])


def owner_block_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per domain, the owners on record and the block reasons side by side."""
    from logweave.operators.joins import cogroup_lists
    owners = load_table(spark, base_dir, "domain_owners")
    blocked = load_table(spark, base_dir, "blocked_domains")
    d = norm_key("domain")
    o = owners.where(F.col("domain").isNotNull() & (d != "")).select(d.alias("domain"), "owner_id")
    o = o.where(F.col("owner_id") != "")
    b = blocked.where(F.col("domain").isNotNull() & (d != "")).select(d.alias("domain"), "reason")
    keys_o = owners.where(F.col("domain").isNotNull() & (d != "")).select(d.alias("domain"))
    keys_b = b.select("domain")
    res = cogroup_lists(o, b.where(F.col("reason").isNotNull()), "domain", "owner_id", "reason",
                        "owners", "reasons")
    all_keys = keys_o.union(keys_b).distinct()
    empty = F.array().cast("array<string>")
    return (all_keys.join(res, "domain", "left")
            .select("domain", F.coalesce("owners", empty).alias("owners"),
                    F.coalesce("reasons", empty).alias("reasons")))


def enrich_owner_stream(stream: DataFrame, owners: DataFrame, as_of: bool = False) -> DataFrame:
    """Owner enrichment on a live access stream: a stream-static join against the owner
    table reduced to one row per domain (current owner, '-' when none) or, with ``as_of``,
    to validity intervals (owner in force at the event time, null before the first).
    The owner table is read once per micro-batch, never once per record."""
    r = stream.select("log_id", "event_ms", norm_key("domain").alias("domain"))
    if as_of:
        j = interval_lookup(r, clean_owners(owners), "domain", "event_ms", "updated_ms", "owner_id")
    else:
        j = lookup(r, current_owners(owners), ["domain"], {"owner_id": "-"})
    return j.select("log_id", "event_ms", "domain", "owner_id")
