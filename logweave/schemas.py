"""Explicit record shapes of the stored tables. Every reader passes one of these, so no job
infers a schema from data."""

from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


ACCESS_LOG = _s(
    ("log_id", LongType()), ("event_ms", LongType()), ("arrival_ts", TimestampType()),
    ("user_id", StringType()), ("province", StringType()), ("ip", StringType()),
    ("domain", StringType()), ("url", StringType()), ("biz", StringType()),
    ("traffic", LongType()), ("status", IntegerType()),
)

BEHAVIORS = _s(
    ("user_id", StringType()), ("product_id", StringType()), ("category_id", StringType()),
    ("behavior", StringType()), ("event_ts", TimestampType()),
)

TOPIC_RECORDS = _s(
    ("topic", StringType()), ("partition_id", IntegerType()), ("offset", LongType()),
    ("record_ts", TimestampType()), ("record_key", StringType()), ("payload", StringType()),
)

OFFSET_COMMITS = _s(
    ("commit_id", LongType()), ("topic", StringType()), ("group_id", StringType()),
    ("partition_id", IntegerType()), ("offset", LongType()), ("commit_ts", TimestampType()),
)

SENSOR_READINGS = _s(
    ("sensor_id", StringType()), ("temperature", DoubleType()), ("name", StringType()),
    ("time_s", LongType()), ("location", StringType()),
)

PHONE_FLOW_LINES = _s(("line_id", LongType()), ("line", StringType()))

METRIC_SNAPSHOTS = _s(
    ("snapshot_id", LongType()), ("cluster", StringType()), ("kind", StringType()),
    ("create_time", LongType()), ("is_deleted", BooleanType()), ("payload", StringType()),
)

IP_RANGES = _s(
    ("range_id", LongType()), ("start_ip", StringType()), ("end_ip", StringType()),
    ("start_num", LongType()), ("end_num", LongType()), ("province", StringType()),
    ("city", StringType()),
)

DOMAIN_OWNERS = _s(("owner_id", StringType()), ("domain", StringType()), ("updated_ms", LongType()))

BLOCKED_DOMAINS = _s(("domain", StringType()), ("reason", StringType()), ("added_ms", LongType()))

TABLE_PARTITIONS = _s(
    ("part_id", LongType()), ("db_name", StringType()), ("tbl_name", StringType()),
    ("part_name", StringType()), ("create_time", IntegerType()), ("location", StringType()),
)

CUSTOMER = _s(
    ("c_custkey", LongType()), ("c_name", StringType()), ("c_nationkey", IntegerType()),
    ("c_acctbal", DoubleType()), ("c_mktsegment", StringType()),
)

NATION = _s(("n_nationkey", IntegerType()), ("n_name", StringType()), ("n_regionkey", IntegerType()))

TABLES = {
    "access_log": ACCESS_LOG,
    "behaviors": BEHAVIORS,
    "topic_records": TOPIC_RECORDS,
    "offset_commits": OFFSET_COMMITS,
    "sensor_readings": SENSOR_READINGS,
    "phone_flow_lines": PHONE_FLOW_LINES,
    "metric_snapshots": METRIC_SNAPSHOTS,
    "ip_ranges": IP_RANGES,
    "domain_owners": DOMAIN_OWNERS,
    "blocked_domains": BLOCKED_DOMAINS,
    "table_partitions": TABLE_PARTITIONS,
    "customer": CUSTOMER,
    "nation": NATION,
}
