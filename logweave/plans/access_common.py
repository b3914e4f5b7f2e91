"""The cleaned view of the access log that most access jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import files_per_batch, load_table, stream_table
from logweave.streaming.ordered import replay_delay

# SQL form of the same view, shared by the statements beside the access queries.
ACCESS_RECORDS_SQL = "SELECT DISTINCT * FROM access_log"


def access_records(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Access records with redelivered copies removed: ``log_id`` and the named columns, or all of them.
    Copies share every column, so they are equal rows: ``distinct`` is a hash aggregate that
    collapses them before the shuffle, and only the named columns are read."""
    logs = load_table(spark, base_dir, "access_log")
    return (logs.select("log_id", *columns) if columns else logs).distinct()


#: How long a redelivered copy may follow its record on a live stream.
COPY_WAIT = "2 hours"


#: Stored bytes of the log in one micro-batch of jobs that write whole lines or records: each task reads its share of a batch, not of the log.
WHOLE_RECORD_BYTES = 256 << 20


def access_replay(spark: SparkSession, base_dir: str, max_bytes: int | None = None) -> tuple[DataFrame, str]:
    """The stored log as a stream, and how long copies have to be waited for: longer where its files aren't in arrival order.
    ``max_bytes`` limits what a micro-batch reads."""
    logs = load_table(spark, base_dir, "access_log")
    wait = replay_delay(logs, F.unix_millis("arrival_ts"), least_ms=7_200_000)
    return stream_table(spark, base_dir, "access_log", files_per_batch(logs, max_bytes)), wait


def arrival_disorder_ms(spark: SparkSession, base_dir: str) -> int:
    """How far a file of the stored log may lie behind an earlier one in arrival time; 0 where its files are in order."""
    return int(replay_delay(load_table(spark, base_dir, "access_log"), F.unix_millis("arrival_ts")).split()[0])


def first_deliveries(stream: DataFrame, *columns: str, wait: str = COPY_WAIT) -> DataFrame:
    """The access stream without redelivered copies: ``log_id``, ``arrival_ts`` and the named columns, or
    all of them. Name them where micro-batches follow, which always carry every column. Arrival times rise along the stream and a copy
    repeats its record's, so whatever lies further back than ``wait`` is a copy: its state can
    go, and a record counts however late its event time is."""
    if columns:
        stream = stream.select("log_id", "arrival_ts", *columns)
    return stream.withWatermark("arrival_ts", wait).dropDuplicates(["log_id", "arrival_ts"])
