"""Tables stored in buckets of a key, for joins that need no shuffle.

Rows are shuffled once, when the table is written. Two tables with the same number of buckets then join on the key, and aggregate by
it, where they are read. The number of buckets, the key and the columns stand in a small description beside the data,
so a table can be read by any session.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DESCRIPTION = "description"


def _catalog_name(path: str) -> str:
    return "bucketed_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex


def store_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``rows`` as a new table of ``buckets`` files, each sorted by ``key``."""
    (rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet")
     .option("path", os.path.join(path, "rows")).saveAsTable(_catalog_name(path)))
    about = json.dumps({"key": key, "buckets": buckets, "schema": rows.schema.jsonValue()})
    rows.sparkSession.createDataFrame([(about,)], "value string").coalesce(1).write.text(os.path.join(path, DESCRIPTION))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The table stored at ``path``, with its buckets known to the planner."""
    name = _catalog_name(path)
    if not spark.catalog.tableExists(name):
        about = json.loads(spark.read.text(os.path.join(path, DESCRIPTION)).first().value)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in StructType.fromJson(about["schema"]))
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{about['key']}`) SORTED BY (`{about['key']}`) "
                  f"INTO {about['buckets']} BUCKETS LOCATION '{os.path.join(path, 'rows')}'")
    return spark.table(name)
