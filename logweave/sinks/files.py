"""File and catalog writers: routed outputs, delimited text exports, dynamic partition
overwrites and catalog text tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_routed(df: DataFrame, path: str, route_col: str, fmt: str = "parquet") -> None:
    """Write each route value to its own sub-folder, replacing any earlier result.

    ``partitionBy`` on the route column gives one folder per route in a single pass over
    the data; rows are never duplicated or moved between routes.
    """
    df.write.mode("overwrite").partitionBy(route_col).format(fmt).save(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Headerless delimited text that replaces the previous export; a null is an empty
    field (and an empty string is written quoted, so the two stay apart)."""
    (df.write.mode("overwrite").option("sep", sep).option("header", "false")
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def write_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; all other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).format(fmt).save(path))


def create_delimited_table(df: DataFrame, name: str, location: str, comments: dict[str, str],
                           sep: str = ",") -> None:
    """Drop and recreate a comma-separated text table in the catalog, with column
    comments, and fill it from ``df``."""
    spark = df.sparkSession
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()} COMMENT '{comments.get(f.name, '').replace(chr(39), '')}'"
        for f in df.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING csv "
              f"OPTIONS (sep '{sep}', header 'false', nullValue '', emptyValue '\"\"') "
              f"LOCATION '{location}'")
    df.write.insertInto(name, overwrite=True)
