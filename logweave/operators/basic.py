"""Small relational building blocks: projections, filters, set operations, ordered limits,
key lookups, previews and JSON field extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.columns import col_


def project(df: DataFrame, cols: Sequence) -> DataFrame:
    return df.select(*cols)


def filter_rows(df: DataFrame, predicate) -> DataFrame:
    """Rows meeting a predicate (pushed to the scan where it can be)."""
    return df.where(predicate)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge inputs of one record type by column name; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect(left: DataFrame, right: DataFrame, tag_col: str = "source",
            left_tag: str = "left", right_tag: str = "right") -> DataFrame:
    """Merge inputs of different shapes: each side keeps its own columns (null elsewhere)
    and is tagged with its origin."""
    return (left.withColumn(tag_col, F.lit(left_tag))
            .unionByName(right.withColumn(tag_col, F.lit(right_tag)), allowMissingColumns=True))


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return left.intersect(right)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.dropDuplicates(list(cols)) if cols else df.distinct()


def take(df: DataFrame, n: int, order: Sequence | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order`` when given (a bounded top-k, not a full sort)."""
    return df.orderBy(*[col_(c) for c in order]).limit(n) if order else df.limit(n)


def lookup_key(df: DataFrame, key: str, values) -> DataFrame:
    """All rows whose key is among ``values``: a literal list becomes an ``IN`` filter
    pushed to the scan; a DataFrame of keys becomes a left semi join."""
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(values.columns[0]).alias(key)).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(list(values)))


def preview(df: DataFrame, n: int = 20, label: str | None = None) -> None:
    """Print the first rows of a result, with an optional label."""
    if label:
        print(f"-- {label}")
    df.show(n, truncate=False)


def extract_json_fields(df: DataFrame, col: str, paths: dict[str, str]) -> DataFrame:
    """Flat and nested fields of a JSON text column: ``paths`` maps output names to JSON
    paths such as ``$.result.addressComponent.province``; a missing field or bad JSON
    gives null."""
    out = df
    for name, path in paths.items():
        out = out.withColumn(name, F.get_json_object(F.col(col), path))
    return out


def path_engagement(df: DataFrame, id_col: str, path_col: str, measures: Sequence[str],
                    sep: str = "|") -> DataFrame:
    """Sums of the measures per (id, segment) of a separated path: each segment on its
    own, not each prefix."""
    import re
    seg = F.explode(F.split(F.col(path_col), re.escape(sep))).alias("segment")
    exploded = df.select(id_col, seg, *measures)
    return exploded.groupBy(id_col, "segment").agg(*[F.sum(m).alias(m) for m in measures])


def secondary_sort(df: DataFrame, group: Sequence[str], order: Sequence) -> DataFrame:
    """Rows laid out group by group (group keys ascending), each group in ``order``.

    A range partitioning on (group, order) keeps every group contiguous in the global
    order while a very large group may span several partitions, so no group has to fit
    in one task."""
    cols = [F.col(g).asc() for g in group] + [col_(c) for c in order]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def parse_records(lines: DataFrame, col: str, layout: Sequence[tuple[str, int, str]], sep: str = "\t",
                  strip_trailing_sep: bool = False) -> DataFrame:
    """Split delimited text and pick typed fields by position.

    ``layout`` lists (name, position, type); positions count from 1, negative ones from the
    end (-1 is the last field). Fields are trimmed of blanks, tabs, CR and LF; a value that
    does not cast gives null. ``strip_trailing_sep`` removes trailing separators first, as
    a JVM string split drops trailing empty fields."""
    import re
    text = F.regexp_replace(F.col(col), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    if strip_trailing_sep:
        text = F.regexp_replace(text, f"(?:{re.escape(sep)})+$", "")
    fields = F.split(text, re.escape(sep), -1)
    out = lines
    for name, pos, typ in layout:
        raw = F.regexp_replace(F.try_element_at(fields, F.lit(pos)), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
        out = out.withColumn(name, raw.try_cast(typ))
    return out


def drop_malformed(lines: DataFrame, col: str, arity: int, sep: str = ",",
                   strip_trailing_sep: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows with exactly ``arity`` fields, the rest as rejects with their field count)."""
    import re
    text = F.col(col)
    if strip_trailing_sep:
        text = F.regexp_replace(text, f"(?:{re.escape(sep)})+$", "")
    n = F.size(F.split(text, re.escape(sep), -1))
    tagged = lines.withColumn("__fields", n)
    return (tagged.where(F.col("__fields") == arity).drop("__fields"),
            tagged.where(F.col("__fields") != arity).withColumnRenamed("__fields", "fields"))
