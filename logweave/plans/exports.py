"""Jobs over exported text files whose layout follows from the file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import load_table

# Fields of each kind of file, in order.
LAYOUTS = {
    "emp": [("emp_no", "int"), ("emp_name", "string"), ("job", "string"), ("manager_no", "int"), ("hire_date", "date"),
            ("salary", "double"), ("bonus", "double"), ("dept_no", "int")],
    "dept": [("dept_no", "int"), ("dept_name", "string"), ("place", "string")],
}


def typed_lines(lines: DataFrame, layouts: dict[str, list[tuple[str, str]]] = LAYOUTS) -> DataFrame:
    """Typed columns of tab-separated lines, by the layout that the start of ``file_name`` names.

    The result has the ``kind`` of file and the columns of all layouts. Fields are trimmed; empty ones are
    null. ``reject`` says why a line can't be used: too few fields, or text in place of a number or date."""
    fields = F.transform(F.split(F.regexp_replace("line", "\r$", ""), "\t"), lambda x: F.nullif(F.trim(x), F.lit("")))
    kind = F.regexp_extract("file_name", "^([a-z]+)_", 1)
    split = lines.withColumn("kind", kind).where(F.col("kind").isin(*layouts)).withColumn("__f", fields)
    columns: dict[str, list] = {}
    reject = F.lit(None).cast("string")
    for name, layout in layouts.items():
        own = F.col("kind") == name
        bad = F.lit(False)
        for i, (column, kind_of) in enumerate(layout):
            raw = F.get("__f", F.lit(i))
            columns.setdefault(column, []).append(F.when(own, raw.try_cast(kind_of)))
            bad = bad | (raw.isNotNull() & raw.try_cast(kind_of).isNull())
        reject = F.when(own & (F.size("__f") < len(layout)), "fields").when(own & bad, "type").otherwise(reject)
    return split.select(*lines.columns, "kind", *[F.coalesce(*c).alias(n) for n, c in columns.items()], reject.alias("reject"))


def tagged_file_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All usable lines of the stored exports in one table."""
    lines = load_table(spark, base_dir, "file_lines").where(F.col("folder") == "exports")
    return typed_lines(lines).where(F.col("reject").isNull()).drop("folder", "line", "reject")
