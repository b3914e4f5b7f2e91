"""Readers for text files: plain lines, headerless delimited text, quoted CSV with a
rejects output, legacy-charset text and folders of mixed files tagged by file name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logweave.sources.csv_records import BLOCK_BYTES, csv_records

CORRUPT_COL = "_corrupt_record"


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row (``value``) per line of a file or folder, as a batch or a stream."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Typed table from headerless delimited text; an empty field is null."""
    return spark.read.schema(schema).option("sep", sep).option("header", "false").csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True,
                    block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Headed CSV with quoted fields, embedded separators and newlines, and blanks around
    fields. Returns (rows, rejects): rows that do not parse into the schema are kept apart
    with their ``raw`` text instead of failing the job or turning silently into nulls. A large
    file is read by one task for each ``block_bytes``."""
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT_COL, StringType(), True)])
    # An empty unquoted field is null and a quoted "" is the empty string: the parser
    # reports the former as ``nullValue`` (a character that never occurs in text) and the
    # latter as ``emptyValue``.
    options = {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COL}
    parsed = (csv_records(spark, path, header, block_bytes)
              .select(F.from_csv("record", with_corrupt.toDDL(), options).alias("row")).select("row.*"))
    rows = parsed.where(F.col(CORRUPT_COL).isNull()).drop(CORRUPT_COL)
    rejects = parsed.where(F.col(CORRUPT_COL).isNotNull()).select(F.col(CORRUPT_COL).alias("raw"), *[f.name for f in schema.fields])
    return rows, rejects


def read_encoded_text(spark: SparkSession, path: str, charset: str = "GBK") -> DataFrame:
    """Lines of text stored in a legacy charset, decoded to Unicode (``value``). The CSV
    reader decodes any JVM charset once ``spark.sql.legacy.javaCharsets`` allows charsets
    beyond the default list (GBK is not on it); a separator and quote that never occur keep
    each line whole as one field."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return (spark.read.schema("value STRING").option("encoding", charset)
            .option("sep", "\u0001").option("quote", "\u0000").option("escape", "\u0000")
            .option("header", "false").csv(path))


def read_tagged_files(spark: SparkSession, path: str, layouts: Sequence[tuple[str, str, StructType]],
                      sep: str = ",") -> DataFrame:
    """Read a folder of mixed delimited files; each file's layout is chosen from its name.

    ``layouts`` lists (tag, substring of the file's name or path, schema). Every line is read once with its
    file name from the ``_metadata`` column, split, and cast field by field to the layout
    of its file; the result has the tag and the union of all layouts' columns (null where
    a layout lacks one). Files matching no layout are left out.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("__file"))
    tag = None
    for t, needle, _ in layouts:
        cond = F.col("__file").contains(needle)
        tag = F.when(cond, F.lit(t)) if tag is None else tag.when(cond, F.lit(t))
    tagged = lines.withColumn("tag", tag).where(F.col("tag").isNotNull())
    out_cols: dict[str, object] = {}
    for t, _, schema in layouts:
        for i, f in enumerate(schema.fields):
            typed = F.when(F.col("tag") == t,
                           F.expr(f"try_cast(nullif(element_at(split(value, '{sep}', -1), {i + 1}), '') AS {f.dataType.simpleString()})"))
            out_cols[f.name] = typed if f.name not in out_cols else F.coalesce(out_cols[f.name], typed)
    return tagged.select("tag", *[c.alias(n) for n, c in out_cols.items()])
