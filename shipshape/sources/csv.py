"""Typed reads of staged CSV files and listing of the staging area.

Format: comma separated, one header line, optional ``"`` quoting with doubled
quotes inside, and both an empty field and ``NULL`` meaning null. Files load
by column position. Every field is read as text, the two null tokens become
null, then each column is cast to its declared type with ANSI casts, so a
value that does not fit fails the load loudly. A record with more fields than
the schema also fails (``FAILFAST``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.sources.splits import source_path, split_records

NULL_TOKENS = ("", "NULL")


def csv_options(multi_line: bool) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "multiLine": str(multi_line).lower(),
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "enforceSchema": "true",
    }


def read_staged_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                    multi_line: bool = True) -> DataFrame:
    """Rows of the staged CSV file(s) under ``schema``, plus ``source_file``."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.schema(text_schema).options(**csv_options(multi_line)).csv(paths)
    return raw.select(*_typed(schema), source_path().alias("source_file"))


def _typed(schema: T.StructType, prefix: str = "") -> list[Column]:
    """The columns of ``schema`` from fields read as text."""
    cols = []
    for f in schema.fields:
        value = F.col(f"{prefix}{f.name}")
        cols.append(F.when(~value.isin(*NULL_TOKENS), value).cast(f.dataType).alias(f.name))
    return cols


def read_split_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Like ``read_staged_csv``, for large files with line breaks inside quotes: every file is
    read by many tasks, split at the borders of its records."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    options = {k: v for k, v in csv_options(multi_line=True).items() if k not in ("header", "enforceSchema")}
    fields = F.from_csv("record", text_schema.toDDL(), {**options, "lineSep": "\n"})
    # Empty records are skipped, as a CSV reader does.
    rows = split_records(spark, paths).where("record != ''").select(fields.alias("fields"), "source_file")
    return rows.select(*_typed(schema, "fields."), "source_file")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root`` (recursively) with size and modification time;
    the file contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", "length", "modificationTime"))


def write_staged_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in the staged format: header, quotes doubled, values kept
    exactly (no trimming), null as an empty field, timestamps as
    ``yyyy-MM-dd HH:mm:ss``."""
    (df.write.mode("errorifexists")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""')
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(path))
