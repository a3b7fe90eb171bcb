"""Staged CSV files delivered as raw text lines: manifest, records and typed rows.

The staging area holds files ``<stage>/<table>/<day>/<name>.csv`` for the raw
orders, order_items and order_reviews tables, one row per text line. The
format: comma separated, one header line, optional ``"`` quoting with ``""``
for a quote, line feeds allowed inside quotes, and an empty field, ``""`` or
``NULL`` (quoted or not) meaning null.

A quote opens a field only at its start; elsewhere in an unquoted field it is text.

Records are recovered without reading a file in one task. Each line tells, on its own,
whether it ends inside quotes when it starts outside them, and when it starts inside. So a
line keeps that state, flips it or sets it, and the state before a line is the last one
set, flipped once for every flip since: a running maximum and a running sum
(``operators.scan``). A line that starts outside quotes starts a record. Lines are then
grouped per record, which bounds every group by one record.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape import schemas
from shipshape.operators.scan import running

LANDING_TABLES = {
    "orders": schemas.ORDERS,
    "order_items": schemas.ORDER_ITEMS,
    "order_reviews": schemas.ORDER_REVIEWS,
}

# The inside of a quoted field, and one field after the start of the record or a comma.
INSIDE = r'(?:[^"]++|"")*+'
PLAIN = r'(?!")[^,]*+'
FIELD = rf'(?<=^|,)("{INSIDE}"|{PLAIN})'
# Lines that end inside quotes, when they start outside or inside them. Text between a
# closing quote and the next comma belongs to the (malformed) field.
CLOSED = rf'(?:"{INSIDE}"[^,]*+|{PLAIN})'
OPENS = rf'^(?:{CLOSED},)*+"{INSIDE}\z'
STAYS = rf'^{INSIDE}(?:"[^,]*+(?:,{CLOSED}(?=,))*+,"{INSIDE})?\z'
NULL_TOKENS = ("", '""', "NULL", '"NULL"')
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def table_of(path: Column, stage: str = "landing") -> Column:
    """The folder after ``<stage>/`` in a staged file path."""
    return F.regexp_extract(path, rf"(?:^|/){stage}/([^/]+)/", 1)


def file_manifest(lines: DataFrame, stage: str = "landing") -> DataFrame:
    """One row per staged file: table, line count (header included) and size
    in UTF-8 bytes of its lines joined by line feeds."""
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("line")).alias("bytes"))
    return per_file.select("file_path", table_of(F.col("file_path"), stage).alias("table_name"),
                           "n_lines", (F.col("bytes") + F.col("n_lines") - 1).cast("long").alias("length"))


def records(lines: DataFrame, stage: str = "landing", block: int = 1 << 16) -> DataFrame:
    """CSV records of the staged files, header records excluded.

    Columns: file_path, line_no (of the record's first line), table_name,
    record (its lines joined by line feeds, as staged) and fields (the
    unquoted field values with null tokens as null), plus ``well_formed``,
    false when the text is not a sequence of plain and quoted fields.
    """
    opens, stays = F.col("line").rlike(OPENS), F.col("line").rlike(STAYS)
    judged = lines.withColumns({"_opens": opens, "_stays": stays})
    flips = (F.col("_opens") & ~F.col("_stays")).cast("long")
    flipped = running(judged, flips, "line_no", "sum", "_flips", by=["file_path"], inclusive=False, block=block)
    # A line that sets the state notes it as if no flip had come before.
    sets = F.when(F.col("_opens") == F.col("_stays"), F.col("line_no").cast("long") * 2 + (
        F.col("_opens").cast("long") + F.col("_flips")) % 2)
    with_before = running(flipped, sets, "line_no", "max", "_set", by=["file_path"], inclusive=False, block=block)
    inside = (F.coalesce("_set", F.lit(0)) + F.col("_flips")) % 2
    starts = F.when(inside == 0, F.col("line_no"))
    with_start = running(with_before, starts, "line_no", "max", "_start", by=["file_path"], block=block)
    grouped = (with_start.groupBy("file_path", "_start")
               .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines")))
    text = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
    recs = grouped.select("file_path", F.col("_start").cast("int").alias("line_no"),
                          table_of(F.col("file_path"), stage).alias("table_name"),
                          text.alias("record")).where(F.col("line_no") > 1)
    body = F.regexp_replace("record", "\r$", "")
    raw_fields = F.regexp_extract_all(body, F.lit(FIELD), 1)
    return recs.select(
        "file_path", "line_no", "table_name", "record",
        (F.array_join(raw_fields, ",") == body).alias("well_formed"),
        F.transform(raw_fields, _unquote).alias("fields"))


def _unquote(raw: Column) -> Column:
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return (F.when(raw.isin(*NULL_TOKENS), F.lit(None).cast("string"))
            .when(raw.startswith('"'), inner)
            .otherwise(raw))


def _convert(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, ok) for one field; a null field is always ok."""
    if isinstance(dtype, T.StringType):
        return value, F.lit(True)
    if isinstance(dtype, T.IntegerType):
        typed = F.when(value.rlike(INTEGER), value.try_cast("int"))
    elif isinstance(dtype, T.DoubleType):
        typed = F.when(value.rlike(DECIMAL), value.try_cast("double"))
    elif isinstance(dtype, T.TimestampNTZType):
        typed = F.when(value.rlike(TIMESTAMP), value.try_cast("timestamp_ntz"))
    else:
        raise TypeError(dtype)
    return typed, value.isNull() | typed.isNotNull()


def _typed(table: str) -> tuple[list[Column], Column]:
    """The typed columns of a record of ``table`` and why it is rejected (null if it is good)."""
    schema = LANDING_TABLES[table]
    converted = [_convert(F.get("fields", F.lit(i)), field.dataType) for i, field in enumerate(schema.fields)]
    reason = (F.when(~F.col("well_formed"), "malformed")
              .when(F.size("fields") != len(converted), "field_count")
              .when(~reduce(and_, [ok for _, ok in converted]), "bad_value"))
    return [value.alias(field.name) for (value, _), field in zip(converted, schema.fields)], reason


def good_records(recs: DataFrame, table: str) -> DataFrame:
    """file_path, line_no and the typed columns of the records that fit ``table``."""
    columns, reason = _typed(table)
    return recs.where((F.col("table_name") == table) & reason.isNull()).select("file_path", "line_no", *columns)


def bad_records(recs: DataFrame) -> DataFrame:
    """Records that do not fit the table of their folder: file_path, line_no, table_name,
    record and reason (``field_count``, ``malformed``, ``bad_value`` or ``unknown_table``)."""
    reason = reduce(lambda done, table: done.when(F.col("table_name") == table, _typed(table)[1]),
                    LANDING_TABLES, F.when(F.col("table_name").isNull(), "unknown_table"))
    return (recs.withColumn("reason", reason.otherwise("unknown_table")).where(F.col("reason").isNotNull())
            .select("file_path", "line_no", "table_name", "record", "reason"))


def parsed(lines: DataFrame, table: str, stage: str = "landing") -> DataFrame:
    """Typed rows of one table's staged files."""
    return good_records(records(lines, stage), table)


def rejects(lines: DataFrame, stage: str = "landing") -> DataFrame:
    """Records of all staged tables that do not fit their raw schema."""
    return bad_records(records(lines, stage)).where(F.col("table_name").isin(*LANDING_TABLES))
