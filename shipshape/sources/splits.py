"""Records of large CSV files whose quoted fields hold line breaks, read by many tasks.

Spark cuts a text file into splits at line ends, which may lie inside quotes. Whether one
does depends on all text before it. So each split is first read for both cases, which gives
one row that says how it ends in each; following these rows through a file tells how every
split starts. A second pass puts the records together. Only a record that crosses the
border of a split leaves its task, in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipshape.sources.landing import OPENS, STAYS

SPLIT = ["source_file", "start"]


def source_path() -> Column:
    """The path of the file that a row comes from, as listings give it: the metadata column
    writes blanks and other characters as %20 and the like."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines in file order within each split, and whether a line ends inside quotes when it
    starts outside them (opens) or inside (stays)."""
    text = spark.read.option("lineSep", "\n").text(paths)
    return text.select(source_path().alias("source_file"),
                       F.col("_metadata.file_block_start").alias("start"),
                       F.col("value").rlike(OPENS).alias("opens"), F.col("value").rlike(STAYS).alias("stays"),
                       F.col("value").endswith("\r").alias("returns"), "value")


ENDS = pa.schema([("source_file", pa.string()), ("start", pa.int64()), ("outside", pa.bool_()),
                  ("inside", pa.bool_()), ("returns", pa.bool_())])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each split: is its end inside quotes, if its start is outside or inside?
    And does its first line end in a carriage return?"""
    ends: dict[tuple[str, int], tuple[bool, bool, bool]] = {}
    for batch in batches:
        for file, start, opens, stays, returns in zip(*(column.to_pylist() for column in batch.columns)):
            outside, inside, first = ends.get((file, start), (False, True, returns))
            ends[file, start] = (stays if outside else opens), (stays if inside else opens), first
    yield pa.RecordBatch.from_pylist([dict(zip(ENDS.names, (*split, *end))) for split, end in ends.items()], ENDS)


def _begins(ends: DataFrame) -> DataFrame:
    """Whether each split starts inside quotes.

    The last split before it that ends alike in both cases decides, turned over by every one
    since that swaps them. A window holds one row for each split of a file.
    """
    before = Window.partitionBy("source_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    swaps = (F.col("outside") & ~F.col("inside")).cast("int")
    swapped = ends.withColumn("_swaps", F.coalesce(F.sum(swaps).over(before), F.lit(0)))
    # What a deciding split sets, as if no swap had come before it.
    sets = F.when(F.col("outside") == F.col("inside"), (F.col("outside").cast("int") + F.col("_swaps")) % 2)
    state = F.coalesce(F.last(sets, ignorenulls=True).over(before), F.lit(0)) + F.col("_swaps")
    begins = state % 2 == 1
    # The first line of a file tells how all its lines end.
    returns = F.first("returns").over(Window.partitionBy("source_file").orderBy("start"))
    return swapped.select(*SPLIT, begins.alias("begins_inside"), returns.alias("file_returns"),
                          F.when(begins, F.col("inside")).otherwise(F.col("outside")).alias("ends_inside"))


PIECES = pa.schema([("source_file", pa.string()), ("start", pa.int64()), ("piece", pa.int32()), ("record", pa.string())])
# A whole record; the end of one from an earlier split; the start of one that goes on; a split
# that lies within one record.
WHOLE, TAIL, HEAD, MIDDLE = range(4)
HEADER = -1


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the lines of each split together to records and pieces of records. The header of a
    file gets a start of its own."""
    at, split, kind, inside, held = None, None, WHOLE, False, []

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), PIECES)], schema=PIECES)

    def left_open() -> tuple:
        return *split, (MIDDLE if kind == TAIL else HEAD), "\n".join(held)

    for batch in batches:
        done = []
        for file, start, opens, stays, line, begins_inside in zip(*(column.to_pylist() for column in batch.columns)):
            if at != (file, start):
                if held:
                    done.append(left_open())
                at, split = (file, start), (file, start or HEADER)
                kind, inside, held = (TAIL if begins_inside else WHOLE), begins_inside, []
            held.append(line)
            inside = stays if inside else opens
            if not inside:
                done.append((*split, kind, "\n".join(held)))
                split, kind, held = at, WHOLE, []
        if done:
            yield batch_of(done)
    if held:
        yield batch_of([left_open()])


def split_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """source_file and record, the text of every record of the CSV files but their first
    one, the header, with line feeds between lines. A quote that is never closed makes the rest of its file one record.

    Whole records pass through no shuffle. Those across splits are put together in a pass of
    its own over the splits that begin or end within one.
    """
    lines = _lines(spark, paths)
    ends = lines.select(*SPLIT, "opens", "stays", "returns").mapInArrow(
        _ends, "source_file string, start long, outside boolean, inside boolean, returns boolean")
    # One short row for each split, so a millionth of the input; and a broadcast join keeps
    # the lines in order.
    known = lines.drop("returns").join(F.broadcast(_begins(ends)), SPLIT)
    line = F.when(F.col("file_returns"), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value"))

    def pieces(rows: DataFrame) -> DataFrame:
        return (rows.select(*SPLIT, "opens", "stays", line, "begins_inside")
                .mapInArrow(_records, "source_file string, start long, piece int, record string"))

    whole = pieces(known).where((F.col("piece") == WHOLE) & (F.col("start") != HEADER))
    parts = pieces(known.where("begins_inside or ends_inside")).where(F.col("piece") != WHOLE)
    # At most two pieces for each split: the end of one record and the start of another.
    so_far = Window.partitionBy("source_file").orderBy("start", "piece")
    first = F.last(F.when(F.col("piece") == HEAD, F.col("start")), ignorenulls=True).over(so_far)
    joined = (parts.withColumn("first", first).where(F.col("first") != HEADER).groupBy("source_file", "first")
              .agg(F.array_sort(F.collect_list(F.struct("start", "record"))).alias("parts"))
              .select("source_file", F.array_join("parts.record", "\n").alias("record")))
    return whole.select("source_file", "record").unionByName(joined)
