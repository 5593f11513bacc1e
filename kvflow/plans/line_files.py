"""Text files rebuilt from what was delivered or stored of them: lines in file order, missing ranges, raw blocks.

One file may hold a large share of all rows.  Work within a file is therefore done per slice of it,
and what a slice needs to know of the slices before it comes from one summary row per slice.
"""

from __future__ import annotations

from itertools import groupby
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kvflow.functions.text import utf8_length
from kvflow.session import scratch_path
from kvflow.sinks.output import write_table
from kvflow.sources.tables import load_table, table_path

SLICE_BITS = 26       # lines are sliced by offset: 64 MB of a file
BLOCK_SLICE_BITS = 12  # blocks are sliced by number: 4,096 blocks of at most 8 KB


def _sliced_lines(spark: SparkSession, base: str, *columns: Column) -> DataFrame:
    """Each line once with its slice; rows of one slice are in one partition."""
    lines = load_table(spark, base, "text_lines").select("file_id", "offset", *columns)
    return (lines.withColumn("slice", F.shiftright("offset", SLICE_BITS)).repartition("file_id", "slice")
                 .dropDuplicates(["file_id", "slice", "offset"]))


def _before(summary: DataFrame, **totals: Column) -> DataFrame:
    """Replace each slice's summary by a total over the slices before it in its file."""
    earlier = Window.partitionBy("file_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return summary.select("file_id", "slice", *[total.over(earlier).alias(name) for name, total in totals.items()])


def restore_text_files(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Delivered lines in file order with line numbers; every file is written again below ``output``.

    Each file becomes one text file in the folder ``file_id=<id>``, every line ending in LF; a line
    that could not be read (null) becomes an empty line there.  As a file is one file again, one task
    writes it, from a sort that spills to disk.
    """
    output = output or scratch_path(spark, "restored_files")
    lines = _sliced_lines(spark, base, F.col("line"))
    sizes = _sliced_lines(spark, base).groupBy("file_id", "slice").agg(F.count(F.lit(1)).alias("lines"))
    in_slice = F.row_number().over(Window.partitionBy("file_id", "slice").orderBy("offset"))
    numbered = (lines.withColumn("n", in_slice).join(_before(sizes, start=F.sum("lines")), ["file_id", "slice"])
                     .select("file_id", (F.coalesce("start", F.lit(0)) + F.col("n")).alias("line_no"), "offset", "line"))
    inputs = [table_path(base, "text_lines")]
    table = scratch_path(spark, "numbered_lines")
    write_table(numbered, table, inputs)
    numbered = spark.read.schema("file_id bigint, line_no bigint, offset bigint, line string").parquet(table)
    in_order = numbered.repartition("file_id").sortWithinPartitions("file_id", "line_no")
    write_table(in_order.select("file_id", F.coalesce("line", F.lit("")).alias("value")), output, inputs,
                fmt="text", partition_by=["file_id"])
    return numbered


def ranges_to_reread(spark: SparkSession, base: str) -> DataFrame:
    """Maximal byte ranges up to a file's last known offset that no readable line covers.

    ``reach`` is where the lines before a line end.  A readable line beyond it closes a range that
    starts there; null lines at or beyond it lie inside that range.
    """
    end = F.when(F.col("line").isNotNull(), F.col("offset") + utf8_length("line") + 1)
    lines = _sliced_lines(spark, base, end.alias("end"))
    ends = lines.groupBy("file_id", "slice").agg(F.max("end").alias("end"))
    in_slice = Window.partitionBy("file_id", "slice").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.greatest("before", "reach"), F.lit(0))
    gaps = (lines.withColumn("reach", F.max("end").over(in_slice))
                 .join(_before(ends, before=F.max("end")), ["file_id", "slice"])
                 .withColumn("from_byte", reach.cast("bigint")))
    readable = F.col("end").isNotNull()
    beyond = F.when(readable, F.col("offset") > F.col("from_byte")).otherwise(F.col("offset") >= F.col("from_byte"))
    return gaps.where(beyond).groupBy("file_id", "from_byte").agg(
        F.min(F.when(readable, F.col("offset"))).alias("to_byte"), F.count_if(~readable).alias("null_lines"))


_PIECES = "file_id bigint, offset bigint, line string, piece binary, opens boolean"


def _split_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut slices of blocks, sorted by file and number, into lines.

    A line that lies wholly inside its slice comes out as ``line``.  What may go on in another slice
    comes out as ``piece``: the bytes before the first line ending and those after the last one.
    """
    import re
    endings = re.compile(rb"\r\n|\r|\n")

    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("file_id", "slice", "start", "last", "content")))

    for (file_id, _, start, last), blocks in groupby(rows(), key=lambda r: r[:4]):
        data = b"".join(block[4] for block in blocks)
        at = 1 if last == b"\r" and data.startswith(b"\n") else 0  # the second half of a CR+LF
        opens = last in (None, b"\r", b"\n")
        offsets, lines, pieces, opening = [], [], [], []

        def add(offset, line, piece, opens_line):
            offsets.append(start + offset)
            lines.append(line)
            pieces.append(piece)
            opening.append(opens_line)

        for i, ending in enumerate(endings.finditer(data, at)):
            text = data[at:ending.start()]
            if i == 0 and not opens:
                add(at, None, text, False)
            else:
                add(at, text.decode("utf-8", "replace"), None, True)
            at, opens = ending.end(), True
        if at < len(data):
            add(at, None, data[at:], opens)
        for i in range(0, len(offsets), 10_000):
            part = slice(i, i + 10_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file_id] * len(offsets[part]), pa.int64()), pa.array(offsets[part], pa.int64()),
                 pa.array(lines[part], pa.string()), pa.array(pieces[part], pa.binary()), pa.array(opening[part], pa.bool_())],
                names=["file_id", "offset", "line", "piece", "opens"])


@F.arrow_udf(StringType())
def _joined_text(pieces: pa.Array) -> pa.Array:
    """Pieces of a line, in order, as one text."""
    return pa.array([b"".join(p).decode("utf-8", "replace") for p in pieces.to_pylist()], pa.string())


def stored_lines(blocks: DataFrame) -> DataFrame:
    """(file_id, offset, line) of text files stored as numbered blocks of bytes.

    LF, CR and CR+LF end a line, wherever blocks are cut.  Offsets count stored bytes.  Bytes that are
    not UTF-8 become U+FFFD.  Repeated blocks count once; an empty file has no line.
    """
    blocks = blocks.withColumn("slice", F.shiftright("block_no", BLOCK_SLICE_BITS))
    last_byte = F.max_by(F.when(F.length("content") > 0, F.substring("content", -1, 1)),
                         F.when(F.length("content") > 0, F.col("block_no")))
    unique = blocks.repartition("file_id", "slice").dropDuplicates(["file_id", "slice", "block_no"])
    sizes = unique.groupBy("file_id", "slice").agg(F.sum(F.length("content")).alias("size"), last_byte.alias("last"))
    starts = _before(sizes, start=F.sum("size"), last=F.last("last", ignorenulls=True)).na.fill(0, ["start"])
    slices = unique.join(starts, ["file_id", "slice"]).repartition("file_id", "slice").sortWithinPartitions(
        "file_id", "slice", "block_no")
    table = scratch_path(blocks.sparkSession, "stored_lines")
    slices.select("file_id", "slice", "start", "last", "content").mapInArrow(_split_slices, _PIECES).write.parquet(table)
    cut = blocks.sparkSession.read.schema(_PIECES).parquet(table)
    whole = cut.where(F.col("piece").isNull()).select("file_id", "offset", "line")
    # at most two pieces a slice: each belongs to the line opened last before it
    line_start = F.last(F.when(F.col("opens"), F.col("offset")), ignorenulls=True).over(
        Window.partitionBy("file_id").orderBy("offset"))
    pieces = cut.where(F.col("piece").isNotNull()).withColumn("line_start", line_start)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("offset", "piece"))), lambda p: p["piece"])
    joined = pieces.groupBy("file_id", "line_start").agg(in_order.alias("pieces")).select(
        "file_id", F.col("line_start").alias("offset"), _joined_text("pieces").alias("line"))
    return whole.unionByName(joined)


def stored_text_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines of the stored text files with their byte offsets."""
    return stored_lines(load_table(spark, base, "text_blocks"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

RESTORE_TEXT_FILES_SQL = """
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY "offset") AS line_no, "offset", line
FROM (SELECT DISTINCT file_id, "offset", line FROM text_lines)"""

RANGES_TO_REREAD_SQL = """
WITH l AS (SELECT file_id, "offset" AS o, any_value(line) AS line FROM text_lines GROUP BY 1, 2),
r AS (SELECT *, coalesce(max(o + strlen(line) + 1) OVER
                         (PARTITION BY file_id ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS reach FROM l)
SELECT file_id, reach::BIGINT AS from_byte, min(o) FILTER (WHERE line IS NOT NULL) AS to_byte,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines
FROM r WHERE o > reach OR (o = reach AND line IS NULL) GROUP BY 1, 2"""
