"""Log records from the delivered lines of text files.

A record begins with a line of time, level and worker, and every other line
goes on with the record before it in its file.  Files are cut into slices of
lines in order, so the largest file is no larger a task than others; what a slice
begins with belongs to the last record of an earlier slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvflow.functions.text import DELIMITER_CLASS
from kvflow.operators.joins import join_lookup
from kvflow.session import scratch_path
from kvflow.sinks.output import check_output_path
from kvflow.sinks.published import read_output, write_outputs
from kvflow.sources.tables import load_table, table_path

_GAP = f"{DELIMITER_CLASS}+"
RECORD_START = (rf"(?s)^{DELIMITER_CLASS}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})Z{_GAP}"
                rf"([Dd][Ee][Bb][Uu][Gg]|[Ii][Nn][Ff][Oo]|[Ww][Aa][Rr][Nn]|[Ee][Rr][Rr][Oo][Rr]){_GAP}(worker-[0-9]+)(?:{_GAP}(.*))?\z")


def log_outputs(lines: DataFrame) -> dict[str, DataFrame]:
    """The outputs of delivered ``lines`` (file_id, offset, line).

    ``records`` has one row per log record; its message is the first line's text after the worker,
    then each further line.  ``preamble`` has the lines before a file's first record and
    ``null_lines`` the positions at which no line could be read.
    """
    scratch = scratch_path(lines.sparkSession, "log-lines")
    part = lambda group: F.regexp_extract("line", RECORD_START, group)
    logged_at = F.replace(part(1), F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz")
    start = F.when(F.col("logged_at").isNotNull(), F.col("offset"))
    so_far = Window.partitionBy("file_id", "slice").orderBy("offset")
    # copies of a line fall into one range, so they are dropped there without another shuffle
    placed = (lines.select("file_id", "offset", "line").repartitionByRange("file_id", "offset")
                   .dropDuplicates(["file_id", "offset"]).withColumn("slice", F.spark_partition_id())
                   .withColumn("logged_at", logged_at).withColumn("own", F.max(start).over(so_far)))
    placed.write.parquet(scratch)
    placed = lines.sparkSession.read.schema(placed.schema).parquet(scratch)
    # one row for each file and slice: where the last record before the slice starts
    earlier = Window.partitionBy("file_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("file_id", "slice").agg(F.max(start).alias("last")).select(
        "file_id", "slice", F.max("last").over(earlier).alias("carried"))
    read = join_lookup(placed.where(F.col("line").isNotNull()), carried, ["file_id", "slice"]).withColumn("record", F.coalesce("own", "carried"))
    further = read.where(F.col("record").isNotNull() & F.col("logged_at").isNull()).groupBy("file_id", F.col("record").alias("offset")).agg(
        F.array_sort(F.collect_list(F.struct("offset", "line"))).alias("further"))  # together the text of one message
    first = placed.where(F.col("logged_at").isNotNull()).select(
        "file_id", "offset", "logged_at", F.upper(part(2)).alias("level"), part(3).alias("worker"), part(4).alias("text"))
    message = F.array_join(F.concat(F.array("text"), F.coalesce(F.transform("further", lambda x: x["line"]), F.array().cast("array<string>"))), "\n")
    records = first.join(further, ["file_id", "offset"], "left").select(
        "file_id", "offset", "logged_at", "level", "worker", message.alias("message"),
        (1 + F.coalesce(F.size("further"), F.lit(0))).cast("bigint").alias("lines"))
    return {"records": records, "preamble": read.where(F.col("record").isNull()).select("file_id", "offset", "line"),
            "null_lines": placed.where(F.col("line").isNull()).select("file_id", "offset")}


def run_log_records(lines: DataFrame, output: str, inputs: list[str]) -> dict[str, int]:
    """Publish all outputs of :func:`log_outputs` at ``output`` together; returns their row counts."""
    check_output_path(output, inputs)
    return write_outputs(log_outputs(lines), output)


def log_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed log records of all text files; the lines before the first record and unreadable positions are outputs of their own."""
    out = scratch_path(spark, "log_records")
    run_log_records(load_table(spark, base, "text_lines"), out, [table_path(base, "text_lines")])
    return read_output(spark, out, "records")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOG_RECORDS_SQL = r"""
WITH read AS (
    SELECT file_id, "offset", line, regexp_extract(line,
        '(?s)^[ \t\n\r\f]*([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})Z[ \t\n\r\f]+((?i:debug|info|warn|error))[ \t\n\r\f]+(worker-[0-9]+)(?:[ \t\n\r\f]+(.*))?$',
        ['at', 'level', 'worker', 'text']) AS p
    FROM (SELECT DISTINCT ON (file_id, "offset") * FROM text_lines) WHERE line IS NOT NULL),
timed AS (SELECT *, try_cast(replace(p.at, 'T', ' ') AS TIMESTAMP) AS logged_at FROM read),
numbered AS (
    SELECT *, max(CASE WHEN logged_at IS NOT NULL THEN "offset" END) OVER (PARTITION BY file_id ORDER BY "offset") AS record FROM timed)
SELECT file_id, record AS "offset", min(logged_at) AS logged_at, upper(min_by(p.level, "offset")) AS level,
       min_by(p.worker, "offset") AS worker,
       string_agg(CASE WHEN "offset" = record THEN p.text ELSE line END, chr(10) ORDER BY "offset") AS message, count(*)::BIGINT AS lines
FROM numbered WHERE record IS NOT NULL GROUP BY file_id, record"""
