"""Streaming jobs over delivered lines and counter reports.

Each ``*_query`` function builds the streaming DataFrame; each job function
runs it over a source folder until the input is consumed and returns the
current result table.  Running a job again with the same ``checkpoint``
and ``output`` continues where it stopped: every input row is counted
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.text import tokens
from kvflow.functions.time import as_utc_instant, hour_start, wall_of_utc_instant
from kvflow.operators.counters import clean_reports
from kvflow.streaming.core import line_stream, read_changelog, read_sums, report_stream, run_until_done


def word_count_query(lines: DataFrame) -> DataFrame:
    return (lines.select(F.explode(tokens("line")).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def hourly_word_counts(lines: DataFrame) -> DataFrame:
    """Counts per (hour of arrival, word) of the lines of one micro-batch."""
    return (lines.select(hour_start("arrived_at").alias("window_start"), F.explode(tokens("line")).alias("word"))
                 .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("cnt")))


def hourly_word_count_query(lines: DataFrame, watermark: str) -> DataFrame:
    """Counts per (hour of arrival, word); lines later than the watermark are dropped."""
    src = lines.withColumn("_at", as_utc_instant("arrived_at")).withWatermark("_at", watermark)
    toks = src.select("_at", F.explode(tokens("line")).alias("word"))
    return (toks.groupBy(F.window("_at", "1 hour").alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt"))
                .select(wall_of_utc_instant(F.col("w.start")).alias("window_start"), "word", "cnt"))


def counter_totals_query(reports: DataFrame) -> DataFrame:
    """Per-run counter totals; identical reports count once, however far apart they arrive.

    There is no watermark, so no report is ever too late; the state keeps every report's key.
    """
    unique = reports.dropDuplicates(["run_id", "task_id", "attempt", "succeeded", "counter_group",
                                     "counter_name", "delta", "reported_at"])
    return (clean_reports(unique, dedupe=False)
            .groupBy("run_id", "counter_group", "counter_name").agg(F.sum("delta").alias("total")))


def file_progress_query(lines: DataFrame) -> DataFrame:
    """Per file: distinct offsets seen, first and last arrival.

    There is no watermark, so lines count however late they arrive; the state keeps the position
    of every line.  Later deliveries of a line are copies of the first and are dropped.
    """
    unique = lines.dropDuplicates(["file_id", "offset"])
    return unique.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"))


def streaming_word_count(spark: SparkSession, source: str, checkpoint: str, output: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Running word count over the line files in ``source``."""
    run_until_done(word_count_query(line_stream(spark, source, files_per_batch)), checkpoint, output)
    return read_changelog(spark, output, ["word"], ["cnt"])


def streaming_windowed_word_count(spark: SparkSession, source: str, checkpoint: str, output: str,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Word counts per hour of arrival, late lines included (no watermark).

    No hour is ever closed, so a state would hold every word of every hour.  Each micro-batch is
    counted by itself instead and stored under its number; the table is the sum over the batches.
    """
    run_until_done(line_stream(spark, source, files_per_batch), checkpoint, output, summary=hourly_word_counts)
    return read_sums(spark, output, ["window_start", "word"], ["cnt"])


def streaming_late_drop_word_count(spark: SparkSession, source: str, checkpoint: str, output: str,
                                   watermark: str = "2 hours", files_per_batch: int | None = None) -> DataFrame:
    """Hourly word counts with a watermark on arrival time; lines behind it are dropped."""
    run_until_done(hourly_word_count_query(line_stream(spark, source, files_per_batch), watermark), checkpoint, output)
    return read_changelog(spark, output, ["window_start", "word"], ["cnt"])


def streaming_counter_totals(spark: SparkSession, source: str, checkpoint: str, output: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per-run counter totals from a stream of task reports."""
    run_until_done(counter_totals_query(report_stream(spark, source, files_per_batch)), checkpoint, output)
    return read_changelog(spark, output, ["run_id", "counter_group", "counter_name"], ["total"])


def streaming_file_progress(spark: SparkSession, source: str, checkpoint: str, output: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Per input file: distinct lines arrived, first and last arrival."""
    run_until_done(file_progress_query(line_stream(spark, source, files_per_batch)), checkpoint, output)
    return read_changelog(spark, output, ["file_id"], ["lines", "first_arrival", "last_arrival"])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The final state of each stream equals these batch queries over the whole table.

STREAMING_WINDOWED_WORD_COUNT_SQL = r"""
SELECT date_trunc('hour', arrived_at) AS window_start, word, count(*)::BIGINT AS cnt
FROM (SELECT arrived_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY 1, 2"""

STREAMING_FILE_PROGRESS_SQL = """
SELECT file_id, count(DISTINCT "offset")::BIGINT AS lines, min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival
FROM text_lines GROUP BY file_id"""
