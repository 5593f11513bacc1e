"""Counters: job-wide totals of named events.

Native jobs total their counters inside their own aggregation where they
can (the word count carries its line counters in the same pass), or with
one aggregate over the input (:func:`count_counters`): a plain aggregation
is exact when tasks are retried, and returns a single row.  ``DataFrame.observe`` would save that
pass, but in Spark 4.1 it leaves the session unserializable for later jobs
that capture it (Spark ML scoring, for one), so it is not used.  Python
callbacks use :class:`kvflow.operators.callbacks.Counters`.  Counter
reports of finished tasks are totalled with :func:`report_totals`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTER_SCHEMA = T.StructType([
    T.StructField("counter_group", T.StringType(), False),
    T.StructField("counter_name", T.StringType(), False),
    T.StructField("value", T.LongType(), False),
])


def count_counters(df: DataFrame, counters: dict[str, Column]) -> dict[str, int]:
    """Evaluate named aggregate counters over ``df`` in one pass; returns their totals."""
    row = df.agg(*[F.coalesce(c.cast("bigint"), F.lit(0)).alias(name) for name, c in counters.items()]).first()
    return {name: int(row[name]) for name in counters}


def counters_frame(spark: SparkSession, group: str, values: dict[str, int]) -> DataFrame:
    """The totals of one observation as (counter_group, counter_name, value) rows."""
    rows = [(group, name, int(v or 0)) for name, v in values.items()]
    return spark.createDataFrame(rows, COUNTER_SCHEMA)


def clean_reports(reports: DataFrame, dedupe: bool = True) -> DataFrame:
    """Counter reports that count: each distinct report once, successful attempts only.

    Group and name are matched case-insensitively and kept lower-cased.
    """
    if dedupe:
        reports = reports.dropDuplicates()
    return (reports.where(F.col("succeeded"))
                   .withColumn("counter_group", F.lower("counter_group"))
                   .withColumn("counter_name", F.lower("counter_name")))


def report_totals(reports: DataFrame, by: list[str]) -> DataFrame:
    """Sum of non-null deltas per ``by`` + counter; null when every delta is null."""
    return clean_reports(reports).groupBy(*by, "counter_group", "counter_name").agg(
        F.sum("delta").alias("total"))
