"""Integer range source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_source(spark: SparkSession, lo: int, hi: int, slices: int | None = None) -> DataFrame:
    """The integers ``lo..hi`` inclusive as column ``x`` in ``slices`` partitions."""
    return spark.range(lo, hi + 1, 1, slices).withColumnRenamed("id", "x")
