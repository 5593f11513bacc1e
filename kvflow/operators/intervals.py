"""Joins of points in time with the time ranges that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.functions.time import wall_micros

HOUR = 3600


def interval_join(points: DataFrame, ranges: DataFrame, on: str, at: str, start: str, end: str,
                  bucket_seconds: int = HOUR) -> DataFrame:
    """Rows of ``points`` joined with the rows of ``ranges`` of equal ``on`` for which start <= at < end.

    A range without an end goes on to the last point.  Time is cut into buckets and a range is
    listed once for each bucket that it touches, so a point meets only the ranges of its own bucket
    and key.  Choose buckets about as long as a typical range.  Rows without a key, a point or a start match nothing.
    """
    width = bucket_seconds * 1_000_000
    last = points.agg(F.max(at).alias("_last"))  # one row
    open_ended = ranges.join(F.broadcast(last), F.lit(True)).where(
        (F.col(start) <= F.col("_last")) & (F.col(end).isNull() | (F.col(start) < F.col(end))))
    until = F.least(F.coalesce(F.col(end), F.col("_last")), F.col("_last"))
    buckets = F.sequence(F.floor(wall_micros(start) / width), F.floor(wall_micros(until) / width))
    listed = open_ended.select(*ranges.columns, F.explode(buckets).alias("_bucket"))
    placed = points.withColumn("_bucket", F.floor(wall_micros(at) / width))
    inside = (F.col(at) >= F.col(start)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    return placed.join(listed, [on, "_bucket"]).where(inside).drop("_bucket")
