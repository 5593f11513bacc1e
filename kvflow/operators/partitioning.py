"""Placing keys on reducers.

* :func:`with_hash_partition` - the text hash of :mod:`kvflow.functions.hashing`.
* :func:`with_custom_partition` - any column expression or Python function of the key.
* :func:`place_by_partition` - move rows to the partition their ``part`` column names.
* :func:`weighted_range_parts` - contiguous key ranges of about equal row weight.
* :func:`partition_profile` - rows, distinct keys and largest key per partition.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvflow.functions.hashing import hash_partition_of


def with_hash_partition(df: DataFrame, key: str, n: int, part: str = "part",
                        key_is_text: bool = True) -> DataFrame:
    """Add the reducer number of each row's key (null keys go to 0)."""
    return df.withColumn(part, hash_partition_of(key, n, key_is_text))


def with_custom_partition(df: DataFrame, key: str, n: int,
                          partitioner: Column | Callable[[object, int], int],
                          part: str = "part") -> DataFrame:
    """Add a partition number chosen by a user function of the key alone.

    ``partitioner`` is either a Column expression over the key (the fast
    path, evaluated in the JVM) or a Python function ``(key, n) -> int``
    that runs as a vectorised pandas UDF.  Numbers outside 0..n-1 raise.
    """
    if isinstance(partitioner, Column):
        raw = partitioner
    else:
        fn = partitioner

        @F.pandas_udf(T.IntegerType())
        def _part(keys: pd.Series) -> pd.Series:
            return keys.map(lambda k: fn(None if pd.isna(k) else k, n)).astype("int32")

        raw = _part(F.col(key))
    checked = (F.when(raw.isNull(), F.raise_error(F.lit("partitioner returned null")))
               .when((raw < 0) | (raw >= n), F.raise_error(F.lit(f"partition outside 0..{n - 1}")))
               .otherwise(raw).cast("int"))
    return df.withColumn(part, checked)


def place_by_partition(df: DataFrame, part: str, n: int) -> DataFrame:
    """Shuffle rows so that partition k holds exactly the rows with ``part == k``."""
    return df.repartitionById(n, F.col(part).cast("int"))


def weighted_range_parts(counts: DataFrame, key: str, weight: str, n: int,
                         part: str = "part") -> DataFrame:
    """Assign each distinct key a range partition 0..n-1 so that rows spread evenly.

    ``counts`` holds one row per key with its row ``weight``.  No partition
    holds more than twice the average, unless one key alone does.  Ordered
    keys are first summed into cells of at most 1/256 of an average
    partition, heavier keys being cells of their own.  Cells then fill one
    partition after another; one is closed once it has the average, or when
    the next cell would take it past twice that, which never needs more
    than ``n``.  At most 1024 ``n`` cells reach the driver.
    """
    from kvflow.operators.ordering import with_running_total
    ranked = with_running_total(counts, [F.col(key)], weight, "_cum")
    total = ranked.agg(F.sum(weight)).first()[0] or 0
    fine = max(1.0, total / (512 * n))
    heavy = F.col(weight) > fine
    cell = F.floor((F.col("_cum") - F.col(weight)) / fine) * 2 + heavy.cast("int")
    cells = ranked.withColumn("_cell", cell.cast("bigint"))
    current, held, parts = 0, 0, []
    for r in cells.groupBy("_cell").agg(F.sum(weight).alias("w")).orderBy("_cell").collect():
        if held and current < n - 1 and (held * n >= total or (held + r.w) * n > 2 * total):
            current, held = current + 1, 0
        held += r.w
        parts.append((r["_cell"], current))
    placed = counts.sparkSession.createDataFrame(parts, f"_cell bigint, {part} int")
    return cells.join(F.broadcast(placed), "_cell").drop("_cum", "_cell")


def partition_profile(pairs: DataFrame, key: str, part: str, n: int) -> DataFrame:
    """Per partition 0..n-1: pairs, share of all pairs, and its largest key.

    Keys are counted first (a partial aggregate), so a hot key never
    reaches one task as raw rows.  Empty partitions appear with zeros.
    """
    per_key = pairs.groupBy(part, key).agg(F.count(F.lit(1)).alias("_n"))
    # largest key per partition, ties to the smallest key: min_by aggregates partially
    best = F.min_by(F.struct(F.col(key).alias("k"), F.col("_n").alias("n")),
                    F.struct((-F.col("_n")).alias("neg"), F.col(key).alias("k")))
    top = (per_key.where(F.col(key).isNotNull()).groupBy(part).agg(best.alias("_best"))
                  .select(part, F.col("_best.k").alias("top_key"), F.col("_best.n").alias("top_pairs")))
    sizes = per_key.groupBy(part).agg(F.sum("_n").alias("pairs"))
    total = sizes.agg(F.sum("pairs").alias("_all"))
    spark = pairs.sparkSession
    parts = spark.range(n).select(F.col("id").cast("int").alias(part))
    return (parts.join(sizes, part, "left").join(top, part, "left")
            .crossJoin(F.broadcast(total))
            .select(part,
                    F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                    F.when(F.coalesce(F.col("_all"), F.lit(0)) == 0, F.lit(0.0))
                     .otherwise(F.coalesce("pairs", F.lit(0)) / F.col("_all")).alias("share"),
                    "top_key",
                    F.col("top_pairs").cast("bigint").alias("top_pairs")))
