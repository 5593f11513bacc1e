"""Orders and positions.

Positions in a global order are computed without moving all rows to one
task: the rows are range-partitioned and sorted in parallel, the sorted
result is checkpointed (so that both passes below see the same partitions),
each partition's row count is taken (one small row per partition), and a
row's position is the rows of earlier partitions plus its index within
its own partition.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvflow.session import checkpoint_root

_SHIFT = 8589934592  # 2^33: monotonically_increasing_id puts the partition index above bit 33


def _indexed(sorted_df: DataFrame) -> DataFrame:
    checkpoint_root(sorted_df.sparkSession)
    stable = sorted_df.checkpoint(eager=True)
    return (stable.withColumn("_pid", F.spark_partition_id())
                  .withColumn("_idx", F.monotonically_increasing_id() - F.col("_pid").cast("bigint") * _SHIFT))


def _partition_offsets(indexed: DataFrame, weight: Column) -> DataFrame:
    per_part = indexed.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a window over this tiny table is cheap
    return per_part.select("_pid", F.coalesce(F.sum("_w").over(w), F.lit(0)).alias("_before"))


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in the total order ``order``.

    ``order`` must be a total order on the rows (add a tie-breaker) for the
    positions to be deterministic.
    """
    ix = _indexed(df.orderBy(*order))
    offsets = _partition_offsets(ix, F.lit(1))
    return (ix.join(F.broadcast(offsets), "_pid")
              .withColumn(name, (F.col("_before") + F.col("_idx") + 1).cast("bigint"))
              .drop("_pid", "_idx", "_before"))


def with_running_total(df: DataFrame, order: list[Column], weight: str, name: str) -> DataFrame:
    """Add the running sum of ``weight`` in the total order ``order`` (this row included).

    Within a partition the sum runs over the rows in their sorted order in
    one vectorised pass per Arrow batch, so no further shuffle is needed;
    the sums of earlier partitions are added from the per-partition totals.
    """
    ix = _indexed(df.orderBy(*order))
    offsets = _partition_offsets(ix, F.col(weight))
    schema = T.StructType(ix.schema.fields + [T.StructField("_local", T.LongType())])

    def local_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = 0
        for b in batches:
            w = pc.fill_null(b.column(weight).cast(pa.int64()), 0)
            sums = pc.add(pc.cumulative_sum(w), carry)
            if len(sums):
                carry = sums[-1].as_py()
            yield pa.RecordBatch.from_arrays(b.columns + [sums], names=b.schema.names + ["_local"])

    return (ix.mapInArrow(local_sums, schema).join(F.broadcast(offsets), "_pid")
              .withColumn(name, F.col("_before") + F.col("_local"))
              .drop("_pid", "_idx", "_before", "_local"))


def with_row_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """Number rows 1.. in their current partition order (e.g. the lines of a file as read)."""
    ix = _indexed(df)
    offsets = _partition_offsets(ix, F.lit(1))
    return (ix.join(F.broadcast(offsets), "_pid")
              .withColumn(name, (F.col("_before") + F.col("_idx") + 1).cast("bigint"))
              .drop("_pid", "_idx", "_before"))


def with_partition_rank(df: DataFrame, part: str, order: list[Column], name: str = "pos") -> DataFrame:
    """1-based position of each row within its partition ``part`` in ``order``.

    A window partitioned by ``part`` would sort each partition in one task,
    and there may be only a handful of partitions.  Instead all rows are
    sorted by (part, order) in parallel, numbered globally, and each row's
    number is shifted by the first number of its partition (one small row
    per partition).
    """
    ranked = with_global_position(df, [F.col(part)] + list(order), "_g")
    starts = ranked.groupBy(part).agg(F.min("_g").alias("_start"))
    return (ranked.join(F.broadcast(starts), part)
                  .withColumn(name, (F.col("_g") - F.col("_start") + 1).cast("bigint"))
                  .select(*df.columns, name))


def with_partition_positions(df: DataFrame, part: str, order: list[Column]) -> DataFrame:
    """Add each row's 1-based position ``pos`` within its group ``part`` and the group's size ``n``.

    For many groups, some of them huge: the sort is parallel, and the one row per group that tells
    where it starts is joined by an ordinary join.
    """
    ranked = with_global_position(df, [F.col(part)] + list(order), "_g")
    groups = ranked.groupBy(part).agg(F.min("_g").alias("_start"), F.count(F.lit(1)).alias("n"))
    return (ranked.join(groups, part).withColumn("pos", F.col("_g") - F.col("_start") + 1)
                  .select(*df.columns, "pos", "n"))


def sort_with_comparator(df: DataFrame, key: str, compare, num_partitions: int,
                         partitioner=None) -> DataFrame:
    """Place rows on ``num_partitions`` reducers and order each by a comparison function.

    ``compare(a, b)`` returns a negative, zero or positive int, as a Java
    comparator does; ties under it are broken by the key itself, so keys
    that compare equal stay separate and adjacent.  Catalyst cannot sort by
    a Python function, so this is the RDD API's shuffle-and-sort (an
    external sort per reducer); prefer Column orders whenever the order can
    be written as sort keys.  ``partitioner(key, n)`` defaults to the text hash.
    """
    import functools

    from kvflow.functions.hashing import text_hash_partitioner

    place = partitioner or text_hash_partitioner
    names = df.columns
    idx = names.index(key)

    def full_compare(a, b):
        c = compare(a, b)
        if c:
            return c
        return (a > b) - (a < b) if a is not None and b is not None else (a is not None) - (b is not None)

    pairs = df.rdd.map(lambda r: (r[idx], tuple(r)))
    # the key wrapper is built inside the function: a cmp_to_key object cannot be pickled
    ordered = pairs.repartitionAndSortWithinPartitions(
        num_partitions, partitionFunc=lambda k: place(k, num_partitions),
        keyfunc=lambda k: functools.cmp_to_key(full_compare)(k))
    return df.sparkSession.createDataFrame(ordered.map(lambda kv: kv[1]), df.schema)
