"""The generic keyed job: map, partition, sort and reduce, identity where unset.

:func:`map_reduce` composes the operators lazily and picks one of four plans:

* **map-only** (``num_reducers=0``): the mapper's output as it is; no
  shuffle, grouping or sorting.
* **aggregate** (``reducer`` is a dict of aggregate Columns): ``groupBy.agg``
  first, with Spark's partial aggregation, then placement and sorting of the
  (much smaller) result if a reducer count or order was asked for.
* **Python reducer** (``reducer`` is a :class:`Reducer`): one shuffle that
  places keys on reducers, a sort within each, and the reducer called per key
  over a streamed iterator - bounded memory however large a key's group.
  A ``combiner`` aggregates each key's values on all tasks first, so that the
  few reducers place and sort one row per key.
* **identity** (no reducer): a partitioned sort by key.

The mapper is either a function DataFrame -> DataFrame (column expressions,
the fast path) or a :class:`Mapper` run over Arrow batches.  A partitioner
is a Column over the key, or a Python function ``(key, n) -> int``.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.hashing import hash_partition_of, text_hash_partitioner
from kvflow.operators.callbacks import Mapper, Reducer, map_partitions, reduce_partitions
from kvflow.operators.partitioning import with_custom_partition
from kvflow.sources.tables import load_table


def map_reduce(df: DataFrame, key: str = "key",
               mapper: Callable[[DataFrame], DataFrame] | Mapper | None = None,
               map_schema=None,
               reducer: dict[str, Column] | Reducer | None = None,
               reduce_schema=None,
               num_reducers: int | None = None,
               partitioner: Column | Callable | None = None,
               order: list[Column] | None = None,
               sort: bool = True,
               params: dict | None = None,
               counters=None,
               combiner: dict[str, Column] | None = None) -> DataFrame:
    """Run a keyed job over ``df`` and return its output lazily.

    With ``combiner``, aggregates by name, a Python reducer gets one combined value per key.
    """
    if isinstance(mapper, Mapper):
        mapped = map_partitions(df, mapper, map_schema, params, counters)
    elif callable(mapper):
        mapped = mapper(df)
    else:
        mapped = df
    if num_reducers == 0:
        return mapped
    key_order = list(order or []) + [F.col(key).asc_nulls_first()]
    if isinstance(reducer, dict):
        # aggregate first (partial aggregation), then place and sort the smaller result
        out = mapped.groupBy(key).agg(*[c.alias(n) for n, c in reducer.items()])
        if num_reducers:
            out = _place(out, key, num_reducers, partitioner)
            if sort:
                out = out.sortWithinPartitions(*key_order)
        return out
    if isinstance(reducer, Reducer):
        if combiner:
            mapped = mapped.groupBy(key).agg(*[c.alias(n) for n, c in combiner.items()])
        part_col = None
        if num_reducers:
            mapped = _with_part(mapped, key, num_reducers, partitioner)
            part_col = F.col("_p")
        return reduce_partitions(mapped, key, reducer, reduce_schema, num_reducers, part_col,
                                 order, params, counters)
    # identity reducer: a partitioned sort (or only a partitioning when sorting is off)
    out = _place(mapped, key, num_reducers, partitioner) if num_reducers else mapped.repartition(key)
    return out.sortWithinPartitions(*key_order) if sort else out


def _with_part(df: DataFrame, key: str, n: int, partitioner) -> DataFrame:
    """Add ``_p``, the reducer of each row: text hash, a Column, or a Python function."""
    if partitioner is None:
        return df.withColumn("_p", hash_partition_of(key, n))
    return with_custom_partition(df, key, n, partitioner, "_p")


def _place(df: DataFrame, key: str, n: int, partitioner) -> DataFrame:
    return _with_part(df, key, n, partitioner).repartitionById(n, F.col("_p")).drop("_p")


class TokenMapper(Mapper):
    """Word-count mapper in Python with in-mapper combining.

    Each Arrow batch of lines is split with vectorised pandas string
    operations and emits ``(word, n)`` once per distinct word of the batch,
    so a frequent word costs one pair per batch instead of one per token.
    """

    def map_batch(self, batch, ctx):
        lines = batch["line"].dropna()
        toks = lines.str.split(r"[ \t\n\r\f]+", regex=True).explode()
        toks = toks[toks.notna() & (toks != "")]
        counts = toks.value_counts()
        return pd.DataFrame({"word": counts.index.astype(object), "n": counts.to_numpy("int64")})


class SumReducer(Reducer):
    """Adds the ``n`` values of each key."""

    def reduce(self, key, values, ctx):
        return [(key, sum(v["n"] for v in values))]


def map_reduce_job(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Two user-defined jobs, as (job, key, total).

    ``words`` counts words with a Python mapper, partitioner and reducer.  ``pairs`` totals the typed
    pairs; it sets only a reducer, so its pairs are mapped to themselves and placed by the text hash.
    """
    lines = load_table(spark, base, "text_lines").select("line")
    words = map_reduce(lines, key="word", mapper=TokenMapper(), map_schema="word string, n bigint",
                       combiner={"n": F.sum("n")}, reducer=SumReducer(), reduce_schema="word string, cnt bigint",
                       num_reducers=n, partitioner=text_hash_partitioner)
    pairs = map_reduce(load_table(spark, base, "kv_records").select("rec_key", "rec_value"), key="rec_key",
                       reducer={"total": F.sum("rec_value")}, num_reducers=n)
    return words.select(F.lit("words").alias("job"), F.col("word").alias("key"), F.col("cnt").alias("total")).unionByName(
        pairs.select(F.lit("pairs").alias("job"), F.col("rec_key").alias("key"), "total"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MAP_REDUCE_SQL = r"""
SELECT 'words' AS job, word AS key, count(*)::BIGINT AS total
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY word
UNION ALL
SELECT 'pairs', rec_key, sum(rec_value)::BIGINT FROM kv_records GROUP BY rec_key"""
