"""Aggregations by key.

Native aggregates (``sum``, ``count``, ``bit_xor`` ...) get Spark's partial
aggregation: each map task folds its own rows before the shuffle, so a hot
key sends one partial row per task instead of all its pairs.  A Python fold
gets the same two-step shape explicitly: a per-partition partial fold in
``mapInArrow``, then a final fold over the (few) partials of each key.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_INT_TYPES = {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}


def count_by_key(df: DataFrame, key: str, name: str = "cnt") -> DataFrame:
    """Rows per key, null key as one group, in no particular order."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """64-bit sum of non-null values per key; null when a key has no value.

    Under ANSI mode (Spark's default) an overflowing sum raises instead of wrapping.
    """
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def group_values(df: DataFrame, key: str, value: str, name: str = "vals") -> DataFrame:
    """All values of each key as one list, duplicates and nulls kept, in no set order.

    ``collect_list`` drops nulls, so each value is wrapped in a struct first
    and unwrapped after.  The list of a key is one row, so one key's values
    must fit in a task's memory; jobs that only need a summary should use a
    fold instead.
    """
    return (df.groupBy(key)
              .agg(F.collect_list(F.struct(F.col(value).alias("v"))).alias("_vs"))
              .select(key, F.transform("_vs", lambda s: s["v"]).alias(name),
                      F.size("_vs").cast("bigint").alias("n")))


def _fold_runs(keys: pd.Series, values: pd.Series, fn) -> pd.DataFrame:
    """Fold ``values`` per distinct key; a key with only null values folds to null.

    A NumPy ufunc is applied with ``ufunc.reduceat`` over key-sorted values,
    fully vectorised; any other function is folded group by group.
    """
    codes, uniques = pd.factorize(keys, use_na_sentinel=False)
    present = values.notna().to_numpy()
    out_vals = np.zeros(len(uniques), dtype="int64")
    has = np.zeros(len(uniques), dtype=bool)
    if present.any():
        c = codes[present]
        v = values[present].to_numpy("int64")
        order = np.argsort(c, kind="stable")
        c, v = c[order], v[order]
        starts = np.flatnonzero(np.r_[True, c[1:] != c[:-1]])
        if isinstance(fn, np.ufunc):
            folded = fn.reduceat(v, starts)
        else:
            bounds = list(starts) + [len(v)]
            folded = np.array([reduce(fn, (int(x) for x in v[a:b])) for a, b in zip(bounds[:-1], bounds[1:])],
                              dtype="int64")
        out_vals[c[starts]] = folded
        has[c[starts]] = True
    return pd.DataFrame({"k": pd.Series(list(uniques), dtype=object),
                         "v": pd.arrays.IntegerArray(out_vals, ~has)})


def reduce_by_key(df: DataFrame, key: str, value: str, fn: Callable[[int, int], int] | np.ufunc,
                  name: str = "folded", max_partial_keys: int = 100_000) -> DataFrame:
    """Fold the non-null values of each key with an associative, commutative function.

    ``fn`` is a Python function of two ints or a NumPy ufunc (folded with
    ``ufunc.reduceat``, vectorised).  Each map partition folds its batches
    into a partial table that is flushed whenever it holds more than
    ``max_partial_keys`` keys, so memory stays bounded.  The partials are
    shuffled by key, sorted, and folded once more run by run, carrying only
    the last key of a batch into the next.  Keys whose values are all null
    get null.
    """
    key_type = df.schema[key].dataType
    out_schema = T.StructType([T.StructField(key, key_type), T.StructField(name, T.LongType())])
    arrow_schema = pa.schema([(key, pa.string() if key_type == T.StringType() else pa.int64()),
                              (name, pa.int64())])

    def to_batch(folded: pd.DataFrame) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([None if pd.isna(k) else k for k in folded["k"].tolist()], type=arrow_schema.field(0).type),
             pa.array(folded["v"].astype(object).where(folded["v"].notna(), None).tolist(), type=pa.int64())],
            schema=arrow_schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = None
        for b in batches:
            pdf = b.to_pandas(types_mapper=_INT_TYPES.get)
            folded = _fold_runs(pdf[key], pdf[value], fn)
            acc = folded if acc is None else _fold_runs(pd.concat([acc["k"], folded["k"]], ignore_index=True),
                                                        pd.concat([acc["v"], folded["v"]], ignore_index=True), fn)
            if len(acc) > max_partial_keys:
                yield to_batch(acc)
                acc = None
        if acc is not None and len(acc):
            yield to_batch(acc)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for b in batches:
            pdf = b.to_pandas(types_mapper=_INT_TYPES.get)
            ks, vs = pdf[key], pdf[name]
            if carry is not None:
                ks = pd.concat([carry["k"], ks], ignore_index=True)
                vs = pd.concat([carry["v"], vs], ignore_index=True)
            folded = _fold_runs(ks, vs, fn)
            if len(folded) == 0:
                continue
            # rows are sorted by key, so only the last key can continue in the next batch
            carry = folded.iloc[-1:].reset_index(drop=True)
            if len(folded) > 1:
                yield to_batch(folded.iloc[:-1].reset_index(drop=True))
        if carry is not None:
            yield to_batch(carry)

    partials = (df.select(key, F.col(value).cast("bigint").alias(value))
                  .mapInArrow(partial, out_schema))
    return (partials.repartition(key).sortWithinPartitions(key)
                    .mapInArrow(final, out_schema))


def value_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: records, null values, and min / max / mean of the non-null values."""
    v = F.col(value)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(v.isNull()).alias("null_values"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"))
