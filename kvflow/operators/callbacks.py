"""Python callbacks: mappers and reducers with setup, per-record work and cleanup.

Column expressions are the fast path for maps and reductions.  These
operators are for logic that needs Python: they run inside Spark tasks over
Arrow batches (``mapInArrow``), so the work is still partitioned and
shuffled by Spark, and memory stays bounded by the batch size:

* :func:`map_records` - each record yields zero or more output rows.
* :func:`map_partitions` - a :class:`Mapper` with setup, map and cleanup per
  input partition (cleanup may emit; it also runs for an empty partition).
* :func:`reduce_partitions` - rows are placed on ``n`` reducers, sorted by
  key within each, and a :class:`Reducer` is called once per key with a
  single-pass iterator over that key's values.  A key's values may span
  many Arrow batches; they are streamed, never gathered.
* :func:`reduce_groups` - the same, with an optional vectorised combiner
  applied per map partition before the shuffle.
* :func:`reduce_records` - a reducer that pulls the sorted pairs of its
  partition one at a time instead of by key.

``value_order`` hands a key's values to the reducer in order: rows are placed
and grouped by the key alone but sorted by the key and these columns.  A
:class:`StepReducer` takes the values one by one, and can be called from SQL too
(:mod:`kvflow.operators.sql_reducers`).

Each callback gets a :class:`JobContext` with the job parameters, the
partition number and named counters.
"""

from __future__ import annotations

import copy
import itertools
from typing import Any, Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kvflow.functions.hashing import hash_partition_of
from kvflow.session import scratch_path

OUTPUT_BATCH_ROWS = 8192


class _CounterSum(AccumulatorParam):
    def zero(self, value):
        return {}

    def addInPlace(self, a, b):
        for k, v in b.items():
            a[k] = a.get(k, 0) + v
        return a


class Counters:
    """Named counters totalled over all tasks of one job run.

    Backed by a Spark accumulator, so totals are read on the driver after
    the action.  A task that is retried adds its counts again; where exact
    totals matter under failures, count with an aggregate over the data instead.
    """

    def __init__(self, spark):
        self._acc = spark.sparkContext.accumulator({}, _CounterSum())

    def add(self, group: str, name: str, amount: int = 1) -> None:
        self._acc.add({(group, name): int(amount)})

    def totals(self) -> dict[tuple[str, str], int]:
        return dict(self._acc.value)


class CounterRows:
    """Named counters that travel with a job's output, so that they are exact.

    Passed as ``counters``, it gives the operator's result one more column, in which the last row of
    each task holds that task's counts.  :meth:`store` writes the result once: only the output of
    accepted task attempts is kept, and with it only their counts.
    """

    column = "_counters"

    def schema(self, schema: T.StructType) -> T.StructType:
        fields = [T.StructField(f.name, f.dataType) for f in schema.fields]
        return T.StructType([*fields, T.StructField(self.column, T.ArrayType(T.StructType([
            T.StructField("counter_group", T.StringType()), T.StructField("counter_name", T.StringType()),
            T.StructField("value", T.LongType())])))])

    def store(self, result: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The stored result without the counters, and their totals as (counter_group, counter_name, value)."""
        path = scratch_path(result.sparkSession, "counted-rows")
        result.write.parquet(path)
        stored = result.sparkSession.read.schema(result.schema).parquet(path)
        totals = stored.select(F.inline(self.column)).groupBy("counter_group", "counter_name").agg(F.sum("value").alias("value"))
        return stored.where(F.col(self.column).isNull()).drop(self.column), totals


class JobContext:
    """What a callback sees: read-only parameters, its partition and counters."""

    def __init__(self, params: dict[str, Any] | None, counters: Counters | CounterRows | None):
        self.params = dict(params or {})
        self._counters = counters
        self._local: dict[tuple[str, str], int] = {}
        tc = TaskContext.get()
        self.partition = tc.partitionId() if tc is not None else 0

    def counter(self, group: str, name: str, amount: int = 1) -> None:
        key = (group, name)
        self._local[key] = self._local.get(key, 0) + int(amount)

    def _flush(self, em: _Emitter) -> Iterator[pa.RecordBatch]:
        """The task's last rows, after which its counters are handed over."""
        if isinstance(self._counters, CounterRows):
            counts = [{"counter_group": g, "counter_name": n, "value": v} for (g, n), v in self._local.items()]
            em.rows.append({CounterRows.column: counts})
        elif self._counters is not None and self._local:
            self._counters._acc.add(dict(self._local))
        self._local.clear()
        yield from em.flush()


class Mapper:
    """Base mapper: identity map, no-op setup and cleanup.

    Override :meth:`map` for per-record logic, or :meth:`map_batch` to work
    on a whole pandas batch at once.  Each method returns an iterable of
    output rows (tuples in schema order or dicts), or None.
    """

    def setup(self, ctx: JobContext) -> Iterable | None:
        return None

    def map(self, record: dict, ctx: JobContext) -> Iterable | None:
        return [record]

    def map_batch(self, batch: pd.DataFrame, ctx: JobContext) -> Iterable | pd.DataFrame | None:
        out = []
        for rec in batch.to_dict("records"):
            got = self.map(rec, ctx)
            if got:
                out.extend(_capture(r) for r in got)
        return out

    def cleanup(self, ctx: JobContext) -> Iterable | None:
        return None


def _capture(row):
    """A copy of an emitted row whose mutable values no longer follow later changes."""
    if isinstance(row, dict):
        return {k: copy.deepcopy(v) if isinstance(v, (list, dict, set)) else v for k, v in row.items()}
    return tuple(copy.deepcopy(v) if isinstance(v, (list, dict, set)) else v for v in row)


class Reducer:
    """Base reducer: identity reduce, no-op setup and cleanup.

    :meth:`reduce` is called once per key, in key order within a partition,
    with an iterator that can be read once; values left unread are skipped.
    """

    def setup(self, ctx: JobContext) -> Iterable | None:
        return None

    def reduce(self, key: Any, values: Iterator[dict], ctx: JobContext) -> Iterable | None:
        return values

    def cleanup(self, ctx: JobContext) -> Iterable | None:
        return None


class StepReducer(Reducer):
    """A reducer that is handed a key's values one by one.

    Override :meth:`start`, :meth:`step` and :meth:`finish`; only ``finish`` returns rows.
    """

    def start(self, key: Any, ctx: JobContext) -> None:
        return None

    def step(self, value: dict, ctx: JobContext) -> None:
        return None

    def finish(self, key: Any, ctx: JobContext) -> Iterable | None:
        return None

    def reduce(self, key: Any, values: Iterator[dict], ctx: JobContext) -> Iterable | None:
        self.start(key, ctx)
        for value in values:
            self.step(value, ctx)
        return self.finish(key, ctx)


class _Emitter:
    """Collects emitted rows and turns them into Arrow batches of bounded size."""

    def __init__(self, schema: T.StructType):
        self.schema = schema
        self.arrow = to_arrow_schema(schema)
        self.names = schema.fieldNames()
        self.rows: list[dict] = []

    def extend(self, got) -> Iterator[pa.RecordBatch]:
        if got is None:
            return
        if isinstance(got, pd.DataFrame):
            yield from self.flush()
            if len(got):
                yield pa.RecordBatch.from_pandas(got.reindex(columns=self.names), schema=self.arrow, preserve_index=False)
            return
        for r in got:
            # capture mutable values as they are now: a callback may reuse and change them later
            self.rows.append(_capture(r if isinstance(r, dict) else dict(zip(self.names, r))))
            if len(self.rows) >= OUTPUT_BATCH_ROWS:
                yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            yield pa.RecordBatch.from_pylist(self.rows, schema=self.arrow)
            self.rows = []


def _schema(schema, counters: Counters | CounterRows | None = None) -> T.StructType:
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return counters.schema(schema) if isinstance(counters, CounterRows) else schema


def map_records(df: DataFrame, fn: Callable[[dict, JobContext], Iterable | None], schema,
                params: dict | None = None, counters: Counters | CounterRows | None = None) -> DataFrame:
    """Apply ``fn(record, ctx)`` to every row; it yields zero or more output rows.

    Select and filter with column expressions before this step: Catalyst
    cannot push predicates or column pruning through a Python function.
    """
    class _FnMapper(Mapper):
        def map(self, record, ctx):
            return fn(record, ctx)

    return map_partitions(df, _FnMapper(), schema, params, counters)


def map_partitions(df: DataFrame, mapper: Mapper, schema, params: dict | None = None,
                   counters: Counters | CounterRows | None = None) -> DataFrame:
    """Run ``mapper`` once per input partition: setup, every batch, cleanup.

    There is no shuffle: the mapper runs where the data is read.
    """
    out_schema = _schema(schema, counters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = JobContext(params, counters)
        em = _Emitter(out_schema)
        yield from em.extend(mapper.setup(ctx))
        for b in batches:
            yield from em.extend(mapper.map_batch(b.to_pandas(types_mapper=_NULLABLE_INTS.get), ctx))
        yield from em.extend(mapper.cleanup(ctx))
        yield from ctx._flush(em)

    return df.mapInArrow(run, out_schema)


_NULLABLE_INTS = {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for b in batches:
        yield from b.to_pylist()


def partition_and_sort(df: DataFrame, key: str, num_partitions: int | None,
                       partitioner: Column | None = None, order: list[Column] | None = None,
                       part: str = "_part", value_order: list[Column] | None = None) -> DataFrame:
    """Place rows on reducers and sort each reducer's rows by key.

    With ``num_partitions`` given, rows go to the reducer named by
    ``partitioner`` (default: the text hash of the key); otherwise Spark's
    own hash partitioning with the session's partition count is used.  The
    key is always a sort column, so keys that tie under a custom
    ``order`` still form separate, adjacent groups.  ``value_order`` orders the rows of one key.
    """
    sort_cols = list(order or []) + [F.col(key).asc_nulls_first()] + list(value_order or [])
    if num_partitions:
        pcol = partitioner if partitioner is not None else hash_partition_of(key, num_partitions)
        placed = df.withColumn(part, pcol).repartitionById(num_partitions, F.col(part)).drop(part)
    else:
        placed = df.repartition(key)
    return placed.sortWithinPartitions(*sort_cols)


def _run_reducer(reducer: Reducer, key: str, out_schema: T.StructType, params, counters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = JobContext(params, counters)
        em = _Emitter(out_schema)
        yield from em.extend(reducer.setup(ctx))
        for k, group in itertools.groupby(_records(batches), key=lambda r: r[key]):
            yield from em.extend(reducer.reduce(k, group, ctx))
        yield from em.extend(reducer.cleanup(ctx))
        yield from ctx._flush(em)
    return run


def reduce_partitions(df: DataFrame, key: str, reducer: Reducer, schema,
                      num_partitions: int | None = None, partitioner: Column | None = None,
                      order: list[Column] | None = None, params: dict | None = None,
                      counters: Counters | CounterRows | None = None, value_order: list[Column] | None = None) -> DataFrame:
    """One reducer per partition, called per key in sorted order; one shuffle.

    With ``value_order`` each call gets its key's values in that order.
    """
    out_schema = _schema(schema, counters)
    sorted_df = partition_and_sort(df, key, num_partitions, partitioner, order, value_order=value_order)
    return sorted_df.mapInArrow(_run_reducer(reducer, key, out_schema, params, counters), out_schema)


def reduce_groups(df: DataFrame, key: str, fn: Callable[[Any, Iterator[dict], JobContext], Iterable | None],
                  schema, combiner: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                  num_partitions: int | None = None, params: dict | None = None,
                  counters: Counters | CounterRows | None = None) -> DataFrame:
    """Call ``fn(key, values, ctx)`` once per key; it yields zero or more rows.

    ``combiner`` (optional) maps a pandas batch of input rows to a smaller
    batch with the same columns whose reduction gives the same result - a
    map-side combine.  It runs per map partition before the shuffle, so a
    hot key sends only its combined rows to its reducer.
    """
    if combiner is not None:
        in_schema = df.schema
        comb = combiner

        class _Combine(Mapper):
            def __init__(self):
                self.parts = []
                self.rows = 0

            def map_batch(self, batch, ctx):
                self.parts.append(comb(batch))
                self.rows += len(self.parts[-1])
                if self.rows > 4 * OUTPUT_BATCH_ROWS:
                    merged = comb(pd.concat(self.parts, ignore_index=True))
                    self.parts, self.rows = [], 0
                    return merged
                return None

            def cleanup(self, ctx):
                if not self.parts:
                    return None
                return comb(pd.concat(self.parts, ignore_index=True))

        df = map_partitions(df, _Combine(), in_schema, params)

    class _FnReducer(Reducer):
        def reduce(self, k, values, ctx):
            return fn(k, values, ctx)

    return reduce_partitions(df, key, _FnReducer(), schema, num_partitions, params=params, counters=counters)


def reduce_records(df: DataFrame, key: str, fn: Callable[[Iterator[dict], JobContext], Iterable | None],
                   schema, num_partitions: int | None = None, partitioner: Column | None = None,
                   params: dict | None = None, counters: Counters | CounterRows | None = None) -> DataFrame:
    """Give each reducer the flat, key-sorted iterator of its partition's pairs."""
    out_schema = _schema(schema, counters)
    sorted_df = partition_and_sort(df, key, num_partitions, partitioner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = JobContext(params, counters)
        em = _Emitter(out_schema)
        yield from em.extend(fn(_records(batches), ctx))
        yield from ctx._flush(em)

    return sorted_df.mapInArrow(run, out_schema)
