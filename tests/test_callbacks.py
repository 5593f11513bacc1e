"""Python mappers and reducers: lifecycle, streaming groups, folds, and agreement with native plans."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from kvflow.operators.aggregates import reduce_by_key, sum_by_key
from kvflow.operators.callbacks import Counters, Mapper, Reducer, map_partitions, map_records, reduce_groups, \
    reduce_partitions
from kvflow.functions.hashing import text_hash_partitioner
from kvflow.plans.mapreduce import SumReducer, TokenMapper, map_reduce
from kvflow.plans.wordcount import count_words


class CountingMapper(Mapper):
    def setup(self, ctx):
        self.n = 0
        ctx.counter("app", "SETUPS")

    def map(self, record, ctx):
        self.n += 1
        return None

    def cleanup(self, ctx):
        ctx.counter("app", "CLEANUPS")
        return [(ctx.partition, self.n)]


def test_setup_and_cleanup_run_on_empty_partitions(spark):
    df = spark.range(3).repartition(6)  # at least three of six partitions are empty
    counters = Counters(spark)
    out = map_partitions(df, CountingMapper(), "part int, n bigint", counters=counters).collect()
    assert len(out) == 6
    assert sum(r.n for r in out) == 3
    assert counters.totals() == {("app", "SETUPS"): 6, ("app", "CLEANUPS"): 6}


def test_groups_spanning_batches_are_streamed_once(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        df = spark.range(60000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v")).repartition(2)

        class Sum(Reducer):
            def reduce(self, key, values, ctx):
                return [(key, sum(r["v"] for r in values), 1)]

        got = reduce_partitions(df, "k", Sum(), "k bigint, s bigint, calls bigint", num_partitions=2,
                                partitioner=(F.col("k") % 2).cast("int")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 7
    expect = {k: sum(v for v in range(60000) if v % 7 == k) for k in range(7)}
    assert {r.k: r.s for r in got} == expect


def test_unread_values_are_skipped(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("b", 4)], "k string, v bigint")

    class FirstOnly(Reducer):
        def reduce(self, key, values, ctx):
            return [(key, next(values)["v"])]

    got = reduce_partitions(df, "k", FirstOnly(), "k string, v bigint", num_partitions=1,
                            partitioner=F.lit(0)).collect()
    assert sorted(r.k for r in got) == ["a", "b"]


def test_comparator_ties_stay_separate_groups(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a",)], "k string")

    class Size(Reducer):
        def reduce(self, key, values, ctx):
            return [(key, sum(1 for _ in values))]

    got = reduce_partitions(df, "k", Size(), "k string, n bigint", num_partitions=1, partitioner=F.lit(0),
                            order=[F.lower("k")]).collect()
    assert sorted((r.k, r.n) for r in got) == [("A", 1), ("a", 2)]


def test_emitted_values_are_captured_when_emitted(spark):
    df = spark.range(3).coalesce(1)

    class Growing(Mapper):
        def setup(self, ctx):
            self.acc = []

        def map(self, record, ctx):
            self.acc.append(record["id"])
            return [(self.acc,)]

    got = [r.xs for r in map_partitions(df, Growing(), "xs array<bigint>").collect()]
    assert got == [[0], [0, 1], [0, 1, 2]]


def test_map_records_with_params(spark):
    df = spark.createDataFrame([("aa bbbb c",), (None,)], "line string")
    out = map_records(df, lambda r, ctx: [(t,) for t in (r["line"] or "").split() if len(t) >= ctx.params["n"]],
                      "t string", params={"n": 2})
    assert sorted(r.t for r in out.collect()) == ["aa", "bbbb"]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_python_fold_matches_native_xor(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice(["a", "b", "", None, "c"]), rnd.choice([None, rnd.randint(-2 ** 62, 2 ** 62)]))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(parts)
    py = reduce_by_key(df, "k", "v", lambda a, b: a ^ b, "x", max_partial_keys=2)
    uf = reduce_by_key(df, "k", "v", np.bitwise_xor, "x")
    native = df.groupBy("k").agg(F.bit_xor("v").alias("x"))
    want = sorted(map(tuple, native.collect()), key=repr)
    assert sorted(map(tuple, py.collect()), key=repr) == want
    assert sorted(map(tuple, uf.collect()), key=repr) == want


def test_sum_overflow_is_an_error(spark):
    df = spark.createDataFrame([("k", 2 ** 63 - 1), ("k", 1)], "k string, v bigint")
    with pytest.raises(ArithmeticException):
        sum_by_key(df, "k", "v").collect()


def test_reduce_groups_with_combiner_matches_plain(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abcde"), rnd.randint(0, 50)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(5)

    def top(key, values, ctx):
        vs = sorted((r["v"] for r in values), reverse=True)[:2]
        return [(key, i + 1, v) for i, v in enumerate(vs)]

    comb = lambda p: p.sort_values("v", ascending=False).groupby("k", sort=False).head(2)
    a = reduce_groups(df, "k", top, "k string, rank int, v bigint", combiner=comb).collect()
    b = reduce_groups(df, "k", top, "k string, rank int, v bigint").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    assert sorted(map(tuple, a)) == sorted((k, i + 1, v) for k, vs in by_key.items()
                                           for i, v in enumerate(sorted(vs, reverse=True)[:2]))


@pytest.mark.parametrize("reducers", [1, 4])
def test_map_reduce_python_and_native_word_count_agree(spark, reducers):
    rnd = random.Random(reducers)
    vocab = ["a", "B", "é", "x,y", "日本", "a!", "cat."]
    lines = [" ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 6))) for _ in range(400)] + [None, "\t\f"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    python = map_reduce(df, key="word", mapper=TokenMapper(), map_schema="word string, n bigint",
                        reducer=SumReducer(), reduce_schema="word string, cnt bigint",
                        num_reducers=reducers, partitioner=text_hash_partitioner)
    native = count_words(df)
    model = Counter(t for x in lines if x for t in x.replace("\t", " ").replace("\f", " ").split(" ") if t)
    assert sorted(map(tuple, python.collect())) == sorted(map(tuple, native.collect())) == sorted(model.items())


def test_map_only_job_has_no_shuffle(spark):
    df = spark.range(100).withColumnRenamed("id", "key")
    out = map_reduce(df, key="key", mapper=lambda d: d.select((F.col("key") % 10).alias("key")), num_reducers=0)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert out.count() == 100


def test_aggregate_plan_reduces_before_placing(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "key string")
    out = map_reduce(df, key="key", reducer={"cnt": F.count(F.lit(1))}, num_reducers=2)
    assert sorted(map(tuple, out.collect())) == [("a", 2), ("b", 1)]
    assert out.rdd.getNumPartitions() == 2


def test_reducer_behind_a_combiner_gets_one_value_per_key(spark):
    class CountValues(Reducer):
        def reduce(self, key, values, ctx):
            got = [v["n"] for v in values]
            return [(key, len(got), sum(got))]

    df = spark.range(1000).select((F.col("id") % 3).cast("string").alias("key"), F.col("id").alias("n")).repartition(5)
    out = map_reduce(df, combiner={"n": F.sum("n")}, reducer=CountValues(), reduce_schema="key string, values int, total bigint",
                     num_reducers=2)
    assert sorted(map(tuple, out.collect())) == [(str(k), 1, sum(range(k, 1000, 3))) for k in range(3)]
