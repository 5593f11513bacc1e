"""Ordering and partitioning operators against plain Python models."""

import random

from pyspark.sql import functions as F

from kvflow.operators.ordering import with_global_position, with_partition_rank, with_running_total
from kvflow.operators.partitioning import partition_profile, weighted_range_parts, with_custom_partition


def _data(spark, n=2000, parts=5, seed=1):
    rnd = random.Random(seed)
    rows = [(f"k{rnd.randint(0, 10 ** 6):07d}", rnd.randint(1, 50)) for _ in range(n)]
    rows = list({k: (k, w) for k, w in rows}.values())
    return rows, spark.createDataFrame(rows, "k string, w bigint").repartition(parts)


def test_global_position_is_rank_in_order(spark):
    rows, df = _data(spark)
    got = {r.k: r.pos for r in with_global_position(df, [F.col("k")]).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows))}
    assert got == want


def test_running_total_in_order(spark):
    rows, df = _data(spark, seed=2)
    got = {r.k: r.run for r in with_running_total(df, [F.col("k")], "w", "run").collect()}
    acc, want = 0, {}
    for k, w in sorted(rows):
        acc += w
        want[k] = acc
    assert got == want


def test_weighted_range_parts_are_ordered_and_balanced(spark):
    rows, df = _data(spark, seed=3)
    got = {r.k: r.part for r in weighted_range_parts(df, "k", "w", 8).collect()}
    ordered = [got[k] for k, _ in sorted(rows)]
    assert ordered == sorted(ordered)
    total = sum(w for _, w in rows)
    for p in set(ordered):
        assert sum(w for k, w in rows if got[k] == p) <= total / 8 + 50


def test_partition_rank_within_each_partition(spark):
    df = spark.createDataFrame([("b", 0), ("a", 0), ("c", 1), ("a2", 1)], "k string, part int")
    got = {r.k: r.pos for r in with_partition_rank(df, "part", [F.col("k")]).collect()}
    assert got == {"a": 1, "b": 2, "a2": 1, "c": 2}


def test_custom_python_partitioner_and_bad_ids(spark):
    df = spark.createDataFrame([("ab",), ("abc",), (None,), ("",)], "k string")
    fn = lambda k, n: 0 if k is None else len(k) % n
    got = {r.k: r.part for r in with_custom_partition(df, "k", 4, fn).collect()}
    assert got == {"ab": 2, "abc": 3, None: 0, "": 0}
    bad = with_custom_partition(df, "k", 2, F.lit(5))
    try:
        bad.collect()
        raise AssertionError("an out-of-range partition must fail")
    except Exception as e:
        assert "partition outside" in str(e)


def test_partition_profile_lists_empty_partitions(spark):
    df = spark.createDataFrame([("a", 0), ("a", 0), ("b", 0), (None, 1)], "k string, part int")
    got = {r.part: (r.pairs, r.top_key, r.top_pairs) for r in partition_profile(df, "k", "part", 3).collect()}
    assert got == {0: (3, "a", 2), 1: (1, None, None), 2: (0, None, None)}


def test_sort_with_comparator_keeps_ties_separate(spark):
    from kvflow.operators.ordering import sort_with_comparator
    keys = ["bb", "a", "ccc", "B", "A", "b", "a"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i bigint")
    by_length_desc = lambda x, y: len(y) - len(x)
    out = sort_with_comparator(df, "k", by_length_desc, 1, partitioner=lambda k, n: 0)
    assert [r.k for r in out.collect()] == ["ccc", "bb", "A", "B", "a", "a", "b"]
    parted = sort_with_comparator(df, "k", by_length_desc, 3)
    assert parted.rdd.getNumPartitions() == 3
    for part in parted.rdd.glom().collect():
        ks = [r.k for r in part]
        assert ks == sorted(ks, key=lambda k: (-len(k), k))


def test_lookup_join_broadcasts_only_within_its_byte_bound(spark):
    from kvflow.operators.joins import join_lookup
    big = spark.range(100).withColumnRenamed("id", "k")
    lookup = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "k bigint, text string")

    def plan(df):
        return df._jdf.queryExecution().sparkPlan().toString()

    within, beyond = join_lookup(big, lookup, "k"), join_lookup(big, lookup, "k", max_bytes=50_000)
    assert "BroadcastHashJoin" in plan(within) and "BroadcastHashJoin" not in plan(beyond)
    assert within.count() == beyond.count() == 50
