"""Reducers that get values in time order, from Python and from SQL, and joins of moments with time ranges."""

import datetime as dt
import random

from kvflow.operators.callbacks import Reducer, reduce_partitions
from kvflow.operators.intervals import interval_join
from kvflow.operators.sql_reducers import register_reducer
from kvflow.plans.monitoring import SILENCE_SCHEMA, LongestSilence, longest_silences

DAY = dt.datetime(2026, 9, 1)
minutes = lambda n: DAY + dt.timedelta(minutes=n)


def test_values_come_in_order_within_their_key(spark):
    rows = [(k, v) for k in ("a", "b", None) for v in range(3000)]
    random.Random(1).shuffle(rows)

    class InOrder(Reducer):
        def reduce(self, key, values, ctx):
            seen = [r["v"] for r in values]
            return [(key, seen == list(range(2999, -1, -1)))]

    df = spark.createDataFrame(rows, "k string, v int")
    got = reduce_partitions(df, "k", InOrder(), "k string, ok boolean", value_order=[df.v.desc()]).collect()
    assert sorted(map(tuple, got), key=str) == [("a", True), ("b", True), (None, True)]


def test_the_longest_silence_is_the_same_from_sql(spark):
    times = {1: [0, 10, 30, 50, 50], 2: [5], 3: [7, 7], 4: [0, 60 * 24 * 40]}  # two equal silences, single moments, a long one
    rows = [(run, minutes(t)) for run, at in times.items() for t in at]
    random.Random(2).shuffle(rows)
    reports = spark.createDataFrame(rows, "run_id bigint, reported_at timestamp_ntz")
    want = [(1, minutes(10), minutes(30)), (4, minutes(0), minutes(60 * 24 * 40))]
    assert sorted(map(tuple, longest_silences(reports).collect())) == want
    register_reducer(spark, "longest_silence", LongestSilence(), SILENCE_SCHEMA, "run_id")
    reports.createOrReplaceTempView("made_up_reports")
    got = spark.sql("SELECT * FROM longest_silence(TABLE(made_up_reports) PARTITION BY run_id ORDER BY reported_at)")
    assert sorted(map(tuple, got.collect())) == want


def test_moments_meet_exactly_the_ranges_that_hold_them(spark):
    rng = random.Random(3)
    points = [(i, rng.choice("abc"), minutes(rng.randint(0, 1000))) for i in range(300)] + [(-1, None, minutes(5)), (-2, "a", None)]
    ranges = [(i, rng.choice("abc"), minutes(s := rng.randint(-100, 1100)), rng.choice([None, minutes(s), minutes(s + rng.randint(0, 400))])) for i in range(60)]
    ranges += [(-1, None, minutes(0), None), (-2, "a", None, minutes(9))]
    want = {(p, r) for p, k, at in points for r, key, start, end in ranges
            if k is not None and k == key and None not in (at, start) and start <= at and (end is None or at < end)}
    got = interval_join(spark.createDataFrame(points, "p int, k string, at timestamp_ntz"),
                        spark.createDataFrame(ranges, "r int, k string, s timestamp_ntz, e timestamp_ntz"), "k", "at", "s", "e")
    found = [(r.p, r.r) for r in got.collect()]
    assert set(found) == want and len(found) == len(want) > 100
