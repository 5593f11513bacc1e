"""Streaming jobs: exact final state, restart without double counting, watermark drops."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from kvflow import streaming
from kvflow.plans import runs
from kvflow.sources.tables import SCHEMAS, load_table
from tests.oracle import assert_same, duck


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["text_lines"])


def _t(h, m=0):
    return dt.datetime(2026, 9, 1, h, m)


def test_restart_resumes_without_double_counting(spark):
    d = tempfile.mkdtemp(prefix="kvflow-stream-")
    src, ckpt, out = f"{d}/src", f"{d}/ckpt", f"{d}/out"
    first = [(1, i, f"a b {i % 3}", _t(1, i)) for i in range(20)]
    second = [(2, i, "b c\tc" if i % 2 else None, _t(5, i)) for i in range(20)] + [first[0]]
    _lines(spark, first).coalesce(1).write.parquet(f"{src}/batch-0")
    got1 = dict(map(tuple, streaming.streaming_word_count(spark, src + "/*", ckpt, out).collect()))
    assert got1 == {"a": 20, "b": 20, "0": 7, "1": 7, "2": 6}
    _lines(spark, second).coalesce(1).write.parquet(f"{src}/batch-1")
    got2 = dict(map(tuple, streaming.streaming_word_count(spark, src + "/*", ckpt, out).collect()))
    # a restart with nothing new changes nothing
    got3 = dict(map(tuple, streaming.streaming_word_count(spark, src + "/*", ckpt, out).collect()))
    assert got2 == got3 == {"a": 21, "b": 31, "0": 8, "1": 7, "2": 6, "c": 20}


def test_watermark_drops_lines_behind_it(spark):
    d = tempfile.mkdtemp(prefix="kvflow-stream-")
    src = f"{d}/src"
    # Spark filters late rows with the watermark of the previous micro-batch, so
    # the late line comes in the third batch: the watermark is then 12:00 - 2h
    _lines(spark, [(1, 0, "x", _t(10)), (1, 1, "x", _t(12))]).coalesce(1).write.parquet(f"{src}/b0")
    _lines(spark, [(1, 4, "y", _t(12, 30))]).coalesce(1).write.parquet(f"{src}/b1")
    _lines(spark, [(1, 2, "late", _t(8)), (1, 3, "ok", _t(10, 30))]).coalesce(1).write.parquet(f"{src}/b2")
    kept = streaming.streaming_late_drop_word_count(spark, src + "/*", f"{d}/c1", f"{d}/o1",
                                                    files_per_batch=1).collect()
    words = {(r.window_start.hour, r.word): r.cnt for r in kept}
    assert words == {(10, "x"): 1, (12, "x"): 1, (12, "y"): 1, (10, "ok"): 1}
    everything = streaming.streaming_windowed_word_count(spark, src + "/*", f"{d}/c2", f"{d}/o2",
                                                         files_per_batch=1).collect()
    assert {(r.window_start.hour, r.word) for r in everything} == {(10, "x"), (12, "x"), (12, "y"), (8, "late"),
                                                                   (10, "ok")}


def test_counter_totals_stream_equals_batch(spark, sf_small):
    d = tempfile.mkdtemp(prefix="kvflow-stream-")
    reports = load_table(spark, sf_small, "task_counters")
    cut = F.percent_rank().over(Window.orderBy("reported_at"))
    ranked = reports.withColumn("_r", cut)
    for i, (lo, hi) in enumerate([(0, 0.4), (0.4, 0.8), (0.8, 1.01)]):
        ranked.where((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r").coalesce(1) \
              .write.parquet(f"{d}/src/b{i}")
    got = streaming.streaming_counter_totals(spark, f"{d}/src/*", f"{d}/ckpt", f"{d}/out", files_per_batch=1)
    assert_same(got, duck(sf_small), runs.RUN_COUNTER_TOTALS_SQL)


def test_file_progress_counts_each_offset_once(spark):
    d = tempfile.mkdtemp(prefix="kvflow-stream-")
    rows = [(7, 0, "a", _t(1)), (7, 5, "b", _t(2)), (7, 5, "b", _t(2)), (8, 0, None, _t(3))]
    _lines(spark, rows[:2]).coalesce(1).write.parquet(f"{d}/src/b0")
    _lines(spark, rows[2:]).coalesce(1).write.parquet(f"{d}/src/b1")
    got = {r.file_id: (r.lines, r.first_arrival, r.last_arrival)
           for r in streaming.streaming_file_progress(spark, f"{d}/src/*", f"{d}/ckpt", f"{d}/out",
                                                      files_per_batch=1).collect()}
    assert got == {7: (2, _t(1), _t(2)), 8: (1, _t(3), _t(3))}


def test_hourly_windows_follow_the_wall_clock_in_any_zone(spark):
    d = tempfile.mkdtemp(prefix="kvflow-stream-")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        _lines(spark, [(1, 0, "x", _t(10, 45)), (1, 1, "x", _t(11, 5))]).coalesce(1).write.parquet(f"{d}/src/b0")
        got = streaming.streaming_windowed_word_count(spark, f"{d}/src/*", f"{d}/c", f"{d}/o").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted((r.window_start, r.cnt) for r in got) == [(_t(10), 1), (_t(11), 1)]


def test_hourly_counts_add_up_over_batches_without_a_state(spark):
    d = tempfile.mkdtemp(prefix="kvflow-stream-")
    job = lambda: {(r.window_start.hour, r.word): r.cnt for r in streaming.streaming_windowed_word_count(
        spark, f"{d}/src/*", f"{d}/c", f"{d}/o", files_per_batch=1).collect()}
    _lines(spark, [(1, 0, "a a b", _t(3)), (1, 1, None, _t(3))]).coalesce(1).write.parquet(f"{d}/src/b0")
    assert job() == {(3, "a"): 2, (3, "b"): 1}
    _lines(spark, [(1, 2, "a", _t(9)), (1, 0, "a a b", _t(3))]).coalesce(1).write.parquet(f"{d}/src/b1")
    _lines(spark, [(1, 3, "a c", _t(3, 59))]).coalesce(1).write.parquet(f"{d}/src/b2")
    assert job() == job() == {(3, "a"): 5, (3, "b"): 2, (3, "c"): 1, (9, "a"): 1}
    assert not os.path.exists(f"{d}/c/state")
