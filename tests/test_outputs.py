"""Outputs published together, and counters that travel with them; all log lines are made up for the tests."""

import datetime as dt
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kvflow.operators.callbacks import CounterRows, Mapper, Reducer, map_partitions, reduce_partitions
from kvflow.plans import log_lines, wordcount
from kvflow.sinks import published
from kvflow.sources.tables import SCHEMAS


def fresh(name="out"):
    return f"{tempfile.mkdtemp(prefix='kvflow-test-')}/{name}"


LINES = ["no record yet", None, "", "2026-09-01T10:00:00Z INFO worker-3 started\t up", "  at line 2", "", None,
         "\t2026-09-01T10:00:05Z\terror worker-12", "2026-02-30T10:00:00Z INFO worker-1 no such day", "2026-09-01T10:00:09Z INFO worker-1x no such worker",
         "2026-09-01T10:01:00Z Warn worker-4   last "]


def test_log_lines_are_put_in_order_once_for_all_outputs(spark):
    rows = [(f, i, line, None) for f in (1, 2) for i, line in enumerate(LINES)]
    outputs = log_lines.log_outputs(spark.createDataFrame(rows + rows[:4], SCHEMAS["text_lines"]))
    plan = outputs["preamble"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 1  # over one row for each file and slice
    assert outputs["preamble"].count() == 4 and outputs["null_lines"].count() == 4


def test_log_lines_go_to_three_outputs(spark):
    rows = [(file_id, 10 * i, text, None) for file_id in (1, 2) for i, text in enumerate(LINES)]
    rows += [(3, 0, "only text", None), (3, 0, "only text", None)]
    out = fresh()
    counts = log_lines.run_log_records(spark.createDataFrame(rows[::-1], SCHEMAS["text_lines"]).repartition(5), out, [])
    assert counts == {"records": 6, "preamble": 5, "null_lines": 4}
    got = [tuple(r)[1:] for r in published.read_output(spark, out, "records").where("file_id = 1").orderBy("offset").collect()]
    at = lambda minute, second: dt.datetime(2026, 9, 1, 10, minute, second)
    assert got == [
        (30, at(0, 0), "INFO", "worker-3", "started\t up\n  at line 2\n", 3),
        (70, at(0, 5), "ERROR", "worker-12", f"\n{LINES[8]}\n{LINES[9]}", 3),
        (100, at(1, 0), "WARN", "worker-4", "last ", 1)]
    assert {tuple(r) for r in published.read_output(spark, out, "null_lines").collect()} == {(f, o) for f in (1, 2) for o in (10, 60)}
    assert published.read_output(spark, out, "preamble").where("file_id = 3").collect() == [(3, 0, "only text")]


def test_a_stop_before_publishing_leaves_all_outputs_as_they_were(spark, monkeypatch):
    out = fresh()
    numbers = lambda n: {"even": spark.range(0, n, 2), "odd": spark.range(1, n, 2).select(F.col("id").cast("string").alias("text"))}
    assert published.write_outputs(numbers(10), out) == {"even": 5, "odd": 5}
    with monkeypatch.context() as m:
        m.setattr(published, "publish_manifest", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            published.write_outputs(numbers(100), out)
    assert published.read_output(spark, out, "even").count() == published.read_output(spark, out, "odd").count() == 5
    assert published.write_outputs(numbers(1), out) == {"even": 1, "odd": 0}
    assert published.read_output(spark, out, "odd").collect() == []
    with pytest.raises(ValueError):
        published.read_output(spark, out, "other")


class SkipNulls(Mapper):
    def map(self, record, ctx):
        ctx.counter("app", "ROWS")
        if record["v"] is None:
            ctx.counter("app", "NULLS")
            return None
        return [(record["v"],)]


def test_counters_come_with_the_rows(spark):
    df = spark.createDataFrame([(i if i % 3 else None,) for i in range(3000)], "v bigint").repartition(4)
    counters = CounterRows()
    rows, totals = counters.store(map_partitions(df, SkipNulls(), "v bigint", counters=counters))
    assert rows.columns == ["v"] and rows.count() == 2000
    assert {tuple(r) for r in totals.collect()} == {("app", "ROWS", 3000), ("app", "NULLS", 1000)}

    class Keys(Reducer):
        def reduce(self, key, values, ctx):
            ctx.counter("app", "KEYS")

    rows, totals = counters.store(reduce_partitions(df, "v", Keys(), "v bigint", counters=counters))
    assert rows.count() == 0 and totals.first().value == 2001


RETRY = '''
import sys
from pyspark import TaskContext
from kvflow.operators.callbacks import CounterRows, Counters, Mapper, map_partitions
from kvflow.session import build_session

class FailsOnce(Mapper):
    def map(self, record, ctx):
        ctx.counter("app", "ROWS")
        return [record]
    def cleanup(self, ctx):
        if TaskContext.get().attemptNumber() == 0 and ctx.partition == 1:
            raise RuntimeError("made to fail for the test")

spark = build_session("local[2,3]", "retry", 2, {"spark.checkpoint.dir": sys.argv[1]})
spark.sparkContext.setLogLevel("OFF")
counters = CounterRows()
rows, totals = counters.store(map_partitions(spark.range(0, 100, 1, 4), FailsOnce(), "id bigint", counters=counters))
print("result", rows.count(), totals.first().value)
'''


def test_counts_of_failed_attempts_do_not_count():
    root = Path(__file__).resolve().parents[1]
    done = subprocess.run([sys.executable, "-c", RETRY, tempfile.mkdtemp(prefix="kvflow-test-")], cwd=root, capture_output=True, text=True, timeout=300)
    assert "result 100 100" in done.stdout, done.stderr[-2000:]


def test_comparing_word_counts_keeps_its_laws(spark):
    outputs = []
    for texts in (["a b,c b,c", "gone"], ["a a", "b,c b,c", "new"]):
        outputs.append(fresh())
        wordcount.run_word_count(spark.createDataFrame([(t,) for t in texts], "line string"), outputs[-1], [])
    old, new = outputs
    assert {tuple(r) for r in wordcount.compare_word_counts(spark, old, new).collect()} == {
        ("a", "changed", 1, 2), ("gone", "removed", 1, None), ("new", "added", None, 1)}
    assert {tuple(r) for r in wordcount.compare_word_counts(spark, new, old).collect()} == {
        ("a", "changed", 2, 1), ("gone", "added", None, 1), ("new", "removed", 1, None)}
    assert wordcount.compare_word_counts(spark, old, old).count() == 0
