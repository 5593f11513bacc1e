"""Runs matched with their first reports, whichever stream is ahead; all runs and reports are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from kvflow.sources.tables import SCHEMAS
from kvflow.streaming import streaming_first_reports

DAY = dt.datetime(2026, 9, 1)
at = lambda hours: DAY + dt.timedelta(hours=hours)
RUNS = [(1, at(1)), (2, at(2)), (3, at(3)), (4, at(30)), (5, at(80))]
REPORTS = [(1, at(0)), (9, at(1)), (1, at(5)), (1, at(6)), (3, at(27)), (2, at(26.5)), (4, at(30)), (4, at(31)), (1, at(90))]
WANT = [(1, at(1), at(5)), (2, at(2), None), (3, at(3), at(27)), (4, at(30), at(30)), (5, at(80), None)]


@pytest.mark.parametrize("run_cuts, report_cuts", [([5], [1, 2, 5, 7, 9]), ([1, 2, 3, 4, 5], [9])])
def test_which_stream_is_ahead_changes_nothing(spark, run_cuts, report_cuts):
    folder = tempfile.mkdtemp(prefix="kvflow-stream-")
    reports = sorted(REPORTS, key=lambda r: r[1])

    def add(name, schema, rows, number):
        spark.createDataFrame(rows, SCHEMAS[schema]).coalesce(1).write.parquet(f"{folder}/{name}/b{number}")

    def result():
        return sorted(map(tuple, streaming_first_reports(spark, f"{folder}/runs/*", f"{folder}/reports/*", f"{folder}/ckpt",
                                                         f"{folder}/out", files_per_batch=1).collect()))

    for n, (a, b) in enumerate(zip([0, *run_cuts], run_cuts)):
        add("runs", "job_runs", [(i, 1, 1, None, t, None, 1, 1) for i, t in RUNS[a:b]], n)
    for n, (a, b) in enumerate(zip([0, *report_cuts], report_cuts)):
        add("reports", "task_counters", [(i, "m_1", 0, True, "g", "c", 1, t) for i, t in reports[a:b]], n)
    assert result() == WANT and result() == WANT
    stored = spark.read.parquet(f"{folder}/out").where("closed").select("run_id").distinct().collect()
    assert {r.run_id for r in stored} == {1, 2, 3, 4}  # the fifth run's day is not over
