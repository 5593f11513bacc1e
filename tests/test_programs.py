"""Outside programs as mappers and reducers."""

import os
import tempfile

import pytest

from kvflow.operators.programs import map_reduce_programs, pipe_lines
from kvflow.sinks.output import write_text_lines


def test_the_number_of_copies_changes_nothing(spark):
    lines = spark.createDataFrame([(f"{i % 7}\t{i}",) for i in range(30_000)] + [(None,), ("é\tx\ny",)], "line string").repartition(5)
    last = ["awk", "-F\t", '{ n[$1]++ } END { for (k in n) print k "\t" n[k] }']
    want = {**{str(k): 30_000 // 7 + (k < 30_000 % 7) for k in range(7)}, "é": 1, "y": 1}
    for copies in (1, 4):
        got = map_reduce_programs(lines, ["cat"], last, copies).collect()
        assert {k: int(n) for k, n in (r.value.split("\t") for r in got)} == want and len(got) == len(want)


def test_a_program_may_stop_reading_early(spark):
    lines = spark.range(200_000).selectExpr("cast(id as string) AS line").coalesce(1)
    assert [r.value for r in pipe_lines(lines, ["head", "-n", "2"]).collect()] == ["0", "1"]


@pytest.mark.parametrize("program", [["awk", "{ print } END { exit 3 }"], ["no-such-program"]])
def test_a_failing_program_fails_the_job_and_leaves_no_output(spark, program):
    out = f"{tempfile.mkdtemp(prefix='kvflow-test-')}/out"
    lines = spark.createDataFrame([("a",), ("b",)], "line string")
    with pytest.raises(Exception, match="status 3|no-such-program"):
        write_text_lines(pipe_lines(lines, program), out)
    assert not os.path.isdir(out) or not [f for f in os.listdir(out) if f.startswith(("part", "_SUCCESS"))]
