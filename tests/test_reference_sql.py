"""Every catalogued job with reference SQL returns exactly what the SQL returns."""

import os

import pytest

from kvflow.jobs import JOBS
from tests.oracle import assert_same, duck

WITH_SQL = sorted(name for name, (_, sql) in JOBS.items() if sql)
LIST_COLUMNS = {"group_values": ("vals",)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, name, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    fn, sql = JOBS[name]
    assert_same(fn(spark, base), duck(base), sql, sort_lists=LIST_COLUMNS.get(name, ()))
