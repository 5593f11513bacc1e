"""Reducers that SQL can call.

``register_reducer(spark, "name", reducer, schema, key)`` makes a reducer a table
function.  The query says how the table is grouped and in which order the
reducer gets a group's rows::

    SELECT * FROM name(TABLE(reports) PARTITION BY run_id ORDER BY reported_at)

Rows are handed over one by one, so a group is never gathered.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from kvflow.operators.callbacks import JobContext, StepReducer


def register_reducer(spark: SparkSession, name: str, reducer: StepReducer, schema: str, key: str,
                     params: dict | None = None) -> None:
    """Register ``reducer`` as a table function that returns ``schema``; ``key`` names the column it is grouped by."""
    class Reduce:
        def __init__(self):
            self.ctx, self.key, self.begun = JobContext(params, None), None, False

        def eval(self, row):
            value = row.asDict(recursive=True)
            if not self.begun:
                self.key, self.begun = value[key], True
                reducer.start(self.key, self.ctx)
            reducer.step(value, self.ctx)

        def terminate(self):
            if self.begun:
                for out in reducer.finish(self.key, self.ctx) or ():
                    yield out

    spark.udtf.register(name, udtf(Reduce, returnType=schema))
