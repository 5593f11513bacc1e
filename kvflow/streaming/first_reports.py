"""Started runs matched with their first task report while both arrive as streams.

Runs and reports come in the order of their own times, but either stream may be
ahead.  The clock is therefore the slower one's: a run without reports is given up
once both streams are past its last moment.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from kvflow.functions.time import as_utc_instant, wall_from_micros, wall_micros
from kvflow.streaming.core import read_changelog, report_stream, rocksdb_state, run_stream, run_until_done

_DAY = 24 * 3_600_000_000


class FirstReportProcessor(StatefulProcessor):
    """Rows (run_id, started, first, closed) whenever what is known of a run changes.

    Reports that come before their run are kept until the clock is past them, when every run that
    they could belong to has been read.  ``closed`` is true once nothing can change any more.
    """

    def __init__(self, within: int):
        self.within = within

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", "started bigint, first bigint, closed boolean")
        self.waiting = handle.getValueState("waiting", "times array<bigint>")

    def _set(self, key, started: int, first: int | None, closed: bool) -> Iterator[pd.DataFrame]:
        self.run.update((started, first, closed))
        yield pd.DataFrame({"run_id": [int(key[0])], "started": [started], "first": pd.array([first], "Int64"), "closed": [closed]})

    def _wake_at(self, micros: int) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(micros // 1000 + 1)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known, started, times = self.run.get(), None, set()
        for part in rows:
            times.update(part.loc[~part["is_run"], "at"].tolist())
            for at in part.loc[part["is_run"], "at"].tolist():
                started = at if started is None else min(at, started)
        if known is None and started is None:
            waiting = self.waiting.get()
            times.update(waiting[0] if waiting else ())
            self.waiting.update((sorted(times),))
            self._wake_at(max(times))
            return
        if known is None:
            waiting = self.waiting.get()
            times.update(waiting[0] if waiting else ())
            self.waiting.clear()
            self._wake_at(started + self.within)
        else:
            started = known[0]
        before = known[1] if known else None
        inside = [t for t in times if started <= t <= started + self.within]
        first = min([*inside, *([before] if before is not None else [])], default=None)
        if known is None or (first != before and not known[2]):
            yield from self._set(key, started, first, False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        known = self.run.get()
        if known is None:
            self.waiting.clear()  # reports of an unknown run
        elif not known[2]:
            yield from self._set(key, known[0], known[1], True)

    def close(self) -> None:
        pass


def first_reports_query(runs: DataFrame, reports: DataFrame, within: int = _DAY) -> DataFrame:
    """(run_id, started_at, first_report_at, closed): each run's first report within ``within`` microseconds of its start."""
    def timed(df: DataFrame, at: str, is_run: bool) -> DataFrame:
        return df.where(f"run_id is not null and {at} is not null").select(
            "run_id", wall_micros(at).alias("at"), F.lit(is_run).alias("is_run"), as_utc_instant(at).alias("clock")).withWatermark("clock", "1 second")

    both = timed(runs, "started_at", True).union(timed(reports, "reported_at", False))
    changes = both.groupBy("run_id").transformWithStateInPandas(
        FirstReportProcessor(within), "run_id bigint, started bigint, first bigint, closed boolean", "Update", "EventTime")
    return changes.select("run_id", wall_from_micros("started").alias("started_at"), wall_from_micros("first").alias("first_report_at"), "closed")


def streaming_first_reports(spark: SparkSession, runs: str, reports: str, checkpoint: str, output: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Every started run with its first task report within a day, null if it has none.

    The stored rows also say whether a run is ``closed``: both streams are past its day.
    """
    with rocksdb_state(spark):
        run_until_done(first_reports_query(run_stream(spark, runs, files_per_batch), report_stream(spark, reports, files_per_batch)),
                       checkpoint, output)
    return read_changelog(spark, output, ["run_id"], ["started_at", "first_report_at", "closed"]).drop("closed")


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAMING_FIRST_REPORTS_SQL = """
SELECT r.run_id, r.started_at, min(c.reported_at) AS first_report_at
FROM job_runs r LEFT JOIN task_counters c
     ON c.run_id = r.run_id AND c.reported_at >= r.started_at AND c.reported_at <= r.started_at + INTERVAL 24 HOUR
GROUP BY r.run_id, r.started_at"""
