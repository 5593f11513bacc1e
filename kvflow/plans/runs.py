"""Reports over job definitions, their runs and task counter reports.

Statuses are reported in mixed case and with stray spaces; they are
compared trimmed and upper-cased.  Counter reports are deduplicated, only
successful task attempts count, and group and name are matched without
regard to case (see :mod:`kvflow.operators.counters`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.time import seconds_between
from kvflow.operators.counters import clean_reports, report_totals
from kvflow.operators.joins import join_lookup
from kvflow.sources.tables import load_table


def normalized_status(c="status"):
    return F.upper(F.trim(F.col(c)))


def _runs(spark, base):
    return load_table(spark, base, "job_runs").withColumn("status", normalized_status())


def job_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per defined job: runs, successes, failures, restarts, mean duration, last start."""
    runs = _runs(spark, base)
    secs = seconds_between("started_at", "finished_at")
    per_job = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("status").isin("FAILED", "KILLED")).alias("failed"),
        F.count_if(F.col("attempt") > 1).alias("restarted"),
        F.avg(secs).alias("mean_seconds"),
        F.max("started_at").alias("last_started"))
    jobs = load_table(spark, base, "job_specs").select("job_id", "job_name")
    return jobs.join(per_job, "job_id", "left").select(
        "job_id", "job_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("runs", "succeeded", "failed", "restarted")],
        "mean_seconds", "last_started")


def daily_runs_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Runs started per day and final status (null status is UNKNOWN), with unfinished runs."""
    runs = _runs(spark, base)
    return runs.groupBy(F.col("started_at").cast("date").alias("day"),
                        F.coalesce("status", F.lit("UNKNOWN")).alias("status")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("finished_at").isNull()).alias("unfinished"))


def jobs_to_restart(spark: SparkSession, base: str) -> DataFrame:
    """Jobs whose latest run (latest start, then larger run id) ended without success."""
    runs = _runs(spark, base)
    last = runs.groupBy("job_id").agg(
        F.max_by(F.struct("run_id", "status"), F.struct("started_at", "run_id")).alias("last"))
    jobs = load_table(spark, base, "job_specs").select("job_id")
    status = F.col("last.status")
    return last.join(jobs, "job_id", "left_semi").select(
        "job_id", F.col("last.run_id").alias("last_run_id"), status.alias("last_status"),
        (~F.coalesce(status.isin("SUCCEEDED", "RUNNING"), F.lit(False))).alias("needs_restart"))


def run_counter_totals(spark: SparkSession, base: str) -> DataFrame:
    """Counter totals per run from successful, deduplicated task reports."""
    return report_totals(load_table(spark, base, "task_counters"), ["run_id"])


def counter_totals_by_job(spark: SparkSession, base: str) -> DataFrame:
    """Counter totals per defined job over its successful runs, with contributing runs."""
    jobs = load_table(spark, base, "job_specs").select("job_id")
    good_runs = (_runs(spark, base).where(F.col("status") == "SUCCEEDED").select("run_id", "job_id")
                                   .join(jobs, "job_id", "left_semi"))
    reports = clean_reports(load_table(spark, base, "task_counters")).join(good_runs, "run_id")
    return reports.groupBy("job_id", "counter_group", "counter_name").agg(
        F.sum("delta").alias("total"), F.count_distinct("run_id").alias("runs"))


def failed_task_attempts(spark: SparkSession, base: str) -> DataFrame:
    """Tasks that needed several attempts or had a failed one, and whether one succeeded."""
    reports = load_table(spark, base, "task_counters")
    per_task = reports.groupBy("run_id", "task_id").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.max("attempt").alias("max_attempt"),
        F.bool_or("succeeded").alias("ok"),
        F.bool_or(~F.col("succeeded")).alias("_any_failed"))
    return per_task.where((F.col("attempts") >= 2) | F.col("_any_failed")).drop("_any_failed")


def task_phase(task_id="task_id"):
    """'map' for m_ tasks, 'reduce' for r_ tasks, else 'other'."""
    t = F.col(task_id)
    return F.when(t.startswith("m_"), "map").when(t.startswith("r_"), "reduce").otherwise("other")


def phase_counter_totals(spark: SparkSession, base: str) -> DataFrame:
    """Counter totals per run and task phase (map or reduce), from successful, deduplicated reports."""
    reports = load_table(spark, base, "task_counters").withColumn("phase", task_phase())
    return report_totals(reports, ["run_id", "phase"])


def task_retry_rate_by_job(spark: SparkSession, base: str) -> DataFrame:
    """Per defined job with reported tasks: tasks, tasks retried (two or more attempts), and their share."""
    reports = load_table(spark, base, "task_counters")
    per_task = reports.groupBy("run_id", "task_id").agg(F.count_distinct("attempt").alias("attempts"))
    jobs = load_table(spark, base, "job_specs").select("job_id")
    runs_ = load_table(spark, base, "job_runs").select("run_id", "job_id").join(jobs, "job_id", "left_semi")
    per_job = per_task.join(runs_, "run_id").groupBy("job_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("attempts") >= 2).alias("retried"))
    return per_job.withColumn("retry_share", F.col("retried") / F.col("tasks"))


def run_duration_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per job with finished runs: runs, and approximate median and 95th-percentile duration in seconds.

    ``percentile_approx`` keeps a bounded summary per job (partially
    aggregated), with a rank error of at most runs / ``accuracy``.
    """
    runs_ = load_table(spark, base, "job_runs").where(F.col("finished_at").isNotNull())
    secs = seconds_between("started_at", "finished_at")
    q = F.percentile_approx(secs, [0.5, 0.95], accuracy)
    return (runs_.groupBy("job_id").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
                 .select("job_id", "runs", F.col("_q")[0].alias("median_seconds"),
                         F.col("_q")[1].alias("p95_seconds")))


def counter_report(spark: SparkSession, base: str) -> DataFrame:
    """Counter totals overall, per job, per run and per task phase of a run, in one table.

    Reports are added up per task first, so all levels come from one pass over a small table.
    Runs without an entry in the table of runs have no job and count at every level.
    """
    reports = clean_reports(load_table(spark, base, "task_counters")).withColumn("phase", task_phase())
    counter = ["counter_group", "counter_name"]
    per_task = reports.groupBy("run_id", "phase", "task_id", *counter).agg(F.sum("delta").alias("total"))
    per_phase = per_task.groupBy("run_id", "phase", *counter).agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("tasks"))
    jobs = load_table(spark, base, "job_runs").select("run_id", "job_id")
    known = join_lookup(per_phase, jobs, "run_id", "left")
    levels = {"all": [], "job": ["job_id"], "run": ["job_id", "run_id"], "phase": ["job_id", "run_id", "phase"]}
    keys = [F.col(c) for c in ("job_id", "run_id", "phase", *counter)]
    sets = [[F.col(c) for c in (*ids, *counter)] for ids in levels.values()]
    # a run's id is counted as a value of its own, as the grouping column is null above its level
    totals = known.withColumn("run", F.col("run_id")).groupingSets(sets, *keys).agg(
        F.grouping("job_id").alias("no_job"), F.grouping("run_id").alias("no_run"), F.grouping("phase").alias("no_phase"),
        F.sum("total").alias("total"), F.count_distinct("run").alias("runs"), F.sum("tasks").alias("tasks"))
    level = F.when(F.col("no_job") == 1, "all").when(F.col("no_run") == 1, "job").when(F.col("no_phase") == 1, "run").otherwise("phase")
    return totals.select(level.alias("level"), *keys, "total", "runs", "tasks")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RUNS_SQL = "(SELECT * REPLACE (upper(trim(status)) AS status) FROM job_runs)"
_REPORTS_SQL = """(SELECT run_id, task_id, attempt, lower(counter_group) AS counter_group,
                          lower(counter_name) AS counter_name, delta
                   FROM (SELECT DISTINCT * FROM task_counters) WHERE succeeded)"""

JOB_RUN_SUMMARY_SQL = f"""
SELECT j.job_id, j.job_name, count(r.run_id)::BIGINT AS runs,
       count(*) FILTER (WHERE r.status = 'SUCCEEDED')::BIGINT AS succeeded,
       count(*) FILTER (WHERE r.status IN ('FAILED', 'KILLED'))::BIGINT AS failed,
       count(*) FILTER (WHERE r.attempt > 1)::BIGINT AS restarted,
       avg(epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS mean_seconds,
       max(r.started_at) AS last_started
FROM job_specs j LEFT JOIN {_RUNS_SQL} r ON j.job_id = r.job_id
GROUP BY j.job_id, j.job_name"""

DAILY_RUNS_BY_STATUS_SQL = f"""
SELECT started_at::DATE AS day, coalesce(status, 'UNKNOWN') AS status, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE finished_at IS NULL)::BIGINT AS unfinished
FROM {_RUNS_SQL} GROUP BY 1, 2"""

JOBS_TO_RESTART_SQL = f"""
SELECT job_id, run_id AS last_run_id, status AS last_status,
       NOT coalesce(status IN ('SUCCEEDED', 'RUNNING'), false) AS needs_restart
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY started_at DESC, run_id DESC) AS r
      FROM {_RUNS_SQL} WHERE job_id IN (SELECT job_id FROM job_specs))
WHERE r = 1"""

RUN_COUNTER_TOTALS_SQL = f"""
SELECT run_id, counter_group, counter_name, sum(delta)::BIGINT AS total
FROM {_REPORTS_SQL} GROUP BY 1, 2, 3"""

COUNTER_TOTALS_BY_JOB_SQL = f"""
SELECT r.job_id, c.counter_group, c.counter_name, sum(c.delta)::BIGINT AS total,
       count(DISTINCT c.run_id)::BIGINT AS runs
FROM {_REPORTS_SQL} c JOIN {_RUNS_SQL} r ON c.run_id = r.run_id
WHERE r.status = 'SUCCEEDED' AND r.job_id IN (SELECT job_id FROM job_specs)
GROUP BY 1, 2, 3"""

FAILED_TASK_ATTEMPTS_SQL = """
SELECT run_id, task_id, count(DISTINCT attempt)::BIGINT AS attempts, max(attempt) AS max_attempt,
       bool_or(succeeded) AS ok
FROM task_counters GROUP BY run_id, task_id
HAVING count(DISTINCT attempt) >= 2 OR bool_or(NOT succeeded)"""

PHASE_COUNTER_TOTALS_SQL = """
SELECT run_id, CASE WHEN starts_with(task_id, 'm_') THEN 'map' WHEN starts_with(task_id, 'r_') THEN 'reduce'
                    ELSE 'other' END AS phase,
       lower(counter_group) AS counter_group, lower(counter_name) AS counter_name, sum(delta)::BIGINT AS total
FROM (SELECT DISTINCT * FROM task_counters) WHERE succeeded
GROUP BY 1, 2, 3, 4"""

TASK_RETRY_RATE_BY_JOB_SQL = """
SELECT r.job_id, count(*)::BIGINT AS tasks, count(*) FILTER (WHERE t.attempts >= 2)::BIGINT AS retried,
       (count(*) FILTER (WHERE t.attempts >= 2)) / count(*) AS retry_share
FROM (SELECT run_id, task_id, count(DISTINCT attempt) AS attempts FROM task_counters GROUP BY 1, 2) t
JOIN job_runs r ON r.run_id = t.run_id
WHERE r.job_id IN (SELECT job_id FROM job_specs)
GROUP BY r.job_id"""

COUNTER_REPORT_SQL = """
WITH r AS (
    SELECT c.run_id, r.job_id, CASE WHEN starts_with(task_id, 'm_') THEN 'map' WHEN starts_with(task_id, 'r_') THEN 'reduce'
                                    ELSE 'other' END AS phase,
           task_id, lower(counter_group) AS counter_group, lower(counter_name) AS counter_name, delta
    FROM (SELECT DISTINCT * FROM task_counters) c LEFT JOIN job_runs r ON r.run_id = c.run_id WHERE succeeded)
SELECT CASE WHEN grouping(job_id) = 1 THEN 'all' WHEN grouping(run_id) = 1 THEN 'job' WHEN grouping(phase) = 1 THEN 'run'
            ELSE 'phase' END AS level,
       job_id, run_id, phase, counter_group, counter_name, sum(delta)::BIGINT AS total,
       count(DISTINCT r.run_id)::BIGINT AS runs, count(DISTINCT (r.run_id, task_id))::BIGINT AS tasks
FROM r GROUP BY GROUPING SETS ((counter_group, counter_name), (job_id, counter_group, counter_name),
    (job_id, run_id, counter_group, counter_name), (job_id, run_id, phase, counter_group, counter_name))"""
