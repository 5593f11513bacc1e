"""Reports for the people who operate the jobs: stale outputs, load peaks, skewed tasks and error bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvflow.functions.text import DELIMITER_CLASS, strip_trailing_slash
from kvflow.functions.time import wall_micros
from kvflow.operators.callbacks import StepReducer, reduce_partitions
from kvflow.operators.counters import clean_reports
from kvflow.operators.intervals import interval_join
from kvflow.operators.joins import join_lookup
from kvflow.operators.ordering import with_partition_positions, with_running_total
from kvflow.plans.runs import normalized_status
from kvflow.sources.catalog import job_input_files
from kvflow.sources.tables import load_table


def stale_job_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Per defined job, its input files changed since its last successful run started.

    Without a successful run every file counts as changed.  A folder listed twice counts once.
    """
    jobs = load_table(spark, base, "job_specs").select("job_id", "input_paths")
    good = load_table(spark, base, "job_runs").where(normalized_status() == "SUCCEEDED")
    last = good.groupBy("job_id").agg(F.max(F.struct("started_at", "run_id")).alias("last"))
    jobs = jobs.join(last, "job_id", "left")
    folders = jobs.select("job_id", F.col("last.started_at").alias("since"), F.explode(F.array_distinct(
        F.transform("input_paths", strip_trailing_slash))).alias("folder"))
    files = load_table(spark, base, "input_files").select(strip_trailing_slash("input_dir").alias("folder"), "modified_at")
    changed = F.col("since").isNull() | (F.col("modified_at") > F.col("since"))
    per_job = join_lookup(files, folders, "folder").groupBy("job_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(changed).alias("changed_files"))
    return (jobs.join(per_job, "job_id", "left").na.fill(0, ["files", "changed_files"])
                .select("job_id", F.col("last.run_id").alias("last_success"), "files", "changed_files",
                        (F.col("changed_files") > 0).alias("stale")))


def daily_peak_load(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the most map tasks that ran at once, the first moment of that load and its runs.

    Starts and ends are added up per moment and summed along one timeline, which is sorted in
    parallel.  Every midnight inside a run is a moment of its own, so each day begins with its load.
    """
    runs = load_table(spark, base, "job_runs").where(F.col("finished_at") > F.col("started_at"))
    tasks = F.col("map_tasks").cast("bigint")
    edges = runs.select(F.explode(F.array(
        F.struct(F.col("started_at").alias("at"), tasks.alias("tasks"), F.lit(1).cast("bigint").alias("runs")),
        F.struct(F.col("finished_at").alias("at"), (-tasks).alias("tasks"), F.lit(-1).cast("bigint").alias("runs")),
    )).alias("e")).select("e.*")
    first, last = F.col("started_at").cast("date"), F.col("finished_at").cast("date")
    midnights = (runs.where(first < last).select(F.explode(F.sequence(F.date_add(first, 1), last)).alias("day")).distinct()
                     .select(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).cast("bigint").alias("tasks"),
                             F.lit(0).cast("bigint").alias("runs")))
    moments = edges.unionByName(midnights).groupBy("at").agg(F.sum("tasks").alias("tasks"), F.sum("runs").alias("runs"))
    timeline = with_running_total(moments, [F.col("at")], "tasks", "load")
    timeline = with_running_total(timeline, [F.col("at")], "runs", "running").where(F.col("running") > 0)
    peak = F.max_by(F.struct("load", "at", "running"), F.struct("load", -wall_micros("at")))
    return timeline.groupBy(F.col("at").cast("date").alias("day")).agg(peak.alias("p")).select(
        "day", F.col("p.load").alias("peak_map_tasks"), F.col("p.at").alias("peak_at"), F.col("p.running").alias("peak_runs"))


def skewed_tasks(spark: SparkSession, base: str, factor: int = 5) -> DataFrame:
    """Map tasks that read more than ``factor`` times the median of their run.

    The median is exact: tasks are sorted by run and records in parallel and the middle ones picked by
    position, so a run with very many tasks is never gathered in one place.
    """
    reports = load_table(spark, base, "task_counters").where(
        F.col("delta").isNotNull() & (F.lower("counter_group") == "task") & (F.lower("counter_name") == "map_input_records"))
    tasks = clean_reports(reports).groupBy("run_id", "task_id").agg(F.sum("delta").alias("records"))
    ranked = with_partition_positions(tasks, "run_id", [F.col("records"), F.col("task_id")])
    middle = (F.col("pos") == F.floor((F.col("n") + 1) / 2)) | (F.col("pos") == F.floor(F.col("n") / 2) + 1)
    medians = ranked.where(middle).groupBy("run_id").agg(F.avg("records").alias("median_records"))
    return (ranked.join(medians, "run_id").where(F.col("records") > factor * F.col("median_records"))
                  .select("run_id", "task_id", "records", "median_records"))


_D = DELIMITER_CLASS
_ERROR_LINE = (rf"^{_D}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})Z{_D}+(?i:error){_D}+"
               rf"(worker-[0-9]+)(?:{_D}|\z)")


def worker_error_bursts(spark: SparkSession, base: str, gap_seconds: int = 3600) -> DataFrame:
    """Runs of errors per worker in which each comes at most ``gap_seconds`` after the one before.

    An error line starts with a valid UTC time, ``ERROR`` in any case and the worker's name.  Errors are
    counted per worker and second first, so a busy worker is as small a group as its seconds are few.
    """
    def part(i: int) -> Column:
        return F.regexp_extract("line", _ERROR_LINE, i)

    lines = load_table(spark, base, "text_lines").select("file_id", "offset", "line").where(F.col("line").rlike(_ERROR_LINE))
    at = F.translate(part(1), "T", " ").try_cast("timestamp_ntz")
    seconds = (lines.select("file_id", "offset", part(2).alias("worker"), at.alias("at")).dropDuplicates(["file_id", "offset"])
                    .where(F.col("at").isNotNull()).groupBy("worker", "at").agg(F.count(F.lit(1)).alias("n")))
    by_time = Window.partitionBy("worker").orderBy("at")
    late = wall_micros("at") - wall_micros(F.lag("at").over(by_time)) > gap_seconds * 1_000_000
    bursts = seconds.withColumn("_new", F.coalesce(late, F.lit(True)).cast("int")).withColumn("_burst", F.sum("_new").over(by_time))
    return bursts.groupBy("worker", "_burst").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.sum("n").alias("errors")).drop("_burst")


class LongestSilence(StepReducer):
    """The longest time between two neighbouring reports of a run, the earliest if several are equally long.

    It needs a run's ``reported_at`` in ascending order; runs with one report time have no silence.
    """

    def start(self, key, ctx):
        self.last, self.longest = None, None

    def step(self, value, ctx):
        now = value["reported_at"]
        if self.last is not None and now > self.last and (self.longest is None or now - self.last > self.longest[1] - self.longest[0]):
            self.longest = self.last, now
        self.last = now

    def finish(self, key, ctx):
        return [(key, *self.longest)] if self.longest else None


SILENCE_SCHEMA = "run_id bigint, silent_from timestamp_ntz, silent_until timestamp_ntz"


def longest_silences(reports: DataFrame) -> DataFrame:
    """(run_id, silent_from, silent_until) of every run with at least two report times."""
    times = reports.select("run_id", "reported_at").distinct()  # a busy moment is one value for the reducer
    return reduce_partitions(times, "run_id", LongestSilence(), SILENCE_SCHEMA, value_order=[F.col("reported_at")])


def run_longest_silence(spark: SparkSession, base: str) -> DataFrame:
    """Each run's longest silence between task reports."""
    return longest_silences(load_table(spark, base, "task_counters"))


def run_missed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per word-count run, the input lines that arrived while it was running, which its result may lack.

    Lines are counted per file and moment before they are matched with the runs active at that moment.
    """
    jobs = load_table(spark, base, "job_specs").where("mapper = 'tokenize'").select("job_id", "input_paths")
    runs = join_lookup(load_table(spark, base, "job_runs"), jobs.select("job_id"), "job_id").select(
        "run_id", "job_id", "started_at", "finished_at")
    files = job_input_files(jobs, load_table(spark, base, "input_files")).select("job_id", "file_id").distinct()
    arrived = load_table(spark, base, "text_lines").select("file_id", "offset", "arrived_at").dropDuplicates(["file_id", "offset"]).groupBy(
        "file_id", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    active = interval_join(join_lookup(arrived, files, "file_id"), runs, "job_id", "arrived_at", "started_at", "finished_at")
    per_file = active.groupBy("run_id", "file_id").agg(F.sum("n").alias("n"), F.min("arrived_at").alias("first"))
    missed = per_file.groupBy("run_id").agg(F.sum("n").alias("missed_lines"), F.count(F.lit(1)).alias("missed_files"),
                                            F.min("first").alias("first_missed_at"))
    return runs.select("run_id").join(missed, "run_id", "left").na.fill(0, ["missed_lines", "missed_files"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

STALE_JOB_OUTPUTS_SQL = """
WITH last AS (SELECT job_id, max_by(run_id, (started_at, run_id)) AS run_id, max(started_at) AS since
              FROM job_runs WHERE upper(trim(status)) = 'SUCCEEDED' GROUP BY job_id),
f AS (SELECT DISTINCT j.job_id, i.file_id, i.modified_at
      FROM (SELECT job_id, regexp_replace(unnest(input_paths), '/$', '') AS folder FROM job_specs) j
      JOIN input_files i ON regexp_replace(i.input_dir, '/$', '') = j.folder)
SELECT j.job_id, any_value(l.run_id) AS last_success, count(f.file_id)::BIGINT AS files,
       count(f.file_id) FILTER (WHERE l.since IS NULL OR f.modified_at > l.since)::BIGINT AS changed_files,
       count(f.file_id) FILTER (WHERE l.since IS NULL OR f.modified_at > l.since) > 0 AS stale
FROM job_specs j LEFT JOIN last l ON l.job_id = j.job_id LEFT JOIN f ON f.job_id = j.job_id
GROUP BY j.job_id"""

DAILY_PEAK_LOAD_SQL = """
WITH r AS (SELECT * FROM job_runs WHERE finished_at > started_at),
m AS (SELECT started_at AS ts FROM r
      UNION SELECT unnest(generate_series(date_trunc('day', started_at) + INTERVAL 1 DAY, finished_at, INTERVAL 1 DAY)) FROM r),
l AS (SELECT m.ts, sum(r.map_tasks)::BIGINT AS load, count(*)::BIGINT AS runs
      FROM m JOIN r ON r.started_at <= m.ts AND m.ts < r.finished_at GROUP BY m.ts)
SELECT ts::DATE AS day, load AS peak_map_tasks, ts AS peak_at, runs AS peak_runs
FROM (SELECT *, row_number() OVER (PARTITION BY ts::DATE ORDER BY load DESC, ts) AS n FROM l) WHERE n = 1"""

SKEWED_TASKS_SQL = """
WITH t AS (SELECT run_id, task_id, sum(delta)::BIGINT AS records FROM (SELECT DISTINCT * FROM task_counters)
           WHERE succeeded AND delta IS NOT NULL AND lower(counter_group) = 'task' AND lower(counter_name) = 'map_input_records'
           GROUP BY 1, 2)
SELECT run_id, task_id, records, median_records
FROM t JOIN (SELECT run_id, median(records)::DOUBLE AS median_records FROM t GROUP BY 1) USING (run_id)
WHERE records > 5 * median_records"""

WORKER_ERROR_BURSTS_SQL = r"""
WITH l AS (SELECT DISTINCT file_id, "offset", regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines),
e AS (SELECT t[3] AS worker, try_cast(replace(replace(t[1], 'T', ' '), 'Z', '') AS TIMESTAMP) AS ts FROM l
      WHERE regexp_full_match(t[1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND upper(t[2]) = 'ERROR'
        AND regexp_full_match(t[3], 'worker-[0-9]+')),
n AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY worker ORDER BY ts) > INTERVAL 1 HOUR, true)::INT AS fresh
      FROM e WHERE ts IS NOT NULL),
b AS (SELECT *, sum(fresh) OVER (PARTITION BY worker ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM n)
SELECT worker, min(ts) AS started_at, max(ts) AS ended_at, count(*)::BIGINT AS errors FROM b GROUP BY worker, burst"""

RUN_LONGEST_SILENCE_SQL = """
SELECT run_id, arg_max(reported_at, (next_at - reported_at, -epoch_us(reported_at))) AS silent_from,
       arg_max(next_at, (next_at - reported_at, -epoch_us(reported_at))) AS silent_until
FROM (SELECT run_id, reported_at, lead(reported_at) OVER (PARTITION BY run_id ORDER BY reported_at) AS next_at
      FROM (SELECT DISTINCT run_id, reported_at FROM task_counters))
WHERE next_at IS NOT NULL GROUP BY run_id"""

RUN_MISSED_LINES_SQL = """
WITH files AS (
    SELECT DISTINCT j.job_id, f.file_id
    FROM (SELECT job_id, rtrim(unnest(input_paths), '/') AS folder FROM job_specs WHERE mapper = 'tokenize') j
    JOIN input_files f ON rtrim(f.input_dir, '/') = j.folder),
lines AS (SELECT DISTINCT file_id, "offset", arrived_at FROM text_lines)
SELECT r.run_id, count(l.file_id)::BIGINT AS missed_lines, count(DISTINCT l.file_id)::BIGINT AS missed_files,
       min(l.arrived_at) AS first_missed_at
FROM (SELECT * FROM job_runs WHERE job_id IN (SELECT job_id FROM job_specs WHERE mapper = 'tokenize')) r
LEFT JOIN (SELECT job_id, file_id, arrived_at FROM lines JOIN files USING (file_id)) l
       ON l.job_id = r.job_id AND l.arrived_at >= r.started_at AND (r.finished_at IS NULL OR l.arrived_at < r.finished_at)
GROUP BY r.run_id"""
