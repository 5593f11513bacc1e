"""Running the jobs defined in ``job_specs``.

A job lists input folders (a folder listed twice is read twice), an output
folder, a reducer count (0 = map-only, null = 1), a minimum token length
and string parameters such as ``case_fold``.  A job whose output folder
equals one of its inputs (trailing '/' ignored) is refused before anything
runs or is deleted.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.hashing import hash_partition_of
from kvflow.functions.records import format_record
from kvflow.functions.text import strip_trailing_slash
from kvflow.operators.joins import join_lookup
from kvflow.plans.wordcount import words
from kvflow.session import scratch_path
from kvflow.sinks.output import write_partition_files, write_table, write_text_lines
from kvflow.sources.catalog import job_input_files
from kvflow.sources.tables import load_table, table_path

KNOWN_MAPPERS = ("tokenize", "identity", "key_mod")


def refused(jobs: DataFrame) -> Column:
    """True for a job whose output folder equals one of its input folders."""
    out = strip_trailing_slash(F.col("output_path"))
    return F.exists("input_paths", lambda p: F.regexp_replace(p, "/$", "") == out)


def param(name: str) -> Column:
    """The value of the job parameter ``name`` (last one wins), or null."""
    hits = F.filter("params", lambda p: p["name"] == F.lit(name))
    return F.try_element_at(F.transform(hits, lambda p: p["value"]), F.lit(-1))


def case_fold_flag() -> Column:
    v = F.lower(F.trim(param("case_fold")))
    return F.coalesce(v.isin("true", "yes"), F.lit(False))


def job_spec_refusals(spark: SparkSession, base: str) -> DataFrame:
    """Job definitions that must be refused: their output would overwrite an input."""
    jobs = load_table(spark, base, "job_specs")
    return jobs.where(refused(jobs)).select("job_id", "job_name", "output_path")


def union_inputs(spark: SparkSession, base: str) -> DataFrame:
    """For every job, all lines of all its listed folders, duplicates kept."""
    jobs = load_table(spark, base, "job_specs")
    files = load_table(spark, base, "input_files")
    job_files = job_input_files(jobs, files)
    lines = load_table(spark, base, "text_lines").select("file_id", "offset", "line")
    return join_lookup(lines, job_files, "file_id").select("job_id", "file_id", "offset", "line")


def runnable_word_count_jobs(jobs: DataFrame) -> DataFrame:
    """Word-count job definitions that pass validation, with their parameters resolved."""
    return (jobs.where((F.col("mapper") == "tokenize") & ~refused(jobs))
                .where(F.coalesce(F.col("num_reducers"), F.lit(1)) >= 0)
                .select("job_id", "output_path", "input_paths",
                        F.coalesce("num_reducers", F.lit(1)).alias("reducers"),
                        F.coalesce("min_length", F.lit(1)).alias("min_length"),
                        case_fold_flag().alias("case_fold")))


def job_word_pairs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(valid jobs, (job_id, word) map output of every valid word-count job)."""
    jobs = runnable_word_count_jobs(load_table(spark, base, "job_specs"))
    files = load_table(spark, base, "input_files")
    job_files = job_input_files(jobs, files).join(
        jobs.select("job_id", "min_length", "case_fold"), "job_id")
    lines = load_table(spark, base, "text_lines").select("file_id", "line")
    joined = join_lookup(lines, job_files, "file_id")
    pairs = words(joined, min_length=F.col("min_length"), case_fold=F.col("case_fold"), keep=["job_id"])
    return jobs, pairs


def job_spec_word_counts(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """Run every valid word-count job and return (job_id, word, cnt).

    All jobs are counted in one Spark job and staged once, clustered by job and reducer (map-only jobs
    also stage their raw pairs).  Each job's output then replaces the folder ``output_root`` + its
    output path: one file per reducer, placed by the text hash and sorted by word, empty ones
    included, or, for a map-only job, its ``word,1`` pairs.  The job list is small and fixed, so the
    loop over jobs runs on the driver; the data never does.
    """
    root = (output_root or scratch_path(spark, "job_spec_word_counts")).rstrip("/")
    staged = scratch_path(spark, "job_spec_word_counts_staged")
    jobs, pairs = job_word_pairs(spark, base)
    specs = jobs.select("job_id", "output_path", "reducers").collect()
    map_only = [spec.job_id for spec in specs if spec.reducers == 0]
    reducers = spark.createDataFrame([(s.job_id, max(1, s.reducers)) for s in specs], "job_id bigint, reducers int")
    counts = (pairs.groupBy("job_id", "word").agg(F.count(F.lit(1)).alias("cnt"))
                   .join(F.broadcast(reducers), "job_id")
                   .select("job_id", "word", "cnt", hash_partition_of("word", F.col("reducers")).alias("part")))
    counts.repartition("job_id", "part").write.partitionBy("job_id").parquet(f"{staged}/counts")
    if map_only:
        pairs.where(F.col("job_id").isin(map_only)).write.partitionBy("job_id").parquet(f"{staged}/pairs")
    inputs = [table_path(base, t) for t in ("job_specs", "input_files", "text_lines")]


    def output_lines(spec) -> DataFrame:
        if spec.reducers == 0:
            return staged_rows(spark, f"{staged}/pairs", spec.job_id, "word string").select(
                format_record("word", F.lit(1)).alias("value"))
        return staged_rows(spark, f"{staged}/counts", spec.job_id, "word string, cnt bigint, part int").select(
            format_record("word", "cnt").alias("value"), "word", "part")

    write_job_outputs(spark, specs, output_lines, [F.col("word")], root, inputs)
    return spark.read.schema("job_id bigint, word string, cnt bigint").parquet(f"{staged}/counts").select("job_id", "word", "cnt")


def staged_rows(spark: SparkSession, folder: str, job_id: int, schema: str) -> DataFrame:
    """A job's rows in a table partitioned by job; a job without any has no folder."""
    path = f"{folder}/job_id={job_id}"
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def write_job_outputs(spark: SparkSession, specs: list, output_lines, order: list[Column], root: str,
                      inputs: list[str]) -> None:
    """Replace each job's output folder below ``root``: one file per reducer, or a map-only job's lines.

    ``output_lines(spec)`` gives a job's lines as ``value``, for reducers with ``part`` and the columns of ``order``.
    """
    def write_one(spec):
        out = root + "/" + spec.output_path.lstrip("/")
        if spec.reducers == 0:
            write_text_lines(output_lines(spec), out, inputs)
        else:
            write_partition_files(spark, output_lines(spec), out, "part", spec.reducers, order, inputs)

    # the writes are independent Spark jobs; submitting them from a few
    # driver threads lets the scheduler run them side by side
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(write_one, specs))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def overwrite_output(spark: SparkSession, base: str, cutoff: str = "2026-10-01") -> DataFrame:
    """Write the runs before ``cutoff``, then overwrite the folder with the runs from it on.

    Reading the folder back gives exactly the second set.
    """
    out = scratch_path(spark, "overwrite_output")
    inputs = [table_path(base, "job_runs")]
    runs = load_table(spark, base, "job_runs")
    at = F.col("started_at") < F.lit(cutoff).cast("timestamp_ntz")
    write_table(runs.where(at), out, inputs)
    write_table(runs.where(~at), out, inputs)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

JOB_SPEC_REFUSALS_SQL = """
SELECT job_id, job_name, output_path FROM job_specs
WHERE list_contains(list_transform(input_paths, lambda p: regexp_replace(p, '/$', '')),
                    regexp_replace(output_path, '/$', ''))"""

UNION_INPUTS_SQL = """
SELECT j.job_id, f.file_id, l."offset", l.line
FROM (SELECT job_id, regexp_replace(unnest(input_paths), '/$', '') AS folder FROM job_specs) j
JOIN input_files f ON regexp_replace(f.input_dir, '/$', '') = j.folder
JOIN text_lines l ON l.file_id = f.file_id"""

JOB_SPEC_WORD_COUNTS_SQL = r"""
WITH jobs AS (
  SELECT job_id, input_paths, coalesce(min_length, 1) AS min_length,
         coalesce(lower(trim(list_filter(params, lambda p: p.name = 'case_fold')[-1].value)) IN ('true', 'yes'),
                  false) AS fold
  FROM job_specs
  WHERE mapper = 'tokenize' AND coalesce(num_reducers, 1) >= 0
    AND NOT list_contains(list_transform(input_paths, lambda p: regexp_replace(p, '/$', '')),
                          regexp_replace(output_path, '/$', ''))),
entries AS (SELECT job_id, min_length, fold, regexp_replace(unnest(input_paths), '/$', '') AS folder FROM jobs),
toks AS (
  SELECT e.job_id, e.min_length, e.fold, unnest(regexp_extract_all(l.line, '[^ \t\n\r\f]+')) AS tok
  FROM entries e JOIN input_files f ON regexp_replace(f.input_dir, '/$', '') = e.folder
  JOIN text_lines l ON l.file_id = f.file_id)
SELECT job_id, word, count(*)::BIGINT AS cnt
FROM (SELECT job_id, min_length, CASE WHEN fold THEN lower(tok) ELSE tok END AS word FROM toks)
WHERE length(word) >= min_length
GROUP BY 1, 2"""

OVERWRITE_OUTPUT_SQL = """
SELECT * FROM job_runs WHERE started_at >= TIMESTAMP '2026-10-01 00:00:00'"""
