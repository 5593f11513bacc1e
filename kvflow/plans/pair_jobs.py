"""Jobs over pair files of other programs, pair jobs from job definitions, and groups in a custom order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.hashing import hash_partition_of
from kvflow.functions.records import tab_separated
from kvflow.functions.text import utf8_length
from kvflow.operators.joins import join_lookup
from kvflow.operators.ordering import with_global_position
from kvflow.plans.jobspecs import param, refused, staged_rows, write_job_outputs
from kvflow.session import scratch_path
from kvflow.sinks.output import write_table
from kvflow.sources.catalog import job_input_files
from kvflow.sources.pair_files import PARSED_PAIRS, parse_pair_files
from kvflow.sources.tables import load_table, table_path


def pair_file_import(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Typed records of binary pair files written by other programs, whatever their integers and compression.

    Files that hold other types or break off give no record; ``quarantine`` lists them with the reason.
    """
    files, inputs = load_table(spark, base, "pair_files", spread=False), [table_path(base, "pair_files")]
    parsed = scratch_path(spark, "pair_file_import")
    write_table(parse_pair_files(files), parsed, inputs)
    rows = spark.read.schema(PARSED_PAIRS).parquet(parsed)
    unusable = rows.where(F.col("reason").isNotNull()).select("file_id", "reason")
    write_table(unusable, quarantine or scratch_path(spark, "unusable_pair_files"), inputs)
    return rows.where(F.col("reason").isNull()).drop("reason")


def pair_file_merge(spark: SparkSession, base: str, output: str | None = None, fmt: str = "parquet",
                    value_type: str = "bigint") -> DataFrame:
    """Totals per key over all usable pair files, written as one typed table that replaces ``output``.

    ``fmt`` is any Spark output format and ``value_type`` the type of the stored totals.  Sums are exact;
    a total that its type cannot hold is an error.
    """
    output = output or scratch_path(spark, "pair_file_merge")
    per_file = pair_file_import(spark, base).groupBy("rec_key", "file_id").agg(
        F.sum(F.col("rec_value").cast("decimal(38,0)")).alias("total"))
    totals = per_file.groupBy("rec_key").agg(F.sum("total").cast(value_type).alias("total"), F.count(F.lit(1)).alias("files"))
    write_table(totals, output, [table_path(base, "pair_files")], fmt=fmt)
    return spark.read.format(fmt).schema(totals.schema).load(output)


def reduce_groups_by_comparator(spark: SparkSession, base: str) -> DataFrame:
    """Groups by exact key, numbered in the order null, then shorter keys (UTF-8 bytes), then byte order.

    Pairs are reduced per key first; only one row per key is sorted, in parallel.
    """
    groups = load_table(spark, base, "kv_records").groupBy("rec_key").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("rec_value").cast("decimal(38,0)")).cast("bigint").alias("total"))
    order = [utf8_length("rec_key").asc_nulls_first(), F.col("rec_key").asc_nulls_first()]
    return with_global_position(groups, order).select("rec_key", "pos", "pairs", "total")


def modulus() -> Column:
    """The job parameter ``modulus``, 10 without one; null unless it is a positive whole number."""
    given = F.exists("params", lambda p: p["name"] == "modulus")
    value = F.when(param("modulus").rlike(r"^[0-9]+\z"), param("modulus").try_cast("bigint"))
    return F.when(~F.coalesce(given, F.lit(False)), F.lit(10).cast("bigint")).when(value > 0, value)


def job_spec_pair_jobs(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """Run every valid identity and key_mod job over the pair files of its folders: (job_id, out_key, out_value).

    Identity jobs pass pairs on; key_mod jobs count pairs by value modulo their ``modulus``, or emit a
    one per pair when they have no reducers.  Each job's ``key<TAB>value`` lines replace the folder
    ``output_root`` + its output path, one file per reducer.
    """
    root = (output_root or scratch_path(spark, "job_spec_pair_jobs")).rstrip("/")
    jobs = (load_table(spark, base, "job_specs").where(F.col("mapper").isin("identity", "key_mod"))
            .withColumn("reducers", F.coalesce("num_reducers", F.lit(1))).withColumn("modulus", modulus()))
    jobs = jobs.where(~refused(jobs) & (F.col("reducers") >= 0) & ((F.col("mapper") == "identity") | F.col("modulus").isNotNull()))
    job_files = job_input_files(jobs, load_table(spark, base, "input_files")).join(
        jobs.select("job_id", "mapper", "modulus", "reducers"), "job_id")
    pairs = join_lookup(load_table(spark, base, "kv_records").select("file_id", "rec_key", "rec_value"), job_files, "file_id")
    by_value = pairs.where(F.col("mapper") == "key_mod").select(
        "job_id", "reducers", (F.col("rec_value") % F.col("modulus")).cast("string").alias("out_key"))
    passed = pairs.where(F.col("mapper") == "identity").select("job_id", "reducers", F.col("rec_key").alias("out_key"),
                                                               F.col("rec_value").alias("out_value"))
    counted = by_value.where(F.col("reducers") > 0).groupBy("job_id", "reducers", "out_key").agg(F.count(F.lit(1)).alias("out_value"))
    single = by_value.where(F.col("reducers") == 0).withColumn("out_value", F.lit(1).cast("bigint"))
    rows = passed.unionByName(counted).unionByName(single).withColumn(
        "part", hash_partition_of("out_key", F.greatest("reducers", F.lit(1)))).drop("reducers")
    staged = scratch_path(spark, "job_spec_pair_jobs_staged")
    rows.write.partitionBy("job_id").parquet(staged)

    def output_lines(spec) -> DataFrame:
        lines = staged_rows(spark, staged, spec.job_id, "out_key string, out_value bigint, part int")
        return lines.select(tab_separated("out_key", "out_value").alias("value"), "out_key", "part")

    specs = jobs.select("job_id", "output_path", "reducers").collect()
    write_job_outputs(spark, specs, output_lines, [F.col("out_key")], root,
                      [table_path(base, t) for t in ("job_specs", "input_files", "kv_records")])
    return spark.read.schema("job_id bigint, out_key string, out_value bigint").parquet(staged).select(
        "job_id", "out_key", "out_value")


# ---------------------------------------------------------------- reference SQL (DuckDB)

REDUCE_GROUPS_BY_COMPARATOR_SQL = """
SELECT rec_key, row_number() OVER (ORDER BY strlen(rec_key) NULLS FIRST, rec_key) AS pos, count(*)::BIGINT AS pairs,
       sum(rec_value)::BIGINT AS total
FROM kv_records GROUP BY rec_key"""

JOB_SPEC_PAIR_JOBS_SQL = """
WITH j AS (SELECT job_id, mapper, coalesce(num_reducers, 1) AS reducers, input_paths,
                  CASE WHEN list_contains(list_transform(params, lambda p: p.name), 'modulus')
                       THEN try_cast(list_filter(params, lambda p: p.name = 'modulus')[-1].value AS BIGINT) ELSE 10 END AS m
           FROM job_specs WHERE mapper IN ('identity', 'key_mod')
             AND NOT list_contains(list_transform(input_paths, lambda p: regexp_replace(p, '/$', '')),
                                   regexp_replace(output_path, '/$', ''))),
e AS (SELECT *, regexp_replace(unnest(input_paths), '/$', '') AS folder FROM j WHERE mapper = 'identity' OR m > 0),
p AS (SELECT e.*, k.rec_key, k.rec_value FROM e JOIN input_files f ON regexp_replace(f.input_dir, '/$', '') = e.folder
      JOIN kv_records k ON k.file_id = f.file_id)
SELECT job_id, rec_key AS out_key, rec_value AS out_value FROM p WHERE mapper = 'identity'
UNION ALL SELECT job_id, (rec_value % m)::VARCHAR, 1 FROM p WHERE mapper = 'key_mod' AND reducers = 0
UNION ALL SELECT job_id, (rec_value % m)::VARCHAR, count(*)::BIGINT FROM p WHERE mapper = 'key_mod' AND reducers > 0 GROUP BY 1, 2"""
