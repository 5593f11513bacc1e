"""Declared schemas of the job tables and a reader that never infers.

The tables describe keyed batch text jobs: the catalogue of input files,
the lines a text reader delivered from them, the typed pairs of binary
pair files, job definitions, their runs and the counter reports of tasks.
Each is stored as ``<base>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "job_specs": T.StructType([
        T.StructField("job_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("mapper", T.StringType()),
        T.StructField("input_paths", T.ArrayType(T.StringType())),
        T.StructField("output_path", T.StringType()),
        T.StructField("num_reducers", T.IntegerType()),
        T.StructField("sort_disabled", T.BooleanType()),
        T.StructField("min_length", T.IntegerType()),
        T.StructField("params", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("value", T.StringType()),
        ]))),
        T.StructField("created_at", _TS),
    ]),
    "input_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("input_dir", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("codec", T.StringType()),
        T.StructField("modified_at", _TS),
    ]),
    "text_lines": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", _TS),
    ]),
    "kv_records": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("rec_key", T.StringType()),
        T.StructField("rec_value", T.LongType()),
    ]),
    "job_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", _TS),
        T.StructField("finished_at", _TS),
        T.StructField("num_reducers", T.IntegerType()),
        T.StructField("map_tasks", T.IntegerType()),
    ]),
    "task_counters": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("succeeded", T.BooleanType()),
        T.StructField("counter_group", T.StringType()),
        T.StructField("counter_name", T.StringType()),
        T.StructField("delta", T.LongType()),
        T.StructField("reported_at", _TS),
    ]),
    "text_blocks": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("block_no", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "pair_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# a table of this size that arrives in fewer splits than the cluster has cores is
# spread over all cores before any per-row work; larger tables are never reshuffled
SPREAD_MIN_BYTES = 8 * 1024 * 1024
SPREAD_MAX_BYTES = 1024 * 1024 * 1024


def load_table(spark: SparkSession, base: str, name: str, spread: bool = True) -> DataFrame:
    """Read one job table with its declared schema.

    Parquet checks the declared types against the file footer when it
    reads, so a table with a changed column type fails instead of being
    silently re-typed.  A large table stored as one or a few row groups
    would be read by a few tasks only; with ``spread`` its rows are then
    dealt round-robin over the cluster's cores.  A table in many splits or
    of more than 1 GB (the normal cases for big data) is left as it is read.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    path = table_path(base, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if spread:
        df = spread_small_scan(spark, df, path)
    return df


def _bytes_at(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def spread_small_scan(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Repartition a scan of a large input that yields fewer splits than cores."""
    cores = spark.sparkContext.defaultParallelism
    if not SPREAD_MIN_BYTES <= _bytes_at(spark, path) <= SPREAD_MAX_BYTES or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
