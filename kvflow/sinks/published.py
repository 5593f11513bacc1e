"""Outputs that become current in one step.

Data files are written to new folders, which nobody reads yet.  A manifest, one
small file per version, names the folders that are current; putting a new one in
place is the single step that publishes them.  A job that stops anywhere before
that changes nothing for readers.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _file_system(spark: SparkSession, path: str):
    """A function that makes Hadoop paths, and the file system of ``path``."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make, make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_manifest(spark: SparkSession, table: str) -> dict | None:
    """The current manifest, which is the one of the highest version; None before the first."""
    make, fs = _file_system(spark, table)
    folder = make(f"{table}/manifests")
    versions = [int(f.getPath().getName()) for f in fs.listStatus(folder) if f.getPath().getName().isdigit()] if fs.exists(folder) else []
    if not versions:
        return None
    return json.loads(spark.read.text(f"{table}/manifests/{max(versions)}", wholetext=True).first().value)


def publish_manifest(spark: SparkSession, table: str, manifest: dict) -> None:
    """Make ``manifest``, with the next free ``version``, the current one."""
    make, fs = _file_system(spark, table)
    draft, final = make(f"{table}/manifests/.{uuid.uuid4().hex}"), make(f"{table}/manifests/{manifest['version']}")
    out = fs.create(draft, False)
    out.write(json.dumps(manifest).encode())
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another job published to {table} first; run this one again")


def write_outputs(outputs: dict[str, DataFrame], path: str) -> dict[str, int]:
    """Write several typed outputs in one Spark job and publish them together; returns their row counts.

    The counts are read from the files that were published, so repeated tasks do not change them.
    """
    spark = next(iter(outputs.values())).sparkSession
    rows = None
    for name, df in outputs.items():
        columns = [F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(n) if n == name
                   else F.lit(None).cast(other.schema).alias(n) for n, other in outputs.items()]
        part = df.select(F.lit(name).alias("output"), *columns)
        rows = part if rows is None else rows.union(part)
    folder = f"data-{uuid.uuid4().hex}"
    rows.write.partitionBy("output").parquet(f"{path}/{folder}")
    stored = spark.read.schema("output string").parquet(f"{path}/{folder}")
    counts = dict.fromkeys(outputs, 0) | {r["output"]: r["count"] for r in stored.groupBy("output").count().collect()}
    before = read_manifest(spark, path)
    publish_manifest(spark, path, {
        "version": before["version"] + 1 if before else 1, "folder": folder, "rows": counts,
        "schemas": {name: df.schema.jsonValue() for name, df in outputs.items()}})
    return counts


def read_output(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of the outputs that are current at ``path``."""
    manifest = read_manifest(spark, path)
    if manifest is None or name not in manifest["schemas"]:
        raise ValueError(f"{path} has no published output {name!r}")
    schema = T.StructType.fromJson(manifest["schemas"][name])
    stored = spark.read.schema(T.StructType([T.StructField(name, schema), T.StructField("output", T.StringType())]))
    return stored.parquet(f"{path}/{manifest['folder']}").where(F.col("output") == name).select(f"`{name}`.*")
