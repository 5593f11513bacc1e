"""Output writers.

All writers replace the previous output (Spark's ``overwrite`` mode deletes
the folder before the new files are committed), so a job can be rerun.
Because reading a folder and overwriting it would delete the input before
it is read, every writer first refuses an output path that equals, contains
or lies inside one of the job's input paths.
"""

from __future__ import annotations

import os
import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class UnsafeOutputError(ValueError):
    """The output folder would overwrite an input of the same job."""


def _norm(p: str) -> str:
    """The path with its file system, without ``.``, ``..``, repeated or trailing slashes.

    A path without a scheme lies in the session's default file system.
    """
    scheme, authority, path = re.fullmatch(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/]*))?(.*)", p.strip(), re.S).groups()
    if scheme is None:
        spark = SparkSession.getActiveSession()
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") if spark else None
        scheme, authority = re.match(r"([^:]*)(?:://([^/]*))?", default or "file").groups()
        path = p.strip()
    if scheme == "file" and not path.startswith("/"):
        path = os.path.abspath(path)
    return f"{scheme}://{authority or ''}" + posixpath.normpath("/" + path.lstrip("/"))


def overlapping_path(output: str, inputs: list[str]) -> str | None:
    """The first input that equals, contains or lies inside ``output``, else None."""
    out = _norm(output).rstrip("/") + "/"
    for given in inputs:
        inp = _norm(given).rstrip("/") + "/"
        if out.startswith(inp) or inp.startswith(out):
            return given
    return None


def check_output_path(output: str, inputs: list[str]) -> None:
    bad = overlapping_path(output, inputs)
    if bad is not None:
        raise UnsafeOutputError(f"output {output!r} overlaps input {bad!r}; refusing to write")


def write_text_lines(lines: DataFrame, path: str, inputs: list[str] = (),
                     options: dict[str, str] | None = None) -> None:
    """Write a one-column string DataFrame as LF-terminated text, one file per partition.

    Null lines are skipped, as a text output has no way to hold them.
    """
    check_output_path(path, list(inputs))
    col = lines.columns[0]
    (lines.where(F.col(col).isNotNull()).select(F.col(col).alias("value"))
          .write.mode("overwrite").options(**(options or {})).text(path))


def write_single_text_file(lines: DataFrame, path: str, order: list[Column],
                           inputs: list[str] = ()) -> None:
    """Write exactly one text file whose lines follow ``order``.

    Only the (already reduced) rows reach the single writing task, where an
    external sort orders them; the line column is the first column.
    """
    check_output_path(path, list(inputs))
    col = lines.columns[0]
    (lines.repartition(1).sortWithinPartitions(*order)
          .select(F.col(col).alias("value"))
          .write.mode("overwrite").text(path))


def write_partition_files(spark: SparkSession, lines: DataFrame, path: str, part: str,
                          num_partitions: int, order: list[Column], inputs: list[str] = ()) -> None:
    """Write one text file per reducer 0..n-1, named by its number, empty ones included.

    ``repartitionById`` places each row on the partition its ``part`` column
    names, so the writing task of partition k produces ``part-0000k-*``.
    Spark skips files for empty partitions; those are created afterwards as
    empty files so that every reducer has its file.
    """
    check_output_path(path, list(inputs))
    line_col = lines.columns[0]
    checked = lines.withColumn(
        part, F.when((F.col(part) >= 0) & (F.col(part) < num_partitions), F.col(part))
        .otherwise(F.raise_error(F.lit(f"partition id outside 0..{num_partitions - 1}"))))
    (checked.repartitionById(num_partitions, F.col(part).cast("int"))
            .sortWithinPartitions(*order)
            .select(F.col(line_col).alias("value"))
            .write.mode("overwrite").text(path))
    _add_missing_part_files(spark, path, num_partitions)


def _add_missing_part_files(spark: SparkSession, path: str, n: int) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    present = {st.getPath().getName()[:10] for st in fs.listStatus(root)}
    for k in range(n):
        name = f"part-{k:05d}"
        if name not in present:
            fs.create(jvm.org.apache.hadoop.fs.Path(root, f"{name}.txt"), False).close()


def write_table(df: DataFrame, path: str, inputs: list[str] = (), fmt: str = "parquet",
                options: dict[str, str] | None = None, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``; writer options are passed through."""
    check_output_path(path, list(inputs))
    # the session may overwrite only the partitions that the new rows have
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
