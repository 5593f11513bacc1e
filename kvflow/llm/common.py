"""What the text operators share: reading tables, intermediate tables, mapped arrays and ASCII lower case."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kvflow.session import scratch_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Scratch:
    """Intermediate tables of one run, in a new folder under ``spark.checkpoint.dir``.

    A table written here ends the lineage before it: a lost executor costs a reread, not a
    recomputation.  ``drop`` removes a table that this object wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.written = spark, scratch_path(spark, name), {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.written.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def mapped_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a model below ``spark.checkpoint.dir``, which workers must have mounted."""
    path = scratch_path(spark, name)
    scheme, _, rest = path.rpartition(":")
    if scheme not in ("", "file"):
        raise ValueError(f"workers map the model's files into memory, which {path} does not allow; "
                         "spark.checkpoint.dir must be a folder that all of them have mounted")
    folder = "/" + rest.lstrip("/")
    os.makedirs(folder)
    return folder


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write a file whole or not at all, so that a repeated task replaces it."""
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        f.write(np.ascontiguousarray(values).tobytes())
    os.replace(part, f"{folder}/{name}")


@F.arrow_udf(StringType())
def _ascii_lower(text: pa.Array) -> pa.Array:
    return pc.ascii_lower(text)


def ascii_lower(text: Column | str) -> Column:
    """The text with A-Z in lower case and every other character as it is; null becomes empty."""
    # Spark must know that the result is never null, or joins on it first look for nulls, in a second pair of Python workers
    return F.coalesce(_ascii_lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), F.lit(""))
