"""Text files read as (byte offset, line) records.

``spark.read.text`` does not expose where a line starts in its file, so
offsets come from Hadoop's ``TextInputFormat``: LF, CR and CRLF end a line,
blank lines are kept, a UTF-8 byte-order mark at the start is skipped and
bytes that are not valid UTF-8 become U+FFFD.  Files are still split and
read in parallel; only the conversion of each record to a row passes
through Python, so this reader is for jobs that need offsets.  Jobs that
only need the lines should use :func:`read_text_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_INPUT = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"
_LONG = "org.apache.hadoop.io.LongWritable"
_TEXT = "org.apache.hadoop.io.Text"

OFFSET_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("line", T.StringType(), True),
])


def read_text_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of text files with the path of their file (no offsets).

    A path listed twice is read twice, as a job that names an input twice
    processes it twice.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    frames = [spark.read.text(p).select(F.col("_metadata.file_path").alias("path"),
                                        F.col("value").alias("line")) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _list_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    statuses = fs.globStatus(p) or []
    out = []
    for st in statuses:
        if st.isDirectory():
            for child in fs.listStatus(st.getPath()):
                name = child.getPath().getName()
                if child.isFile() and not name.startswith(("_", ".")):
                    out.append(child.getPath().toString())
        else:
            out.append(st.getPath().toString())
    return sorted(out)


def read_lines_with_offsets(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(path, offset, line) for every line of the given files or folders."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    sc = spark.sparkContext
    rdds = []
    for given in paths:
        for f in _list_files(spark, given):
            rdd = sc.newAPIHadoopFile(f, _TEXT_INPUT, _LONG, _TEXT)
            rdds.append(rdd.map(lambda kv, f=f: (f, int(kv[0]), kv[1])))
    if not rdds:
        return spark.createDataFrame([], OFFSET_SCHEMA)
    return spark.createDataFrame(sc.union(rdds), OFFSET_SCHEMA)
