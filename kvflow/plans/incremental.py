"""A word-count table kept current by merging new batches of lines.

The stored totals are Parquet folders, one for each bucket of words, and a
manifest that names each bucket's current folder and all merged batches.
Merging a batch counts only the batch, reads and rewrites only the buckets
its words fall in, in new folders, and then puts a new manifest in place.
That one step makes both the totals and the batch's name current, so a
merge that stops anywhere before it changes nothing, and one that is
repeated after it does nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.plans.wordcount import count_words
from kvflow.session import checkpoint_root, scratch_path
from kvflow.sinks.published import publish_manifest, read_manifest
from kvflow.sources.tables import load_table

EMPTY = {"version": 0, "batches": [], "buckets": {}}


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int")


def read_merges(spark: SparkSession, table: str) -> dict:
    """The table's current manifest."""
    return read_manifest(spark, table) or EMPTY


def merged_batches(spark: SparkSession, table: str) -> set[str]:
    return set(read_merges(spark, table)["batches"])


def _read_buckets(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    schema = "word string, cnt bigint"
    return spark.read.schema(schema).parquet(*[f"{table}/{f}" for f in folders]) if folders else spark.createDataFrame([], schema)


def merge_word_counts(spark: SparkSession, table: str, lines: DataFrame, batch_id: str,
                      buckets: int = 64) -> bool:
    """Add the word counts of ``lines`` to the table; False if ``batch_id`` was merged before."""
    checkpoint_root(spark)
    manifest = read_merges(spark, table)
    if batch_id in manifest["batches"]:
        return False
    delta = count_words(lines).checkpoint()
    touched = [str(r.bucket) for r in delta.select(_bucket(buckets).alias("bucket")).distinct().collect()]
    current = _read_buckets(spark, table, [manifest["buckets"][b] for b in touched if b in manifest["buckets"]])
    merged = current.unionByName(delta).groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    folder = f"data-{uuid.uuid4().hex}"
    merged.withColumn("bucket", _bucket(buckets)).write.partitionBy("bucket").parquet(f"{table}/{folder}")
    publish_manifest(spark, table, {
        "version": manifest["version"] + 1, "batches": [*manifest["batches"], batch_id],
        "buckets": manifest["buckets"] | {b: f"{folder}/bucket={b}" for b in touched}})
    return True


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    return _read_buckets(spark, table, list(read_merges(spark, table)["buckets"].values()))


def incremental_word_count_merge(spark: SparkSession, base: str, cutoff: str = "2026-10-01") -> DataFrame:
    """Build totals from lines arriving before ``cutoff``, merge the later lines, then rerun the merge.

    The second merge of the same batch is a no-op; the final table equals
    the word count over all lines.
    """
    table = scratch_path(spark, "incremental_word_count")
    lines = load_table(spark, base, "text_lines").select("line", "arrived_at")
    at = F.col("arrived_at") < F.lit(cutoff).cast("timestamp_ntz")
    merge_word_counts(spark, table, lines.where(at), f"arrived_at<{cutoff}")
    merge_word_counts(spark, table, lines.where(~at), f"arrived_at>={cutoff}")
    merge_word_counts(spark, table, lines.where(~at), f"arrived_at>={cutoff}")
    return read_word_counts(spark, table)
