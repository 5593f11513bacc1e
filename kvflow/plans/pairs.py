"""Jobs over typed pairs (``kv_records``: file_id, record_no, rec_key, rec_value).

Keys are strings compared by exact code points; the null key forms one
group.  Where a job places keys on reducers it uses the text hash
(:mod:`kvflow.functions.hashing`), with the null key on reducer 0.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.hashing import hash_partition_of
from kvflow.functions.records import remainder, tab_separated
from kvflow.operators.aggregates import count_by_key, group_values as gather_values, reduce_by_key as fold_by_key
from kvflow.operators.aggregates import sum_by_key as add_by_key, value_stats
from kvflow.operators.callbacks import Reducer, reduce_groups as run_reduce_groups
from kvflow.operators.callbacks import reduce_partitions as run_reduce_partitions, reduce_records as run_reduce_records
from kvflow.operators.callbacks import partition_and_sort
from kvflow.operators.joins import join_lookup
from kvflow.operators.ordering import with_global_position
from kvflow.plans.wordcount import hash_part_sql
from kvflow.operators.partitioning import partition_profile, weighted_range_parts, with_custom_partition
from kvflow.session import scratch_path
from kvflow.sinks.output import write_table, write_text_lines
from kvflow.sources.catalog import sequence_files
from kvflow.sources.pair_files import read_pair_file, write_pair_file
from kvflow.sources.tables import load_table, table_path

KEY, VALUE = "rec_key", "rec_value"


def _pairs(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "kv_records")


# ---------------------------------------------------------------- aggregations


def group_values(spark: SparkSession, base: str) -> DataFrame:
    """All values of each key in one list (duplicates and nulls kept) and its length."""
    return gather_values(_pairs(spark, base), KEY, VALUE, "vals")


def sum_by_key(spark: SparkSession, base: str) -> DataFrame:
    """64-bit sum of each key's values; an overflow is an error."""
    return add_by_key(_pairs(spark, base), KEY, VALUE, "total")


def reduce_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive or of each key's values, folded by a user function in two steps."""
    return fold_by_key(_pairs(spark, base), KEY, VALUE, np.bitwise_xor, "folded")


def unsorted_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Pairs per key with no key order: a plain hash aggregate, no sort."""
    return count_by_key(_pairs(spark, base), KEY, "cnt")


def kv_key_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per key, over distinct records: count, null values, min, max and mean."""
    records = _pairs(spark, base).dropDuplicates(["file_id", "record_no"])
    return value_stats(records, KEY, VALUE)


def value_mod_histogram(spark: SparkSession, base: str, modulus: int = 10) -> DataFrame:
    """Pairs per ``rec_value % modulus`` (sign of the dividend); null values form one group."""
    return (_pairs(spark, base).select(remainder(VALUE, modulus).alias("mod_key"))
            .groupBy("mod_key").agg(F.count(F.lit(1)).alias("cnt")))


def key_by(spark: SparkSession, base: str, modulus: int = 10) -> DataFrame:
    """Each pair keyed by its value modulo ``modulus`` with a count of one."""
    return _pairs(spark, base).select("file_id", "record_no", remainder(VALUE, modulus).alias("key"),
                                      F.lit(1).cast("bigint").alias("value"))


# ---------------------------------------------------------------- Python reducers


def _top_two_combiner(pdf: pd.DataFrame) -> pd.DataFrame:
    """Map-side combine: the two largest values of each key in a batch."""
    return pdf.sort_values(VALUE, ascending=False, kind="stable").groupby(
        KEY, dropna=False, sort=False).head(2)


def _top_two(key, values, ctx):
    best = []
    for rec in values:
        v = rec[VALUE]
        if len(best) < 2:
            best.append(v)
            best.sort(reverse=True)
        elif v > best[1]:
            best[1] = v
            best.sort(reverse=True)
    return [(key, i + 1, v) for i, v in enumerate(best)]


def reduce_groups(spark: SparkSession, base: str) -> DataFrame:
    """A Python reducer called once per key that emits the key's two largest values.

    A combiner keeps only the two largest values per key in each map task,
    so a hot key sends at most two rows per task through the shuffle.
    """
    pairs = _pairs(spark, base).select(KEY, VALUE).where(F.col(VALUE).isNotNull())
    return run_reduce_groups(pairs, KEY, _top_two, "rec_key string, rank int, rec_value bigint",
                             combiner=_top_two_combiner)


class RunningCountReducer(Reducer):
    """Carries a running pair count across the keys of its partition, in key order."""

    def setup(self, ctx):
        self.running = 0

    def reduce(self, key, values, ctx):
        out = []
        for rec in values:
            self.running += rec["pairs"]
            out.append((key, rec["part"], rec["pairs"], self.running))
        return out


def reduce_partitions(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Per key: its reducer, pairs, and the running pair count of its reducer in key order.

    Pairs are counted per key before the shuffle, so each reducer receives
    one row per key.
    """
    counts = (count_by_key(_pairs(spark, base), KEY, "pairs")
              .withColumn("part", hash_partition_of(KEY, n)))
    return run_reduce_partitions(counts, KEY, RunningCountReducer(),
                                 "rec_key string, part int, pairs bigint, running_pairs bigint",
                                 num_partitions=n, partitioner=F.col("part"))


def _run_starts(records: Iterator[dict], ctx):
    pos = 0
    cur, first, n, part = None, 0, 0, None
    started = False
    for rec in records:
        pos += 1
        k = rec[KEY]
        if not started or k != cur:
            if started:
                yield (cur, part, first, n)
            cur, first, n, part, started = k, pos, 0, rec["part"], True
        n += 1
    if started:
        yield (cur, part, first, n)


def reduce_records(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """A reducer reading its partition's sorted pairs one by one, reporting where each key's run starts."""
    pairs = _pairs(spark, base).select(KEY, hash_partition_of(KEY, n).alias("part"))
    return run_reduce_records(pairs, KEY, _run_starts, "rec_key string, part int, first_pos bigint, pairs bigint",
                              num_partitions=n, partitioner=F.col("part"))


# ---------------------------------------------------------------- partitioning and order


def custom_partition(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Keys placed by a user function of the key: its length in code points modulo ``n``."""
    counts = count_by_key(_pairs(spark, base), KEY, "pairs")
    placed = with_custom_partition(counts, KEY, n, F.coalesce(F.char_length(KEY) % n, F.lit(0)))
    return placed.select(KEY, "part", "pairs")


def sort_case_insensitive(spark: SparkSession, base: str) -> DataFrame:
    """Groups by exact key, ordered by the lower-cased key, ties by exact key, null first."""
    counts = count_by_key(_pairs(spark, base), KEY, "pairs")
    order = [F.lower(KEY).asc_nulls_first(), F.col(KEY).asc_nulls_first()]
    return with_global_position(counts, order, "pos").select(KEY, "pairs", "pos")


def total_order_sort(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Keys cut into ``n`` ordered ranges of about equal row count; concatenated they are sorted."""
    counts = count_by_key(_pairs(spark, base).where(F.col(KEY).isNotNull()), KEY, "cnt")
    return weighted_range_parts(counts, KEY, "cnt", n).select(KEY, "cnt", "part")


def partition_skew(spark: SparkSession, base: str, n: int = 16) -> DataFrame:
    """How the pairs spread over ``n`` hash partitions, with each partition's largest key."""
    pairs = _pairs(spark, base).select(KEY, hash_partition_of(KEY, n).alias("part"))
    return partition_profile(pairs, KEY, "part", n)


# ---------------------------------------------------------------- generic jobs


def _dense_rank_sorted(batches):
    import pyarrow as pa
    last = None
    rank = 0
    started = False
    for b in batches:
        pdf = b.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}.get)
        if len(pdf) == 0:
            continue
        keys = pdf[KEY].astype(object)
        prev = keys.shift(1)
        change = ~((keys == prev) | (keys.isna() & prev.isna()))
        if started:
            first_same = (keys.iloc[0] == last) or (pd.isna(keys.iloc[0]) and pd.isna(last))
            change.iloc[0] = not first_same
        else:
            change.iloc[0] = True
        ranks = rank + change.cumsum()
        pdf["key_pos"] = ranks.astype("int64")
        rank = int(ranks.iloc[-1])
        last = keys.iloc[-1]
        started = True
        schema = pa.schema([(KEY, pa.string()), (VALUE, pa.int64()), ("part", pa.int32()), ("key_pos", pa.int64())])
        yield pa.RecordBatch.from_pandas(pdf, schema=schema, preserve_index=False)


def identity_sort_job(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Identity map and reduce over all pairs: a partitioned sort by key.

    Each reducer's rows are written as one file; the result is read back
    from those files with each key's dense rank within its reducer.
    """
    out = scratch_path(spark, "identity_sort_job")
    pairs = _pairs(spark, base).select(KEY, VALUE).withColumn("part", hash_partition_of(KEY, n))
    ranked = partition_and_sort(pairs, KEY, n, partitioner=F.col("part")).mapInArrow(
        _dense_rank_sorted, "rec_key string, rec_value bigint, part int, key_pos bigint")
    write_table(ranked, out, [table_path(base, "kv_records")])
    return spark.read.parquet(out)


def map_only_job(spark: SparkSession, base: str, modulus: int = 10) -> DataFrame:
    """The key_mod mapper with zero reducers: written per input split, no shuffle."""
    out = scratch_path(spark, "map_only_job")
    # read as stored: a map-only job writes one file per input split and never shuffles
    mapped = load_table(spark, base, "kv_records", spread=False).select("file_id", "record_no", remainder(VALUE, modulus).alias("mod_key"),
                                        F.lit(1).cast("bigint").alias("one"))
    write_table(mapped, out, [table_path(base, "kv_records")])
    return spark.read.parquet(out)


# ---------------------------------------------------------------- sinks and scans


def text_sink(spark: SparkSession, base: str) -> DataFrame:
    """Pairs written as ``key<TAB>value`` text lines and read back (a null side is dropped)."""
    out = scratch_path(spark, "text_sink")
    lines = _pairs(spark, base).select(tab_separated(KEY, VALUE).alias("line"))
    write_text_lines(lines, out, [table_path(base, "kv_records")])
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def format_sink(spark: SparkSession, base: str, options: dict[str, str] | None = None) -> DataFrame:
    """Per-key totals written as a block-compressed SequenceFile and read back unchanged."""
    out = scratch_path(spark, "format_sink")
    totals = add_by_key(_pairs(spark, base), KEY, VALUE, "total")
    write_pair_file(totals, out, KEY, "total", options)
    return read_pair_file(spark, out, KEY, "total", tagged=True)


def format_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed pairs of the catalogued binary pair files, unusable records set aside.

    Records with a null key or of a file missing from the catalogue are
    written, with the reason, to a quarantine folder and counted; the
    count is available from :func:`scan_pairs`.
    """
    good, _ = scan_pairs(spark, base, scratch_path(spark, "format_scan_quarantine"))
    return good


def scan_pairs(spark: SparkSession, base: str, quarantine: str) -> tuple[DataFrame, int]:
    """(usable pairs, number of quarantined records)."""
    files = sequence_files(load_table(spark, base, "input_files")).select("file_id").distinct() \
        .withColumn("_known", F.lit(True))
    tagged = join_lookup(_pairs(spark, base), files, "file_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown file"))
               .when(F.col(KEY).isNull(), F.lit("null key")))
    bad = tagged.where(reason.isNotNull()).select("file_id", "record_no", KEY, VALUE, reason.alias("reason"))
    write_table(bad, quarantine, [table_path(base, "kv_records")])
    n_bad = spark.read.parquet(quarantine).count()
    good = tagged.where(reason.isNull()).select("file_id", "record_no", KEY, VALUE)
    return good, n_bad


# ---------------------------------------------------------------- reference SQL (DuckDB)

GROUP_VALUES_SQL = """
SELECT rec_key, list(rec_value) AS vals, count(*)::BIGINT AS n FROM kv_records GROUP BY rec_key"""

SUM_BY_KEY_SQL = """
SELECT rec_key, sum(rec_value)::BIGINT AS total FROM kv_records GROUP BY rec_key"""

REDUCE_BY_KEY_SQL = """
SELECT rec_key, bit_xor(rec_value)::BIGINT AS folded FROM kv_records GROUP BY rec_key"""

UNSORTED_REDUCE_SQL = """
SELECT rec_key, count(*)::BIGINT AS cnt FROM kv_records GROUP BY rec_key"""

KV_KEY_STATS_SQL = """
SELECT rec_key, count(*)::BIGINT AS records, count(*) FILTER (WHERE rec_value IS NULL)::BIGINT AS null_values,
       min(rec_value) AS min_value, max(rec_value) AS max_value, avg(rec_value)::DOUBLE AS mean_value
FROM (SELECT DISTINCT * FROM kv_records) GROUP BY rec_key"""

VALUE_MOD_HISTOGRAM_SQL = """
SELECT (CASE WHEN rec_value < 0 THEN -((-rec_value) % 10) ELSE rec_value % 10 END)::BIGINT AS mod_key,
       count(*)::BIGINT AS cnt
FROM kv_records GROUP BY 1"""

KEY_BY_SQL = """
SELECT file_id, record_no, (CASE WHEN rec_value < 0 THEN -((-rec_value) % 10) ELSE rec_value % 10 END)::BIGINT AS key,
       1::BIGINT AS value
FROM kv_records"""

MAP_ONLY_JOB_SQL = """
SELECT file_id, record_no, (CASE WHEN rec_value < 0 THEN -((-rec_value) % 10) ELSE rec_value % 10 END)::BIGINT AS mod_key,
       1::BIGINT AS one
FROM kv_records"""

REDUCE_GROUPS_SQL = """
SELECT rec_key, rank, rec_value FROM (
  SELECT rec_key, rec_value, (row_number() OVER (PARTITION BY rec_key ORDER BY rec_value DESC))::INT AS rank
  FROM kv_records WHERE rec_value IS NOT NULL)
WHERE rank <= 2"""

REDUCE_PARTITIONS_SQL = f"""
SELECT rec_key, part, pairs,
       (sum(pairs) OVER (PARTITION BY part ORDER BY rec_key NULLS FIRST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_pairs
FROM (SELECT rec_key, {hash_part_sql('rec_key', 4)} AS part, count(*)::BIGINT AS pairs
      FROM kv_records GROUP BY rec_key)"""

REDUCE_RECORDS_SQL = f"""
SELECT rec_key, part,
       (coalesce(sum(pairs) OVER (PARTITION BY part ORDER BY rec_key NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1)::BIGINT AS first_pos,
       pairs
FROM (SELECT rec_key, {hash_part_sql('rec_key', 4)} AS part, count(*)::BIGINT AS pairs
      FROM kv_records GROUP BY rec_key)"""

CUSTOM_PARTITION_SQL = """
SELECT rec_key, coalesce(length(rec_key) % 4, 0)::INT AS part, count(*)::BIGINT AS pairs
FROM kv_records GROUP BY rec_key"""

SORT_CASE_INSENSITIVE_SQL = """
SELECT rec_key, pairs,
       (row_number() OVER (ORDER BY lower(rec_key) NULLS FIRST, rec_key NULLS FIRST))::BIGINT AS pos
FROM (SELECT rec_key, count(*)::BIGINT AS pairs FROM kv_records GROUP BY rec_key)"""

PARTITION_SKEW_SQL = f"""
WITH k AS (SELECT {hash_part_sql('rec_key', 16)} AS part, rec_key, count(*) AS n FROM kv_records GROUP BY rec_key),
     s AS (SELECT part, sum(n) AS pairs FROM k GROUP BY part),
     t AS (SELECT part, rec_key AS top_key, n AS top_pairs FROM (
             SELECT *, row_number() OVER (PARTITION BY part ORDER BY n DESC, rec_key) AS r
             FROM k WHERE rec_key IS NOT NULL) WHERE r = 1),
     p AS (SELECT range::INT AS part FROM range(16)),
     a AS (SELECT count(*) AS total FROM kv_records)
SELECT p.part, coalesce(s.pairs, 0)::BIGINT AS pairs,
       CASE WHEN a.total = 0 THEN 0.0 ELSE coalesce(s.pairs, 0) / a.total END::DOUBLE AS share,
       t.top_key, t.top_pairs::BIGINT AS top_pairs
FROM p CROSS JOIN a LEFT JOIN s ON p.part = s.part LEFT JOIN t ON p.part = t.part"""

IDENTITY_SORT_JOB_SQL = f"""
SELECT rec_key, rec_value, part,
       (dense_rank() OVER (PARTITION BY part ORDER BY rec_key NULLS FIRST))::BIGINT AS key_pos
FROM (SELECT rec_key, rec_value, {hash_part_sql('rec_key', 4)} AS part FROM kv_records)"""

TEXT_SINK_SQL = """
SELECT CASE WHEN rec_key IS NULL THEN rec_value::VARCHAR
            WHEN rec_value IS NULL THEN rec_key
            ELSE rec_key || chr(9) || rec_value::VARCHAR END AS line
FROM kv_records WHERE rec_key IS NOT NULL OR rec_value IS NOT NULL"""

FORMAT_SINK_SQL = """
SELECT rec_key, sum(rec_value)::BIGINT AS total FROM kv_records GROUP BY rec_key"""

FORMAT_SCAN_SQL = """
SELECT file_id, record_no, rec_key, rec_value FROM kv_records
WHERE rec_key IS NOT NULL
  AND file_id IN (SELECT file_id FROM input_files WHERE file_format = 'sequence')"""
