"""Data-quality reports over the catalogue, the delivered lines and the pair files.

Delivered rows may repeat (the same file position delivered twice), arrive
late, or name a file the catalogue does not know.  These reports find such
rows; jobs that must not see them quarantine them apart from their input.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvflow.functions.text import is_blank
from kvflow.functions.time import wall_from_micros, wall_micros
from kvflow.operators.joins import join_lookup
from kvflow.session import checkpoint_root, scratch_path
from kvflow.sinks.output import write_table
from kvflow.sources.catalog import sequence_files, text_files
from kvflow.sources.tables import load_table, table_path


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per file position: repeated deliveries of a line are copies."""
    return lines.dropDuplicates(["file_id", "offset"])


def dedup_lines(spark: SparkSession, base: str) -> DataFrame:
    """Delivered lines with repeated deliveries removed, one row per (file_id, offset)."""
    return distinct_lines(load_table(spark, base, "text_lines"))


def kv_quality_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogued pair file: rows, distinct records, repeats, and null/empty/negative counts."""
    kv = load_table(spark, base, "kv_records")
    records = kv.groupBy("file_id", "record_no").agg(
        F.count(F.lit(1)).alias("copies"), F.first("rec_key").alias("rec_key"),
        F.first("rec_value").alias("rec_value"))
    per_file = records.groupBy("file_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("rec_key").isNull()).alias("null_keys"),
        F.count_if(F.col("rec_key") == "").alias("empty_keys"),
        F.count_if(F.col("rec_value").isNull()).alias("null_values"),
        F.count_if(F.col("rec_value") < 0).alias("negative_values"))
    files = sequence_files(load_table(spark, base, "input_files")).select("file_id")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return files.join(per_file, "file_id", "left").select(
        "file_id", z("rows"), z("records"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("records"), F.lit(0))).cast("bigint")
        .alias("repeated_rows"),
        z("null_keys"), z("empty_keys"), z("null_values"), z("negative_values"))


def files_without_content(spark: SparkSession, base: str) -> DataFrame:
    """Catalogued files for which no line (text) or record (sequence) was delivered."""
    files = load_table(spark, base, "input_files")
    seen_text = load_table(spark, base, "text_lines").select("file_id").distinct()
    seen_seq = load_table(spark, base, "kv_records").select("file_id").distinct()
    empty_text = text_files(files).join(seen_text, "file_id", "left_anti")
    empty_seq = sequence_files(files).join(seen_seq, "file_id", "left_anti")
    return empty_text.unionByName(empty_seq).select("file_id", "path", "file_format")


def orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rows whose file or run is missing from its catalogue, per source table.

    The orphans are written to a quarantine folder per source, apart from
    the job input, and counted from there.
    """
    root = scratch_path(spark, "orphan_rows")
    files = load_table(spark, base, "input_files")
    checks = [
        ("text_lines", load_table(spark, base, "text_lines"),
         text_files(files).select("file_id").distinct(), "file_id"),
        ("kv_records", load_table(spark, base, "kv_records"),
         sequence_files(files).select("file_id").distinct(), "file_id"),
        ("task_counters", load_table(spark, base, "task_counters"),
         load_table(spark, base, "job_runs").select("run_id").distinct(), "run_id"),
    ]
    counts = []
    for source, rows, known, key in checks:
        orphans = join_lookup(rows, known, key, "left_anti")
        write_table(orphans, f"{root}/{source}", [table_path(base, source)])
        counts.append(spark.read.parquet(f"{root}/{source}").select(
            F.lit(source).alias("source"), F.lit(1).alias("_one")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    sources = spark.createDataFrame([(s,) for s, *_ in checks], "source string")
    per = out.groupBy("source").agg(F.count(F.lit(1)).alias("orphans"))
    return sources.join(per, "source", "left").select(
        "source", F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"))


def odd_whitespace_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines holding a vertical tab, no-break space or ideographic space, or ending in CR."""
    lines = distinct_lines(load_table(spark, base, "text_lines")).where(F.col("line").isNotNull())
    inner = F.col("line").rlike("[\\x{0B}\\x{A0}\\x{3000}]")
    cr = F.col("line").endswith("\r")
    return lines.where(inner | cr).select("file_id", "offset", inner.alias("has_inner_space"),
                                          cr.alias("ends_cr"))


def relisted_files(spark: SparkSession, base: str) -> DataFrame:
    """Paths listed under two or more file ids, with the ids in ascending order."""
    files = load_table(spark, base, "input_files")
    return (files.groupBy("path").agg(F.array_sort(F.collect_set("file_id")).alias("file_ids"))
                 .withColumn("n_ids", F.size("file_ids").cast("bigint"))
                 .where(F.col("n_ids") >= 2).select("path", "n_ids", "file_ids"))


def duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Exact line texts (not blank) found in two or more files."""
    lines = distinct_lines(load_table(spark, base, "text_lines").select("file_id", "offset", "line"))
    kept = lines.where(F.col("line").isNotNull() & ~is_blank("line"))
    return (kept.groupBy("line").agg(F.count_distinct("file_id").alias("files"),
                                     F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("files") >= 2))


_SLICE_SCHEMA = ("kind string, file_id bigint, offset bigint, _arr bigint, prev_arr bigint, pid int")


def _slice_lateness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One slice of lines sorted by (file, arrival, offset): answer what the slice can answer.

    For each line, the latest strictly earlier arrival of a line at a larger
    offset in the same file is looked up in a monotonic stack: each later
    line with an offset at least as large makes earlier ones useless, so
    offsets decrease from the bottom of the stack to the top and arrivals
    increase.  Lines arriving at the same instant are answered before any
    of them is pushed.  Output rows:

    * ``late`` - answered inside the slice (``prev_arr`` is the answer);
    * ``open`` - no candidate inside the slice; earlier slices may hold one;
    * ``stack`` - the stack left at the end of each file in the slice: the
      only lines of this slice that can answer lines of later slices.
    """
    import bisect
    from pyspark import TaskContext
    pid = TaskContext.get().partitionId()
    out = {"kind": [], "file_id": [], "offset": [], "_arr": [], "prev_arr": []}

    def emit(kind, f, o, a, p):
        out["kind"].append(kind)
        out["file_id"].append(f)
        out["offset"].append(o)
        out["_arr"].append(a)
        out["prev_arr"].append(p)

    def flush():
        n = len(out["kind"])
        batch = pa.RecordBatch.from_pydict({
            "kind": pa.array(out["kind"], pa.string()), "file_id": pa.array(out["file_id"], pa.int64()),
            "offset": pa.array(out["offset"], pa.int64()), "_arr": pa.array(out["_arr"], pa.int64()),
            "prev_arr": pa.array(out["prev_arr"], pa.int64()), "pid": pa.array([pid] * n, pa.int32())})
        for v in out.values():
            v.clear()
        return batch

    cur_file = None
    offs: list[int] = []      # negated offsets, ascending, for bisect
    arrs: list[int] = []
    pending: list[tuple[int, int]] = []
    pending_at = None

    def push_pending():
        for o, a in pending:
            while offs and -offs[-1] <= o:
                offs.pop()
                arrs.pop()
            offs.append(-o)
            arrs.append(a)
        pending.clear()

    def close_file():
        push_pending()
        for no, a in zip(offs, arrs):
            emit("stack", cur_file, -no, a, None)

    for b in batches:
        d = b.to_pydict()
        for f, o, a in zip(d["file_id"], d["offset"], d["_arr"]):
            if f != cur_file:
                if cur_file is not None:
                    close_file()
                cur_file, offs, arrs, pending, pending_at = f, [], [], [], None
            if a != pending_at:
                push_pending()
                pending_at = a
            # topmost stack entry with an offset larger than o
            i = bisect.bisect_left(offs, -o)
            if i > 0:
                emit("late", f, o, a, arrs[i - 1])
            else:
                emit("open", f, o, a, None)
            pending.append((o, a))
        if len(out["kind"]) >= 8192:
            yield flush()
    if cur_file is not None:
        close_file()
    yield flush()


def late_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines delivered after a line further on in the same file had already arrived."""
    lines = distinct_lines(load_table(spark, base, "text_lines").select("file_id", "offset", "arrived_at"))
    return late_line_report(lines)


def late_line_report(lines: DataFrame, slices: int | None = None) -> DataFrame:
    """(file_id, offset, arrived_at, lateness_seconds) for every late line of ``lines``.

    ``lines`` holds one row per (file_id, offset) with its arrived_at.
    lateness_seconds is the line's arrival minus the latest earlier arrival
    of a line at a larger offset.  The lines are range-partitioned by
    (file, arrival), so a large file is split over many tasks.  Each task
    answers what its own slice can (a monotonic stack, one pass); lines it
    cannot answer are late only if an earlier slice of their file holds a
    larger offset, which a small per-slice table of maximum offsets
    decides, and only those lines are joined to the earlier slices' stacks.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    keyed = lines.select("file_id", "offset", wall_micros("arrived_at").alias("_arr"))
    n = slices or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # equal (file, arrival) keys always land in one slice, so ties never straddle slices
    ordered = (keyed.repartitionByRange(n, "file_id", "_arr")
                    .sortWithinPartitions("file_id", "_arr", "offset"))
    parts = ordered.mapInArrow(_slice_lateness, _SLICE_SCHEMA).checkpoint(eager=True)
    local = parts.where(F.col("kind") == "late").select("file_id", "offset", "_arr", "prev_arr")
    stack = parts.where(F.col("kind") == "stack").select("file_id", "pid", "offset", "_arr")
    seg = stack.groupBy("file_id", "pid").agg(F.max("offset").alias("seg_max"))
    earlier = Window.partitionBy("file_id").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    prev_max = seg.select("file_id", "pid", F.max("seg_max").over(earlier).alias("prev_max"))
    maybe = (parts.where(F.col("kind") == "open").select("file_id", "pid", "offset", "_arr")
                  .join(prev_max, ["file_id", "pid"]).where(F.col("offset") < F.col("prev_max")))
    u, s = maybe.alias("u"), stack.alias("s")
    crossed = (u.join(s, (F.col("u.file_id") == F.col("s.file_id")) & (F.col("s.pid") < F.col("u.pid"))
                      & (F.col("s.offset") > F.col("u.offset")))
                .groupBy(F.col("u.file_id").alias("file_id"), F.col("u.offset").alias("offset"),
                         F.col("u._arr").alias("_arr"))
                .agg(F.max(F.col("s._arr")).alias("prev_arr")))
    late = local.unionByName(crossed)
    return late.select("file_id", "offset",
                       wall_from_micros("_arr").alias("arrived_at"),
                       ((F.col("_arr") - F.col("prev_arr")) / 1e6).alias("lateness_seconds"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BLANK_SQL = r"len(regexp_extract_all(line, '[^ \t\n\r\f]+')) = 0"

DEDUP_LINES_SQL = """
SELECT DISTINCT file_id, "offset", line, arrived_at FROM text_lines"""

KV_QUALITY_BY_FILE_SQL = """
WITH r AS (SELECT file_id, record_no, count(*) AS copies, any_value(rec_key) AS rec_key,
                  any_value(rec_value) AS rec_value
           FROM kv_records GROUP BY file_id, record_no),
     p AS (SELECT file_id, sum(copies) AS rows, count(*) AS records,
                  count(*) FILTER (WHERE rec_key IS NULL) AS null_keys,
                  count(*) FILTER (WHERE rec_key = '') AS empty_keys,
                  count(*) FILTER (WHERE rec_value IS NULL) AS null_values,
                  count(*) FILTER (WHERE rec_value < 0) AS negative_values
           FROM r GROUP BY file_id)
SELECT f.file_id, coalesce(rows, 0)::BIGINT AS rows, coalesce(records, 0)::BIGINT AS records,
       (coalesce(rows, 0) - coalesce(records, 0))::BIGINT AS repeated_rows,
       coalesce(null_keys, 0)::BIGINT AS null_keys, coalesce(empty_keys, 0)::BIGINT AS empty_keys,
       coalesce(null_values, 0)::BIGINT AS null_values, coalesce(negative_values, 0)::BIGINT AS negative_values
FROM input_files f LEFT JOIN p ON f.file_id = p.file_id
WHERE f.file_format = 'sequence'"""

FILES_WITHOUT_CONTENT_SQL = """
SELECT file_id, path, file_format FROM input_files f
WHERE (file_format = 'text' AND file_id NOT IN (SELECT file_id FROM text_lines))
   OR (file_format = 'sequence' AND file_id NOT IN (SELECT file_id FROM kv_records))"""

ORPHAN_ROWS_SQL = """
SELECT 'text_lines' AS source, count(*)::BIGINT AS orphans FROM text_lines
WHERE file_id NOT IN (SELECT file_id FROM input_files WHERE file_format = 'text')
UNION ALL
SELECT 'kv_records', count(*)::BIGINT FROM kv_records
WHERE file_id NOT IN (SELECT file_id FROM input_files WHERE file_format = 'sequence')
UNION ALL
SELECT 'task_counters', count(*)::BIGINT FROM task_counters
WHERE run_id NOT IN (SELECT run_id FROM job_runs)"""

ODD_WHITESPACE_LINES_SQL = """
SELECT file_id, "offset",
       regexp_matches(line, '[\\x{0B}\\x{A0}\\x{3000}]') AS has_inner_space,
       suffix(line, chr(13)) AS ends_cr
FROM (SELECT DISTINCT file_id, "offset", line FROM text_lines WHERE line IS NOT NULL)
WHERE regexp_matches(line, '[\\x{0B}\\x{A0}\\x{3000}]') OR suffix(line, chr(13))"""

RELISTED_FILES_SQL = """
SELECT path, count(DISTINCT file_id)::BIGINT AS n_ids, list_sort(list(DISTINCT file_id)) AS file_ids
FROM input_files GROUP BY path HAVING count(DISTINCT file_id) >= 2"""

DUPLICATE_LINES_SQL = f"""
SELECT line, count(DISTINCT file_id)::BIGINT AS files, count(*)::BIGINT AS occurrences
FROM (SELECT DISTINCT file_id, "offset", line FROM text_lines)
WHERE line IS NOT NULL AND NOT ({_BLANK_SQL})
GROUP BY line HAVING count(DISTINCT file_id) >= 2"""

LATE_LINES_SQL = """
WITH d AS (SELECT DISTINCT file_id, "offset", arrived_at FROM text_lines)
SELECT a.file_id, a."offset", a.arrived_at,
       (epoch_us(a.arrived_at) - epoch_us(max(b.arrived_at))) / 1e6 AS lateness_seconds
FROM d a JOIN d b ON a.file_id = b.file_id AND b."offset" > a."offset" AND b.arrived_at < a.arrived_at
GROUP BY a.file_id, a."offset", a.arrived_at"""
