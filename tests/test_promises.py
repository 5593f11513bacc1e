"""What jobs promise about their inputs and outputs, with expected values written by hand."""

import os
import tempfile

import pytest
from pyspark.sql import Row

from kvflow.operators.graph import connected_components
from kvflow.operators.partitioning import weighted_range_parts
from kvflow.plans import incremental, jobspecs, pairs, runs, similarity, wordcount
from kvflow.sinks.output import UnsafeOutputError, check_output_path, write_table
from kvflow.sources import read_pair_file
from kvflow.sources.tables import SCHEMAS
from kvflow.streaming import jobs as streams


def fresh(name: str = "t") -> str:
    return os.path.join(tempfile.mkdtemp(prefix="kvflow-test-"), name)


def lines_table(spark, texts):
    rows = [(1, i, t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMAS["text_lines"])


@pytest.mark.parametrize("spelling", ["{d}//in", "{d}/./in", "{d}/x/../in", "file:{d}/in", "file://{d}/in/", "{d}/in/part", "{d}"])
def test_an_output_that_is_an_input_is_refused_however_it_is_spelled(spark, spelling):
    base = fresh("in")
    spark.range(3).write.parquet(base)
    with pytest.raises(UnsafeOutputError):
        write_table(spark.range(1), spelling.format(d=os.path.dirname(base)), [base])
    assert spark.read.parquet(base).count() == 3
    check_output_path(base + "put", [base])


def test_a_partitioned_overwrite_leaves_no_old_partition(spark):
    out = fresh()
    for day in (1, 2):
        write_table(spark.createDataFrame([(day, "x")], "day int, v string"), out, partition_by=["day"])
    assert [r.day for r in spark.read.parquet(out).collect()] == [2]


def test_components_of_a_path_in_unlucky_order(spark):
    path = [*range(1, 141), 0]
    edges = spark.createDataFrame([*zip(path, path[1:]), (500, 500), (600, 601)], "src bigint, dst bigint")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(path, 0), 500: 500, 600: 600, 601: 600}


def test_words_with_unusual_line_ends_and_commas_are_counted(spark):
    base = fresh()
    texts = ["a\u2028b c", "a\u2028b", "x\u0085y,z", "\u2029 1,2,3"]
    lines_table(spark, texts).write.parquet(f"{base}/text_lines.parquet")
    want = {"a\u2028b": 2, "c": 1, "x\u0085y,z": 1, "\u2029": 1, "1,2,3": 1}
    assert {r.word: r.cnt for r in wordcount.word_count(spark, base).collect()} == want
    assert {r.word: r.cnt for r in wordcount.word_count_partitioned(spark, base).collect()} == want


def test_range_parts_hold_at_most_twice_the_average(spark):
    weights = [60, 64, 240] + [2] * 318
    counts = spark.createDataFrame([(f"k{i:04d}", w) for i, w in enumerate(weights)], "k string, w bigint")
    rows = sorted(weighted_range_parts(counts, "k", "w", 8).collect())
    sizes = [sum(r.w for r in rows if r.part == p) for p in range(8)]
    assert max(sizes) <= 2 * sum(weights) / 8 and sum(sizes) == 1000
    assert [r.part for r in rows] == sorted(r.part for r in rows)


def test_a_job_of_only_null_keys_keeps_them_all(spark):
    base = fresh()
    spark.createDataFrame([(1, i, None, i) for i in range(25_000)] + [(1, 0, "a", 1)], SCHEMAS["kv_records"]).write.parquet(
        f"{base}/kv_records.parquet")
    got = pairs.identity_sort_job(spark, base)
    assert got.where("rec_key is null and part = 0 and key_pos = 1").count() == 25_000 and got.count() == 25_001


@pytest.mark.parametrize("stop", ["parquet", "publish_manifest"])
def test_a_merge_that_stops_half_way_counts_once_when_repeated(spark, monkeypatch, stop):
    table = fresh()
    merge = lambda texts, name: incremental.merge_word_counts(spark, table, lines_table(spark, texts), name)
    merge(["a b"], "first")
    with monkeypatch.context() as m:
        def fail(*_, **__):
            raise InterruptedError
        if stop == "publish_manifest":
            m.setattr(incremental, stop, fail)
        else:
            m.setattr("pyspark.sql.readwriter.DataFrameWriter.parquet", fail)
        with pytest.raises(InterruptedError):
            merge(["b c"], "second")
    assert merge(["b c"], "second") and not merge(["b c"], "second")
    assert {r.word: r.cnt for r in incremental.read_word_counts(spark, table).collect()} == {"a": 1, "b": 2, "c": 1}


def test_every_valid_job_replaces_its_output_with_one_file_per_reducer(spark, sf_small):
    root = fresh()
    jobs = jobspecs.runnable_word_count_jobs(spark.read.parquet(f"{sf_small}/job_specs.parquet")).collect()
    stale = os.path.join(root, jobs[0].output_path.strip("/"), "stale")
    os.makedirs(stale)
    jobspecs.job_spec_word_counts(spark, sf_small, root)
    assert not os.path.exists(stale)
    for job in jobs:
        files = [f for f in os.listdir(os.path.join(root, job.output_path.strip("/"))) if f.startswith("part-")]
        assert job.reducers == 0 or len(files) == job.reducers, job


def test_files_of_other_programs_keep_their_keys(spark):
    out = fresh()
    spark.sparkContext.parallelize([("status", 7), ("", -1)], 1).saveAsSequenceFile(out)
    assert sorted(read_pair_file(spark, out).collect()) == [Row(key="", value=-1), Row(key="status", value=7)]


def test_lines_count_however_late_they_arrive(spark):
    source = fresh()
    for n, (file_id, day) in enumerate([(7, 10), (7, 11), (8, 7), (7, 7), (7, 12)]):
        row = spark.sql(f"select {file_id}L file_id, {n}L offset, 'x' line, timestamp_ntz'2026-09-{day:02d} 00:00:00' arrived_at")
        row.coalesce(1).write.parquet(f"{source}/{n}")
    got = streams.streaming_file_progress(spark, source + "/*", fresh(), fresh(), files_per_batch=1).collect()
    assert {r.file_id: (r.lines, r.first_arrival.day, r.last_arrival.day) for r in got} == {7: (4, 7, 12), 8: (1, 7, 7)}


def test_reports_per_defined_job_leave_other_jobs_out(spark):
    base = fresh()
    tables = {
        "job_specs": [(1, "defined", "tokenize", [], "/out", 1, False, None, [], None)],
        "job_runs": [(10, 1, 1, "SUCCEEDED ", None, None, 1, 1), (20, 2, 1, "SUCCEEDED", None, None, 1, 1)],
        "task_counters": [(run, "m_000000", attempt, attempt == 1, "app", "ROWS", 5, None) for run in (10, 20) for attempt in (0, 1)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    assert [tuple(r) for r in runs.counter_totals_by_job(spark, base).collect()] == [(1, "app", "rows", 5, 1)]
    assert [tuple(r) for r in runs.task_retry_rate_by_job(spark, base).collect()] == [(1, 1, 1, 1.0)]


def test_every_pair_of_equal_and_similar_files_is_reported(spark):
    words = [f"w{i}" for i in range(20)]
    files = {1: words[:19], 5: words, 3: words, 4: words[::-1], 2: words[:19], 9: ["other"]}
    sets = spark.createDataFrame([(f, w) for f, own in files.items() for w in own], "file_id bigint, word string")
    got = {(r.file_a, r.file_b): r.jaccard for r in similarity.near_duplicate_pairs(sets).collect()}
    equal = {(1, 2), (3, 4), (3, 5), (4, 5)}
    assert got == {(a, b): 1.0 if (a, b) in equal else 0.95 for a in range(1, 6) for b in range(a + 1, 6)}
