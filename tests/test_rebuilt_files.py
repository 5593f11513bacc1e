"""Stored blocks, pair files of other programs, missing ranges and word ranks against brute force."""

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvflow.plans import keywords, line_files, monitoring, pair_jobs
from kvflow.session import setting
from kvflow.sources.pair_files import UnusablePairFile, parse_pair_file, read_pair_file
from kvflow.sources.tables import SCHEMAS, load_table


def save(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def split_lines(data):
    out, at = [], 0
    for ending in re.finditer(rb"\r\n|\r|\n", data):
        out.append((at, data[at:ending.start()].decode("utf-8", "replace")))
        at = ending.end()
    return out + ([(at, data[at:].decode("utf-8", "replace"))] if at < len(data) else [])


@pytest.mark.parametrize("slice_bits", [0, 1, 12])
@pytest.mark.parametrize("cut", [1, 2, 5, 100])
def test_stored_lines_do_not_depend_on_blocks(spark, monkeypatch, slice_bits, cut):
    monkeypatch.setattr(line_files, "BLOCK_SLICE_BITS", slice_bits)
    # text made up for the test, with all line endings, blank lines, a cut character and bad bytes
    files = {1: "é\r\n\r\r\n\nlong line\rend".encode() + b"\xe2\x82", 2: b"", 3: b"\n", 4: b"a\r", 5: b"\xff\xf0\x9f\x98z\n"}
    blocks = [(f, 3 * i, data[i:i + cut]) for f, data in files.items() for i in range(0, max(1, len(data)), cut)]
    df = spark.createDataFrame(blocks + blocks[:3], SCHEMAS["text_blocks"])
    expected = sorted((f, at, line) for f, data in files.items() for at, line in split_lines(data))
    assert sorted(map(tuple, line_files.stored_lines(df).collect())) == expected


def test_ranges_to_reread(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_files, "SLICE_BITS", 2)
    at = dt.datetime(2026, 9, 1)
    lines = {1: [(0, "abc"), (4, None), (9, None), (12, "x")],  # one range over two null lines
             2: [(0, "a long line"), (3, None), (12, None)],     # a null line inside a readable one; an open end
             3: [(5, "é")], 4: [(0, "a"), (2, "b")]}
    base = save(spark, tmp_path, "text_lines", [(f, o, t, at) for f, rows in lines.items() for o, t in rows] * 2)
    got = sorted(map(tuple, line_files.ranges_to_reread(spark, base).collect()))
    assert got == [(1, 4, 12, 2), (2, 12, None, 1), (3, 0, 5, 0)]


def test_restored_files_hold_their_lines_in_order(spark, sf_small, tmp_path):
    rows = line_files.restore_text_files(spark, sf_small, str(tmp_path / "out")).collect()
    by_file = {}
    for r in sorted(rows, key=lambda r: (r.file_id, r.line_no)):
        by_file.setdefault(r.file_id, []).append((r.line or "") + "\n")
    for file_id, lines in by_file.items():
        (only,) = (tmp_path / "out" / f"file_id={file_id}").glob("part-*")
        assert only.read_bytes().decode() == "".join(lines)


def test_imported_pairs_equal_those_that_spark_reads(spark, sf_small, tmp_path):
    got = {}
    for r in pair_jobs.pair_file_import(spark, sf_small, str(tmp_path / "unusable")).orderBy("file_id", "record_no").collect():
        got.setdefault(r.file_id, []).append((r.rec_key, r.rec_value))
    unusable = {r.file_id: r.reason for r in spark.read.parquet(str(tmp_path / "unusable")).collect()}
    files = load_table(spark, sf_small, "pair_files").collect()
    assert {f.file_id for f in files} == set(got) | set(unusable) and not set(got) & set(unusable)
    for f in files:
        if f.file_id in got:
            path = tmp_path / f"{f.file_id}.seq"
            path.write_bytes(f.content)
            assert sorted(map(tuple, read_pair_file(spark, str(path)).collect())) == sorted(got[f.file_id])
            with pytest.raises(UnusablePairFile):
                parse_pair_file(bytes(f.content[:-3]))


def test_word_ranks_solve_their_equation(spark):
    lines = spark.createDataFrame([("a b a c",), ("c c d",), ("e f",), ("a b",), ("x",), (None,)], "line string")
    links = keywords.word_links(lines)
    ranks = {r.word: r.rank for r in keywords.rank_words(links).collect()}
    names = sorted(ranks)
    assert names == list("abcdef")
    weights = np.zeros((6, 6))
    for link in links.collect():
        weights[names.index(link.a), names.index(link.b)] = link.weight
    assert weights[0, 1] == 3 and weights[2, 2] == 0
    expected = np.linalg.solve(np.eye(6) - 0.85 * weights / weights.sum(axis=0), np.full(6, 0.15 / 6))
    assert np.allclose([ranks[n] for n in names], expected, rtol=1e-4)
    assert keywords.rank_words(links.limit(0)).count() == 0


def test_word_links_stay_in_place_while_words_are_ranked(spark, capsys):
    lines = spark.createDataFrame([("a b a c",), ("c c d",), ("a b",)], "line string")
    placed = keywords.links_in_place(keywords.word_links(lines), 0, 3)
    values = placed.select("b").distinct().withColumn("value", F.lit(2.0)).checkpoint()
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        sums = keywords.sums_around(placed, values)
        capsys.readouterr()
        sums.explain()
        assert capsys.readouterr().out.count("Exchange") == 2  # the words' values and the sums, not the links
        assert sorted(r.around for r in sums.collect()) == [2.0, 4.0, 6.0, 8.0]


def test_error_bursts(spark, tmp_path):
    at = dt.datetime(2026, 9, 1)
    # log lines made up for the test
    texts = ["2026-09-01T10:00:00Z ERROR worker-1 a", " 2026-09-01T11:00:00Z\terror worker-1", "2026-09-01T12:00:01Z Error worker-1 b",
             "2026-02-30T10:00:00Z ERROR worker-1", "2026-09-01T10:00:00Z ERROR worker-1x", "2026-09-01T10:00:00Z WARN worker-1", None]
    base = save(spark, tmp_path, "text_lines", [(1, i, t, at) for i, t in enumerate(texts)] * 2)
    got = sorted(map(tuple, monitoring.worker_error_bursts(spark, base).collect()))
    hour = lambda h, s=0: dt.datetime(2026, 9, 1, h, 0, s)
    assert got == [("worker-1", hour(10), hour(11), 2), ("worker-1", hour(12, 1), hour(12, 1), 1)]


def test_daily_peak_load(spark, tmp_path):
    day = lambda d, h=0: dt.datetime(2026, 9, d, h)
    runs = [(1, day(1, 10), day(3, 1), 5), (2, day(1, 12), day(1, 13), 4), (3, day(1, 13), day(1, 14), 4),
            (4, day(5), None, 9), (5, day(6, 3), day(6, 3), 9)]
    base = save(spark, tmp_path, "job_runs", [(i, 1, 1, "SUCCEEDED", a, b, 1, n) for i, a, b, n in runs])
    got = sorted(map(tuple, monitoring.daily_peak_load(spark, base).collect()))
    assert got == [(day(1).date(), 9, day(1, 12), 2), (day(2).date(), 5, day(2), 1), (day(3).date(), 5, day(3), 1)]
