"""Text files with offsets, pair files, and the guarded writers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kvflow.plans.wordcount import count_words, run_word_count
from kvflow.functions import format_record, hash_partition_of
from kvflow.sinks import UnsafeOutputError, check_output_path, write_partition_files, write_table, write_text_lines
from kvflow.sources import read_lines_with_offsets, read_pair_file, read_text_files, write_pair_file

GOLDEN_LINES = ["the cat the", "", "  The\tcat. a a!\fa", "x,y é"]
GOLDEN_OUTPUT = "The,1\na,2\na!,1\ncat,1\ncat.,1\nthe,2\nx,y,1\né,1\n"


def _dir():
    return tempfile.mkdtemp(prefix="kvflow-t-")


def _read_dir_text(path):
    names = sorted(n for n in os.listdir(path) if n.startswith("part-"))
    return {n: open(os.path.join(path, n), encoding="utf-8").read() for n in names}


def test_offsets_and_line_ends(spark):
    d = _dir()
    p = os.path.join(d, "f.txt")
    with open(p, "wb") as fh:
        fh.write("a b\r\né\n\nc\rd".encode("utf-8"))
    got = [(r.offset, r.line) for r in read_lines_with_offsets(spark, p).orderBy("offset").collect()]
    assert got == [(0, "a b"), (5, "é"), (8, ""), (9, "c"), (11, "d")]


def test_bom_and_invalid_byte(spark):
    d = _dir()
    p = os.path.join(d, "g.txt")
    with open(p, "wb") as fh:
        fh.write(b"\xef\xbb\xbfa \xff\n")
    got = [r.line for r in read_lines_with_offsets(spark, p).collect()]
    assert got == ["a �"]


def test_repeated_path_is_read_twice(spark):
    d = _dir()
    p = os.path.join(d, "h.txt")
    with open(p, "w") as fh:
        fh.write("1\n2\n3\n4\n5\n")
    assert read_text_files(spark, [p, p]).count() == 10
    assert read_lines_with_offsets(spark, [p, p]).count() == 10


def test_golden_word_count_file(spark):
    d = _dir()
    src = os.path.join(d, "in")
    out = os.path.join(d, "out")
    lines = spark.createDataFrame([(x,) for x in GOLDEN_LINES], "line string")
    totals = run_word_count(lines, out, [src])
    files = _read_dir_text(out)
    assert len(files) == 1
    assert list(files.values())[0] == GOLDEN_OUTPUT
    assert totals["LINES"] == 4 and totals["BLANK_LINES"] == 1 and totals["TOKENS"] == 10


def test_rerun_replaces_output(spark):
    d = _dir()
    out = os.path.join(d, "out")
    run_word_count(spark.createDataFrame([("zzz",)], "line string"), out, [])
    run_word_count(spark.createDataFrame([(x,) for x in GOLDEN_LINES], "line string"), out, [])
    assert list(_read_dir_text(out).values()) == [GOLDEN_OUTPUT]


def test_partition_files_include_empty_reducer(spark):
    d = _dir()
    out = os.path.join(d, "parts")
    counts = count_words(spark.createDataFrame([(x,) for x in GOLDEN_LINES], "line string"))
    lines = counts.select(format_record("word", "cnt").alias("line"), "word",
                          hash_partition_of("word", 3).alias("part"))
    write_partition_files(spark, lines, out, "part", 3, [F.col("word")])
    files = _read_dir_text(out)
    by_part = {int(n[5:10]): text for n, text in files.items()}
    assert by_part == {0: "", 1: "cat,1\nthe,2\nx,y,1\n", 2: "The,1\na,2\na!,1\ncat.,1\né,1\n"}


def test_output_overlapping_input_is_refused_and_input_kept(spark):
    d = _dir()
    inp = os.path.join(d, "input")
    write_table(spark.range(5), inp)
    for bad in [inp, inp + "/", os.path.join(inp, "sub"), d]:
        with pytest.raises(UnsafeOutputError):
            check_output_path(bad, [inp])
        with pytest.raises(UnsafeOutputError):
            write_table(spark.range(1), bad, [inp])
    assert spark.read.parquet(inp).count() == 5
    check_output_path(os.path.join(d, "elsewhere"), [inp])


def test_text_sink_nulls(spark):
    d = _dir()
    out = os.path.join(d, "kv")
    from kvflow.functions import tab_separated
    df = spark.createDataFrame([("k", None), ("k", 1), (None, 2), (None, None)], "k string, v bigint")
    write_text_lines(df.coalesce(1).select(tab_separated("k", "v").alias("l")), out)
    assert "".join(_read_dir_text(out).values()) == "k\nk\t1\n2\n"


def test_pair_file_round_trip_keeps_nulls_and_wide_values(spark):
    d = _dir()
    out = os.path.join(d, "seq")
    rows = [("a", 1), ("b", 2 ** 40), ("", -5), (None, 7), ("c", None), (None, None), ("x,y\tz", 0)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    write_pair_file(df, out, "k", "v")
    assert any(n.startswith("part-") for n in os.listdir(out))
    back = read_pair_file(spark, out, "k", "v", tagged=True).collect()
    assert sorted(back, key=repr) == sorted([tuple(r) for r in rows], key=repr)


def test_pair_file_is_block_compressed(spark):
    d = _dir()
    out = os.path.join(d, "seq")
    write_pair_file(spark.createDataFrame([("k", 1)] * 100, "k string, v bigint").coalesce(1), out, "k", "v")
    part = [n for n in os.listdir(out) if n.startswith("part-")][0]
    head = open(os.path.join(out, part), "rb").read(200)
    assert head[:3] == b"SEQ"
    assert b"DefaultCodec" in head
