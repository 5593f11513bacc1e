"""Row expressions: tokenizer, text hash, key order, record formats."""

from pyspark.sql import functions as F

from kvflow.functions import (
    format_record, hash_partition_of, long_hash, parse_record, remainder, tab_separated, text_hash, tokens,
)
from kvflow.functions.hashing import text_hash_partitioner
from kvflow.plans.wordcount import python_tokens


def _signed(h):
    return h - (1 << 32) if h >= (1 << 31) else h


def test_five_delimiters_split_tokens(spark):
    df = spark.createDataFrame([("  a\tb\fc\r\nd ",), ("",), (None,), ("x  y",)], "line string")
    got = [r.t for r in df.select(tokens("line").alias("t")).collect()]
    assert got == [["a", "b", "c", "d"], [], None, ["x", "y"]]


def test_vertical_tab_nbsp_ideographic_space_stay_in_tokens(spark):
    lines = ["a\x0bb", "a\xa0b", "a　b"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.t for r in df.select(tokens("line").alias("t")).collect()]
    assert got == [[x] for x in lines]
    assert [python_tokens(x) for x in lines] == [[x] for x in lines]


def test_text_hash_values(spark):
    words = ["", "a", "the", "é", "hello"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [_signed(r.h) for r in df.select(text_hash("w").alias("h")).collect()]
    assert got == [1, 128, 144592, -1017, 127791473]


def test_long_hash_low_32_bits(spark):
    df = spark.createDataFrame([(7,), (-1,), (2 ** 32 + 5,)], "k bigint")
    got = [_signed(r.h) for r in df.select(long_hash("k").alias("h")).collect()]
    assert got == [7, -1, 5]


def test_python_partitioner_agrees_with_column_expression(spark):
    words = ["The", "a", "a!", "cat", "cat.", "the", "x,y", "é", "", None, "日本", "😀"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.p for r in df.select("w", hash_partition_of("w", 3).alias("p")).collect()}
    assert got == {w: text_hash_partitioner(w, 3) for w in words}
    assert [got[w] for w in ["The", "a", "a!", "cat", "cat.", "the", "x,y", "é"]] == [2, 2, 2, 1, 2, 1, 1, 2]
    assert got[None] == 0


def test_key_order_is_unsigned_utf8_bytes(spark):
    keys = ["10", "9", "B", "a", "a!", "é", "～", "\U0001f600"]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string")
    assert [r.k for r in df.orderBy("k").collect()] == keys


def test_remainder_keeps_dividend_sign(spark):
    df = spark.createDataFrame([(-7,), (7,), (None,), (-10,)], "v bigint")
    assert [r.m for r in df.select(remainder("v", 10).alias("m")).collect()] == [-7, 7, None, 0]


def test_record_format_and_parse_at_last_comma(spark):
    df = spark.createDataFrame([("x,y", 3), ("a", 12)], "w string, c bigint")
    out = df.select(format_record("w", "c").alias("line"))
    w, c = parse_record(F.col("line"))
    got = out.select("line", w.alias("w"), c.alias("c")).collect()
    assert [(r.line, r.w, r.c) for r in got] == [("x,y,3", "x,y", 3), ("a,12", "a", 12)]


def test_tab_separated_drops_null_side(spark):
    df = spark.createDataFrame([("k", None), ("k", 1), (None, 2), (None, None), ("", 5)], "k string, v bigint")
    got = [r.l for r in df.select(tab_separated("k", "v").alias("l")).collect()]
    assert got == ["k", "k\t1", "2", None, "\t5"]
