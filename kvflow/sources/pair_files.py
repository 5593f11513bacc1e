"""Binary key/value files (Hadoop SequenceFile) of text keys and long values.

PySpark hands Python ints to Hadoop as ``IntWritable`` or ``LongWritable``
depending on their size, so a file declared with long values cannot hold
small ones.  Keys and values are therefore stored as ``Text``; the value is
its decimal form.  Null is kept exactly: a key is stored with a one-letter
tag (``k`` + key for a present key, ``n`` for null) and a null value is the
empty string.  The file is block-compressed by default and any Hadoop
output setting passed in ``options`` reaches the writer.
"""

from __future__ import annotations

import struct
import zlib
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SEQ_OUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_TEXT = "org.apache.hadoop.io.Text"

DEFAULT_WRITE_OPTIONS = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.DefaultCodec",
}


def _encode(row):
    key, value = row[0], row[1]
    return ("n" if key is None else "k" + key, "" if value is None else str(int(value)))


def _decode(kv):
    key, value = kv
    return (None if key == "n" else key[1:], None if value == "" else int(value))


def write_pair_file(df: DataFrame, path: str, key: str, value: str,
                    options: dict[str, str] | None = None) -> None:
    """Write ``(key string, value bigint)`` rows as a compressed SequenceFile.

    The folder must not exist yet: the writer refuses to replace output.
    """
    conf = dict(DEFAULT_WRITE_OPTIONS)
    conf.update(options or {})
    (df.select(key, value).rdd.map(_encode)
       .saveAsNewAPIHadoopFile(path, _SEQ_OUT, keyClass=_TEXT, valueClass=_TEXT, conf=conf))


def read_pair_file(spark: SparkSession, path: str, key: str = "key", value: str = "value",
                   tagged: bool = False) -> DataFrame:
    """A SequenceFile of text keys and 32- or 64-bit integers, or numbers as text, as typed rows.

    ``tagged`` reads the form that :func:`write_pair_file` writes, which can hold nulls.
    """
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.LongType())])
    if tagged:
        rdd = spark.sparkContext.sequenceFile(path, _TEXT, _TEXT).map(_decode)
    else:
        rdd = spark.sparkContext.sequenceFile(path).map(lambda kv: (kv[0], int(kv[1])))
    return spark.createDataFrame(rdd, schema)


PARSED_PAIRS = "file_id bigint, record_no bigint, rec_key string, rec_value bigint, reason string"
_INTEGERS = {"org.apache.hadoop.io.LongWritable": ">q", "org.apache.hadoop.io.IntWritable": ">i"}
# codecs whose data starts with a zlib or gzip header
_ZLIB_CODECS = ("org.apache.hadoop.io.compress.DefaultCodec", "org.apache.hadoop.io.compress.GzipCodec",
                "org.apache.hadoop.io.compress.DeflateCodec")


class UnusablePairFile(ValueError):
    """Why a pair file cannot be read to its end as text keys with integer values."""


class _Bytes:
    """A cursor over bytes that refuses to read past their end."""

    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def take(self, n: int) -> bytes:
        if n < 0 or self.at + n > len(self.data):
            raise UnusablePairFile("broken off or damaged")
        self.at += n
        return self.data[self.at - n:self.at]

    def number(self) -> int:
        return int.from_bytes(self.take(4), "big", signed=True)

    def varint(self) -> int:
        """A Hadoop variable-length integer: one byte from -112 to 127, else sign and size, then the bytes."""
        first = int.from_bytes(self.take(1), "big", signed=True)
        if first >= -112:
            return first
        size, negative = (-120 - first, True) if first < -120 else (-112 - first, False)
        value = int.from_bytes(self.take(size), "big")
        return ~value if negative else value

    def text(self) -> str:
        return self.take(self.varint()).decode("utf-8", "replace")

    def done(self) -> bool:
        return self.at == len(self.data)


def _inflate(data: bytes) -> bytes:
    stream = zlib.decompressobj(47)  # zlib or gzip, by its header
    try:
        out = stream.decompress(data)
    except zlib.error:
        raise UnusablePairFile("broken off or damaged") from None
    if not stream.eof:
        raise UnusablePairFile("broken off or damaged")
    return out


def parse_pair_file(content: bytes) -> tuple[list[str], list[int]]:
    """Keys and values of one SequenceFile (version 6) of text keys and 32- or 64-bit integers."""
    src = _Bytes(content)
    if src.take(4) != b"SEQ\x06":
        raise UnusablePairFile("not a pair file of version 6")
    key_type, value_type = src.text(), src.text()
    if key_type != _TEXT or value_type not in _INTEGERS:
        raise UnusablePairFile(f"holds {key_type} and {value_type}")
    compressed, in_blocks = src.take(1) != b"\0", src.take(1) != b"\0"
    if compressed and (codec := src.text()) not in _ZLIB_CODECS:
        raise UnusablePairFile(f"compressed by {codec}")
    for _ in range(2 * src.number()):  # names and values of the file's metadata
        src.text()
    sync = src.take(16)
    layout = struct.Struct(_INTEGERS[value_type])
    keys: list[str] = []
    values: list[int] = []

    def add(key: bytes, value: bytes) -> None:
        text = _Bytes(key)
        keys.append(text.text())
        if not text.done() or len(value) != layout.size:
            raise UnusablePairFile("broken off or damaged")
        values.append(layout.unpack(value)[0])

    while not src.done():
        length = src.number()
        if length == -1:
            if src.take(16) != sync:
                raise UnusablePairFile("broken off or damaged")
            if in_blocks:
                count = src.varint()
                key_sizes, key_data, value_sizes, value_data = (_Bytes(_inflate(src.take(src.varint()))) for _ in range(4))
                for _ in range(count):
                    add(key_data.take(key_sizes.varint()), value_data.take(value_sizes.varint()))
        elif in_blocks:
            raise UnusablePairFile("broken off or damaged")
        else:
            key_length = src.number()
            key, value = src.take(key_length), src.take(length - key_length)
            add(key, _inflate(value) if compressed else value)
    return keys, values


def parse_pair_files(files: DataFrame) -> DataFrame:
    """Pairs of whole pair files given as rows (file_id, content), or one row with the reason a file is unusable.

    An unusable file gives none of its pairs and does not stop the others.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file_id", "record_no", "rec_key", "rec_value", "reason"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for file_id, content in zip(batch.column("file_id"), batch.column("content")):
                file_id = file_id.as_py()
                try:
                    keys, values = parse_pair_file(content.as_py() or b"")
                except UnusablePairFile as e:
                    row = [[file_id], [None], [None], [None], [str(e)]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types)], names=names)
                    continue
                for i in range(0, len(keys), 10_000):
                    n = len(keys[i:i + 10_000])
                    cols = [[file_id] * n, range(i, i + n), keys[i:i + n], values[i:i + n], [None] * n]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], names=names)

    return files.select("file_id", "content").mapInArrow(parse, PARSED_PAIRS)
