"""Near duplicates by SimHash fingerprints and bit-sliced comparison.

A document's fingerprint has a bit set where more than half of the hashes
of its word shingles have it set.  Documents whose fingerprints differ in
at most ``max_bits`` bits are linked, directly or through others.

Fingerprints within r bits of each other agree on at least two of r + 2
blocks of bits, so every link lies inside a bucket of fingerprints that
agree on some pair of blocks; nothing is missed.  Inside a bucket the
fingerprints are stored as vertical bit planes, 64 of them to a machine
word.  A carry-save counter per lane adds up the differing bits of 64
fingerprints at once, plane by plane, and a row of lanes is abandoned once
all of them exceed the radius.  A bucket too large for one task is cut
into pieces that are compared pair by pair in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.llm.common import Scratch, read_table
from kvflow.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
PIECE = 4096  # fingerprints of one bucket that a task compares with each other
HASH_SEED = 42

# byte value -> its eight bits as the eight bytes of a word, so that one addition counts eight bits
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _shingle_hashes(text: str, words: int) -> list[int]:
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return []
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    return [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
            for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)]


def fingerprint(hashes: list[int]) -> int:
    """The bits set in more than half of the 64-bit ``hashes``; 0 if there are none."""
    if not hashes:
        return 0
    h = np.array(hashes, dtype=np.uint64).view(np.uint8).reshape(-1, 8)
    cuts = np.arange(0, len(h), 255)  # a byte counts up to 255
    counts = [np.add.reduceat(_SPREAD[h[:, k]], cuts).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
              for k in range(8)]
    bits = np.concatenate(counts) * 2 > len(h)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp bigint) of every row; words are runs of other than ASCII white space, A-Z in lower case.

    Texts of fewer than ``words`` words have one shingle, their whole sequence; null and blank texts
    have the fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(_shingle_hashes(t.as_py() or "", words)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=["id", "fp"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fp bigint")


def close_pairs(members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i > j, of the ``members`` that differ in at most ``radius`` bits."""
    m = len(members)
    bits = np.unpackbits(members.astype("<i8").view(np.uint8).reshape(m, 8), axis=1, bitorder="little").T
    bits = bits[bits.any(axis=1) & ~bits.all(axis=1)]  # planes on which all agree add nothing
    lanes = -(-m // 64) * 64
    padded = np.zeros((len(bits), lanes), np.uint8)
    padded[:, :m] = bits
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    flip = bits.astype(np.uint64) * np.uint64(0xFFFFFFFFFFFFFFFF)
    depth = (radius + 1).bit_length()
    found = []
    for at in range(0, m, 1024):
        rows = np.arange(at, min(at + 1024, m))
        allowed = np.arange(lanes) < rows[:, None]
        over = ~np.packbits(allowed, axis=1, bitorder="little").view("<u8")
        counter = [np.zeros_like(over) for _ in range(depth)]
        for k, plane in enumerate(planes):
            carry = plane ^ flip[k, rows][:, None]
            for c in counter:
                c ^= carry
                carry = carry & ~c
            full = np.full_like(over, 0xFFFFFFFFFFFFFFFF)
            for i, c in enumerate(counter):
                full &= c if (radius + 1) >> i & 1 else ~c
            over |= full
            if k % 8 == 7:
                alive = (over != 0xFFFFFFFFFFFFFFFF).any(axis=1)
                if not alive.all():
                    rows, over, counter = rows[alive], over[alive], [c[alive] for c in counter]
                    if not len(rows):
                        break
        if len(rows):
            i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little"))
            found.append((rows[i], j))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _star_edges(members: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one edge per member that connect the same members as the pairs (i, j)."""
    label = np.arange(len(members))
    while True:
        low = label.copy()
        np.minimum.at(low, i, label[j])
        np.minimum.at(low, j, label[i])
        low = low[low]
        if (low == label).all():
            break
        label = low
    linked = np.flatnonzero(label != np.arange(len(members)))
    return members[linked], members[label[linked]]


def link_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) fingerprints that connect exactly what links of at most ``max_bits`` bits connect.

    ``fps`` holds distinct fingerprints in a column ``fp``.
    """
    blocks = max_bits + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << cuts[k + 1]) - (1 << cuts[k])) for k in range(blocks)]
    keys = []
    for n, (a, b) in enumerate(combinations(range(blocks), 2)):
        mask = masks[a] | masks[b]
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(n).alias("pair"), F.col("fp").bitwiseAND(F.lit(signed)).alias("bits")))
    buckets = fps.select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.pair", "key.bits")
    sizes = (buckets.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select("pair", "bits", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces")))
    piece = F.pmod(F.xxhash64("fp"), F.col("pieces")).cast("int")
    pieces = buckets.join(sizes, ["pair", "bits"]).withColumn("piece", piece).select(
        "fp", "pair", "bits", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("pieces") - 1),
            lambda other: F.struct(F.least("piece", other).alias("a"), F.greatest("piece", other).alias("b")))).alias("c"))
    groups = (pieces.select("fp", "pair", "bits", "c.a", "c.b").repartition("pair", "bits", "a", "b")
                    .groupBy("pair", "bits", "a", "b").agg(F.collect_list("fp").alias("fps")).select("fps"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            column = batch.column(0)
            values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
            for k in range(len(column)):
                members = values[offsets[k]:offsets[k + 1]]
                a, b = _star_edges(members, *close_pairs(members, max_bits))
                src.append(a)
                dst.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))],
                                             names=["src", "dst"])

    return groups.mapInArrow(compare, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fp, component_id) of every row: the smallest id that links lead to, its own included.

    Rows with a null id take part in links; ``component_id`` is null only if no linked row has an id.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.save(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = scratch.save(marked.groupBy("fp").agg(F.min("id").alias("first")), "distinct")
    labels = connected_components(link_fingerprints(distinct.select("fp"), max_bits))
    member = distinct.join(labels, distinct["fp"] == labels["node"], "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label"))
    lowest = member.groupBy("label").agg(F.min("first").alias("component_id"))
    return marked.join(member.join(lowest, "label").select("fp", "component_id"), "fp").select("id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Rows that repeat that id are the same document and stay together; so do rows without an id
    that are linked to no row with one.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    kept = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("_kept")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept"]), "left_semi")


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")
