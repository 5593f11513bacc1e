"""Similar and connected files.

``near_duplicate_files`` finds files with nearly the same word set by
MinHash locality-sensitive hashing: every file gets ``bands * rows``
minimum hashes of its words (one aggregation with partial aggregation),
each band of ``rows`` minima is hashed to a bucket, and files sharing a
bucket in any band become candidates.  A pair with Jaccard similarity J
becomes a candidate with probability 1 - (1 - J^rows)^bands (about 0.9996
for J = 0.8 with 20 bands of 5).  The number of files whose minima agree by
chance in one band grows with the square of the number of files, so each
bucket entry carries the file's set size and all its minima, and only pairs
that can still reach the threshold leave the bucket.  These are then checked exactly:
their shared words are counted by joining word sets, so every reported
similarity is exact.  Files with equal word sets, told by two hashes of the
whole set, are searched and checked as one and parted again at the end.

``shared_line_components`` links files that share a line text and labels
each connected component with its smallest file id.  A shared line becomes
a star of edges to its smallest file (never all pairs of its files), and
the stars are joined into components (``kvflow.operators.graph``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.text import is_blank, tokens
from kvflow.operators.graph import connected_components
from kvflow.session import checkpoint_root
from kvflow.sources.tables import load_table


def file_word_sets(lines: DataFrame) -> DataFrame:
    """Distinct (file_id, word) of the given lines."""
    return lines.select("file_id", F.explode(tokens("line")).alias("word")).distinct()


def minhash_signatures(word_sets: DataFrame, num_hashes: int) -> DataFrame:
    """(file_id, sig array<bigint>): per hash function, the minimum over the file's words.

    Each word is hashed once to 64 bits; the hash functions then rehash
    that number with different seeds, which is much cheaper than hashing
    the string again for every function.
    """
    hashed = word_sets.select("file_id", F.xxhash64("word").alias("_h"))
    mins = [F.min(F.xxhash64("_h", F.lit(i))).alias(f"h{i}") for i in range(num_hashes)]
    return hashed.groupBy("file_id").agg(*mins).select(
        "file_id", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def similar_pairs(sigs: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """(file_a, file_b) that share a bucket and may reach ``threshold``, from ``sigs`` (file_id, n, sig).

    Sets whose sizes differ too much cannot reach it.  The share of equal minima estimates the similarity;
    a pair is left out when it is five standard deviations too low.
    """
    hashes = bands * rows
    least = threshold - 5 * math.sqrt(threshold * (1 - threshold) / hashes)
    marks = F.transform("sig", lambda h: F.pmod(h, F.lit(32749)).cast("smallint"))
    buckets = sigs.select("file_id", "n", marks.alias("marks"), F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    a, b = buckets.alias("a"), buckets.alias("b")
    equal = F.size(F.filter(F.zip_with("a.marks", "b.marks", lambda x, y: x == y), lambda same: same))
    return (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.file_id") < F.col("b.file_id")))
             .where(F.least("a.n", "b.n") >= threshold * F.greatest("a.n", "b.n"))
             .where(equal >= least * hashes)
             .select(F.col("a.file_id").alias("file_a"), F.col("b.file_id").alias("file_b")).distinct())


def near_duplicate_pairs(word_sets: DataFrame, threshold: float = 0.8, bands: int = 20,
                         rows: int = 5) -> DataFrame:
    """(file_a, file_b, jaccard) for file pairs with exact Jaccard >= ``threshold``, found by LSH.

    The word sets feed the signatures, the set sizes and both sides of the
    exact check, so they are checkpointed once instead of being rebuilt
    from the lines for each.
    """
    checkpoint_root(word_sets.sparkSession)
    word_sets = word_sets.checkpoint(eager=True)
    whole = ["n", "x0", "x1"]
    sets = word_sets.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.bit_xor(F.xxhash64(F.lit(i), "word")).alias(f"x{i}") for i in (0, 1)])
    first = sets.groupBy(*whole).agg(F.min("file_id").alias("first"), F.count(F.lit(1)).alias("files"))
    members = sets.join(first, whole).select("file_id", "first", "files", "n").checkpoint(eager=True)
    sizes = members.where(F.col("file_id") == F.col("first")).select("file_id", "n")
    word_sets = word_sets.join(sizes, "file_id", "left_semi")

    sigs = minhash_signatures(word_sets, bands * rows).join(sizes, "file_id")
    cand = similar_pairs(sigs, threshold, bands, rows)
    wa = word_sets.select(F.col("file_id").alias("file_a"), "word")
    wb = word_sets.select(F.col("file_id").alias("file_b"), "word")
    shared = (cand.join(wa, "file_a").join(wb, ["file_b", "word"])
                  .groupBy("file_a", "file_b").agg(F.count(F.lit(1)).alias("inter")))
    sa = sizes.select(F.col("file_id").alias("file_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("file_id").alias("file_b"), F.col("n").alias("nb"))
    scored = (shared.join(sa, "file_a").join(sb, "file_b")
                    .select("file_a", "file_b",
                            (F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))).alias("jaccard"))
                    .where(F.col("jaccard") >= threshold))

    ma = members.select(F.col("first").alias("file_a"), F.col("file_id").alias("a"))
    mb = members.select(F.col("first").alias("file_b"), F.col("file_id").alias("b"))
    between = scored.join(ma, "file_a").join(mb, "file_b")
    within = (members.where("files > 1").select(F.col("first").alias("file_a"), F.col("file_id").alias("a"))
                     .join(mb, (F.col("file_a") == F.col("file_b")) & (F.col("a") < F.col("b")))
                     .withColumn("jaccard", F.lit(1.0)))
    return between.select("a", "b", "jaccard").unionByName(within.select("a", "b", "jaccard")).select(
        F.least("a", "b").alias("file_a"), F.greatest("a", "b").alias("file_b"), "jaccard")


def near_duplicate_files(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of text files whose word sets have Jaccard similarity of at least 0.8."""
    lines = load_table(spark, base, "text_lines").select("file_id", "line")
    return near_duplicate_pairs(file_word_sets(lines))


def shared_line_components(spark: SparkSession, base: str) -> DataFrame:
    """Files clustered by shared (non-blank) line texts: cluster = smallest file id, with its size."""
    lines = load_table(spark, base, "text_lines").select("file_id", "line")
    kept = lines.where(F.col("line").isNotNull() & ~is_blank("line")).select("line", "file_id").distinct()
    first = kept.groupBy("line").agg(F.min("file_id").alias("dst"))
    edges = (kept.join(first, "line").where(F.col("file_id") != F.col("dst"))
                 .select(F.col("file_id").alias("src"), "dst").distinct())
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("file_id"), F.col("label").alias("cluster"),
                                              F.col("size").cast("bigint"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SHARED_LINE_COMPONENTS_SQL = r"""
WITH RECURSIVE
  inc AS (SELECT DISTINCT line, file_id FROM text_lines
          WHERE line IS NOT NULL AND len(regexp_extract_all(line, '[^ \t\n\r\f]+')) > 0),
  e AS (SELECT DISTINCT a.file_id AS src, b.file_id AS dst FROM inc a JOIN inc b
        ON a.line = b.line AND a.file_id <> b.file_id),
  reach(a, b) AS (SELECT src, dst FROM e UNION SELECT r.a, e.dst FROM reach r JOIN e ON r.b = e.src)
SELECT a AS file_id, min(b) AS cluster, count(DISTINCT b)::BIGINT AS size FROM reach GROUP BY a"""

NEAR_DUPLICATE_FILES_SQL = r"""
WITH w AS (SELECT DISTINCT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines),
     n AS (SELECT file_id, count(*) AS n FROM w GROUP BY file_id),
     i AS (SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS inter
           FROM w a JOIN w b ON a.word = b.word AND a.file_id < b.file_id GROUP BY 1, 2)
SELECT file_a, file_b, inter / (na.n + nb.n - inter) AS jaccard
FROM i JOIN n na ON na.file_id = file_a JOIN n nb ON nb.file_id = file_b
WHERE inter / (na.n + nb.n - inter) >= 0.8"""
