"""Exact duplicates by distributed radix partitioning on the texts' leading bytes.

Documents start in one group.  Each round splits every group by the next
run of bytes, its digit.  A document alone in its group is unique, and one
whose text ended within the digit equals exactly the others that ended in
the same group; both are finished.  Only the rest go on to the next digit,
which is 16 times as long, so that long copies need few rounds.  Texts are
told apart by their bytes alone, never by a digest.

Group sizes come from a partially aggregated count and return to the
documents by a join, which splits a group holding a large share of all
rows over many tasks.  Rounds after the first see only documents that
share their first 64 bytes with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.llm.common import Scratch, ascii_lower, read_table

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16
MAX_DIGIT_BYTES = 1 << 20


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row`` (a struct of all its columns), ``keep_id``, ``group_size``, ``kept``.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty.  Of equal
    texts the row with the largest id is kept (a null id is smaller than any other).  If several
    rows have that id, exactly one of them is kept.  ``keep_id`` is the kept row's id.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # lower-casing in the JVM is slow over whole texts but not over a short head
    head = F.translate(F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, FIRST_DIGIT_BYTES),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").cast("binary")
    rows = docs.select(row.alias("row"), F.substring(head, 1, FIRST_DIGIT_BYTES).alias("digit"))
    shared = (rows.groupBy("digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                  .select("digit", F.lit(True).alias("shared")))
    first = rows.join(shared.hint("shuffle_hash"), "digit", "left").select(
        "row", "shared", F.monotonically_increasing_id().alias("tie"))
    first = scratch.save(first, "first")
    done = [first.where("shared is null").select(
        "row", F.col(f"row.{id_col}").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))]

    state = first.where("shared").select(
        "row", "tie", F.lit(0).cast("long").alias("grp"),
        ascii_lower(F.col(f"row.{text_col}")).cast("binary").alias("rest"))
    width, number = FIRST_DIGIT_BYTES, 0
    best = F.struct(F.col(f"row.{id_col}").isNotNull().alias("known"), F.col(f"row.{id_col}").alias("id"), "tie")
    while True:
        digits = state.withColumn("digit", F.substring("rest", 1, width))
        groups = digits.groupBy("grp", "digit").agg(
            F.count(F.lit(1)).alias("n"), F.max(best).alias("best"), F.min("tie").alias("next"))
        ended = (F.col("n") == 1) | (F.octet_length("digit") < width)
        split = digits.join(groups, ["grp", "digit"]).select(
            "row", "tie", "n", "best", F.col("next").alias("grp"), ended.alias("ended"),
            F.when(~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest"))
        split = scratch.save(split, f"round{number}")
        done.append(split.where("ended").select(
            "row", F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"),
            (F.col("best.tie") == F.col("tie")).alias("kept")))
        state = split.where("not ended").select("row", "tie", "grp", "rest")
        if state.isEmpty():
            break
        width, number = min(width * DIGIT_GROWTH, MAX_DIGIT_BYTES), number + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without exact copies; see ``mark_duplicates`` for which one stays."""
    return mark_duplicates(docs, id_col, text_col).where("kept").select("row.*")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts, the group's size and a digest of its text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    marked = mark_duplicates(docs)
    return marked.select("row.doc_id", "keep_id", "group_size", "kept",
                         F.sha2(ascii_lower(F.col("row.text")).cast("binary"), 256).alias("text_sha256"))
