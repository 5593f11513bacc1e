"""Approximate answers with stated error bounds.

* Distinct words: HyperLogLog sketches (``hll_sketch_agg``), built per file
  and merged per folder, so raw tokens are never joined to the catalogue.
* Heavy hitters: a Misra-Gries summary of ``k`` counters per map task,
  merged by summing.  Each summary undercounts a word by at most
  n_task / (k + 1), so the merged estimate is within T / (k + 1) of the
  exact count for T tokens in all - only ``k`` rows per task are shuffled.
* Quantiles: ``percentile_approx`` with a rank error of n / accuracy.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.text import strip_trailing_slash, token_count, tokens, utf8_length
from kvflow.operators.joins import join_lookup
from kvflow.sources.tables import load_table

# lgConfigK = 14 gives a relative standard error of about 0.8%
HLL_LG_K = 14


def _tokens(spark, base, keep=()):
    lines = load_table(spark, base, "text_lines").select(*keep, "line")
    return lines.select(*keep, F.explode(tokens("line")).alias("word"))


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct tokens over all lines (within a few percent)."""
    toks = _tokens(spark, base)
    return toks.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_LG_K)).alias("distinct_words"))


def approx_distinct_words_per_folder(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct tokens per input folder: per-file sketches unioned per folder."""
    per_file = _tokens(spark, base, ["file_id"]).groupBy("file_id").agg(
        F.hll_sketch_agg("word", HLL_LG_K).alias("sk"))
    folders = load_table(spark, base, "input_files").select(
        "file_id", strip_trailing_slash("input_dir").alias("folder"))
    return (join_lookup(per_file, folders, "file_id").groupBy("folder")
                    .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("distinct_words")))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pd.Series(dtype="int64")
        for b in batches:
            counts = b.column(0).to_pandas().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                # mergeable-summary step: subtract the (k+1)-th largest count
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pa.RecordBatch.from_pydict({"word": pa.array(summary.index.tolist(), pa.string()),
                                          "est": pa.array(summary.to_numpy("int64"), pa.int64())})
    return summarize


def heavy_hitters(spark: SparkSession, base: str, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Words making up at least ``share`` of all token occurrences, with estimated counts.

    With ``k`` counters every estimate is within T / (k + 1) below the
    exact count.  Words whose estimate reaches ``share * T - T / (k + 1)``
    are reported: none is missed, and none below that threshold is.
    """
    lines = load_table(spark, base, "text_lines").select("line")
    total = lines.agg(F.sum(token_count("line")).alias("_t"))
    summaries = lines.select(F.explode(tokens("line")).alias("word")).mapInArrow(
        _misra_gries(k), "word string, est bigint")
    merged = summaries.groupBy("word").agg(F.sum("est").alias("est_cnt"))
    slack = 1.0 / (k + 1)
    return (merged.crossJoin(F.broadcast(total))
                  .where(F.col("est_cnt") >= F.col("_t") * F.lit(share - slack))
                  .select("word", F.col("est_cnt").cast("bigint").alias("est_cnt")))


def approx_line_length_quantiles(spark: SparkSession, base: str,
                                 qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of line length in UTF-8 bytes (rank error n / accuracy)."""
    lines = load_table(spark, base, "text_lines").where(F.col("line").isNotNull())
    qcol = F.percentile_approx(utf8_length("line"), list(qs), accuracy)
    got = lines.agg(qcol.alias("v"))
    return got.select(F.posexplode("v").alias("i", "length_bytes")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("length_bytes").cast("bigint"))
