"""Exact nearest vectors by inner product with vector-approximation files.

Vectors are stored in blocks.  Next to the exact values a block keeps each
component's cell, one of 64 equal parts of its range in the block.  A scan
over the cells bounds the score of every vector from above; exact vectors
are then read in the order of their bounds until the k-th best score is at
least the next bound, when no unread vector can change the result.

Every block of queries meets every block of vectors once, and sends on at
most k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kvflow.llm.common import Scratch, read_table

CELLS = 64
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 512
SCALE = 256


def scaled_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(id, v array<bigint>): every component x as floor(scale * x).

    Rows without an id, and vectors that are null or hold a null or non-finite component, are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(1, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors: ids, exact values, and the cells with their lower ends and widths."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                exact = _matrix(part.column(1))
                low = exact.min(axis=0)
                width = (exact.max(axis=0) - low) / CELLS
                cells = np.minimum((exact - low) / np.where(width > 0, width, 1), CELLS - 1).astype(np.uint8)
                ids = part.column(0).to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([ids.tobytes()], pa.binary()), "exact": pa.array([exact.tobytes()], pa.binary()),
                    "cells": pa.array([cells.tobytes()], pa.binary()),
                    "low": pa.array([low.astype(float).tobytes()], pa.binary()),
                    "width": pa.array([width.tobytes()], pa.binary())})

    return vectors.select("id", "v").mapInArrow(run, "ids binary, exact binary, cells binary, low binary, width binary")


def nearest_in_block(query: np.ndarray, bounds: np.ndarray, exact: np.ndarray, ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best rows, ties to the smaller id; ``bounds`` are upper bounds of the scores."""
    read = min(len(bounds), 8 * k)
    while True:
        if read < len(bounds):
            order = np.argpartition(-bounds, read)
            first, following = order[:read], bounds[order[read]]
        else:
            first, following = np.arange(len(bounds)), -np.inf
        scores = exact[first] @ query
        best = np.lexsort((ids[first], -scores))[:k]
        # a vector whose bound equals the k-th score could still win by its id
        if read == len(bounds) or (len(best) == k and scores[best[-1]] > following):
            return ids[first][best], scores[best]
        read = min(len(bounds), 4 * read)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best vectors for each query, all if there are fewer.

    Both tables have (id, v array<bigint>).  Vectors with the query's own id are not among its results;
    an id that repeats counts once, with its best score.  Missing components of shorter vectors are 0.
    """
    scratch = Scratch(vectors.sparkSession, "vector-search")
    number = F.monotonically_increasing_id()
    stored = scratch.save(_blocks(vectors, BLOCK_VECTORS).withColumn("at", number), "vectors")
    asked = scratch.save(_blocks(queries.repartition(1 + queries.count() // BLOCK_QUERIES), BLOCK_QUERIES).select(
        F.col("ids").alias("query_ids"), F.col("exact").alias("query")), "queries")
    targets = stored.select("at")
    asked = asked.join(F.broadcast(targets.groupBy().agg(F.collect_list("at").alias("all"))), F.lit(True)).select(
        "query_ids", "query", F.explode("all").alias("at"))
    pairs = asked.repartition("at", F.xxhash64("query_ids")).join(stored, "at").drop("at")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                query, exact = (np.frombuffer(row[c], np.int64).reshape(len(i), -1)
                                for c, i in (("query", query_ids), ("exact", ids)))
                low, width = np.frombuffer(row["low"]), np.frombuffer(row["width"])
                dims = min(query.shape[1], exact.shape[1])
                query, exact, low, width = query[:, :dims], exact[:, :dims], low[:dims], width[:dims]
                cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1)[:, :dims]
                middle = low + (cells + 0.5) * width
                # half a cell in every component, and what sums of floats may be off by
                reach = np.abs(query) @ (width / 2 + 1e-9 * (1 + np.abs(low) + CELLS * width))
                bounds = query @ middle.T + reach[:, None]
                found = []
                for q, own, bound in zip(query, query_ids, bounds, strict=True):
                    others = np.where(ids == own, -np.inf, bound)
                    best, scores = nearest_in_block(q, others, exact, ids, k + int((ids == own).sum()))
                    keep = np.flatnonzero(best != own)[:k]
                    found.append((np.full(len(keep), own), best[keep], scores[keep]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                                 names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """For every fiftieth vector id, the five vectors of highest inner product."""
    vectors = scaled_vectors(read_table(spark, base, "embeddings"))
    return top_k(vectors, vectors.where(F.col("id") % 50 == 0))
