"""Hard negatives for contrastive training, found with bounds along a tree of anchors.

An anchor's positives are its best-scoring vectors of the same label.  A hard
negative has another label and a score in a window below a positive's.  Scores
are inner products, so two anchors' scores with one candidate differ by at most
the anchors' distance times the candidate's norm.  Each block of anchors is a
minimum spanning tree: the root's scores are computed for all candidates of a
block, and every other anchor gets bounds from its parent's.  Only candidates
whose bounds reach into the anchor's range of scores are scored exactly.

Vectors are stored in blocks in the order of their labels, so the search for
positives reads only blocks that can hold an anchor's label.  No label or block
needs more than a block's memory, and a pair of blocks sends on at most ``k``
rows for each anchor and positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kvflow.llm.common import Scratch, read_table
from kvflow.llm.vector_search import SCALE

BLOCK_VECTORS = 8192
BLOCK_ANCHORS = 256
POSITIVES, NEGATIVES = 5, 3
WINDOW = (50, 95)  # percent of the positive's score
_BLOCK = "at bigint, low bigint, high bigint, ids binary, labels binary, vectors binary"
_FOUND = "anchor_id bigint, positive_id bigint, other_id bigint, positive_score bigint, score bigint"


def labelled_vectors(table: DataFrame, label: Column, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, label bigint, v array<bigint>) of the rows that have an id, a label and a finite vector.

    Of rows that share an id, the one with the smallest label, then the smallest vector, counts.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    rows = table.where(F.col(id_col).isNotNull() & label.isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"), F.struct(label.cast("bigint").alias("label"), scaled.alias("v")).alias("r"))
    return rows.groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*")


def _matrix(rows: pa.ListArray) -> np.ndarray:
    lengths = rows.value_lengths().to_numpy()
    out = np.zeros((len(rows), max(1, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = rows.flatten().to_numpy()
    return out


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors, in the order of labels, with their smallest and largest label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= size:
                rows = pa.Table.from_batches(waiting)
                yield block(rows.slice(0, size))
                waiting = rows.slice(size).to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    def block(rows: pa.Table) -> pa.RecordBatch:
        labels = rows["label"].to_numpy()
        vectors = _matrix(rows["v"].combine_chunks())
        return pa.RecordBatch.from_pydict({
            "at": pa.array([0], pa.int64()), "low": pa.array([labels.min()]), "high": pa.array([labels.max()]),
            **{name: pa.array([np.ascontiguousarray(x).tobytes()], pa.binary())
               for name, x in (("ids", rows["id"].to_numpy()), ("labels", labels), ("vectors", vectors))}})

    spread = vectors.repartitionByRange("label", "id").sortWithinPartitions("label", "id").select("id", "label", "v")
    return spread.mapInArrow(run, _BLOCK).withColumn("at", F.monotonically_increasing_id())


def spanning_tree(vectors: np.ndarray) -> np.ndarray:
    """Rows (vector, parent, distance) of a minimum spanning tree, parents first; the root is its own parent."""
    x = vectors.astype(float)
    near, distance, done = np.zeros(len(x), np.int64), np.full(len(x), np.inf), np.zeros(len(x), bool)
    out, at = np.empty((len(x), 3)), 0
    distance[0] = 0
    for row in out:
        row[:] = at, near[at], distance[at]
        done[at] = True
        new = np.sqrt(((x - x[at]) ** 2).sum(axis=1))
        closer = ~done & (new < distance)
        near[closer], distance[closer] = at, new[closer]
        at = int(np.where(done, np.inf, distance).argmin())
    return out


def _with_trees(anchors: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [spanning_tree(_unpack(row)[2]).tobytes() for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, pa.binary())], names=[*batch.schema.names, "tree"])

    return anchors.mapInArrow(run, f"{_BLOCK}, tree binary")


class TreeScores:
    """Scores of a tree of anchors with a block of candidates, exact only where they are asked for."""

    def __init__(self, anchors: np.ndarray, candidates: np.ndarray, tree: bytes):
        dims = min(anchors.shape[1], candidates.shape[1])  # missing components are 0
        self.anchors, self.candidates = anchors[:, :dims], candidates[:, :dims]
        self.tree = np.frombuffer(tree).reshape(-1, 3)
        self.norms = np.sqrt((candidates.astype(float) ** 2).sum(axis=1))
        largest = np.sqrt((anchors.astype(float) ** 2).sum(axis=1)).max(initial=0)
        self.slack = 1e-9 * (1 + largest * self.norms)  # more than the bounds can be off by rounding
        if largest * self.norms.max(initial=0) < 2 ** 52:  # doubles hold these sums exactly, and multiply faster
            self.anchors, self.candidates = self.anchors.astype(float), self.candidates.astype(float)
        self.low, self.high = np.empty((2, len(anchors), len(candidates)))

    def __iter__(self) -> Iterator[int]:
        """Every anchor, once its bounds are known: exact scores at the root, else the parent's bounds, widened."""
        for anchor, parent, distance in self.tree.tolist():
            anchor, parent = int(anchor), int(parent)
            if anchor == parent:
                self.exact(anchor, np.arange(len(self.candidates)))
            else:
                reach = distance * self.norms + self.slack
                self.low[anchor], self.high[anchor] = self.low[parent] - reach, self.high[parent] + reach
            yield anchor

    def exact(self, anchor: int, which: np.ndarray) -> np.ndarray:
        """The scores of some candidates, which become their bounds too."""
        query = self.anchors[anchor]
        if 4 * len(which) > len(self.candidates):  # reading all in place is faster than copying these
            scores = (self.candidates @ query)[which]
        else:
            scores = self.candidates[which] @ query
        self.low[anchor, which] = self.high[anchor, which] = scores
        return scores.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        few = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return few[np.lexsort((ids[few], -scores[few]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _pairs(anchors: DataFrame, blocks: DataFrame, wanted: Column) -> DataFrame:
    """Each block of anchors next to every block of vectors that is ``wanted`` by the blocks' labels ``low`` and ``high``."""
    headers = blocks.select("at", F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    every = headers.groupBy().agg(F.collect_list(F.struct("*")).alias("every"))  # three numbers for each block
    asked = anchors.select("low", "high", *[F.col(c).alias(f"a_{c}") for c in anchors.columns if c not in ("at", "low", "high")])
    asked = asked.join(F.broadcast(every), F.lit(True)).select("*", F.explode("every").alias("b")).select("*", "b.*").where(wanted)
    return asked.drop("every", "b", "low", "high", "low_b", "high_b").repartition("at", F.xxhash64("a_ids")).join(
        blocks.drop("low", "high"), "at")


def _unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.frombuffer(row[prefix + c], np.int64) for c in ("ids", "labels"))
    return ids, labels, np.frombuffer(row[prefix + "vectors"], np.int64).reshape(len(ids), -1)


def _found(parts: list[tuple]) -> pa.RecordBatch:
    columns = zip(*parts, strict=True) if parts else [[np.empty(0, np.int64)]] * 5
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns],
                                      names=[c.split()[0] for c in _FOUND.split(", ")])


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def best_positives(anchors: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score) of each anchor's ``k`` best others of its label."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            (own, own_labels, queries), (ids, labels, vectors) = _unpack(row, "a_"), _unpack(row)
            tree, parts = TreeScores(queries, vectors, row["a_tree"]), []
            for anchor in tree:
                same = np.flatnonzero((labels == own_labels[anchor]) & (ids != own[anchor]))
                if len(same) > k:  # whoever may be above the k-th best lower bound
                    same = same[tree.high[anchor, same] >= np.partition(tree.low[anchor, same], -k)[-k]]
                scores = tree.exact(anchor, same)
                best = _best(scores, ids[same], k)
                parts.append((np.full(len(best), own[anchor]), ids[same][best], ids[same][best], scores[best], scores[best]))
            yield _found(parts)

    near = _pairs(anchors, blocks, (F.col("low_b") <= F.col("high")) & (F.col("low") <= F.col("high_b")))
    return _ranked(near.mapInArrow(search, _FOUND), ["anchor_id"], k).select("anchor_id", "positive_id", "positive_score")


def _with_positives(anchors: DataFrame, positives: DataFrame) -> DataFrame:
    """The blocks of anchors with each anchor's positives and their scores, in the order of its ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_pydict({"at": pa.array(np.full(len(ids), at)), "anchor_id": pa.array(ids)})

    members = anchors.select("at", "ids").mapInArrow(read, "at bigint, anchor_id bigint")
    listed = members.join(positives, "anchor_id").groupBy("at").agg(
        F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives"))  # at most k for each anchor of a block
    return anchors.join(listed, "at")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, k: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have (id, label, v).  For each anchor and each of its ``positives`` best others of the
    same label, these are the ``k`` best vectors of other labels whose score is within ``window``
    percent of the positive's; ties go to the smaller id, and fewer are returned if there are fewer.
    A positive with a negative score has no such vectors.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    blocks = scratch.save(_blocks(vectors, BLOCK_VECTORS), "vectors")
    asked = scratch.save(_with_trees(_blocks(anchors, BLOCK_ANCHORS)), "anchors")
    known = scratch.save(best_positives(asked, blocks, positives), "positives")
    low, high = window

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            (own, own_labels, queries), (ids, labels, vectors) = _unpack(row, "a_"), _unpack(row)
            wanted: dict[int, list[tuple[int, int]]] = {}
            for p in row["a_positives"]:
                wanted.setdefault(p["anchor_id"], []).append((p["positive_id"], p["positive_score"]))
            tree, parts = TreeScores(queries, vectors, row["a_tree"]), []
            for anchor in tree:
                pairs = [(p, s) for p, s in wanted.get(int(own[anchor]), []) if s >= 0]
                if not pairs:
                    continue
                ranges = [(p, s, -(-low * s // 100), high * s // 100) for p, s in pairs]
                # the windows of all positives together
                least, most = min(r[2] for r in ranges), max(r[3] for r in ranges)
                some = np.flatnonzero((tree.high[anchor] >= least) & (tree.low[anchor] <= most) & (labels != own_labels[anchor]))
                scores = tree.exact(anchor, some)
                for positive, score, first, last in ranges:
                    inside = np.flatnonzero((scores >= first) & (scores <= last))
                    best = inside[_best(scores[inside], ids[some[inside]], k)]
                    n = len(best)
                    parts.append((np.full(n, own[anchor]), np.full(n, positive), ids[some[best]], np.full(n, score), scores[best]))
            yield _found(parts)

    found = _pairs(_with_positives(asked, known), blocks, F.lit(True)).mapInArrow(search, _FOUND)
    return _ranked(found, ["anchor_id", "positive_id"], k).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every fiftieth vector.

    Every seventh vector counts under the next label of ten, as if it were mislabelled.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = Scratch(spark, "labelled-vectors").save(labelled_vectors(read_table(spark, base, "embeddings"), label), "vectors")
    return hard_negatives(vectors, vectors.where(F.col("id") % 50 == 0))
