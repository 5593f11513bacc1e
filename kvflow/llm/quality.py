"""Document quality by co-training on two views: the text itself and what is known about the page.

One classifier sees only the text: its mix of bytes and words, and how much
it repeats itself.  The other sees only source, language and length.  In each
round the text classifier marks every document of the corpus that it is sure
of, and the page classifier learns from the counts of these marks.  It then
marks documents in turn, and the text classifier learns from some of them,
taken evenly from all sources and languages.  Labelled documents that neither
has learned from calibrate the two scores and weigh them into one.

Only the rows that the text classifier is fitted on are bounded in number.
Each source and each language has a weight of its own, from counts over all
documents, so the page classifier is a table and not an array in the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kvflow.llm.common import Scratch, read_table
from kvflow.llm.words import span_hashes, text_batches, word_spans
from kvflow.operators.joins import join_lookup

LABELLED = 12_000  # most labelled documents that are learned from
MARKED = 8_000  # most documents marked by the page classifier that the text classifier is fitted on
MARKED_WEIGHT = 0.25  # of such a document in the fit; a labelled one has 1
ROUNDS = 3
CONFIDENCE = 0.95
KEEP_FROM = 0.5
WORD_SLOTS = 256
SHAPE = 136  # features of a text besides its words
SMOOTHING = 10  # documents of the common quality that every source, language and length starts with
PAGE = ("source", "lang", "size")


def text_shape(text: str | None) -> np.ndarray:
    """Shares of single bytes, and measures of length and repetition; an empty text is all zero but for the last."""
    out = np.zeros(SHAPE)
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        out[135] = 1
        return out
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    out[:128] = np.sqrt(counts[:128] / len(data))
    out[128] = math.sqrt(counts[128:].sum() / len(data))
    lines = data.split(b"\n")
    out[129] = len(set(words)) / len(words)
    out[130] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    out[131] = len(set(lines)) / len(lines)
    out[132] = math.log1p(len(words)) / 10
    out[133] = math.log1p(len(data) / len(words)) / 3
    out[134] = math.log1p(len(words) / len(lines)) / 10
    return out


def text_views(texts: pa.Array) -> np.ndarray:
    """One row of features a text: its shape, and the shares of its words by hash; null is an empty text."""
    out = np.zeros((len(texts), SHAPE + WORD_SLOTS), np.float16)
    for i, text in enumerate(texts.to_pylist()):
        out[i, :SHAPE] = text_shape(text)
    for at, data, offsets in text_batches(texts):
        starts, ends, counts = word_spans(data, offsets)
        slots = (span_hashes(data, starts, ends) % np.uint64(WORD_SLOTS)).astype(np.int64)
        cells = np.repeat(np.arange(len(counts)), counts) * WORD_SLOTS + slots
        used = np.bincount(cells, minlength=len(counts) * WORD_SLOTS).reshape(len(counts), WORD_SLOTS)
        out[at:at + len(counts), SHAPE:] = np.sqrt(used / np.maximum(counts, 1)[:, None])
    return out


def page_view() -> list[Column]:
    """Source, language and the length's binary logarithm as texts; null is a value of its own."""
    size = F.floor(F.log2(F.greatest("n_chars", F.lit(0)) + F.lit(1)))
    return [F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("")).alias(name)
            for name, value in zip(PAGE, (F.col("source"), F.col("lang"), F.when(F.col("n_chars").isNotNull(), size)), strict=True)]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Weights, the constant last, of a logistic regression by Newton's method; ``weight`` is that of each row."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.ones(len(x)) if weight is None else weight
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                               x.T @ (weight * (y - p)) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logits(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


@dataclass
class QualityModel:
    """``text`` weighs the features of texts, ``pages`` has the log odds of every kind of page and
    ``common`` those of any other, ``blend`` weighs the two scores."""

    text: np.ndarray
    pages: DataFrame | None
    common: float
    blend: np.ndarray

    def score(self, texts: pa.Array, odds: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        views = np.column_stack([logits(text_views(texts), self.text), odds])
        return 1 / (1 + np.exp(-logits(views, self.blend)))


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _save_views(docs: DataFrame, chosen: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, source, lang, size, quality, test, view) of every document, so that texts are read once for all rounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            view = pa.array([v.tobytes() for v in text_views(batch.column(batch.num_columns - 1))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], view], names=[*batch.schema.names[:-1], "view"])

    rows = (docs.select("doc_id", *page_view(), "text").join(F.broadcast(chosen), "doc_id", "left")  # at most LABELLED rows
                .select("doc_id", *PAGE, "quality", "test", "text"))
    return scratch.save(rows.mapInArrow(run, "doc_id bigint, source string, lang string, size string, "
                                             "quality int, test boolean, view binary"), "views")


def _matrix(views: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(views.to_pylist()), np.float16).reshape(len(views), -1).astype(float)


def _marks_by_page(views: DataFrame, text: np.ndarray) -> DataFrame:
    """Good and bad documents of every kind of page: by label, else as far as the text classifier is sure."""
    sure = math.log(CONFIDENCE / (1 - CONFIDENCE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            odds = logits(_matrix(pa.chunked_array([batch.column(5)])), text)
            label = batch.column(3).fill_null(-1).to_numpy()
            learned = ~batch.column(4).fill_null(False).to_numpy(zero_copy_only=False)
            good, bad = (learned & np.where(label >= 0, label == value, far)
                         for value, far in ((1, odds >= sure), (0, odds <= -sure)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(m.astype(np.int64)) for m in (good, bad))],
                                             names=[*PAGE, "good", "bad"])

    marks = views.select(*PAGE, "quality", "test", "view").mapInArrow(
        run, "source string, lang string, size string, good bigint, bad bigint")
    return marks.groupBy(*PAGE).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def _page_odds(marks: DataFrame) -> tuple[DataFrame, float]:
    """The log odds of every kind of page, as if source, language and length were independent, and the common ones."""
    good, bad = marks.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    share = (good + 1) / (good + bad + 2)
    common = math.log(share / (1 - share))
    pages, odds = marks.select(*PAGE), F.lit(common)
    for name in PAGE:
        rate = F.log((F.sum("good") + SMOOTHING * share) / (F.sum("bad") + SMOOTHING * (1 - share))) - common
        pages = pages.join(marks.groupBy(name).agg(rate.alias(f"{name}_odds")), name)
        odds = odds + F.col(f"{name}_odds")
    return pages.select(*PAGE, F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds)).alias("odds")), common


def _marked_by_page(views: DataFrame, pages: DataFrame, most: int, seed: int) -> pa.Table:
    """At most ``most`` unlabelled documents that the page classifier is sure of, in turn from every source and language."""
    sure = pages.where(F.abs("odds") >= math.log(CONFIDENCE / (1 - CONFIDENCE))).select(*PAGE, (F.col("odds") > 0).alias("good"))
    turn = Window.partitionBy("source", "lang", "good").orderBy("mixed", "doc_id")
    ids = (join_lookup(views.where("quality is null and doc_id is not null").select("doc_id", *PAGE), sure, list(PAGE))
           .withColumn("mixed", F.xxhash64("doc_id", F.lit(seed)))
           .withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= most)
           .orderBy("turn", "mixed").limit(most).select("doc_id", "good").dropDuplicates(["doc_id"]))
    return (views.join(F.broadcast(ids), "doc_id").select("doc_id", "good", "view")  # at most ``most`` ids
                 .dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))


def train_quality_model(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, marked: int = MARKED,
                        rounds: int = ROUNDS, seed: int = 11) -> QualityModel:
    """Learn from the labels 0 and 1 of at most ``labelled`` documents, chosen by a hash of their ids, and from all others.

    About every fourth labelled document only calibrates.  If the labels do not hold both values, the
    model gives every document the share of good ones among the labels, or nearly 1 without labels.
    """
    spark, order = docs.sparkSession, F.xxhash64("doc_id", F.lit(seed))
    known = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
                   .agg(F.max("quality").cast("int").alias("quality")))
    chosen = (docs.select("doc_id").join(known, "doc_id").distinct().orderBy(order).limit(labelled)
                  .withColumn("test", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(4)) == 0).toArrow())
    quality, test = chosen["quality"].to_numpy(), chosen["test"].to_numpy()
    if any(len(np.unique(quality[part])) < 2 for part in (test, ~test)):
        share = np.clip(quality.mean() if len(quality) else 1, 1e-6, 1 - 1e-6)
        return QualityModel(np.zeros(SHAPE + WORD_SLOTS + 1), None, 0.0, np.array([0, 0, math.log(share / (1 - share))]))

    scratch = Scratch(spark, "quality")
    views = _save_views(docs, spark.createDataFrame(chosen), scratch)
    sample = views.where("quality is not null").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    x, y, test = _matrix(sample["view"]), sample["quality"].to_numpy().astype(float), sample["test"].to_numpy()
    text = fit_logistic(x[~test], y[~test])
    for number in range(rounds):
        marks = scratch.save(_marks_by_page(views, text), f"marks-{number}")
        odds, common = _page_odds(marks)
        pages = scratch.save(odds, f"pages-{number}")
        more = _marked_by_page(views, pages, marked, seed)
        if more.num_rows:
            text = fit_logistic(np.vstack([x[~test], _matrix(more["view"])]),
                                np.concatenate([y[~test], more["good"].to_numpy().astype(float)]),
                                np.repeat([1, MARKED_WEIGHT], [int((~test).sum()), more.num_rows]))
    scratch.drop("views")
    held = spark.createDataFrame(sample.filter(pa.array(test)).select(["doc_id", *PAGE]))
    held = held.join(pages, list(PAGE)).select("doc_id", "odds").toArrow().sort_by("doc_id")
    both = np.column_stack([logits(x[test], text), held["odds"].to_numpy()])
    return QualityModel(text, pages, common, fit_logistic(both, y[test], ridge=0.1))


def _with_odds(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(row, odds): each row of ``docs`` as one value, and the log odds of its page."""
    rows = docs.select(F.struct("*").alias("row"), *page_view())
    if model.pages is None:
        return rows.select("row", F.lit(model.common).alias("odds"))
    return join_lookup(rows, model.pages, list(PAGE), "left").select("row", F.coalesce("odds", F.lit(model.common)).alias("odds"))


def _scored(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in _parts(batches):
        rows = pa.RecordBatch.from_struct_array(batch.column(0))
        yield rows, model.score(rows.column("text"), batch.column(1).to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, kept) of every row: the probability that it is good, and whether it reaches the threshold.

    A null text is scored as an empty one; a null source, language or length is a value of its own.
    """
    in_tasks = QualityModel(model.text, None, model.common, model.blend)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, score in _scored(batches, in_tasks):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score), pa.array(score >= KEEP_FROM)],
                                             names=["doc_id", "score", "kept"])

    return _with_odds(docs.select("doc_id", "text", "source", "lang", "n_chars"), model).mapInArrow(
        run, "doc_id bigint, score double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, with all their columns; null texts count as empty."""
    in_tasks = QualityModel(model.text, None, model.common, model.blend)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, score in _scored(batches, in_tasks):
            yield rows.filter(pa.array(score >= KEEP_FROM))

    return _with_odds(docs, model).mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the probability that it is of good quality and whether a filter should keep it.

    Documents without text are scored like any other, as empty texts.
    """
    docs = read_table(spark, base, "documents")
    return score_quality(docs, train_quality_model(docs, read_table(spark, base, "labels")))
