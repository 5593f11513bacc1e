"""Language identification by words first, then by ever shorter character n-grams.

A known word scores by its logarithmic frequency in each language.  For any
other word the longest n-grams of which some are known stand in: four
characters, then three, two and one, with the word's edges as characters.

Words and n-grams are counted over all training documents, and every count
is kept, however rare the word or its language.  The counts are written as
arrays sorted by hash to a folder that all workers share, who map them into
memory, so no process holds the model.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.llm.common import Scratch, mapped_folder, read_table, save_array
from kvflow.llm.words import span_hashes, text_batches

LONGEST = 4
COUNTED_AT_ONCE = 400_000
REMEMBERED_WORDS = 300_000
LOOKED_UP_AT_ONCE = 200_000  # words of texts that are scored together
_WORDS = regex.compile(r"\p{L}+")


def fold_of(id_col: str, folds: int) -> Column:
    """A fold number from the id as text; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def letters(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case."""
    return _WORDS.findall((text or "").lower())


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, part, n): occurrences of every word of ``docs`` (text, lang) per language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts[lang].update(letters(text.as_py()))
                if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
                    yield from _rows(counts)
        yield from _rows(counts)

    return (docs.select("text", "lang").mapInArrow(run, "lang string, part string, n bigint")
                .groupBy("lang", "part").agg(F.sum("n").alias("n")))


def ngram_counts(words: DataFrame) -> DataFrame:
    """(lang, part, n): occurrences of every n-gram of up to ``LONGEST`` characters, from counted words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = counts[lang]
                for size in range(1, LONGEST + 1):
                    for gram in ngrams(word, size):
                        own[gram] += n
                if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
                    yield from _rows(counts)
        yield from _rows(counts)

    return words.select("lang", "part", "n").mapInArrow(run, "lang string, part string, n bigint").groupBy(
        "lang", "part").agg(F.sum("n").alias("n"))


def _rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, own in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own.keys(), pa.string()),
                                          pa.array(own.values(), pa.int64())], names=["lang", "part", "n"])
    counts.clear()


def ngrams(word: str, size: int) -> list[str]:
    edged = f" {word} " if size > 1 else word
    return [edged[i:i + size] for i in range(len(edged) - size + 1)]


def part_hashes(parts: pa.Array) -> np.ndarray:
    """64-bit hashes of words or n-grams."""
    return np.concatenate([np.empty(0, np.uint64), *(span_hashes(data, at[:-1], at[1:]) for _, data, at in text_batches(parts))])


def _shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(48)) * np.uint64(shards)) >> np.uint64(16)


def write_counts(counts: DataFrame, folder: str, table: str, shards: int, langs: list[str]) -> None:
    """Write all ``counts`` (lang, part, n) as arrays in the order of the parts' hashes, one set for each range of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(langs, pa.string())
        for batch in batches:
            hashes = part_hashes(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_shards(hashes, shards).astype(np.int32)), pa.array(hashes.view(np.int64)),
                 pc.index_in(batch.column(0), known), batch.column(2)], names=["shard", "part", "lang", "n"])

    def write(rows: pa.Table) -> pa.Table:
        shard, parts = rows["shard"][0].as_py(), rows["part"].to_numpy().view(np.uint64)
        order = np.argsort(parts)
        save_array(folder, f"{table}-{shard}", parts[order])
        save_array(folder, f"{table}-{shard}-lang", rows["lang"].to_numpy()[order].astype(np.int32))
        save_array(folder, f"{table}-{shard}-n", rows["n"].to_numpy()[order].astype(np.int64))
        return rows.select(["shard"]).slice(0, 1)

    (counts.select("lang", "part", "n").mapInArrow(run, "shard int, part bigint, lang int, n bigint")
           .groupBy("shard").applyInArrow(write, "shard int").collect())  # one row for each shard


@dataclass
class LanguageModel:
    """Scores texts with the counts in a folder; ``totals`` has those of all words (0) and n-grams by length and language."""

    langs: list[str]
    folder: str = ""
    shards: int = 1
    totals: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.maps: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}

    def _map(self, name: str, kind: type) -> np.ndarray:
        if name not in self.maps:
            path = f"{self.folder}/{name}"
            self.maps[name] = np.memmap(path, kind, "r") if os.path.exists(path) else np.empty(0, kind)
        return self.maps[name]

    def look_up(self, parts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word (size 0) or n-gram is known, and its log frequency in each language."""
        keys, back = np.unique(part_hashes(pa.array(parts, pa.string())), return_inverse=True)
        counts, table = np.zeros((len(keys), len(self.langs))), "gram" if size else "word"
        present, at = np.unique(_shards(keys, self.shards), return_index=True)
        for s, a, b in zip(present.tolist(), at, [*at[1:], len(keys)], strict=True):
            stored = self._map(f"{table}-{s}", np.uint64)
            first = np.searchsorted(stored, keys[a:b])
            width = np.searchsorted(stored, keys[a:b], "right") - first
            place = np.repeat(first - np.cumsum(width) + width, width) + np.arange(width.sum())
            counts[np.repeat(np.arange(a, b), width), self._map(f"{table}-{s}-lang", np.int32)[place]] = (
                self._map(f"{table}-{s}-n", np.int64)[place])
        total, every = self.totals[size] + 1e3, counts.sum(axis=1, keepdims=True)
        # what a language lacks counts half, but in a small one no more than its share of all text lets expect
        unseen = np.minimum(0.5, np.maximum(every, 1) * total / total.sum())
        return (every[:, 0] > 0)[back], np.log((counts + unseen) / total)[back]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log frequencies of words in each language, or what their longest known n-grams average to; else 0."""
        known, scores = self.look_up(words, 0)
        scores[~known] = 0
        left = np.flatnonzero(~known)
        for size in range(LONGEST, 0, -1):
            if not len(left):
                break
            grams = [ngrams(words[i], size) for i in left]
            owner = np.repeat(np.arange(len(left)), list(map(len, grams)))
            known, found = self.look_up(list(chain.from_iterable(grams)), size)
            number = np.bincount(owner[known], minlength=len(left))
            for k in range(len(self.langs)):
                scores[left, k] = np.bincount(owner[known], found[known, k], len(left)) / np.maximum(number, 1)
            left = left[number == 0]
        return scores

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """(language, probability) of each text; ``und`` and 0 without letters.

        A text of letters that no language has gets the most frequent one, with its share of all words.
        """
        usual = self.totals[0] / self.totals[0].sum() if self.langs else np.zeros(0)
        index: dict[str, int] = {}
        scores = np.zeros((0, len(self.langs)))
        for run in _runs(texts):
            if not self.langs:
                yield from [("und", 0.0)] * len(run)
                continue
            words = set(chain.from_iterable(run))
            new = list(words.difference(index))
            if len(index) + len(new) > REMEMBERED_WORDS:
                index, scores, new = {}, scores[:0], list(words)
            if new:
                index.update(zip(new, range(len(index), len(index) + len(new)), strict=True))
                scores = np.concatenate([scores, self.word_scores(new)])
            for own in run:
                if not own:
                    yield "und", 0.0
                    continue
                total = scores[list(map(index.__getitem__, own))].sum(axis=0)
                odds = np.exp(total - total.max()) if total.any() else usual
                best = int(odds.argmax())
                yield self.langs[best], float(odds[best] / odds.sum())


def _runs(texts: Iterable[str | None]) -> Iterator[list[list[str]]]:
    """The words of each text, for as many texts at a time as are scored together."""
    run, size = [], 0
    for text in texts:
        run.append(letters(text))
        size += len(run[-1])
        if size >= LOOKED_UP_AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the rows of ``docs`` (text, lang) with a language."""
    spark = docs.sparkSession
    counts = Scratch(spark, "language").save(word_counts(docs.where("lang is not null")), "words")
    length = F.char_length("part")
    numbers = [F.lit(1), length, *[F.greatest(length + 3 - size, F.lit(0)) for size in range(2, LONGEST + 1)]]
    totals = sorted(counts.groupBy("lang").agg(*[F.sum(F.col("n") * k).alias(f"n{size}") for size, k in enumerate(numbers)]).collect())
    langs = [r.lang for r in totals]
    if not langs:
        return LanguageModel([])
    model = LanguageModel(langs, mapped_folder(spark, "language-counts"), min(1 << 16, max(16, docs.rdd.getNumPartitions())),
                          {size: np.array([r[size + 1] for r in totals], float) for size in range(LONGEST + 1)})
    write_counts(counts, model.folder, "word", model.shards, langs)
    write_counts(ngram_counts(counts), model.folder, "gram", model.shards, langs)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.predict(t.as_py() for t in batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document; a fourth of them, held out, is never learned from."""
    docs = read_table(spark, base, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = train_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
