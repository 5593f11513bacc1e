"""Perplexity under an interpolated modified Kneser-Ney model of word pairs.

Tasks count words and adjacent pairs of the training texts as arrays of
hashes.  Spark brings the partial counts of each hash range together, and
the task that adds them up writes the range as sorted arrays to a folder
that all workers share.  For scoring, workers map those files into memory
and look up the sorted hashes of a batch, so no process holds the model.

The probability of a word after another is its discounted pair count, plus
what the discounts leave over times the share of all distinct pairs that
end in the word, itself discounted and interpolated with even chances.
There are three discounts, for counts of one, two and more, estimated from
how many pairs have each of the counts one to four.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.llm.common import Scratch, mapped_folder, read_table, save_array
from kvflow.llm.language import fold_of
from kvflow.llm.words import mix_pair, span_hashes, text_batches, word_spans

COUNTED_AT_ONCE = 3_000_000  # tokens that a task counts before it sends counts on
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_SHORT = np.uint64(16)  # pairs are counted by the upper 48 bits of their words' hashes
_TOP = np.uint64(48)
_PARTS = "kind int, shard int, a binary, b binary, n binary"


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts): the tokens of the texts between ``offsets``, each text's words and one end."""
    starts, ends, counts = word_spans(data, offsets)
    last = np.cumsum(counts)
    return np.insert(span_hashes(data, starts, ends), last, END), counts + 1


def pairs(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What comes before each token: the token before it in its text, or the start."""
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[np.cumsum(counts) - counts] = START
    return before


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of two shortened hashes; pairs that begin with one frequent word spread over all shards."""
    return mix_pair(before, word)


def _shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> _TOP) * np.uint64(shards)) >> np.uint64(16)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sorted distinct keys, a position of each, sums of their counts)."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], order[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _pack(short: np.ndarray) -> np.ndarray:
    return short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _rows(kind: int, shard: np.ndarray, a: np.ndarray, b: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
    """One row for each shard, its entries as bytes."""
    order = np.argsort(shard, kind="stable")
    present, at = np.unique(shard[order], return_index=True)
    cut = lambda x: np.split(x[order], at[1:]) if len(at) else []
    # counts of one, the most frequent, are told by their place: they come last
    out = {"kind": [], "shard": [], "a": [], "b": [], "n": []}
    for s, x, y, c in zip(present.tolist(), cut(a), cut(b) if b is not None else [None] * len(at), cut(n), strict=True):
        many = np.argsort(c == 1, kind="stable")
        out["kind"].append(kind)
        out["shard"].append(s)
        out["a"].append(x[many].tobytes())
        out["b"].append(None if y is None else y[many].tobytes())
        out["n"].append(c[c != 1].astype(np.int64).tobytes())
    types = {"kind": pa.int32(), "shard": pa.int32(), "a": pa.binary(), "b": pa.binary(), "n": pa.binary()}
    return pa.RecordBatch.from_pydict({k: pa.array(v, types[k]) for k, v in out.items()})


def _counts(n: bytes, length: int) -> np.ndarray:
    out = np.ones(length, np.int64)
    many = np.frombuffer(n, np.int64)
    out[:len(many)] = many
    return out


def _discounts(n: np.ndarray) -> np.ndarray:
    """What to take from counts of none, one, two and more, given how many entries have counts 1 to 4."""
    if (n == 0).any():
        return np.array([0, 0.5, 1.0, 1.5])  # too little text to estimate them
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k) for k in (1, 2, 3))])


def _histogram(n: np.ndarray) -> list[int]:
    return [int((n == k).sum()) for k in (1, 2, 3, 4)]


@dataclass
class KneserNeyModel:
    """A model's folder and totals; arrays are mapped when first needed."""

    folder: str
    shards: int
    tokens: int = 0
    words: int = 0
    pairs: int = 0
    discount: np.ndarray = field(default_factory=lambda: np.zeros(4))
    end_discount: np.ndarray = field(default_factory=lambda: np.zeros(4))
    left_over: float = 1.0

    def __post_init__(self) -> None:
        self.maps: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}

    def _map(self, name: str, kind: type) -> np.ndarray:
        if name not in self.maps:
            path = f"{self.folder}/{name}"
            full = os.path.exists(path) and os.path.getsize(path)
            self.maps[name] = np.memmap(path, kind, "r") if full else np.empty(0, kind)
        return self.maps[name]

    def look_up(self, table: str, keys: np.ndarray, shard: np.ndarray, columns: int = 1) -> np.ndarray:
        """The table's columns for sorted keys, whose shards ascend; 0 where a key is missing."""
        out = np.zeros((len(keys), columns), np.int64)
        present, at = np.unique(shard, return_index=True)
        for s, a, b in zip(present.tolist(), at, [*at[1:], len(keys)], strict=False):
            stored = self._map(f"{table}-{s}", np.uint64)
            if len(stored):
                place = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                hit = stored[place] == keys[a:b]
                values = self._map(f"{table}-{s}-n", np.int64).reshape(-1, columns)
                if table == "pair":  # only counts above one are stored; they are looked up by their own sorted keys
                    out[a:b, 0] = hit
                    more = self._map(f"more-{s}", np.uint64)
                    if len(more):
                        place = np.minimum(np.searchsorted(more, keys[a:b]), len(more) - 1)
                        out[a:b, 0] = np.where(more[place] == keys[a:b], values[place, 0], out[a:b, 0])
                else:
                    out[a:b] = np.where(hit[:, None], values[place], 0)
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, and log10 of its probability by plain word counts and by the model."""
        hashes, counts = tokens(data, offsets)
        before = pairs(hashes, counts)
        words, where = np.unique(np.concatenate([hashes, before]), return_inverse=True)
        where, origin = where[:len(hashes)], where[len(hashes):]
        shard = _shards(words, self.shards)
        seen = self.look_up("word", words, shard)[:, 0]
        short = words >> _SHORT
        ends = self.look_up("end", short, shard)[:, 0]
        n1, n2, n3, total = self.look_up("start", short, shard, 4).T
        plain = np.log10((seen + 1) / (self.tokens + self.words + 1))
        distinct = max(1, self.pairs)
        lower = (ends - self.end_discount[np.minimum(ends, 3)]) / distinct + self.left_over / (self.words + 1)
        rest = np.where(total > 0, (self.discount[1] * n1 + self.discount[2] * n2 + self.discount[3] * n3) / np.maximum(total, 1), 1)
        keys = pair_keys(short[origin], short[where])
        unique, back = np.unique(keys, return_inverse=True)
        found = self.look_up("pair", unique, _shards(unique, self.shards))[:, 0][back]
        upper = (found - self.discount[np.minimum(found, 3)]) / np.maximum(total[origin], 1)
        model = np.log10(upper + rest[origin] * lower[where])
        at = np.cumsum(counts) - counts
        return (counts, np.add.reduceat((seen[where] > 0).astype(np.int64), at), np.add.reduceat(plain[where], at),
                np.add.reduceat(model, at))


def _count(texts: DataFrame, shards: int) -> DataFrame:
    """Partial counts of words (kind 0) and pairs (kind 1) by shard."""
    def flush(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if not parts:
            return
        hashes, before = (np.concatenate(x) for x in zip(*parts, strict=True))
        parts.clear()
        words, _, n = _sums(hashes, np.ones(len(hashes), np.int64))
        yield _rows(0, _shards(words, shards), words, None, n)
        before, hashes = before >> _SHORT, hashes >> _SHORT
        keys, at, n = _sums(pair_keys(before, hashes), np.ones(len(hashes), np.int64))
        yield _rows(1, _shards(keys, shards), _pack(before[at]), _pack(hashes[at]), n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, data, offsets in text_batches(batch.column(0)):
                hashes, counts = tokens(data, offsets)
                parts.append((hashes, pairs(hashes, counts)))
                if sum(len(p[0]) for p in parts) > COUNTED_AT_ONCE:
                    yield from flush(parts)
        yield from flush(parts)

    return texts.mapInArrow(run, _PARTS)


def _successors(before: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, what, how many) of a shard's pairs: how many were seen once (1), twice (2) and more often (3), and how often those were (4)."""
    out = []
    for what in (1, 2, 3, 4):
        own = np.minimum(n, 3) == min(what, 3)
        words, _, sums = _sums(before[own], n[own] if what == 4 else np.ones(own.sum(), np.int64))
        out.append((words, np.full(len(words), what, np.uint8), sums))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def _add_up(parts: DataFrame, folder: str, shards: int) -> DataFrame:
    """Write the word and pair tables; returns totals, and partial counts of pairs by their end (kind 2) and first word (kind 3)."""
    def run(table: pa.Table) -> pa.Table:
        kind, shard = table["kind"][0].as_py(), table["shard"][0].as_py()
        first, second, n = (table[c].to_pylist() for c in ("a", "b", "n"))
        if kind == 0:
            words = np.concatenate([np.frombuffer(x, np.uint64) for x in first])
            words, _, n = _sums(words, np.concatenate([_counts(c, len(x) // 8) for x, c in zip(first, n, strict=True)]))
            save_array(folder, f"word-{shard}", words)
            save_array(folder, f"word-{shard}-n", n)
            return pa.Table.from_batches([_totals(0, [len(words), int(n.sum())])])
        before, ends = (np.concatenate([_unpack(x) for x in part]) for part in (first, second))
        keys, at, n = _sums(pair_keys(before, ends), np.concatenate([_counts(c, len(x) // 6) for x, c in zip(first, n, strict=True)]))
        save_array(folder, f"pair-{shard}", keys)
        save_array(folder, f"more-{shard}", keys[n > 1])
        save_array(folder, f"pair-{shard}-n", n[n > 1])
        starts, what, many = _successors(before[at], n)
        ends = ends[at]
        ends, _, n_before = _sums(ends, np.ones(len(ends), np.int64))
        return pa.Table.from_batches([_totals(1, [len(keys), *_histogram(n)]),
                                      _rows(2, _shards(ends << _SHORT, shards), _pack(ends), None, n_before),
                                      _rows(3, _shards(starts << _SHORT, shards), _pack(starts), what, many)])

    return parts.groupBy("kind", "shard").applyInArrow(run, _PARTS)


def _totals(kind: int, values: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "kind": pa.array([kind], pa.int32()), "shard": pa.array([0], pa.int32()), "a": pa.array([None], pa.binary()),
        "b": pa.array([None], pa.binary()), "n": pa.array([np.array(values, np.int64).tobytes()], pa.binary())})


def _add_ends(parts: DataFrame, folder: str) -> DataFrame:
    """Write how many different words come before each word, and how its successors are counted; returns totals."""
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        first, n = table["a"].to_pylist(), table["n"].to_pylist()
        words = np.concatenate([_unpack(x) for x in first])
        n = np.concatenate([_counts(c, len(x) // 6) for x, c in zip(first, n, strict=True)])
        if table["kind"][0].as_py() == 3:
            what = np.concatenate([np.frombuffer(x, np.uint8) for x in table["b"].to_pylist()])
            starts, place = np.unique(words, return_inverse=True)
            split = np.zeros((len(starts), 4), np.int64)
            np.add.at(split, (place, what - 1), n)
            split[:, 3] += split[:, 0] + 2 * split[:, 1]  # all occurrences as a first word
            save_array(folder, f"start-{shard}", starts)
            save_array(folder, f"start-{shard}-n", split)
            return pa.Table.from_batches([_totals(3, [0] * 5)])
        ends, _, n = _sums(words, n)
        save_array(folder, f"end-{shard}", ends)
        save_array(folder, f"end-{shard}-n", n)
        return pa.Table.from_batches([_totals(2, [int((n > 2).sum()), *_histogram(n)])])

    return parts.groupBy("kind", "shard").applyInArrow(run, _PARTS)


def train(docs: DataFrame, text_col: str = "text") -> KneserNeyModel:
    """Count the texts of ``docs``, null as empty, and write their model."""
    spark = docs.sparkSession
    shards = min(1 << 16, max(16, docs.rdd.getNumPartitions()))
    model = KneserNeyModel(mapped_folder(spark, "language-model"), shards)
    added = Scratch(spark, "pair-ends").save(
        _add_up(_count(docs.select(text_col), shards), model.folder, shards), "added")
    for r in added.where("kind < 2").select("kind", "n").collect():  # one row for each shard and kind
        values = np.frombuffer(r.n, np.int64)
        if r.kind == 0:
            model.words += int(values[0])
            model.tokens += int(values[1])
        else:
            model.pairs += int(values[0])
            model.discount = model.discount + values[1:]
    model.discount = _discounts(model.discount)
    more, counts = 0, np.zeros(4, np.int64)
    for r in _add_ends(added.where("kind >= 2"), model.folder).select("n").collect():
        values = np.frombuffer(r.n, np.int64)
        more, counts = more + int(values[0]), counts + values[1:]
    if model.pairs:
        model.end_discount = _discounts(counts)
        model.left_over = float(model.end_discount[1:] @ [counts[0], counts[1], more]) / model.pairs
    return model


def score_texts(docs: DataFrame, model: KneserNeyModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every row; a null text is its end alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_batches(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(offsets) - 1), *map(pa.array, model.score(data, offsets))],
                    names=["id", "n_tokens", "n_known", "base_score", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, "
                                  "base_score double, score double")


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log10 probability by word counts alone and by the model; a seventh, held out, is not learned from."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 7) == 2
    model = train(docs.where(~held_out))
    scores = score_texts(docs, model)
    return scores.select(F.col("id").alias("doc_id"), fold_of("id", 7).eqNullSafe(2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
