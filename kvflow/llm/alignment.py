"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a space and the text into tokens, so every byte offset
lies in one token of each side.  ``merge_asof``, keyed by document, finds
the token of the other side that covers each token's start; both directions
together give every pair of tokens that overlap, as the later start of two
overlapping tokens lies in the other token.  Offsets at which tokens of both
sides end cut them into groups.

How often two ids are linked is counted over all documents.  The counts are
written as sorted arrays to a folder that all workers share and map into
memory, so no process holds them and no document's links are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kvflow.llm.bpe import _byte_characters
from kvflow.llm.common import Scratch, mapped_folder, read_table, save_array

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
BATCH_BYTES = 1 << 18
LINKS_AT_ONCE = 1 << 20
REMEMBERED_WORDS = 300_000
SHARDS = 256
# the split pattern of the byte-level vocabulary
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORD_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LONG_SPACE = re.compile(r"\s{5000}")  # the fast encoder's split fails on far longer ones


class ByteTokenizer:
    """Byte-level BPE of a vocabulary file; the strings of special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.source = f.read()
        self._start()

    def _start(self) -> None:
        spec = json.loads(self.source)
        special = {t["content"] for t in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.pieces = [b""] * (1 + max(ranks.values()))
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.library: Tokenizer | None = None

    def __getstate__(self) -> dict:
        return {"source": self.source}

    def __setstate__(self, state: dict) -> None:
        self.source = state["source"]
        self._start()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The token ids of a space and each text."""
        return [self._slow(" " + t) if _LONG_SPACE.search(t) else self.fast.encode_ordinary(" " + t) for t in texts]

    def _slow(self, text: str) -> list[int]:
        if self.library is None:
            self.library = Tokenizer.from_str(self.source)
            self.library.encode_special_tokens = True
        return self.library.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """BPE over pieces with single bytes for what the vocabulary lacks; it puts a space before a text by itself."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.source = f.read()
        self._start()

    def _start(self) -> None:
        self.model = SentencePieceProcessor(model_proto=self.source)
        names = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for _, p in names):
            raise ValueError("the vocabulary has pieces that go on after a space, so texts cannot be encoded word by word")
        self.pieces = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in names]

    def __getstate__(self) -> dict:
        return {"source": self.source}

    def __setstate__(self, state: dict) -> None:
        self.source = state["source"]
        self._start()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The token ids of a space and each text."""
        return self.model.encode(texts, num_threads=1)


class WordTokens:
    """What both tokenizers make of words, each encoded once and remembered.

    Texts part at single spaces between other characters than white space.  No token of either
    vocabulary goes on after such a space, so a text's tokens are those of its words, each with a
    space before it.
    """

    def __init__(self, tokenizers: tuple[ByteTokenizer, PieceTokenizer]):
        self.tokenizers = tokenizers
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = [np.empty(0, np.int64) for _ in self.tokenizers]
        self.offsets = [np.zeros(1, np.int64) for _ in self.tokenizers]
        self.whole = np.empty(0, bool)

    def _learn(self, words: list[str]) -> None:
        whole = np.ones(len(words), bool)
        for side, tokenizer in enumerate(self.tokenizers):
            tokens = tokenizer.encode(words)
            whole &= [b"".join(map(tokenizer.pieces.__getitem__, t)) == b" " + w.encode() for t, w in zip(tokens, words, strict=True)]
            self.ids[side] = np.concatenate([self.ids[side], np.fromiter(chain.from_iterable(tokens), np.int64)])
            ends = self.offsets[side][-1] + np.cumsum([len(t) for t in tokens])
            self.offsets[side] = np.concatenate([self.offsets[side], ends])
        self.whole = np.concatenate([self.whole, whole])
        self.known.update(zip(words, range(len(self.known), len(self.whole)), strict=True))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both tokenizers all token ids and the number of tokens in each text.

        Texts that are empty, or that a tokenizer does not keep byte for byte, have no tokens.
        """
        parts = [_WORD_SPACE.split(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        new = set(chain.from_iterable(parts)).difference(self.known)
        if new:
            self._learn(list(new))
        sizes = np.array([len(p) for p in parts])
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, sizes.sum())
        text = np.repeat(np.arange(len(texts)), sizes)
        lossy = np.zeros(len(texts), bool)
        lossy[text[~self.whole[codes]]] = True
        codes, text = codes[~lossy[text]], text[~lossy[text]]
        out = []
        for ids, offsets in zip(self.ids, self.offsets, strict=True):
            n = offsets[codes + 1] - offsets[codes]
            places = np.arange(n.sum()) + np.repeat(offsets[codes] - np.cumsum(n) + n, n)
            out.append((ids[places], np.bincount(text, n, minlength=len(texts)).astype(np.int64)))
        return out


@dataclass
class Side:
    """The tokens of one tokenizer over a run of texts: ids, byte offsets, text numbers and group numbers."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    group: np.ndarray | None = None

    def counts(self, texts: int) -> np.ndarray:
        return np.bincount(self.text, minlength=texts)


def _side(ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> Side:
    ends = np.cumsum(lengths[ids])
    return Side(ids, ends - lengths[ids], ends, np.repeat(np.arange(len(counts)), counts))


def covering(tokens: Side, others: Side) -> np.ndarray:
    """For each token the position of the other side's token that covers its start."""
    left = pd.DataFrame({"at": tokens.starts, "text": tokens.text})
    right = pd.DataFrame({"at": others.starts, "text": others.text, "other": np.arange(len(others.ids))})
    return pd.merge_asof(left, right, on="at", by="text")["other"].to_numpy(np.int64)


@dataclass
class Alignment:
    """Both sides' tokens of a run of texts, and their links in the order of the later token's start."""

    texts: int
    a: Side
    b: Side
    link_a: np.ndarray
    link_b: np.ndarray

    def group_counts(self) -> np.ndarray:
        """Number of groups in each text."""
        last = np.flatnonzero(np.diff(self.a.group, append=-1))
        return np.bincount(self.a.text[last], minlength=self.texts)


class Aligner:
    """Aligns texts under a pair of tokenizers."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self._start()

    def _start(self) -> None:
        self.words = WordTokens((self.a, self.b))
        self.lengths = [np.array([len(p) for p in side.pieces]) for side in (self.a, self.b)]
        self.shown: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return {"a": self.a, "b": self.b}

    def __setstate__(self, state: dict) -> None:
        self.a, self.b = state["a"], state["b"]
        self._start()

    def align(self, texts: list[str | None]) -> Alignment:
        """Texts that are null or empty, or that a tokenizer does not keep byte for byte, have no tokens."""
        a, b = (_side(*tokens, lengths) for tokens, lengths in
                zip(self.words.encode([t or "" for t in texts]), self.lengths, strict=True))
        b_of_a, a_of_b = covering(a, b), covering(b, a)
        shared = np.intersect1d(a.ends, b.ends, assume_unique=True)
        a.group, b.group = np.searchsorted(shared, a.ends), np.searchsorted(shared, b.ends)
        # tokens that start together are found from both sides
        alone = np.flatnonzero(a.starts[a_of_b] != b.starts) if len(b.ids) else np.empty(0, np.int64)
        link_a, link_b = (np.empty(len(a.ids) + len(alone), np.int64) for _ in range(2))
        place_a = np.arange(len(a.ids)) + np.searchsorted(b.starts[alone], a.starts)
        place_b = np.arange(len(alone)) + a_of_b[alone] + 1
        link_a[place_a], link_b[place_a] = np.arange(len(a.ids)), b_of_a
        link_a[place_b], link_b[place_b] = a_of_b[alone], alone
        return Alignment(len(texts), a, b, link_a, link_b)

    def listings(self, found: Alignment) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        n, m = len(self.a.pieces), len(self.b.pieces)
        if self.shown is None:
            self.shown = np.array([f"{i}{mark}" for size, marks in ((n, ",|"), (m, ",;")) for mark in marks for i in range(size)], object)
        a, b = found.a, found.b
        words = np.empty(len(a.ids) + len(b.ids), np.int64)
        last_a, last_b = (np.diff(side.group, append=-1) != 0 for side in (a, b))
        words[np.arange(len(a.ids)) + np.searchsorted(b.group, a.group)] = a.ids + n * last_a
        words[np.arange(len(b.ids)) + np.searchsorted(a.group, b.group, "right")] = 2 * n + b.ids + m * last_b
        cuts = np.cumsum(a.counts(found.texts) + b.counts(found.texts))[:-1]
        return ["".join(part.tolist())[:-1] for part in np.split(self.shown[words], cuts)]


def tokenizer_pair(folder: str | None = None) -> Aligner:
    """The byte-level and the piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Aligner(ByteTokenizer(os.path.join(folder, BYTE_VOCABULARY)), PieceTokenizer(os.path.join(folder, PIECE_VOCABULARY)))


def _runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """(first, end) of runs of rows of at most ``limit`` in total, or of one larger row; ``sizes`` are running totals."""
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + limit, "right")))
        yield at, to
        at = to


def _per_text(docs: DataFrame, id_col: str, text_col: str, schema: str,
              made: Callable[[list[str | None]], list[pa.Array]]) -> DataFrame:
    """The id and what ``made`` gives for runs of texts of about ``BATCH_BYTES``."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, {schema}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            for at, to in _runs(sizes, BATCH_BYTES):
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([part.column(0), *made(part.column(1).to_pylist())], names=names)

    return source.mapInArrow(run, schema)


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, kind))


def align_texts(docs: DataFrame, aligner: Aligner, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, a, b, a_group, b_group) of every row: both sides' token ids, and for each token its group's number in the text.

    Texts that are null or empty, or that a tokenizer does not keep byte for byte, have empty arrays.
    """
    def made(texts: list[str | None]) -> list[pa.Array]:
        found = aligner.align(texts)
        before = np.cumsum(found.group_counts()) - found.group_counts()
        tokens = [_lists(s.ids, s.counts(found.texts), pa.int32()) for s in (found.a, found.b)]
        return tokens + [_lists(s.group - before[s.text], s.counts(found.texts), pa.int32()) for s in (found.a, found.b)]

    return _per_text(docs, id_col, text_col, "a array<int>, b array<int>, a_group array<int>, b_group array<int>", made)


def link_texts(docs: DataFrame, aligner: Aligner, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, groups_sha256, links) of every row.

    ``links`` has one number for each pair of tokens that overlap, the B id times the size of A's
    vocabulary plus the A id.  Without tokens the counts are 0 and the digest is the empty string.
    """
    size = len(aligner.a.pieces)
    narrow = size * len(aligner.b.pieces) < 1 << 31

    def made(texts: list[str | None]) -> list[pa.Array]:
        found = aligner.align(texts)
        digests = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in aligner.listings(found)]
        links = found.b.ids[found.link_b] * size + found.a.ids[found.link_a]
        counts = np.bincount(found.a.text[found.link_a], minlength=found.texts)
        return [pa.array(n, pa.int64()) for n in (found.a.counts(found.texts), found.b.counts(found.texts), found.group_counts())] + [
            pa.array(digests, pa.string()), _lists(links, counts, pa.int32() if narrow else pa.int64())]

    return _per_text(docs, id_col, text_col, "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
                                             f"links array<{'int' if narrow else 'bigint'}>", made)


class LinkCounts:
    """How often each pair of ids is linked, mapped from a folder of sorted arrays."""

    def __init__(self, folder: str, size: int, others: int):
        self.folder, self.size, self.others = folder, size, others
        self.maps: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}

    def _map(self, name: str, kind: type) -> np.ndarray:
        if name not in self.maps:
            self.maps[name] = np.memmap(f"{self.folder}/{name}", kind, "r")
        return self.maps[name]

    def write(self, links: DataFrame) -> None:
        """Count the links of all rows; all pairs of one B id go to the same file, at most one for each A id."""
        def add(rows: pa.Table) -> pa.Table:
            shard, pairs, n = rows["shard"][0].as_py(), rows["pair"].to_numpy(), rows["n"].to_numpy()
            order = np.argsort(pairs)
            pairs, n = pairs[order], n[order]
            first = np.flatnonzero(np.diff(pairs // self.size, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(n, first), np.diff(first, append=len(n)))
            save_array(self.folder, f"pairs-{shard}", pairs.astype(np.int64))
            save_array(self.folder, f"counts-{shard}", n.astype(np.int64))
            save_array(self.folder, f"best-{shard}", n == highest)
            return rows.select(["shard"]).slice(0, 1)

        counts = links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).withColumn(
            "pair", F.col("pair").cast("bigint"))
        shard = F.expr(f"int(pair div {self.size} * {SHARDS} div {self.others})")
        counts.select(shard.alias("shard"), "pair", "n").groupBy("shard").applyInArrow(add, "shard int").collect()  # at most SHARDS rows

    def look_up(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each link's count, and whether that is the highest count of its B id."""
        unique, back = np.unique(links, return_inverse=True)
        shards = unique // self.size * SHARDS // self.others
        present, at = np.unique(shards, return_index=True)
        counts, best = np.empty(len(unique), np.int64), np.empty(len(unique), bool)
        for shard, a, b in zip(present.tolist(), at, [*at[1:], len(unique)], strict=False):
            place = np.searchsorted(self._map(f"pairs-{shard}", np.int64), unique[a:b])
            counts[a:b], best[a:b] = self._map(f"counts-{shard}", np.int64)[place], self._map(f"best-{shard}", bool)[place]
        return counts[back], best[back]


def link_frequencies(linked: DataFrame, counts: LinkCounts) -> DataFrame:
    """The rows of :func:`link_texts` with (n_links, n_best, count_sum) in place of their links.

    ``n_best`` counts the links that are their B id's most frequent ones over all texts, ties
    included, and ``count_sum`` adds up how frequent each link is.
    """
    kept = [c for c in linked.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column(len(kept)).value_lengths().to_numpy(), dtype=np.int64)
            for at, to in _runs(sizes, LINKS_AT_ONCE):
                part = batch.slice(at, to - at)
                lists = part.column(len(kept))
                n, best = counts.look_up(lists.flatten().to_numpy().astype(np.int64))
                ends = np.cumsum(lists.value_lengths().to_numpy(), dtype=np.int64)
                sums = [np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[np.concatenate([[0], ends])]) for x in (best, n)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], pa.array(np.diff(ends, prepend=0)), *map(pa.array, sums)],
                                                 names=[*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"{c} {linked.schema[c].dataType.simpleString()}" for c in kept)
    return linked.select(*kept, "links").mapInArrow(run, f"{schema}, n_links bigint, n_best bigint, count_sum bigint")


def token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens under two public vocabularies: how many, how they group, and how usual their links are."""
    aligner = tokenizer_pair()
    linked = Scratch(spark, "token-links").save(link_texts(read_table(spark, base, "documents"), aligner), "links")
    counts = LinkCounts(mapped_folder(spark, "link-counts"), len(aligner.a.pieces), len(aligner.b.pieces))
    counts.write(linked)
    return link_frequencies(linked, counts).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
