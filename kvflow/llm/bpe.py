"""Byte-pair encoding and decoding with a public vocabulary of words with end marks.

A word's adjacent pairs are the leaves of a segment tree.  A leaf holds the
pair's merge rank and its position as one number, and every inner node the
smaller of its children, so the root is the leftmost pair of the lowest
rank.  That pair is merged, which changes three leaves and the nodes above
them, until the root says that no pair can be merged.  Trees of words of
about the same length are kept as rows of one array and updated together.
In a very long word, all places of the root's pair are merged at once: what a
merge makes can only take part in later merges, so the result is the same.

Words are encoded once per task and remembered, in a table of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kvflow.llm.common import read_table

VOCABULARY = "word_bpe_49k.json"
REMEMBERED_CHUNKS = 300_000
TREE_CELLS = 1 << 19  # leaves of the trees that are updated together
LONG_WORD = 4096  # bytes from which a word has a tree for itself
_NONE = np.int64(1) << 62
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_FROM = "԰"  # from here on the installed Unicode tables may differ from the vocabulary's library


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class BpeCodec:
    """Encodes and decodes texts with one vocabulary file.

    The file's text rules apply: canonical composition, lower case, white space dropped, contractions,
    runs of letters, single digits and runs of other characters as words.  The strings of special
    tokens in a text become those tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        # the library only cuts texts into words here, which takes no vocabulary
        self.text_rules = json.dumps({**spec, "added_tokens": [], "model": {**spec["model"], "vocab": {}, "merges": []}})
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.decimals = [str(i) for i in range(len(self.tokens))]
        characters = _byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int64)
        self.last = np.array([vocabulary[c + end] for c in characters], np.int64)
        merges = spec["model"]["merges"]
        keys = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        first_use = np.full(len(self.tokens), len(merges))
        np.minimum.at(first_use, np.concatenate([keys >> 20, keys & 0xFFFFF]), np.tile(np.arange(len(merges)), 2))
        self.in_order = bool((first_use[self.merged] > np.arange(len(merges))).all())  # no merge uses what a later one makes
        self._start()

    def _start(self) -> None:
        self.library: Tokenizer | None = None  # needed for few scripts only
        self.bytes_of = {c: b for b, c in enumerate(_byte_characters())}
        self.split_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.known: dict[str, bytes] = {}  # the ids as 32-bit numbers, which take a third of the memory

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("library", "known", "split_special", "bytes_of")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """What the tree holds for pairs of symbols: rank and position, or none; a symbol below 0 is missing."""
        key = left << 20 | right
        found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[found] == key) & (left >= 0) & (right >= 0),
                        self.pair_ranks[found] * size + at, _NONE)

    def _merge(self, symbols: np.ndarray) -> None:
        """Merge the words in the rows of ``symbols``, padded with -1 to a power of two, in place."""
        n, size = symbols.shape
        tree = np.full((n, 2 * size), _NONE)
        tree[:, size:-1] = self._leaves(symbols[:, :-1], symbols[:, 1:], np.arange(size - 1), size)
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        # one more column on the right stands for the end of the word, one on the left for its start
        after = np.tile(np.arange(1, size + 2), (n, 1)).ravel()
        before = np.tile(np.arange(-1, size), (n, 1)).ravel()
        padded = np.concatenate([symbols, np.full((n, 1), -1)], axis=1)
        flat, cells = padded.ravel(), tree.ravel()
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            row, top = rows * (size + 1), rows * 2 * size
            root = cells[top + 1]
            at, new = root % size, self.merged[root // size]
            gone = after[row + at]
            nxt = after[row + gone]
            flat[row + at], flat[row + gone] = new, -1
            after[row + at], before[row + nxt] = nxt, at
            prev = before[row + at]
            had = prev >= 0
            prev = np.where(had, prev, at)
            cells[top + size + gone] = _NONE
            right = self._leaves(new, flat[row + nxt], at, size)
            cells[top + size + prev] = np.where(had, self._leaves(flat[row + prev], new, prev, size), right)
            cells[top + size + at] = right
            nodes = [(size + x) >> 1 for x in (at, gone, prev)]
            while nodes[0][0]:
                for node in nodes:
                    child = top + 2 * node
                    cells[top + node] = np.minimum(cells[child], cells[child + 1])
                nodes = [x >> 1 for x in nodes]
            rows = rows[cells[top + 1] < _NONE]
        symbols[:] = padded[:, :-1]

    def _merge_long(self, symbols: np.ndarray) -> None:
        """Merge one word, padded with -1 to a power of two, in place: all places of the lowest pair in one step."""
        size = len(symbols)
        tree = np.full(2 * size, _NONE)
        tree[size:-1] = self._leaves(symbols[:-1], symbols[1:], 0, 1)
        level = size
        while level > 1:
            tree[level // 2:level] = np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2])
            level //= 2
        padded = np.append(symbols, -1)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        while tree[1] < _NONE:
            rank, at = tree[1], np.ones(1, np.int64)
            while at[0] < size:
                at = np.repeat(2 * at, 2)
                at[1::2] += 1
                at = at[tree[at] == rank]
            at -= size
            if len(at) > 1 and padded[at[0]] == padded[after[at[0]]]:  # in a run of one symbol, every other pair
                starts = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))
                place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
                at = at[place % 2 == 0]
            gone = after[at]
            after[at] = after[gone]
            before[after[at]] = at
            padded[at], padded[gone] = self.merged[rank], -1
            prev = before[at]
            prev = prev[prev >= 0]
            changed = np.concatenate([at, prev])
            tree[size + gone] = _NONE
            tree[size + changed] = self._leaves(padded[changed], padded[after[changed]], 0, 1)
            nodes = np.sort(np.concatenate([changed, gone])) + size
            while nodes[0] > 1:
                nodes >>= 1
                if len(nodes) > 1:
                    nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])]
                tree[nodes] = np.minimum(tree[2 * nodes], tree[2 * nodes + 1])
        symbols[:] = padded[:-1]

    def encode_words(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """The token ids of each word, given as its UTF-8 bytes."""
        out: list[tuple[int, ...]] = [()] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        sizes = np.maximum(2, 2 ** np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
        for size in np.unique(sizes[lengths > 0]).tolist():
            members = np.flatnonzero((sizes == size) & (lengths > 0))
            step = max(1, TREE_CELLS // size)
            for some in (members[k:k + step] for k in range(0, len(members), step)):
                symbols = np.full((len(some), size), -1, np.int64)
                inside = np.arange(size) < lengths[some][:, None]
                symbols[inside] = self.inner[np.frombuffer(b"".join([words[i] for i in some.tolist()]), np.uint8)]
                ends = (np.arange(len(some)), lengths[some] - 1)
                symbols[ends] = self.last[[words[i][-1] for i in some.tolist()]]
                if size >= LONG_WORD and self.in_order:
                    for word in symbols:
                        self._merge_long(word)
                else:
                    self._merge(symbols)
                left = symbols >= 0
                ids, cuts = symbols[left].tolist(), np.cumsum(left.sum(axis=1)).tolist()
                for i, a, b in zip(some.tolist(), [0, *cuts], cuts, strict=False):
                    out[i] = tuple(ids[a:b])
        return out

    def _words(self, part: str) -> list[bytes]:
        if not part.isascii() and max(part) >= _FROM:
            if self.library is None:
                self.library = Tokenizer.from_str(self.text_rules)
            normal = self.library.normalizer.normalize_str(part)
            return [bytes(map(self.bytes_of.__getitem__, w)) for w, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        if not part.isascii():
            part = unicodedata.normalize("NFC", part)
            part = part.replace("Σ", "σ")  # str.lower() would choose the final form at the end of a word
        return [w.encode() for w in _PIECES.findall(part.lower())]

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks of text without white space and remember them."""
        plan: list[tuple[str, list[int | None]]] = []
        words: list[bytes] = []
        for chunk in chunks:
            parts: list[int | None] = []
            at = 0
            for m in self.split_special.finditer(chunk) if "<" in chunk and self.split_special else ():
                before = self._words(chunk[at:m.start()])
                words += before
                parts += [None] * len(before) + [self.special[m[0]]]
                at = m.end()
            rest = self._words(chunk[at:])
            words += rest
            plan.append((chunk, parts + [None] * len(rest)))
        ids = iter(self.encode_words(words))
        for chunk, parts in plan:
            self.known[chunk] = array("i", chain.from_iterable(next(ids) if p is None else (p,) for p in parts)).tobytes()

    def encode_batch(self, texts: list[str]) -> Iterator[list[int]]:
        """The token ids of each text."""
        for at in range(0, len(texts), 256):
            chunked = [regex.split(r"\s+", t) if regex.search("[\x1c-\x1f]", t) else t.split()
                       for t in texts[at:at + 256]]
            if len(self.known) > REMEMBERED_CHUNKS:
                self.known.clear()
            new = set(chain.from_iterable(chunked)).difference(self.known)
            self._learn(new)
            for chunks in chunked:
                yield array("i", b"".join(map(self.known.__getitem__, chunks))).tolist()

    def encode(self, text: str) -> list[int]:
        return next(self.encode_batch([text]))

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings, parted by spaces; this vocabulary keeps the end marks of words in them."""
        return " ".join(map(self.tokens.__getitem__, ids))


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(docs: DataFrame, codec: BpeCodec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens array<int>) of every row; null and blank texts have no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = list(codec.encode_batch([t or "" for t in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["id", "tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, tokens array<int>").withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded and decoded again; null and blank texts have no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for at in range(0, batch.num_rows, 256):
                for ids in codec.encode_batch([t or "" for t in batch.column(1).slice(at, 256).to_pylist()]):
                    counts.append(len(ids))
                    ids_sha.append(hashlib.sha256(" ".join(map(codec.decimals.__getitem__, ids)).encode()).hexdigest())
                    text_sha.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                                              pa.array(text_sha, pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded with the public vocabulary and decoded again: token count and digests of both."""
    return encoding_digests(read_table(spark, base, "documents"), BpeCodec(vocabulary_path()))
