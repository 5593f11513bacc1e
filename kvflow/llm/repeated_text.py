"""Removing long strings that repeat anywhere in a corpus, by a column-wise index of common prefixes.

Every string of ``LENGTH`` bytes has a core: 300 of its bytes, placed by
the smallest hash inside the string, so that equal strings have equal cores
at the same place.  Strings next to each other share a core and form a
segment.  Spark brings together the segments whose cores repeat; all others
hold nothing that repeats.  Segments with an equal copy repeat throughout
and need no further look, however many copies there are.

For the rest, the collection's sorted order of suffixes is built column by
column.  The segments are aligned at their cores.  Each round puts one more
symbol, the core counting as one, in front of every segment's suffix, sorts
by it, and updates the common prefixes of neighbours in the order by
sequential passes over the arrays of the round before.  A string repeats if
its suffix has a neighbour with a common prefix of ``LENGTH`` bytes.

A core that very many segments share, such as a licence inside texts that
otherwise differ, is grown by bytes on either side until its segments fall
into groups that fit in one index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.llm.common import Scratch, read_table
from kvflow.llm.words import mix_pair, running_hash, spans_of, text_batches

LENGTH = 400
CORE = 300
GRID = LENGTH - CORE
ANCHOR = 64  # bytes under the hash that places cores
INDEXED_AT_ONCE = 50_000  # segments of one core in one index; an index holds at most twice as many
_POSITION = np.uint64(0xFFFFFFFF)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:n], upto[width - 1:width - 1 + n])


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first, last, core, core hash, hash) of the segments of the texts between ``offsets``.

    A segment holds the strings that start from ``first`` to ``last``; ``core`` is where their core
    starts.  All positions count from the start of ``data``.
    """
    empty = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    total = running_hash(data)
    grams = np.arange(len(data) - ANCHOR + 1)
    keys = (spans_of(total, grams, grams + ANCHOR) & ~_POSITION) | grams.astype(np.uint64)
    anchor = (_sliding_minimum(keys, LENGTH - ANCHOR + 1) & _POSITION).astype(np.int64)
    start = np.arange(len(anchor))
    core = anchor - (anchor - start) // GRID * GRID
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(start)]
    whole = start + LENGTH <= offsets[text + 1]
    start, core, text = start[whole], core[whole], text[whole]
    new = np.ones(len(start), bool)
    new[1:] = (core[1:] != core[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    text, core, first, last = text[first], core[first], start[first], start[last]
    own = mix_pair(spans_of(total, first, last + LENGTH), (core - first).astype(np.uint64) + np.uint64(1))
    return text, first, last, core, spans_of(total, core, core + CORE), own


_SEGMENT = "core bigint, own bigint, n int, doc bigint, first int, last int, at int"


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of (doc, text), each distinct one of a batch once with its number there.

    Those that repeat within the batch are known to repeat and come again, joined to runs, without a core.
    """
    for batch in batches:
        for row, data, offsets in text_batches(batch.column(1), 1 << 20):
            text, first, last, core, core_hash, own = segments(data, offsets)
            if not len(text):
                continue
            _, at, back, n = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
            docs = batch.column(0).to_numpy()[row:row + len(offsets) - 1]
            low = offsets[text]
            again = np.flatnonzero(n[back] > 1)
            if len(again):
                joins = (text[again][1:] == text[again][:-1]) & (first[again][1:] == last[again][:-1] + 1)
                begin = again[np.concatenate(([True], ~joins))]
                end = again[np.concatenate((~joins, [True]))]
                none = pa.nulls(len(begin), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, none, pa.nulls(len(begin), pa.int32()), pa.array(docs[text[begin]]),
                     pa.array((first[begin] - low[begin]).astype(np.int32)), pa.array((last[end] - low[end]).astype(np.int32)),
                     pa.nulls(len(begin), pa.int32())], names=["core", "own", "n", "doc", "first", "last", "at"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(core_hash[at].view(np.int64)), pa.array(own[at].view(np.int64)), pa.array(n.astype(np.int32)),
                 pa.array(docs[text[at]]), *(pa.array((x[at] - low[at]).astype(np.int32)) for x in (first, last, core))],
                names=["core", "own", "n", "doc", "first", "last", "at"])


def _reorder(common: np.ndarray, places: np.ndarray, same: np.ndarray, more: int) -> np.ndarray:
    """Common prefixes of neighbours after a round.

    ``common[i]`` is that of suffixes i - 1 and i in the old order, ``places`` the old place of each
    suffix in the new order, and ``same`` whether a new suffix has the symbol of the one before it,
    which is ``more`` bytes long.  Of two suffixes it is the least between their places.
    """
    out = np.zeros(len(places), np.int64)
    right = np.flatnonzero(same)
    low, high = places[right - 1] + 1, places[right]
    length = high - low + 1
    level, table, least = 0, common, np.zeros(len(right), np.int64)
    while len(right):
        fits = (length >> level) == 1  # covered by two spans of 2**level
        least[fits] = np.minimum(table[low[fits]], table[high[fits] - (1 << level) + 1])
        if not (length >> (level + 1)).any():
            break
        table = np.minimum(table[:-(1 << level)], table[1 << level:])
        level += 1
    out[right] = least + more
    return out


def repeated_starts(group: np.ndarray, left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Which strings of some segments repeat: a row for each segment, a column for each distance before the core.

    ``group`` numbers the cores, ``left`` and ``right`` are a segment's bytes before and after its core.
    """
    n = len(group)
    before, after = np.full((GRID, n), -1, np.int16), np.full((GRID, n), -1, np.int16)
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        before[:len(a), i] = np.frombuffer(a, np.uint8)[::-1]
        after[:len(b), i] = np.frombuffer(b, np.uint8)
    order, common = np.arange(n), np.zeros(n, np.int64)

    def insert(symbols: np.ndarray, more: int) -> None:
        nonlocal order, common
        places = np.argsort(symbols[order], kind="stable")
        order_new = order[places]
        own = symbols[order_new]
        same = np.zeros(n, bool)
        same[1:] = (own[1:] == own[:-1]) & (own[1:] >= 0)  # ends of segments equal nothing
        order, common = order_new, _reorder(common, places, same, more)

    for column in after[::-1]:
        insert(column, 1)
    insert(group, CORE)
    out = np.zeros((n, GRID), bool)
    for distance in range(GRID):
        if distance:
            insert(before[distance - 1], 1)
        long = common >= LENGTH
        out[order, distance] = long | np.append(long[1:], False)
    return out


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, first, last) of the repeating strings among segments sorted by core."""
    def index(rows: list[dict]) -> pa.RecordBatch:
        group = np.unique([r["core"] for r in rows], return_inverse=True)[1]
        found = repeated_starts(group, [r["left"] for r in rows], [r["right"] for r in rows])
        docs, first, last = [], [], []
        for r, hit in zip(rows, found, strict=True):
            if r["alone"] and hit.any():
                starts = r["at"] - np.flatnonzero(hit)[::-1]
                starts = starts[(starts >= r["first"]) & (starts <= r["last"])]
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else ():
                    docs.append(r["doc"])
                    first.append(run[0])
                    last.append(run[-1])
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                                          names=["doc", "first", "last"])

    waiting: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if len(waiting) >= INDEXED_AT_ONCE and row["core"] != waiting[-1]["core"]:
                yield index(waiting)
                waiting = []
            waiting.append(row)
    if waiting:
        yield index(waiting)


def _grow_cores(strings: DataFrame, most: int, scratch: Scratch) -> tuple[list[DataFrame], list[DataFrame]]:
    """Segments in groups of at most ``most`` with the same core, and runs of strings that surely repeat.

    A string leaves ``GRID`` bytes to the sides of its core, so two equal strings also agree on half of
    them either before or after it.  Each round groups the segments once by the former and once by the
    latter, and goes on with the groups that are still too large.  When no byte is left, a whole string
    is shared.  Segments alone in their group share no string that it stands for.
    """
    left = GRID - F.col("before") - F.col("after")
    more_before = F.floor((left + 2) / 2).cast("int")
    more_after = left + 1 - more_before
    size = F.octet_length("left")
    sides = F.array(
        F.struct(F.lit(0).alias("side"), (F.col("before") + more_before).alias("before"), F.col("after"),
                 F.when(size >= F.col("before") + more_before,
                        F.substring("left", size - F.col("before") - more_before + 1, more_before)).alias("bytes")),
        F.struct(F.lit(1).alias("side"), F.col("before"), (F.col("after") + more_after).alias("after"),
                 F.when(F.octet_length("right") >= F.col("after") + more_after,
                        F.substring("right", F.col("after") + 1, more_after)).alias("bytes")))
    columns = strings.columns
    fitting, certain, number = [], [], 0
    state = strings.withColumns({"before": F.lit(0), "after": F.lit(0)})
    while not state.isEmpty():
        grown = state.withColumn("s", F.explode(sides)).where("s.bytes is not null").select(
            F.xxhash64("core", "s.side", "s.bytes").alias("core"), *[c for c in columns if c != "core"], "s.before", "s.after")
        sizes = grown.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.count_if("alone").alias("open")).where(
            "n > 1 and open > 0").select("core", (F.col("n") > most).alias("large"))
        grown = scratch.save(grown.join(sizes, "core"), f"grown{number}")
        fitting.append(grown.where("not large").select(*columns))
        start = F.col("at") - F.col("before")
        certain.append(grown.where(F.col("large") & F.col("alone") & (left == 0)).select(
            "doc", start.alias("first"), start.alias("last")))
        state, number = grown.where(F.col("large") & (left > 0)).drop("large"), number + 1
    return fitting, certain


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the strings that start in the given runs."""
    for batch in batches:
        out: dict[str, list] = {"id": [], "n_bytes": [], "removed": [], "kept": []}
        for r in batch.to_pylist():
            spans: list[list[int]] = []
            for first, last in sorted((x["first"], x["last"] + LENGTH) for x in r["runs"]):
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], last)
                else:
                    spans.append([first, last])
            cuts = [0, *(x for s in spans for x in s), len(r["data"])]
            out["id"].append(r["id"])
            out["n_bytes"].append(len(r["data"]))
            out["removed"].append([{"first": a, "end": b} for a, b in spans])
            out["kept"].append(b"".join(r["data"][a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["id"], batch.schema.field("id").type), pa.array(out["n_bytes"], pa.int64()),
             pa.array(out["removed"], pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
             pa.array(out["kept"], pa.binary())], names=["id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   indexed_at_once: int = INDEXED_AT_ONCE) -> DataFrame:
    """(id, n_bytes, removed, kept) of every row: the removed byte spans and the bytes that are left.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts elsewhere, in the same text
    or another; strings never cross texts.  Null counts as empty.  Rows with equal texts are told apart
    by nothing but their number, so repeated ids do no harm.  ``indexed_at_once`` bounds how many
    segments of one core a task compares; the result does not depend on it.
    """
    scratch = Scratch(docs.sparkSession, "repeated-text")
    text = F.coalesce(text_col, F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("doc"), text.alias("text"))
    found = docs.select("doc", "text").mapInArrow(_find_segments, _SEGMENT)
    shared = found.where("core is not null").groupBy("core").agg(F.sum("n").alias("all")).where(F.col("all") > 1).select("core")
    found = scratch.save(found.join(shared.withColumn("shared", F.lit(True)), "core", "left").where(
        "shared or core is null").drop("shared"), "segments")
    place = F.struct("doc", "first", "last", "at")
    distinct = scratch.save(found.where("core is not null").groupBy("core", "own").agg(
        F.sum("n").alias("n"), F.min(place).alias("one")), "distinct")
    copies = found.where("core is not null").join(distinct.where("n > 1").select("core", "own"), ["core", "own"])
    certain = found.where("core is null").select("doc", "first", "last").unionByName(copies.select("doc", "first", "last")).distinct()
    # copies still are what a segment without one may share a string with
    open_cores = distinct.groupBy("core").agg(F.count_if(F.col("n") == 1).alias("alone"), F.count(F.lit(1)).alias("n")).where(
        "alone > 0 and n > 1").select("core", (F.col("n") > indexed_at_once).alias("large"))
    compared = distinct.join(open_cores, "core").select("core", "one.*", (F.col("n") == 1).alias("alone"), "large")
    run = F.struct("first", "last")
    plan = certain.groupBy("doc").agg(F.collect_list(run).alias("runs")).join(
        compared.groupBy("doc").agg(F.collect_list(F.struct("core", "first", "last", "at", "alone", "large")).alias("compared")), "doc", "full")
    rows = scratch.save(docs.join(plan, "doc", "left").select(
        "id", "doc", "runs", "compared", F.col("text").cast("binary").alias("data")), "texts")
    scratch.drop("segments")

    piece = lambda a, b: F.substring("data", a + 1, b - a)
    strings = (rows.where("compared is not null").select("doc", "data", F.explode("compared").alias("c"))
                   .select("doc", "c.*", piece(F.col("c.first"), F.col("c.at")).alias("left"),
                           piece(F.col("c.at") + CORE, F.col("c.last") + LENGTH).alias("right"))
                   .dropDuplicates(["core", "doc", "first"]))
    certain = []
    if not rows.where(F.exists("compared", lambda c: c["large"])).isEmpty():
        groups, certain = _grow_cores(strings.where("large").drop("large"), indexed_at_once, scratch)
        strings = reduce(DataFrame.unionByName, groups, strings.where("not large").drop("large"))
    indexed = strings.repartition("core").sortWithinPartitions("core").mapInArrow(_index, "doc bigint, first int, last int")
    more = scratch.save(reduce(DataFrame.unionByName, certain, indexed), "indexed")
    more = more.groupBy("doc").agg(F.collect_list(run).alias("more"))
    none = F.array().cast("array<struct<first:int,last:int>>")
    whole = rows.where("runs is null and compared is null").select(
        "id", F.octet_length("data").cast("long").alias("n_bytes"),
        F.array().cast("array<struct<first:int,end:int>>").alias("removed"), F.col("data").alias("kept"))
    cut = rows.where("runs is not null or compared is not null").join(more, "doc", "left").select(
        "id", "data", F.concat(F.coalesce("runs", none), F.coalesce("more", none)).alias("runs"))
    kind = docs.schema["id"].dataType.simpleString()
    return whole.unionByName(cut.mapInArrow(
        _cut, f"id {kind}, n_bytes bigint, removed array<struct<first:int,end:int>>, kept binary"))


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document's bytes, the bytes and runs removed from it as repeated text, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, base, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
