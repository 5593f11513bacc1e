"""Exact copies, near copies and repeated strings against brute force over small made-up texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kvflow.llm import exact_dedup, repeated_text, simhash
from kvflow.llm.common import ascii_lower, read_table

TEXT = "doc_id bigint, text string"


def lower(text):
    return (text or "").encode().lower()


def random_text(rng, n, letters="abcdé "):
    return "".join(rng.choice(letters) for _ in range(n))


def test_texts_are_lower_cased_once_for_a_join(spark, table, capsys):
    docs = read_table(spark, table([(1, "A"), (2, None)], TEXT), "documents")
    heads = docs.select("doc_id", ascii_lower("text").alias("low")).withColumn("head", F.substring("low", 1, 64))
    joined = heads.join(spark.range(2).select(F.col("id").cast("string").alias("head")), "head")
    capsys.readouterr()
    joined.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(r.low for r in heads.collect()) == ["", "a"]


def test_exact_groups_match_a_dictionary_of_texts(table, spark):
    rng = random.Random(1)
    long = random_text(rng, 40_000)
    texts = [None, "", "", "É", "é", "A", "a", long, long + "x", long[:-1] + "X", long.upper().replace("É", "é")]
    texts += [rng.choice(["same", "SAME", random_text(rng, 64), long[:64], long[:1088]]) for _ in range(200)]
    rows = [*enumerate(texts), (None, "same"), (None, "only here")]
    got = exact_dedup.exact_duplicates(spark, table(rows, TEXT)).collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower(text)].append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids)
    assert Counter(map(tuple, got)) == want


def test_one_of_several_equal_rows_is_kept_with_all_its_columns(spark):
    docs = spark.createDataFrame([(1, "a", 5, "n")] * 3, "doc_id bigint, text string, digit int, tie string")
    assert exact_dedup.drop_duplicates(docs).collect() == docs.limit(1).collect()


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bit_sliced_comparison_finds_all_close_pairs(radius):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**63, 2**63 - 1, 40)
    flips = np.array([np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 63, k)) if k else 0 for k in rng.integers(0, 5, 1500)])
    members = np.unique(base[rng.integers(0, 40, 1500)] ^ flips)
    i, j = simhash.close_pairs(members, radius)
    apart = np.bitwise_count((members[:, None] ^ members[None, :]).view(np.uint64))
    assert set(zip(i.tolist(), j.tolist())) == {(a, b) for a, b in zip(*np.nonzero(apart <= radius)) if a > b}


def test_links_survive_buckets_cut_into_pieces(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 8)
    values = [1 << k for k in range(40)] + [0, (1 << 50) | (1 << 51) | (1 << 52)]
    fps = spark.createDataFrame([(v,) for v in values], "fp bigint")
    edges = {frozenset(r) for r in simhash.link_fingerprints(fps).collect()}
    linked, grew = {0}, True
    while grew:
        more = {x for e in edges if e & linked for x in e} - linked
        linked, grew = linked | more, bool(more)
    assert linked == set(values[:-1])


def test_fingerprints_follow_their_definition(table, spark):
    rng = random.Random(2)
    words = ["The", "the", "cat", "é", "mat", "x" * 50]
    texts = [None, " \t\x0b\r\n", "one", "one two", *(" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(40))]
    got = simhash.simhash_near_duplicates(spark, table([*enumerate(texts), (90, "ONE"), (None, "one")], TEXT)).collect()
    for row in got:
        if row.doc_id is None or row.doc_id == 90:
            assert (row.fingerprint, row.component_id) == (got_of(got, 2).fingerprint, 2)
            continue
        tokens = lower(texts[row.doc_id]).split()
        shingles = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint == f"{bits:016x}"


def got_of(rows, doc_id):
    return next(r for r in rows if r.doc_id == doc_id)


def without_repeats(data):
    """(removed bytes, removed runs, kept bytes) of each text, from a count of all its strings of 400 bytes."""
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        yield int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])


def test_repeated_strings_are_removed_byte_for_byte(table, spark):
    rng = random.Random(4)
    passages = [random_text(rng, rng.randint(300, 900)) for _ in range(8)]
    texts = [None, "", "q" * 3000, "q" * 399, passages[0], passages[0]]
    for _ in range(120):
        parts = [rng.choice([rng.choice(passages)[rng.randint(0, 60):], random_text(rng, rng.randint(0, 300)), "xy" * rng.randint(0, 400)])
                 for _ in range(rng.randint(0, 4))]
        texts.append("".join(parts))
    data = [(t or "").encode() for t in texts]
    got = {r.doc_id: r for r in repeated_text.without_repeats(spark, table(list(enumerate(texts)), TEXT)).collect()}
    for doc_id, (d, (removed, spans, kept)) in enumerate(zip(data, without_repeats(data), strict=True)):
        assert tuple(got[doc_id]) == (doc_id, len(d), removed, spans, hashlib.sha256(kept).hexdigest())


def test_a_passage_in_very_many_texts_is_compared_in_small_groups(spark):
    rng = random.Random(5)
    passage = random_text(rng, 390, "abcdef")
    # few letters around it, so that any number of neighbouring bytes is shared by some texts
    texts = [random_text(rng, rng.randint(0, 30), "xy") + passage + random_text(rng, rng.randint(0, 30), "xy") for _ in range(400)]
    texts += ["x" * k + passage + "y" * 40 for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT)
    got = {r.id: r for r in repeated_text.remove_repeats(docs, indexed_at_once=5).collect()}
    want = list(without_repeats([t.encode() for t in texts]))
    assert any(w[0] for w in want) and not all(w[0] for w in want)
    for doc_id, (removed, spans, kept) in enumerate(want):
        assert (sum(s.end - s.first for s in got[doc_id].removed), len(got[doc_id].removed), bytes(got[doc_id].kept)) == (removed, spans, kept)
