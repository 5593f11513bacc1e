"""Personal data, BPE, source mixing and vector search against plain versions over small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kvflow.llm import bpe, exact_dedup, language_model, mixing, personal_data, quality, repeated_text, simhash, vector_search

TEXT = "doc_id bigint, text string"
FIXED = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def valid(kind, hit):
    digits = [int(c) for c in hit if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in hit.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_fixed_kinds_match_plain_patterns(table, spark):
    rng = random.Random(8)
    # made-up addresses and numbers, whole and in pieces
    pieces = ["a@b.c", "_", "@", ".", "-", " ", "+", "1.2.3.4", "255", "256", "4111 1111-1111 1111", "+1 (234) 555-1234", "😀", "é", "0", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "1" * 30_000, "a" * 30_000 + "@b" + ".c" * 9000, "+" * 2000 + "1 " * 9000]
    for row in personal_data.personal_data_spans(spark, table(list(enumerate(texts)), TEXT)).collect():
        found = sorted((m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(FIXED.items())
                       for m in re.finditer(p, texts[row.doc_id] or "") if valid(kind, m[0]))
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in FIXED] == [sum(f[2] == k for f in found) for k in FIXED]
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_good_patterns_find_unseen_identifiers(table, spark):
    # invented contacts: the mark "reach: " leads to known kinds five times and to an unknown one once
    texts = [f"reach: user{i}@mail.example and more" for i in range(5)] + ["reach: QX-44812-B now", "room: 44812 now", "none"]
    rows = {r.doc_id: r.spans for r in personal_data.personal_data_spans(spark, table(list(enumerate(texts)), TEXT)).collect()}
    assert rows[5] == "other:7:17" and rows[6] == "" and rows[7] == ""


def test_found_identifiers_make_further_patterns_good(table, spark):
    # invented contacts and passport numbers: "passport: " never leads to a known kind, only to numbers that "contact: " finds
    texts = [f"contact: user{i}@mail.example now" for i in range(10)] + [f"{mark}: PX-7700{i} now" for i in range(5) for mark in ("contact", "passport")]
    texts += ["passport: PX-99120 now", "seat: PX-99121 now"]
    rows = {r.doc_id: r.spans for r in personal_data.personal_data_spans(spark, table(list(enumerate(texts)), TEXT)).collect()}
    assert rows[20] == "other:10:18" and rows[21] == ""


def test_patterns_follow_chains_of_any_length_and_long_identifiers(table, spark):
    # invented marks: each leads to numbers that the mark before it leads to as well, and the first to session ids
    ids = lambda k: [f"QX-{k}{i}471" for i in range(5)]
    texts = [f"mark{chr(97)}: {i:x}0123456789abcdef0 now" for i in range(10, 16)] + [f"marka: {x} now" for x in ids(0)]
    texts += [f"mark{chr(97 + k)}: {x} now" for k in range(1, 7) for x in [*ids(k - 1), *ids(k)][:9]] + ["markg: ZZ-55120 now", "seat: ZZ-55121 now"]
    rows = {r.doc_id: r.spans for r in personal_data.personal_data_spans(spark, table(list(enumerate(texts)), TEXT)).collect()}
    assert rows[0] == "other:7:25" and rows[len(texts) - 2] == "other:7:15" and rows[len(texts) - 1] == ""


CODEC = bpe.BpeCodec(bpe.vocabulary_path())
LIBRARY = Tokenizer.from_file(bpe.vocabulary_path())


def test_encoder_keeps_words_compact_and_the_vocabulary_once():
    codec = bpe.BpeCodec(bpe.vocabulary_path())
    text = "the 日本 don't <|endoftext|>"
    assert codec.encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids
    assert codec.library.get_vocab_size() == 0
    assert all(len(ids) == 4 * len(codec.encode(chunk)) for chunk, ids in list(codec.known.items()))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=6), st.sampled_from(["<|endoftext|>", "the", "'LL", "Σ", " ", "\x1c", "İ", "ing", "1"])), max_size=12))
def test_encoding_and_decoding_equal_the_library(parts):
    text = "".join(parts)
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    assert CODEC.encode(text) == want
    assert CODEC.decode(want) == LIBRARY.decode(want, skip_special_tokens=False)


def test_targets_stop_at_three_times_the_size():
    sizes = {"a": 10, "b": 500, "c": 300, None: 190}  # weights 5, 2, 1, 5
    got = mixing.target_sizes(sizes)
    assert got["a"] == 30 and got[None] == 570
    assert (got["b"], got["c"]) == pytest.approx((800 / 3, 400 / 3))


def test_flow_repeats_only_what_quotas_need():
    # the shared words must go to y, as x has words of its own
    members = {"x": ["x"], "xy": ["x", "y"], "y": ["y"]}
    assert mixing.route({"x": 100, "xy": 50, "y": 10}, members, {"x": 100, "y": 60}) == {"x": 100, "xy": 50, "y": 10}
    assert mixing.route({"x": 10}, {"x": ["x"]}, {"x": 25}) == {"x": 25}


def test_mix_meets_its_targets_and_repeats(table, spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(0, 80)), rng.choice(["a", "b", "c", None])) for i in range(500)] + [(7, None, "a")] * 2
    base = table(rows, TEXT + ", source string")
    got = mixing.source_mix(spark, base).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixing.source_mix(spark, base).collect()))
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in got)
    for size, target in {(r.source_size, r.target) for r in got}:
        assert sum(r.taken for r in got if r.source_size == size) == pytest.approx(target, abs=1)


def test_mixed_documents_leave_out_texts_without_words(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "x"), (3, "", "x"), (4, " \n", "x"), (5, None, "y")], TEXT + ", source string")
    assert {r.doc_id for r in mixing.mixed_documents(docs).collect()} == {1}


def test_nearest_vectors_equal_a_full_scan(table, spark):
    rng = np.random.default_rng(10)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(700)]  # rounded, so that scores tie
    rows += [(800, None), (850, [float("nan")] * 6), (900, [1.0, None]), (None, [1.0] * 6), (950, [2.0, -1.0])]
    got = vector_search.nearest_vectors(spark, table(rows, "vec_id bigint, embedding array<float>", "embeddings")).collect()
    usable = {i: np.array([math_floor(x) for x in v] + [0] * (6 - len(v))) for i, v in rows if i is not None and i not in (800, 850, 900)}
    want = set()
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert set(map(tuple, got)) == want and len(got) == len(want)


def math_floor(x):
    return int(np.floor(256 * float(np.float32(x))))


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], TEXT + ", source string, lang string, n_chars bigint, n int")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    vectors = spark.createDataFrame([], "id bigint, v array<bigint>")
    results = [
        personal_data.find_personal_data(docs), language_model.score_texts(docs, language_model.train(docs)), vector_search.top_k(vectors, vectors),
        repeated_text.remove_repeats(docs), quality.keep_good(docs, quality.train_quality_model(docs, labels)), bpe.encode_documents(docs, CODEC),
        mixing.mixed_documents(docs), simhash.drop_near_duplicates(docs), exact_dedup.drop_duplicates(docs)]
    assert [r.count() for r in results] == [0] * len(results)


def test_columns_named_like_the_operators_own_do_no_harm(spark):
    docs = spark.range(20).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words about "), "id").alias("text"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
        F.lit(1).cast("long").alias("n_chars"), *[F.lit(1).alias(c) for c in ("id", "fp", "row", "size", "pattern", "order", "quality", "digit", "kept", "_kept")])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    for kept in (quality.keep_good(docs, quality.train_quality_model(docs, labels)), exact_dedup.drop_duplicates(docs),
                 simhash.drop_near_duplicates(docs), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns and kept.count() > 0


def test_very_long_words_are_encoded_like_in_the_library():
    rng = random.Random(12)
    texts = ["a" * 5001, "aab" * 3000 + "a", "\u00e9" * 3000, "=-" * 3000 + "=", "".join(rng.choices("etaoins", k=9000)),
             "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200_000))]
    assert [list(ids) for ids in CODEC.encode_batch(texts)] == [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]
