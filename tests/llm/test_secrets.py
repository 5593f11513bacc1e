"""Secrets against plain patterns, and random strings among ordinary words; all keys and passwords are made up for the tests."""

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from kvflow.llm import secrets

TEXT = "doc_id bigint, text string"
FIXED = {"assign": (r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
                    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 12),
         "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)}


def test_fixed_forms_match_plain_patterns(table, spark):
    rng = random.Random(15)
    pieces = ["password", "PassWd", "ſecret", "secret", "api_key", "APIKEY", "token", ":", "=", " ", "  ", '"', "'", "abc", "AKIA", "0123456789ab",
              "deadbeef", "QX7", "😀", "é", "\n", "==", "."]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += [None, "token=secret: abcdefghijklmnop", "a" * 50_000, "token=" * 5000, "AKIA" * 9000, "password" + " " * 40_000]
    rows = secrets.secret_spans(spark, table(list(enumerate(texts)), TEXT)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = sorted((m.start(), n, kind, m.end()) for n, (kind, (p, valid)) in enumerate(FIXED.items())
                       for m in re.finditer(p, texts[row.doc_id] or "") if valid(m))
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in FIXED] == [sum(f[2] == k for f in found) for k in FIXED]
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def prose(rng, words):
    return " ".join(rng.choice(["the", "ordinary", "words", "of", "running", "text", "rather", "often", "follow", "another"]) for _ in range(words))


@pytest.fixture(scope="module")
def mixed_texts():
    """Ordinary text with compounds, paths, dates and names, and some with a random string."""
    rng = random.Random(16)
    plain = ["internationalisation", "src/main/resources/application", "2026-09-01T10-15-00", "customer_order_line_item_number", "aaaaaaaaaaaaaaaaaaaaaaaa",
             "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef", "GetCustomerOrderByIdentifier", "ThisIsAnotherOrdinaryClassName", "12345678901234567890"]
    texts = [f"{prose(rng, 30)} {rng.choice(plain)} {prose(rng, 5)}" for _ in range(300)]
    keys = {}
    for i in range(300, 400):
        key = base64.b64encode(rng.randbytes(30)).decode()
        start = prose(rng, 30) + " key "
        texts.append(f"{start}{key} {prose(rng, 5)}")
        keys[i] = f"random:{len(start)}:{len(start) + len(key)}"
    return texts, keys


def test_random_strings_are_told_from_ordinary_ones(table, spark, mixed_texts):
    texts, keys = mixed_texts
    got = {r.doc_id: r.spans for r in secrets.secret_spans(spark, table(list(enumerate(texts)), TEXT)).collect()}
    assert sum(got[i] == span for i, span in keys.items()) >= 95
    assert sum("random" in got[i] for i in range(300)) <= 3


def test_tests_pass_random_strings_at_their_level(spark):
    rng = random.Random(17)
    rows = [("".join(rng.choices(symbols, k=n)), name) for name, (_, symbols) in secrets.ALPHABETS.items() for n in (24, 200) for _ in range(300)]
    strings = spark.createDataFrame(rows, "string string, alphabet string")
    passed = strings.where(secrets.looks_random(F.col("string"), F.col("alphabet"))).groupBy("alphabet").count().collect()
    assert len(passed) == len(secrets.ALPHABETS) and all(r["count"] > 0.96 * 600 for r in passed)


def test_an_empty_table_gives_no_rows(table, spark):
    assert secrets.secret_spans(spark, table([], TEXT + ", id int, row int, base int")).count() == 0
