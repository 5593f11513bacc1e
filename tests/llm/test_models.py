"""Language model, language and quality classifiers: exact formulas and held-out accuracy on made-up texts."""

import math
import random
import zlib
from collections import Counter

import pytest

from kvflow.llm import language, language_model, quality

TEXT = "doc_id bigint, text string"


def discounts(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    if 0 in n:
        return [0, 0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k) for k in (1, 2, 3))]


def test_scores_follow_the_formulas(table, spark):
    rng = random.Random(5)
    words = [f"W{k}" for k in range(300)]
    texts = [None, "", " ", *(" ".join(rng.choices(words, [1 / (k + 1) for k in range(300)], k=rng.randint(0, 60))) for _ in range(300))]
    rows = {r.doc_id: r for r in language_model.document_likelihoods(spark, table(list(enumerate(texts)), TEXT)).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    count, pairs = Counter(), Counter()
    for words, out in zip(tokens, held):
        if not out:
            count.update(words)
            pairs.update(zip([0, *words], words))
    total, distinct = sum(count.values()), len(count)
    d, ends = discounts(pairs.values()), Counter(w for _, w in pairs)
    e = discounts(ends.values())
    uses, rest = Counter(), Counter()
    for (first, _), n in pairs.items():
        uses[first] += n
        rest[first] += d[min(n, 3)]
    left = sum(e[min(n, 3)] for n in ends.values()) / len(pairs)

    def chance(first, word):
        lower = (ends[word] - e[min(ends[word], 3)]) / len(pairs) + left / (distinct + 1)
        n = pairs[first, word]
        return (n - d[min(n, 3)]) / uses[first] + rest[first] / uses[first] * lower if uses[first] else lower

    assert sum(chance("w0", w) for w in count) + rest["w0"] / uses["w0"] * left / (distinct + 1) == pytest.approx(1)
    for i, words in enumerate(tokens):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(count[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words))
        assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip([0, *words], words)))


def test_a_word_before_half_of_all_others_spreads_over_all_shards(spark):
    rng = random.Random(11)
    texts = [" ".join(x for _ in range(200) for x in ("the", f"w{rng.randint(0, 30_000)}")) for _ in range(200)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    parts = language_model._count(docs, 16).where("kind = 1").selectExpr("shard", "length(a) / 6 AS n").groupBy("shard").sum("n").collect()
    sizes = [r[1] for r in parts]
    assert len(sizes) == 16 and max(sizes) < 1.2 * sum(sizes) / 16


def test_languages_of_unseen_texts_and_words(table, spark):
    rng = random.Random(6)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["shr", "ze", "gu"]}  # two invented languages
    rows = []
    for i in range(400):
        lang = rng.choice(list(parts))
        rows.append((i, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 6))) for _ in range(5)), lang if i % 9 else None))
    rows += [(1000, None, "aa"), (1001, "123 !", "aa"), (None, "kalomi", "aa")]
    got = language.document_languages(spark, table(rows, TEXT + ", lang string")).collect()
    of = {i: lang for i, _, lang in rows}
    assert len(got) == len(rows)
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id in (1000, 1001))
    assert all(r.lang_pred == of[r.doc_id] for r in got if r.held_out and of[r.doc_id] and r.doc_id < 1000)
    assert all(0 <= r.score <= 1 for r in got)


def test_rare_words_and_languages_stay_known(spark):
    # invented: nearly all text is in two languages with the same few words, one word is rare, and one language has a single text
    rows = [("ka lo mi " * 20_000, lang) for lang in ("aa", "bb") for _ in range(20)] + [("kalomi " * 2, "bb"), ("ωμέγα", "cc")]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(1, "kalomi"), (2, "ωμέγα"), (3, "γέμω"), (4, "жук"), (5, "漢字 漢"), (6, "12 !"), (7, None)], TEXT)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(docs, model).collect()}
    assert {i: lang for i, (lang, _) in got.items()} == {1: "bb", 2: "cc", 3: "cc", 4: "bb", 5: "bb", 6: "und", 7: "und"}
    assert 0 < got[4][1] < 0.51 and got[6][1] == 0


def test_an_empty_table_has_no_languages(table, spark):
    assert language.document_languages(spark, table([], TEXT + ", lang string")).count() == 0


def test_quality_separates_held_out_junk(table, spark):
    rng = random.Random(7)
    good = lambda: " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 200)))
    rows = [(i, good() if i % 4 else good().upper().replace(" ", "!! "), f"s{i % 3}", "en", i) for i in range(1200)]
    schema = TEXT + ", source string, lang string, n_chars bigint"
    docs = spark.createDataFrame([*rows, (None, None, None, None, None), (5000, "", "s1", "en", 0)], schema)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(3, None), (None, 1)], "doc_id bigint, quality int")
    scores = quality.score_quality(docs, quality.train_quality_model(docs, labels)).collect()
    unseen = [r for r in scores if r.doc_id is not None and 600 <= r.doc_id < 1200]
    assert len(scores) == 1202 and sum(r.kept == (r.doc_id % 4 > 0) for r in unseen) > 0.98 * len(unseen)


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "x", "s", "en", 1)], TEXT + ", source string, lang string, n_chars bigint")
    model = quality.train_quality_model(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert quality.keep_good(docs, model).collect() == docs.collect()


def test_a_source_without_labels_gets_a_weight_of_its_own(spark):
    rng = random.Random(8)
    good = lambda: " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(40))
    rows = [(i, good() if i % 4 else good().upper().replace(" ", "!! "), f"s{i % 101}", "en", 200) for i in range(1500)]
    rows += [(i, good().upper().replace(" ", "!! "), "junk yard", "en", 200) for i in range(2000, 2060)]
    rows += [(i, good(), "library", None, None) for i in range(3000, 3060)]
    docs = spark.createDataFrame(rows, TEXT + ", source string, lang string, n_chars bigint")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(700)], "doc_id bigint, quality int")
    odds = {r.source: r.odds for r in quality.train_quality_model(docs, labels).pages.collect()}
    assert len(odds) == 103
    assert odds["=junk yard"] < min(v for k, v in odds.items() if k != "=junk yard") and odds["=junk yard"] < 0
    assert odds["=library"] == max(odds.values())


def test_quality_keeps_columns_of_any_name_and_rows_without_values(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=5))
    rows = [(i, " ".join(word() for _ in range(30)) if i % 2 else "#" * 90, "s", "en", 90, 1.5, "x") for i in range(400)]
    rows += [(None, None, None, None, None, None, None), (7, rows[7][1], "s", "en", 90, 1.5, "x")]
    docs = spark.createDataFrame(rows, TEXT + ", source string, lang string, n_chars bigint, odds double, size string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    model = quality.train_quality_model(docs, labels)
    kept = quality.keep_good(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} - {None} == set(range(1, 400, 2))
    assert quality.score_quality(docs, model).count() == 402
    assert quality.keep_good(docs.limit(0), model).count() == 0
