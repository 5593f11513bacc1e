"""Token alignment against the tokenizers' own libraries and a plain walk over all tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kvflow.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_VOCABULARY))
BYTES.encode_special_tokens = True
PIECES = SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_VOCABULARY))
ALIGNER = alignment.tokenizer_pair()
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def spans(ids, pieces):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(pieces[i]), i))
        at = out[-1][1]
    return out


def plain(text):
    """(tokens of both sides as (start, end, id)) by the libraries, or none."""
    if not text:
        return [], []
    a, b = BYTES.encode(" " + text, add_special_tokens=False).ids, PIECES.encode(text)
    whole = (" " + text).encode()
    if any(b"".join(side.pieces[i] for i in ids) != whole for side, ids in ((ALIGNER.a, a), (ALIGNER.b, b))):
        return [], []
    return spans(a, ALIGNER.a.pieces), spans(b, ALIGNER.b.pieces)


def expected(rows):
    sides = {i: plain(text) for i, text in rows}
    links = {i: [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]] for i, (a, b) in sides.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (a, b) in sides.items():
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = [[[str(t[2]) for t in side if lo < t[1] <= hi] for side in (a, b)] for lo, hi in zip([0, *cuts], cuts)]
        listed = ";".join("|".join(map(",".join, g)) for g in groups)
        yield (i, len(a), len(b), len(groups), len(links[i]), sum(counts[p] == best[p[1]] for p in links[i]),
               sum(counts[p] for p in links[i]), hashlib.sha256(listed.encode()).hexdigest() if listed else "")


def test_alignment_equals_a_walk_over_all_tokens(table, spark):
    rng = random.Random(12)
    parts = ["the", "tokenizer", " ", "  ", "\n", "\n ", " \t ", "<|endoftext|>", "<s>", "▁", "é", "жук", "漢字", "😀", "é", "'ll", "12345", "!?", "\x1c", "　", "\x00x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(400)]
    texts += [None, "", " ", "x", "same words again", "same words again", "a" * 3000, " " * 300 + "x"]
    rows = list(enumerate(texts))
    got = alignment.token_alignment(spark, table(rows, "doc_id bigint, text string"))
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))


def test_very_long_runs_are_encoded_like_by_the_library():
    for text in (" " * 200_000 + "x", "\n" * 4999 + "x", "ab" * 50_000):
        assert ALIGNER.a.encode([text])[0] == BYTES.encode(" " + text, add_special_tokens=False).ids


def test_groups_hold_the_same_bytes_on_both_sides(spark):
    docs = spark.createDataFrame([(1, "Tokenizers disagree, naïvely."), (2, None)], "doc_id bigint, text string")
    rows = {r.id: r for r in alignment.align_texts(docs, ALIGNER).collect()}
    r = rows[1]
    text = {side: defaultdict(bytes) for side in "ab"}
    for side, ids, groups, pieces in (("a", r.a, r.a_group, ALIGNER.a.pieces), ("b", r.b, r.b_group, ALIGNER.b.pieces)):
        for i, g in zip(ids, groups):
            text[side][g] += pieces[i]
    assert text["a"] == text["b"] and b"".join(text["a"].values()).decode() == " Tokenizers disagree, naïvely."
    assert rows[2].a == rows[2].b == rows[2].a_group == []


def test_an_empty_table_gives_no_rows(table, spark):
    assert alignment.token_alignment(spark, table([], "doc_id bigint, text string, id int, links int")).count() == 0
