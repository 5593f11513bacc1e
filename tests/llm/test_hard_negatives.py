"""Hard negatives against a full scan, with ties, odd vectors and a label that most rows share."""

import numpy as np
import pytest

from kvflow.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, v int"


def full_scan(rows):
    """The expected rows for (vec_id, embedding, label) without nulls or repeated ids."""
    ids = [r[0] for r in rows]
    vectors = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in r[1]] for r in rows])
    label = {i: (r[2] + 1) % 10 if i % 7 == 0 else r[2] for i, r in zip(ids, rows)}
    for a, query in zip(ids, vectors):
        if a % 50:
            continue
        score = dict(zip(ids, (vectors @ query).tolist()))
        order = sorted((i for i in ids if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            hard = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            yield from ((a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(hard[:3]))


@pytest.mark.parametrize("spread", [0.1, 2.0])  # close anchors, whose bounds decide, and distant ones
def test_negatives_equal_a_full_scan(table, spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 16)
    rng = np.random.default_rng(13)
    rows = [(i, [float(x) for x in (1 + spread * rng.normal(size=5)).round(1)], int(rng.choice([0, 0, 0, 0, 1, 2, 9]))) for i in range(1500)]
    want = sorted(full_scan(rows))
    odd = [(2000, None, 1), (2050, [float("nan")] * 5, 1), (2100, [1.0, None], 1), (None, [1.0] * 5, 1), (2150, [1.0] * 5, None), rows[50], rows[3]]
    got = hard_negatives.mined_negatives(spark, table([(*r, "x", 1) for r in rows + odd], SCHEMA, "embeddings"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50


def test_bounds_hold_and_leave_candidates_unread():
    rng = np.random.default_rng(14)
    anchors, candidates = 1000 + rng.integers(-9, 9, (40, 8)), rng.integers(-1000, 1000, (300, 8))
    tree = hard_negatives.TreeScores(anchors, candidates, hard_negatives.spanning_tree(anchors).tobytes())
    true = anchors @ candidates.T
    for number, anchor in enumerate(tree):
        assert (tree.low[anchor] <= true[anchor]).all() and (true[anchor] <= tree.high[anchor]).all()
        assert (tree.high[anchor] - tree.low[anchor]).max() < 1000 * 60 * max(1, number)


def test_lone_labels_and_empty_tables_have_no_negatives(table, spark):
    rows = [(50, [1.0, 2.0], 1, "x", 1), (51, [1.0, 2.0], 2, "x", 1)]
    assert hard_negatives.mined_negatives(spark, table(rows, SCHEMA, "embeddings")).count() == 0
    assert hard_negatives.mined_negatives(spark, table([], SCHEMA, "embeddings")).count() == 0
