"""Hard negatives against scoring every row with every anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starloom.llm import hard_negatives
from starloom.llm.hard_negatives import anchor_scores, mine_hard_negatives, spanning_tree
from starloom.session import session_conf

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, place string, row int"


def by_scoring_all(rows, every):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (label, own) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-int(sum(x * y for x, y in zip(own, v, strict=False))), i) for i, (_, v) in usable.items())
        same = [(s, i) for s, i in scores if usable[i][0] == label and i != anchor][:5]
        for positive_score, positive in same:
            near = [(s, i) for s, i in scores if usable[i][0] != label and 30 * -positive_score <= 100 * -s <= 90 * -positive_score]
            found += [(anchor, positive, rank, i, -positive_score, -s) for rank, (s, i) in enumerate(near[:10], 1)]
    return sorted(found)


def made_up_vectors():
    chosen = np.random.default_rng(3)
    centres = chosen.normal(size=(6, 8))
    vectors = np.concatenate([chosen.normal(size=(150, 8)), centres[chosen.integers(0, 6, 350)] + 0.05 * chosen.normal(size=(350, 8))])
    vectors = np.float32(vectors / 3)
    vectors[200:330] = vectors[200]  # many copies
    rows = [(i, int(i * 7 % 5 % 3), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None, rows[0][2]), (520, 1, None), (540, 1, [1.0, None]), (560, 1, [float("nan")] * 8), (580, 1, [float("inf")] * 8),
             (600, 1, [0.0] * 8), (620, 1, [1.0, 2.0]), (640, 1, []), (660, 9, rows[7][2])]
    return [(*r, 1, "p", 1) for r in rows]


@pytest.mark.parametrize("sizes", [(1 << 13, 1 << 10), (60, 4)])
def test_equals_scoring_all(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", sizes[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", sizes[1])
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA)
    with session_conf(spark, {"spark.sql.shuffle.partitions": "7"}):
        found = mine_hard_negatives(vectors, anchor_every=20).collect()
    want = by_scoring_all(rows, 20)
    assert len(want) > 300
    assert sorted(map(tuple, found)) == want


def test_nothing_to_mine(spark):
    vectors = spark.createDataFrame(made_up_vectors(), SCHEMA)
    assert mine_hard_negatives(vectors.limit(0)).count() == 0
    assert mine_hard_negatives(vectors.where("vec_id = 100")).count() == 0


def test_bounds_hold_and_spare_scores():
    chosen = np.random.default_rng(4)
    centres = 100 * chosen.normal(size=(3, 16))
    rows = np.floor(centres[chosen.integers(0, 3, 2000)] + chosen.normal(size=(2000, 16)))
    anchors = rows[:60]
    order, parent, edge = spanning_tree(anchors)
    assert sorted(order) == list(range(60)) and (parent >= 0).sum() == 59
    known = 0
    for number, scores in anchor_scores(rows, anchors):
        exact = rows @ anchors[number]
        assert (scores.low <= exact).all() and (exact <= scores.high).all()
        best = scores.best(np.ones(2000, bool), 10, np.arange(2000))
        assert best.tolist() == np.lexsort((np.arange(2000), -exact))[:10].tolist()
        known += np.count_nonzero(scores.low == scores.high)
    assert known < 0.7 * 60 * 2000
