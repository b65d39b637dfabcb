"""The similarity join against comparing every two documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm import jaccard
from starloom.llm.jaccard import multiply_block, similar_documents
from starloom.session import session_conf

SCHEMA = "doc_id long, text string, n long, row int, digest string, shown int"


def shingle_set(text):
    words = (text or "").lower().split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(sets):
    """The smallest id that each set reaches, by comparing all pairs."""
    label = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and 100 * len(a & b) >= 85 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            least = min(label[i], label[j])
            changed |= label[i] != least or label[j] != least
            label[i] = label[j] = least
    return label, len(links)


def made_up_texts():
    """Near copies at every distance around the limit, copies of copies, and texts that share a passage."""
    chosen = random.Random(8)

    def words(n):
        return ["".join(chosen.choices("abcdef", k=4)) for _ in range(n)]

    passage, texts = words(40), [None, "", "  ", "One", "one", "one two three", "ONE two three", "two three", "a b " * 50, "b a " * 60]
    for _ in range(25):
        base = words(chosen.choice([5, 20, 60, 200, 400]))
        for _ in range(chosen.randrange(1, 8)):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(chosen.randrange(0, 2 + len(base) // 20)):
                base[chosen.randrange(len(base))] = words(1)[0]
            if chosen.random() < 0.3:
                base += words(chosen.randrange(1, 2 + len(base) // 8))
    texts += [" ".join(passage + words(chosen.randrange(1, 30))) for _ in range(60)]
    near = words(200)
    for _ in range(60):
        at = chosen.randrange(200)
        texts.append(" ".join([*near[:at], "changed", *near[at + 1:]]))
    return texts


@pytest.mark.parametrize("entries", [1 << 21, 700])
def test_equals_comparing_all_pairs(spark, monkeypatch, entries):
    monkeypatch.setattr(jaccard, "BLOCK_ENTRIES", entries)
    texts = made_up_texts()
    sets = {i: shingle_set(t) for i, t in enumerate(texts, 1)}
    want, links = components(sets)
    assert links > 500
    rows = [(i, t, 0, 0, "d", 0) for i, t in enumerate(texts, 1)] + [(None, texts[20], 0, 0, "d", 0), (12, texts[11], 0, 0, "d", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    with session_conf(spark, {"spark.sql.shuffle.partitions": "5"}):
        found = similar_documents(docs).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {
        (i, len(s), want[i]) for i, s in sets.items()} | {(None, len(sets[21]), None)}


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in similar_documents(spark.createDataFrame([(3, None, 0, 0, "d", 0)], SCHEMA)).collect()] == [(3, 0, 3)]


def test_product_of_random_sets(monkeypatch):
    chosen = np.random.default_rng(2)
    monkeypatch.setattr(jaccard, "PRODUCTS_AT_ONCE", 3000)
    for percent in (30, 60, 85):
        sets = {}
        for i in range(120):
            base = sets[int(chosen.integers(i))] if i and chosen.random() < 0.7 else set()
            sets[i] = {x for x in base if chosen.random() < 0.9} | set(chosen.integers(0, 400, 1 + int(chosen.integers(20))).tolist())
        row = np.repeat(np.arange(120), [len(s) for s in sets.values()])
        label = multiply_block(row, np.array([x for s in sets.values() for x in s]), percent)
        links = [(i, j) for i in sets for j in sets if i < j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        want = np.arange(120)
        for _ in range(120):
            for i, j in links:
                want[i] = want[j] = min(want[i], want[j])
        assert label.tolist() == want.tolist()
