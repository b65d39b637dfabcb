"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from starloom.llm import runs
from starloom.llm.runs import collapse_runs, run_report, runs_of_texts


def all_runs(words):
    """Runs by comparing the words with themselves at every lag."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def left(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    chosen = random.Random(5)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a b " * 4, "a b " * 300 + "a", "x " * 5000]
    for _ in range(150):
        words = chosen.choices("abc" if chosen.random() < 0.5 else "abcdefghijkl", k=chosen.randrange(200))
        for _ in range(chosen.randrange(3)):
            period = chosen.randrange(1, 60)
            at = chosen.randrange(len(words) + 1)
            unit = chosen.choices("abcdefgh", k=period)
            words[at:at] = (unit * 8)[:chosen.randrange(3 * period, 8 * period)]
        texts.append(chosen.choice([" ", "\n ", "\t"]).join(words))
    thue_morse = "a"
    for _ in range(10):
        thue_morse += thue_morse.translate(str.maketrans("ab", "ba"))
    return [*texts, " ".join(thue_morse), " ".join(chosen.choices("ab", k=700))]


def test_runs_equal_a_direct_search(monkeypatch):
    texts = made_up_texts()
    want = [all_runs((t or "").split()) for t in texts]
    assert sum(map(len, want)) > 100
    assert [list(map(tuple, found.tolist())) for found in runs_of_texts(texts)] == want
    monkeypatch.setattr(runs, "WORDS_AT_ONCE", 100)
    assert [list(map(tuple, found.tolist())) for found in runs_of_texts(texts)] == want


def test_report_of_documents(spark):
    texts = made_up_texts()
    rows = [(i if i % 7 else None, t, "r", 1) for i, t in enumerate(texts)] + [(1, "a a a a a a a", "r", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        found = all_runs(words)
        most = max(found, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        want.append((doc_id, len(found), *most, most[1] and 1000 * most[1] // most[2],
                     hashlib.sha256("".join("%d,%d,%d\n" % r for r in found).encode()).hexdigest(),
                     hashlib.sha256(left(words, found).encode()).hexdigest()))
    assert sorted(map(tuple, run_report(docs).collect()), key=str) == sorted(want, key=str)
    assert run_report(docs.limit(0)).count() == 0
    assert collapse_runs(docs).where("doc_id IS NULL").count() == sum(r[0] is None for r in rows)


def test_long_text_is_searched_whole():
    chosen = np.random.default_rng(1)
    unit = [f"w{i}" for i in chosen.integers(0, 10**6, 9000)]
    text = " ".join([*unit[:50], *unit * 5, *unit[:70]])
    (found,) = runs_of_texts([text])
    assert found.tolist() == [[50, 45070, 9000]]
