"""URL rules, vector searches and chat formatting against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import blocks, url_rules
from starloom.llm.blocks import usable_vectors
from starloom.llm.chat import conversation_digests, format_conversations, formatted_text, read_turns, text_part
from starloom.llm.hamming import SegmentTables, nearest_codes, sign_code
from starloom.llm.permutation import PivotFiles, nearest_vectors
from starloom.session import session_conf

URLS = [
    (1, "https://News.Example.ORG/es/a?q#f", "news.example.org", "/es/a", "example.org/es/", "block"),
    (2, "http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    (3, "http://example.org", "example.org", "", None, "allow"),
    (4, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    (5, "x://a.com/de/?x://b.com/fr/", "a.com", "/de/", "com/de/", "block"),
    (6, None, "", "", None, "allow"), (7, "no scheme", "", "", None, "allow"), (7, "no scheme", "", "", None, "allow"),
    (None, "http://b.com#/fr/", "b.com", "", None, "allow"), (8, "://c.com/fr/\nx", "c.com", "/fr/\nx", "com/fr/", "allow"),
]


def test_longest_rule_decides(spark, monkeypatch):
    pages = spark.createDataFrame([(*u[:2], "r", "h") for u in URLS], "page_id long, url string, rule string, host string")
    rules = spark.createDataFrame([*url_rules.CRAWL_RULES, (None, "/", "block"), ("com", "/fr/", None)],
                                  "host string, path string, verdict string")
    want = sorted((u[0] or 0, *u[2:4], u[4] or "", u[5]) for u in URLS)

    def judged():
        return sorted((r[0] or 0, r[1], r[2], r[3] or "", r[4]) for r in url_rules.judge_urls(pages, rules).collect())

    assert judged() == want
    monkeypatch.setattr(url_rules, "FILE_RULES", 2)  # several index files
    assert judged() == want
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(URLS)


def judged_plainly(url):
    """Host, path, rule and verdict of a URL, by trying every rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url)
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, verdict) for h, p, verdict in url_rules.CRAWL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_random_urls_against_every_rule(spark):
    chosen = random.Random(8)
    pieces = ["org", "com", "fr", "de", "es", "en", "example", "Example", "1", "/", "/", ".", ".", "?", "#", "://", "é", ""]
    urls = ["".join(["http://"] * chosen.randint(0, 1) + chosen.choices(pieces, k=chosen.randint(0, 9))) for _ in range(3000)]
    urls += [f"http://{start}{end}" for start in ("", "a.", "a.b.", "a", "a." * 50_000) for end in (
        "example.org/es/1", "example.org/en/12", "org/", "com/de/", "com/fr/x", "com/d")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.CRAWL_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: judged_plainly(url) for i, url in enumerate(urls)}
    assert len({row[2] for row in got.values()}) == 1 + len(url_rules.CRAWL_RULES)


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules, "_digests", lambda rules: np.full(len(rules), 7, np.uint64))
    path = tmp_path / "rules"
    path.write_bytes(b"".join(url_rules.DigestIndex.content(["a/", "b/", "c/"], [0, 1, 0])))
    assert url_rules.DigestIndex(str(path)).find(["b/", "d/", "c/"]).tolist() == [1, -1, 0]


def in_many_blocks(spark, monkeypatch, search, rows):
    """The search with small blocks, each in a task of its own."""
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 150)
    monkeypatch.setattr(blocks, "BLOCK_QUERIES", 3)
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "31"}):
        found = search(rows, rows.where("vec_id % 100 = 0")).collect()
    monkeypatch.undo()
    return found


def test_multi_index_search_is_exact(spark, monkeypatch):
    rng = np.random.default_rng(1)
    codes = np.concatenate((rng.integers(0, 1 << 63, 500, dtype=np.uint64), rng.integers(0, 64, 300, dtype=np.uint64)))
    tables = SegmentTables(codes)
    for code in codes[::40]:
        distances = np.bitwise_count(codes ^ code)
        limit = np.sort(distances)[9]
        assert sorted(tables.nearest(code, 10)[0]) == np.flatnonzero(distances <= limit).tolist()
    rows = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes.view(np.int64))], "vec_id long, code long")
    got = nearest_codes(rows, rows.where("vec_id % 100 = 0")).collect()
    assert sorted(map(tuple, in_many_blocks(spark, monkeypatch, nearest_codes, rows))) == sorted(map(tuple, got))
    want = []
    for q in range(0, len(codes), 100):
        distances = np.bitwise_count(codes ^ codes[q])
        order = [i for i in np.lexsort((np.arange(len(codes)), distances)) if i != q][:10]
        want += [(q, n + 1, i, distances[i]) for n, i in enumerate(order)]
    assert sorted(map(tuple, got)) == want
    assert nearest_codes(rows.limit(3), rows.limit(1)).count() == 2


@pytest.mark.parametrize("length", [40, 64, 200])
def test_every_component_counts(spark, length):
    values = np.random.default_rng(7).normal(size=(300, length)).astype(np.float32)
    values[:, :64 if length > 64 else 0] = 1
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    codes = vectors.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    want = []
    for q in range(0, 300, 100):
        distances = ((values > 0) != (values[q] > 0)).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), distances)) if i != q][:10]
        want += [(q, n + 1, i, distances[i]) for n, i in enumerate(order)]
    assert sorted(map(tuple, nearest_codes(codes, codes.where("vec_id % 100 = 0")).collect())) == want


def test_vectors_found_by_pivots(spark, monkeypatch):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(3000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0]), (None, [1.0] * 16), (0, rows[0][1])]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    assert vectors.count() == 3000
    got = nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect()
    assert len(got) == 300
    # Small blocks are compared in full, so the search becomes exact.
    exact = in_many_blocks(spark, monkeypatch, nearest_vectors, vectors)
    assert len(exact) == 300 and len({r[:3:2] for r in exact} & {r[:3:2] for r in got}) >= 270
    hits = 0
    for q in range(0, 3000, 100):
        distances = np.sqrt(((values.astype(float) - values[q].astype(float)) ** 2).sum(axis=1))
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["score"] for r in own] == pytest.approx(sorted(distances[r["vec_id"]] for r in own))
        hits += len({r["vec_id"] for r in own} & set(np.argsort(distances)[1:11].tolist()))
    assert hits >= 0.9 * 300
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def recall(spark, values, asked):
    """The ids found for each query, and how many of the ten truly nearest are among them."""
    table = pa.table({"vec_id": np.arange(len(values)), "embedding": pa.array(list(values), pa.list_(pa.float32()))})
    vectors = spark.createDataFrame(table)
    found = {q: [] for q in asked}
    for r in nearest_vectors(vectors, vectors.where(F.col("vec_id").isin(asked))).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert all(len(set(ids)) == 10 for ids in found.values())
    hits = 0
    for q in asked:
        distances = np.sqrt(((values.astype(float) - values[q].astype(float)) ** 2).sum(axis=1))
        distances[q] = np.inf
        hits += len(set(np.lexsort((np.arange(len(values)), distances))[:10].tolist()) & set(found[q]))
    return found, hits / (10 * len(asked))


def test_copies_leave_room_for_other_vectors(spark):
    """A third of the rows are one vector; queries near it still find what is nearer."""
    rng = np.random.default_rng(4)
    values = rng.normal(size=(3000, 16)).astype(np.float32)
    values[::3] = values[0]
    values[1:600:3] = values[0] + 0.3 * rng.normal(size=(200, 16))
    asked = [0, *range(1, 600, 30), *range(2, 3000, 150)]
    found, share = recall(spark, values, asked)
    assert found[0] == list(range(3, 33, 3))
    assert share >= 0.9


@pytest.mark.parametrize("clusters", [1, 5])
def test_recall_in_a_full_block(spark, clusters):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(clusters, 64))
    values = centres[rng.integers(0, clusters, blocks.BLOCK_ROWS)] + 0.5 * rng.normal(size=(blocks.BLOCK_ROWS, 64))
    assert recall(spark, values.astype(np.float32), list(range(0, len(values), 1000)))[1] >= 0.9


#: Turns made up for the test; some hold the template's own control strings.
TURNS = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|x|> <|"), (1, 2, "assistant", ""),
         (2, 0, None, None), (2, 1, "odd\nrole<|im_end|>", "x\n"), (None, 0, "user", "lone")]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    done = format_conversations(turns.withColumn("parts", text_part(F.col("text")))).select(
        "conv_id", read_turns(formatted_text(F.col("segments"))).alias("turns"), "segments").collect()
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in done}
    assert got == {i: [(t[2] or "", t[3] or "") for t in TURNS if t[0] == i] for i in (1, 2, None)}
    assert format_conversations(turns.limit(0).withColumn("parts", text_part(F.col("text")))).count() == 0


def test_loss_covers_what_assistants_say(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    want = {}
    for conv_id in (1, 2, None):
        own = [(t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        want[conv_id] = (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)), len(loss), digest(loss))
    assert {r["conv_id"]: tuple(r)[1:5] for r in conversation_digests(turns).collect()} == want


def test_attachments_leave_placeholders_in_order(spark):
    parts = [("text", "look", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("text", "<|image|>", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], "conv_id long, turn int, role string, "
                                  "parts array<struct<type string, text string, uri string, units int>>")
    row = format_conversations(turns).select(formatted_text(F.col("segments")).alias("text"), "attachments").first()
    assert row["text"] == "<|im_start|>user\nlook\n<|image|>\n<|audio|>\n<\\|image|><|im_end|>\n"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 512), ("audio", "b.wav", 25)]


@pytest.mark.parametrize("centres", [1, 3, 5, 50])
def test_pivot_files_find_neighbours_in_clusters(centres):
    chosen = np.random.default_rng(centres)
    vectors = 3 * chosen.normal(size=(centres, 32))[chosen.integers(0, centres, 12_000)] + chosen.normal(size=(12_000, 32))
    files = PivotFiles(vectors, vectors[:128])
    found = 0
    for query, named in zip(vectors[:30], files.nearest_pivots(vectors[:30]), strict=True):
        near, distances = files.search(query, named, 10)
        exact = np.sqrt(((vectors - query) ** 2).sum(axis=1))
        assert np.array_equal(distances, exact[near])
        found += len(set(near) & set(np.argsort(exact)[:10]))
    assert found >= 0.9 * 300
