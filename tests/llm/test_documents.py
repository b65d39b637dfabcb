"""Operators on documents against plain Python versions of what they promise."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import linear, quality
from starloom.llm import toxicity as toxicity_module
from starloom.llm.chunked_bpe import ChunkEncoder, encode_documents
from starloom.llm.packing import pack_documents
from starloom.llm.quality import drop_low_quality, score_quality
from starloom.llm.repeats import drop_repeats, remove_repeats
from starloom.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicates
from starloom.llm.tokens import default_tokenizer, shared_encoder
from starloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity, toxicity, training_documents


def words(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=5)) for _ in range(n))


#: Documents made up for the tests carry column names that the operators use themselves.
CLASHING = ", print long, key string, part string, doc string, start int, score string, votes int"


@pytest.fixture(scope="module")
def documents(spark):
    passage = words(1, 60)
    texts = [
        (1, f"{words(2, 30)} {passage} {words(3, 30)}"), (2, f"{words(4, 80)} {passage}"), (3, words(5, 120)),
        (4, words(5, 120)), (5, words(5, 119) + " other"), (6, None), (7, ""), (8, " \n\t "), (9, "One."), (9, "One."),
        (None, words(5, 120)), (10, words(6, 20_000)), (11, "çà <|endoftext|> 日本語\u00a0x " + "a" * 3000 + " " * 3000), (12, passage),
    ]
    return spark.createDataFrame([(i, t, 0, "k", "p", "d", 0, "s", 0) for i, t in texts], "doc_id long, text string" + CLASHING)


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_ids_equal_the_tokenizers(documents, tokenizer):
    texts = [r["text"] for r in documents.collect()]
    got = encode_documents(documents, decode=True).collect()
    assert len(got) == len(texts)
    want = Counter((tuple(tokens(tokenizer, t)), t or "") for t in texts)
    assert Counter((tuple(r["ids"]), r["text"]) for r in got) == want
    assert encode_documents(documents.limit(0)).count() == 0


def test_shared_passages_are_encoded_once(documents, tokenizer):
    encoder = ChunkEncoder(shared_encoder(default_tokenizer()), chunk_bytes=64)
    texts = [r["text"] for r in documents.where("text IS NOT NULL").collect()]
    for text in texts + ["shifted " + t for t in texts]:
        assert encoder.encode(text).tolist() == tokens(tokenizer, text)
    assert encoder.reused > 0


def test_packed_pieces_hold_every_id_once(documents, tokenizer):
    rows = pack_documents(documents.coalesce(1), context_sizes=(256, 64)).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<i4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], len(ids), r["context_size"]))
        pieces[r["doc_id"]].append((r["start"], ids))
    unfilled = 0
    for own in sequences.values():
        end = 0
        for offset, length, size in sorted(own):
            assert offset == end
            end += length
        assert end <= size
        unfilled += end < size
    assert unfilled <= 2
    want = defaultdict(list)
    for r in documents.collect():
        want[r["doc_id"]] += [*tokens(tokenizer, r["text"]), 0]
    assert {k: sum(len(ids) for _, ids in v) for k, v in pieces.items()} == {k: len(v) for k, v in want.items()}
    for doc_id in set(want) - {9}:
        assert [i for _, ids in sorted(pieces[doc_id]) for i in ids] == want[doc_id]
    assert pack_documents(documents.limit(0)).count() == 0


def test_steps_cost_the_same(documents):
    rows = pack_documents(documents.coalesce(1), context_sizes=(256, 64), step_tokens=1024).collect()
    steps, sizes = defaultdict(set), {r["sequence_id"]: r["context_size"] for r in rows}
    for r in rows:
        steps[r["step_id"]].add(r["sequence_id"])
    unfilled = Counter()
    for own in steps.values():
        (size,) = {sizes[s] for s in own}
        assert len(own) * size <= 1024
        unfilled[size] += len(own) * size < 1024
    assert len(steps) > 10 and max(unfilled.values()) <= 1


def simhash_of(text):
    w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits):
    """The smallest member of each print's group, by comparing all pairs."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_against_all_pairs(documents):
    rows = [(r["doc_id"], simhash_of(r["text"])) for r in documents.collect()]
    label = groups({p for _, p in rows}, 4)
    names = defaultdict(list)
    for doc_id, p in rows:
        names[label[p]].append(doc_id)
    want = Counter((i, f"{p:016x}", min((x for x in names[label[p]] if x is not None), default=None)) for i, p in rows)
    assert Counter(map(tuple, near_duplicates(documents).collect())) == want
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({x[2] for x in want})
    assert near_duplicates(documents.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows", [10, 1 << 17])
def test_links_in_large_buckets(spark, bucket_rows):
    """Prints that share most bits fall into large buckets, which are compared part by part."""
    rng = np.random.default_rng(3)
    prints = {int(sum(1 << int(b) for b in rng.choice(24, rng.integers(0, 9), replace=False))) for _ in range(150)}
    found = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), 2, bucket_rows).collect()
    assert all(r["a"] in prints and r["b"] in prints for r in found)
    label = {p: p for p in prints}
    for _ in prints:
        for r in found:
            label[r["a"]] = label[r["b"]] = min(label[r["a"]], label[r["b"]])
    assert label == groups(prints, 2)


@pytest.mark.parametrize("window", [5, 50])
def test_repeats_against_all_windows(documents, window):
    rows = [(r["doc_id"], split(r["text"])) for r in documents.collect()]
    first = {}
    for doc_id, w in rows:
        for i in range(len(w) - window + 1 if doc_id is not None else 0):
            key = tuple(w[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    want = Counter()
    for doc_id, w in rows:
        keep = [True] * len(w)
        for i in range(len(w) - window + 1 if doc_id is not None else 0):
            if first[tuple(w[i:i + window])] < doc_id:
                keep[i:i + window] = [False] * window
        want[doc_id, len(w), keep.count(False), " ".join(x for x, k in zip(w, keep, strict=True) if k)] += 1
    got = remove_repeats(documents, window).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], " ".join(split(r["text"]))) for r in got) == want
    kept = drop_repeats(documents, window)
    assert kept.columns == documents.columns
    assert kept.count() == sum(n for (_, words, removed, _), n in want.items() if not removed or removed < words)
    assert remove_repeats(documents.limit(0), window).count() == 0


def junk(text, kind):
    w = split(text)
    return (" ".join(f"{x.upper()}!!" for x in w), " ".join(f"{x} |" for x in w), " ".join(f"{x}$$$" for x in w),
            " ".join(x for x in w[:5] for _ in range(30)))[kind]


def test_quality_is_learnt_without_labels(spark, documents):
    rows = [(i, words(i, 60) if i % 5 else junk(words(i, 60), i // 5 % 4)) for i in range(400)]
    got = score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["keep"] == (r["doc_id"] % 5 > 0) for r in got)
    assert drop_low_quality(documents).columns == documents.columns
    assert score_quality(documents).count() == documents.count()
    assert score_quality(documents.limit(0)).count() == 0


def test_labellers_agree_as_calculated_document_by_document():
    """Expectation-maximisation over single documents, with a made-up document for each vote."""
    chosen = random.Random(9)
    docs = [tuple(chosen.choices((quality.BAD, quality.UNSURE, quality.GOOD), (1, 2, 5), k=3)) for _ in range(200)]
    chance = [0.1 if quality.BAD in own else 0.9 for own in docs]
    for _ in range(20):
        likely = []
        for shares in (chance, [1 - c for c in chance]):
            habits = [{v: 1 + sum(s for s, own in zip(shares, docs, strict=True) if own[k] == v)
                       for v in (quality.BAD, quality.GOOD)} for k in range(3)]
            likely.append([(1 + sum(shares)) * np.prod([habits[k][v] / sum(habits[k].values())
                                                        for k, v in enumerate(own) if v != quality.UNSURE]) for own in docs])
        chance = [good / (good + bad) for good, bad in zip(*likely, strict=True)]
    counts = Counter(docs)
    got = quality.agree(np.array(list(counts)), np.array(list(counts.values())), rounds=20)
    want = dict(zip(docs, chance, strict=True))
    assert got == pytest.approx([want[pattern] for pattern in counts])


def test_words_are_judged_to_their_end(spark):
    """Made-up documents; the last two have no white space, and their first 64 letters look like a plain word."""
    rows = [(i, words(i, 60) if i % 5 else junk(words(i, 60), i // 5 % 4)) for i in range(400)]
    start = words(400, 13).replace(" ", "")
    rows += [(400, start + junk(words(401, 60), 2).replace(" ", "")), (401, start + words(401, 60).replace(" ", ""))]
    got = {r["doc_id"]: r["keep"] for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not got[400] and got[401]


def test_toxicity_on_held_out_documents(spark, documents):
    rows = [(i, words(i, 60) + (" you idiot" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, None), (1, None)], "doc_id long, toxic int")
    held = [r for r in score_toxicity(docs, labels).collect() if r["held_out"]]
    assert len(held) > 100 and all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held)
    assert drop_toxic(documents, labels).columns == documents.columns
    assert score_toxicity(documents, labels.limit(0)).count() == documents.count()
    assert score_toxicity(documents.limit(0), labels).count() == 0


def test_copies_are_sampled_one_by_one(spark, monkeypatch):
    sizes = []

    def fit(rows, *args, **kwargs):
        sizes.append(len(rows.sizes))
        return linear.fit(rows, *args, **kwargs)

    monkeypatch.setattr(quality, "fit", fit)
    monkeypatch.setattr(toxicity_module, "fit", fit)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(words(1, 20)).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    quality.fit_quality(docs, training_rows=200)
    fit_toxicity(training_documents(docs, labels), training_rows=200)
    assert len(sizes) == 2 and all(100 < n < 300 for n in sizes)


def test_naming_a_group_is_no_insult(spark):
    """Made-up sentences in which one group is insulted far more often than others."""
    rows = [(f"{words(i, 8)} the {'women' if i % 3 else 'men'} {'are idiots' if i % 3 else 'are here'}", int(i % 3 > 0))
            for i in range(90)] + [(words(i, 8), 0) for i in range(90, 180)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    asked = spark.createDataFrame([("the women came",), ("the men came",)], "text string")

    def gap(penalty):
        found = asked.select(toxicity(asked["text"], fit_toxicity(labelled, swap_penalty=penalty))).collect()
        return found[0][0] - found[1][0]

    assert gap(0.0) > 0.05
    assert abs(gap(5.0)) < gap(0.0) / 3
