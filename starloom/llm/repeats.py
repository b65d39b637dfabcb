"""Removal of word sequences that an earlier document already holds.

A window is a fixed number of consecutive words. Comparing every window of a
corpus would move several times its size between machines, so the search
doubles the length level by level. On the first level each window stands for
itself by one half as long sequence, the one of its sequences with the smallest
hash: equal windows choose equal ones, and neighbouring windows mostly share
theirs. Only windows whose sequence occurs in two documents are extended to
twice the length, until no window is left or the length is that of the window
itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import read_in_small_batches, stored
from starloom.llm.tokens import small_batches

WINDOW_WORDS = 50
#: Shorter sequences repeat by chance too often to be worth a level.
SHORTEST_LEVEL = 12
REMEMBERED_WORDS = 100_000

_BASE = 0x9E3779B97F4A7C15
_WHITESPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def level_lengths(window: int) -> list[int]:
    """Lengths of the two or more levels up to the window, each about twice the one before."""
    lengths = [window]
    while len(lengths) == 1 or lengths[0] >= 2 * SHORTEST_LEVEL:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class _WordHashes(dict):
    """Hashes of words, computed once for each of the first few hundred thousand."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS and len(word) < 64:
            self[word] = value
        return value


_WORD_HASHES = _WordHashes()


@lru_cache(maxsize=32)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2^64, and of its inverse."""
    return tuple(np.multiply.accumulate(np.concatenate(
        (np.ones(1, np.uint64), np.full((1 << bits) - 1, base, np.uint64)))) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word of a text; words are what ASCII white space separates."""
    words = text.encode().split()
    return np.fromiter(map(_WORD_HASHES.__getitem__, words), np.uint64, len(words))


def window_keys(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each window, the smallest hash among its sequences of ``length`` words."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    power, inverse = _powers(max(12, len(words).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * power[:len(words)])))
    least = (sums[length:] - sums[:-length]) * inverse[:len(words) - length + 1]
    least = (least ^ least >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(32)
    wanted, span = window - length + 1, 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _first_level(docs: DataFrame, length: int, window: int) -> DataFrame:
    """Distinct keys of each document that holds a window, and a digest of all its words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes = [word_hashes(text or "") for text in batch.column(2).to_pylist()]
            long = np.array([len(h) >= window for h in hashes])
            hashes = [h for h in hashes if len(h) >= window]
            keys = [np.unique(window_keys(h, length, window)).view(np.int64) for h in hashes]
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            part = batch.select([0, 1]).filter(pa.array(long))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([xxhash.xxh3_128_digest(h.tobytes()) for h in hashes], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *keys])))],
                ["doc_id", "part", "words", "keys"])

    return docs.select("doc_id", "part", "text").mapInArrow(
        scan, f"doc_id {kind}, part long, words binary, keys array<long>")


def _next_level(found: DataFrame, before: int, length: int, window: int) -> DataFrame:
    """Keys of the windows whose key on the level before is among the document's ``keys``.

    That earlier key goes along as a second check on equal hashes. Neighbouring
    windows with equal keys give one row, except on the last level, where every
    window has its own ``start``.
    """
    kind = found.schema["doc_id"].dataType.simpleString()

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            starts, keys, checks = [], [], []
            for known, text in zip(batch.column(2), batch.column(3), strict=True):
                words = word_hashes(text.as_py())
                earlier = window_keys(words, before, window)
                start = np.flatnonzero(np.isin(earlier, known.values.to_numpy().view(np.uint64)))
                key, check = window_keys(words, length, window)[start], earlier[start]
                if length < window:
                    new = np.concatenate(([True], (key[1:] != key[:-1]) | (check[1:] != check[:-1])))[:len(key)]
                    start, key, check = start[new], key[new], check[new]
                starts.append(start.astype(np.int32))
                keys.append(key.view(np.int64))
                checks.append(check.astype(np.uint32).view(np.int32))
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 *(pa.array(np.concatenate(x)) for x in (starts, keys, checks))],
                ["doc_id", "part", "start", "key", "check"])

    return found.select("doc_id", "part", "keys", "text").mapInArrow(
        extend, f"doc_id {kind}, part long, start int, key long, check int")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Windows that also start in a document with a smaller doc_id.

    ``docs`` has ``doc_id``, ``text`` and ``part``, the text's ``xxhash64``,
    which tells documents of one id apart. Returns ``doc_id``, ``part`` and the
    array ``starts`` with the numbers of the windows' first words; it is null
    where the whole document repeats another one.
    """
    docs = docs.where("doc_id IS NOT NULL")
    lengths = level_lengths(window)
    scanned = stored(_first_level(docs, lengths[0], window), "windows")
    # Of copies of a whole document, only the first can be the first to hold a window.
    # What is aggregated here and below is stored, so that joins can split a frequent key.
    firsts = stored(scanned.groupBy("words").agg(F.min("doc_id").alias("first_id")), "firsts")
    copies = scanned.select("doc_id", "part", "words").join(firsts, "words").where("doc_id > first_id").select(
        "doc_id", "part", F.lit(None).cast("array<int>").alias("starts")).distinct()
    rows = scanned.join(firsts.withColumnRenamed("first_id", "doc_id"), ["words", "doc_id"], "left_semi").select(
        "doc_id", "part", F.lit(0).alias("start"), F.explode("keys").alias("key"), F.lit(0).alias("check"))

    def shared(rows: DataFrame) -> DataFrame:
        """Keys found in two documents, with the first."""
        found = rows.groupBy("key", "check").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        return stored(found.where("low < high").drop("high"), "shared")

    for before, length in zip(lengths, lengths[1:], strict=False):
        surviving = shared(rows)
        if surviving.isEmpty():
            return copies
        candidates = stored(rows.join(surviving, ["key", "check"])
                            .groupBy("doc_id", "part").agg(F.collect_set("key").alias("keys")), "candidates")
        rows = stored(_next_level(docs.join(candidates, ["doc_id", "part"]), before, length, window), "windows")
    later = (rows.join(shared(rows), ["key", "check"]).where("doc_id > low")
             .groupBy("doc_id", "part").agg(F.collect_set("start").alias("starts")))
    return later.union(copies)


def _cut(text: str | None, starts: np.ndarray | None, repeated: bool, window: int) -> tuple[str | None, int, int]:
    """The text without the words of the given windows, its number of words and how many were removed."""
    data = (text or "").encode()
    if not repeated:
        return text, len(data.split()), 0
    values = np.frombuffer(data, np.uint8)
    blank = _WHITESPACE[values]
    first = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    if starts is None:
        return "", len(first), len(first)
    starts = np.asarray(starts, np.int64)
    edges = np.bincount(starts, minlength=len(first) + 1) - np.bincount(starts + window, minlength=len(first) + 1)
    kept = np.cumsum(edges)[:-1] == 0
    # Each word goes with the white space behind it.
    spans = np.diff(np.concatenate((first, [len(data)])))
    left = values[first[0]:][np.repeat(kept, spans)].tobytes().decode()
    return left, len(first), int(len(first) - kept.sum())


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    """``doc``, the input row, beside ``cut``: its text without repeats and the two counts."""
    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(*row, window) for row in zip(texts, starts, repeated, strict=True)],
                            columns=["text", "n_words", "n_removed"])

    whole = read_in_small_batches(docs).select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("part"))
    marks = stored(repeated_windows(docs.select("doc_id", "text", F.xxhash64("text").alias("part")), window), "repeats")
    return (whole.join(marks.withColumn("repeated", F.lit(True)), ["doc_id", "part"], "left")
            .select("doc", cut("doc.text", "starts", F.coalesce("repeated", F.lit(False))).alias("cut")))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller doc_id.

    Returns ``doc_id``, the remaining ``text`` with its own white space,
    ``n_words`` and ``n_removed`` for every row. Windows are judged on the
    input, not on what is left. Null texts stay null and have no words. Rows
    without a doc_id, and rows that repeat under one doc_id, don't count as
    earlier documents of each other and stay whole unless a smaller doc_id
    holds their words. Other columns of ``docs`` are not read.
    """
    return _without_repeats(docs.select("doc_id", "text"), window).select("doc.doc_id", "cut.*")


def drop_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeats removed from ``text``; documents of which nothing is left go.

    A column ``n_chars`` is brought up to date. Texts without repeats stay as they are.
    """
    found = _without_repeats(docs, window).where("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
    text = F.col("cut.text")
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.select(*(new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns))


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the words that stay."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
