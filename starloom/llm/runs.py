"""Periodic runs: stretches of a text where the same words come round again and again.

A run of period p repeats every word p places on. Short periods are found by
comparing the text with itself at each lag. For longer ones there is a scale for
every doubling of the period. There each window of positions picks the sequence of
words with the smallest hash. Inside a run the same sequences are picked one period
apart, so two neighbouring picks of one sequence give a place and a period to try.
Such a seed is extended both ways, in steps that halve, as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.repeats import word_hashes
from starloom.llm.storage import read_in_small_batches
from starloom.llm.tokens import small_batches

#: A run has at least this many words, and repeats its period at least so many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Periods up to here are found by direct comparison, longer ones by their scale.
DIRECT_PERIODS = 8
#: Words that are searched at once; a longer text is searched by itself.
WORDS_AT_ONCE = 1 << 18

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _doubled(blocks: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all sequences of twice the length, from those of ``length`` words."""
    mixed = blocks[:-length] * np.uint64(0x9E3779B97F4A7C15) + blocks[length:]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def _over_windows(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or greatest value of every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def minimizer_seeds(sequences: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence is the least of some window, and how far on it is picked again.

    Only distances over ``width`` and up to twice that are returned.
    """
    edge = np.full(width - 1, np.iinfo(np.uint64).max, np.uint64)
    least = _over_windows(np.minimum, np.concatenate((edge, sequences, edge)), width)
    picked = np.flatnonzero(_over_windows(np.maximum, least, width) == sequences)
    picked = picked[np.argsort(sequences[picked], kind="stable")]
    apart = np.diff(picked)
    seeds = (sequences[picked[1:]] == sequences[picked[:-1]]) & (apart > width) & (apart <= 2 * width)
    return picked[:-1][seeds], apart[seeds]


def _extended(levels: list[np.ndarray], places: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the stretch around each seed where words one period apart agree."""
    end, first = places.copy(), places.copy()
    for level in reversed(range(len(levels))):
        hashes, length = levels[level], 1 << level
        last = len(hashes) - 1
        agree = (end + periods <= last) & (hashes[np.minimum(end, last)] == hashes[np.minimum(end + periods, last)])
        end += length * agree
        before = first - length
        agree = (before >= 0) & (before + periods <= last)
        agree &= hashes[np.clip(before, 0, last)] == hashes[np.clip(before + periods, 0, last)]
        first -= length * agree
    return first, end + periods


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs in a sequence of word hashes, as rows ``(start, length, period)`` by start, then period.

    A run has the smallest period that fits, and no neighbouring word continues
    it. ``longest`` bounds the length of a run, where it is known.
    """
    longest = min(len(words), longest or len(words))
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, min(DIRECT_PERIODS, longest // LEAST_REPEATS) + 1):
        agree = np.concatenate(([False], words[:-period] == words[period:], [False]))
        first, end = np.flatnonzero(agree[1:] != agree[:-1]).reshape(-1, 2).T
        found.append(np.stack((first, end - first + period, np.full(len(first), period)), axis=1))
    levels = [words]
    while 2 << len(levels) - 1 <= longest:
        levels.append(_doubled(levels[-1], 1 << len(levels) - 1))
    width = DIRECT_PERIODS
    while LEAST_REPEATS * (width + 1) <= longest:
        # Sequences of two widths, so that none comes twice in one period.
        places, periods = minimizer_seeds(levels[width.bit_length()], width)
        first, end = _extended(levels, places, periods)
        found.append(np.stack((first, end - first, periods), axis=1))
        width *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch is also found with multiples of its period.
    new = np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[str | None]) -> list[np.ndarray]:
    """The runs of each text. Texts of similar length are searched together, a number of their own between them."""
    hashes = [word_hashes(text or "") for text in texts]
    sizes = np.array([len(h) for h in hashes], np.int64)
    found = [np.empty((0, 3), np.int64)] * len(texts)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] >= LEAST_WORDS]
    while len(order):
        many = max(1, int(np.searchsorted(np.cumsum(sizes[order] + 1), WORDS_AT_ONCE, "right")))
        part, order = order[:many], order[many:]
        starts = np.cumsum(sizes[part] + 1) - sizes[part] - 1
        joined = np.concatenate([x for number, i in enumerate(part) for x in (hashes[i], np.array([number], np.uint64))])
        runs = find_runs(joined, int(sizes[part[-1]]))
        text = np.searchsorted(starts, runs[:, 0], "right") - 1
        runs[:, 0] -= starts[text]
        for i, own in zip(part, np.split(runs, np.searchsorted(text, np.arange(1, len(part)))), strict=True):
            found[i] = own
    return found


def without_repetitions(text: str | None, runs: np.ndarray) -> str:
    """The words of a text, joined by one space, without those that a run repeats."""
    words = (text or "").encode().split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text, and take out their repetitions.

    Returns ``doc_id``, ``runs``, an array of ``(start, length, period)`` in
    words by start, then period, and ``collapsed``, the text in which each run
    is left with its first period, words joined by one space. Null and empty
    texts have no runs and an empty ``collapsed``. Every row is answered by
    itself: repeated rows and rows without a doc_id stay as they are. Other
    columns of ``docs`` are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            runs = runs_of_texts(texts)
            ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            fields = np.concatenate([np.empty((0, 3), np.int64), *runs]).T
            values = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(f)) for f in fields], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values),
                 pa.array([without_repetitions(*x) for x in zip(texts, runs, strict=True)], pa.string())],
                ["doc_id", "runs", "collapsed"])

    return read_in_small_batches(docs.select("doc_id", "text")).mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _most_repeated(runs: Column) -> Column:
    """The run that holds its period most often; of equal ones the first."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def run_report(docs: DataFrame) -> DataFrame:
    """How many runs each document has, its most repetitive one, and digests of all runs and of the text left."""
    found = collapse_runs(docs).withColumn("most", _most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
