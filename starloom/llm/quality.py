"""Quality classifier learnt from heuristics instead of labelled documents.

Several simple labellers vote on each document: good, bad or no opinion. None is
right always, and they overlap. Expectation-maximisation finds how often each one
votes how on good and on bad documents, from nothing but how their votes agree
over the whole corpus. The resulting probabilities are the targets of a linear
scorer over hashed word shapes, which then judges every document, also those on
which the labellers had no opinion.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.linear import LinearModel, Rows, feature, fit, sigmoid
from starloom.llm.sampling import about
from starloom.llm.storage import read_in_small_batches

#: Documents that the scorer is trained on, at most about so many.
TRAINING_ROWS = 10_000
#: Documents are kept from this probability of being good on: only clear cases go.
LEAST_SCORE = 0.3
#: Labellers have no opinion on texts of fewer words.
LEAST_WORDS = 4

_DOUBLED = re.compile(r"([^\w\s])\1")
_SYMBOL = re.compile(r"""[^\w\s.,;:!?'"()-]""")
_BARE = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
_RUN = re.compile(r"(.)\1+", re.DOTALL)
_PIECE = re.compile(r"\w+\W*|\W+")

#: Longer words, such as texts without white space, are judged in pieces.
LONGEST_WORD = 64

#: What each labeller measures per word, and the values from which a text counts as bad and up to which as good.
LABELLERS: dict[str, tuple[Callable[[str, list[str]], int], float, float]] = {
    "words in capitals": (lambda text, words: sum(map(str.isupper, words)), 0.3, 0.1),
    "words said twice in a row": (lambda text, words: sum(map(str.__eq__, words, words[1:])), 0.15, 0.05),
    "words said again after the next": (lambda text, words: sum(map(str.__eq__, words, words[2:])), 0.15, 0.05),
    "words without letters or digits": (lambda text, words: len(_BARE.findall(text)), 0.15, 0.05),
    "doubled punctuation": (lambda text, words: len(_DOUBLED.findall(text)), 0.15, 0.02),
    "unusual symbols": (lambda text, words: len(_SYMBOL.findall(text)), 0.2, 0.05),
}
BAD, UNSURE, GOOD = 0, 1, 2


def votes(text: str | None) -> bytes:
    """One vote of each labeller."""
    words = (text or "").split()
    if len(words) < LEAST_WORDS:
        return bytes([UNSURE] * len(LABELLERS))
    shares = [(measure(text, words) / len(words), bad, good) for measure, bad, good in LABELLERS.values()]
    return bytes(BAD if share >= bad else GOOD if share <= good else UNSURE for share, bad, good in shares)


def agree(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that documents with each pattern of votes are good, by expectation-maximisation.

    ``patterns`` has a row for each combination of votes and a column for each
    labeller. The first guess is the majority of a pattern's votes, where one
    bad vote weighs more than all good ones: labellers look for different faults.
    Having no opinion says nothing about a document.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    cast = patterns[:, :, None] == (BAD, GOOD)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            weight = share * counts
            # One made-up document for each vote keeps unseen votes possible.
            habits = np.einsum("p,plv->lv", weight, cast) + 1
            habits /= habits.sum(axis=1, keepdims=True)
            logs.append(np.log(weight.sum() + 1) + (cast * np.log(habits)).sum(axis=(1, 2)))
        good = sigmoid(logs[0] - logs[1])
    return good


def _shape(word: str) -> int:
    """A feature for how a word is written, whatever its letters: ``Word,`` is ``a,`` and ``WORD!!!`` is ``A!!``."""
    shape = _LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", _DIGITS.sub("0", word))
    return feature(_RUN.sub(r"\1\1", shape))


_known_shape = lru_cache(maxsize=50_000)(_shape)


def _shapes(word: str) -> list[int]:
    """The shape of a word; of a long one, those of its pieces, which end where letters or digits follow other signs."""
    if len(word) <= LONGEST_WORD:
        return [_known_shape(word)]
    return [_known_shape(piece) if len(piece) <= LONGEST_WORD else _shape(piece) for piece in _PIECE.findall(word)]


_PLAIN, _SAME = _shape("word"), feature("as one of the two words before")


def _features(text: str | None) -> np.ndarray:
    words = (text or "").split()
    same = sum(map(str.__eq__, words, words[1:])) + sum(map(str.__eq__, words, words[2:]))
    odd = [_shapes(w) for w in words if w.isupper() or not w.isalpha()]
    return np.array([*chain.from_iterable(odd), *[_PLAIN] * (len(words) - len(odd)), *[_SAME] * same], np.int32)


def fit_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> LinearModel:
    """Learn a scorer from ``docs(doc_id, text)``: the votes of all, and the words of about ``training_rows``."""
    @F.pandas_udf("binary")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(votes, na_action=None)

    @F.pandas_udf("votes binary, features array<int>")
    def example(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"votes": [votes(t) for t in texts], "features": [_features(t) for t in texts]})

    found = docs.groupBy(vote("text").alias("votes")).count().collect()
    if not found:
        return LinearModel(np.zeros(1, np.float32), 0.0)
    good = agree(np.array([list(row["votes"]) for row in found]), np.array([row["count"] for row in found]))
    chance = {bytes(row["votes"]): p for row, p in zip(found, good, strict=True)}
    sample = about(docs, training_rows, sum(row["count"] for row in found), "doc_id", "text").select(
        example("text").alias("e")).select("e.*").toArrow()
    rows = Rows([f.values.to_numpy() for f in sample["features"]])
    targets = np.array([chance[v] for v in sample["votes"].to_pylist()])
    return fit(rows, 1 / np.maximum(rows.sizes, 1), targets, penalty=0.5)


def quality(text: Column, model: LinearModel) -> Column:
    """The probability that a text is good, between 0 and 1."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = map(_features, texts)
        return pd.Series(sigmoid(np.array([model.weights[f].mean() if len(f) else 0.0 for f in found]) + model.bias))

    return score(text)


def score_quality(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``score`` from 0 (bad) to 1 (good) and ``keep`` for every row of ``docs``.

    Null and empty texts get the score of an average document. Repeated rows
    stay, and columns other than ``doc_id`` and ``text`` are not read.
    """
    return (read_in_small_batches(docs).select("doc_id", quality(F.col("text"), fit_quality(docs)).alias("score"))
            .withColumn("keep", F.col("score") >= LEAST_SCORE))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not clearly bad."""
    return read_in_small_batches(docs).where(quality(F.col("text"), fit_quality(docs)) >= LEAST_SCORE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document of the corpus."""
    return score_quality(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
