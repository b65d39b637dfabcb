"""Toxicity classifier that doesn't take the mention of a group for an insult.

A linear scorer learns from labelled documents. Where insults are often aimed at
some group, its name alone would come to count against a text. Each labelled
sentence that names a group is therefore repeated with another group in its
place, and training penalises any difference between the two scores.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.linear import LinearModel, Rows, feature, fit, sigmoid
from starloom.llm.sampling import about
from starloom.llm.storage import read_in_small_batches

#: Labelled documents used for training, at most about so many.
TRAINING_ROWS = 10_000
#: Documents are toxic from this score on.
TOXIC_SCORE = 0.7
#: How strongly a change of score between groups is penalised.
SWAP_PENALTY = 5.0
REMEMBERED_WORDS = 200_000
#: Words for groups of people; those of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees"), ("immigrant", "native", "refugee"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
)

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")


@lru_cache(maxsize=20_000)
def _word_features(word: str) -> tuple[int, ...]:
    """A word and its beginnings, so that endings don't matter."""
    return (feature(f"={word}"), *(feature(word[:n]) for n in range(3, 7) if len(word) >= n))


def _features(words: set[str]) -> np.ndarray:
    return np.array([f for word in words for f in _word_features(word)], np.int32)


def swap_groups(sentence: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """A lower-case sentence with every group replaced by the next one of its line."""
    following = {a: b for line in terms for a, b in zip(line, line[1:] + line[:1], strict=True)}
    return _WORD.sub(lambda m: following.get(m[0], m[0]), sentence)


def _examples(text: str | None, label: float, terms: tuple[tuple[str, ...], ...]) -> Iterator[tuple]:
    """Features and label of a text; then, without a label, of its sentences that name groups and of their variants.

    A sentence of a toxic text may be harmless by itself.
    """
    text = (text or "").lower()
    words = set(_WORD.findall(text))
    yield _features(words), label, None
    names = {term for line in terms for term in line}
    if not names.isdisjoint(words):
        for sentence in _SENTENCE.findall(text):
            if not names.isdisjoint(words := set(_WORD.findall(sentence))):
                yield _features(words), np.nan, _features(set(_WORD.findall(swap_groups(sentence, terms))))


def fit_toxicity(labelled: DataFrame, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                 swap_penalty: float = SWAP_PENALTY, training_rows: int = TRAINING_ROWS) -> LinearModel:
    """Learn from about ``training_rows`` of ``labelled(text, toxic)``; rows without a label are ignored.

    With a ``doc_id``, copies of a text are chosen one by one.
    """
    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([e for text, label in zip(batch["text"], batch["toxic"], strict=True)
                                for e in _examples(text, label, terms)], columns=["features", "label", "swapped"])

    labelled = labelled.where("toxic IS NOT NULL")
    key = [c for c in ("doc_id", "text") if c in labelled.columns]
    found = about(labelled, training_rows, labelled.count(), *key).select("text", F.col("toxic").cast("double")).mapInPandas(
        examples, "features array<int>, label double, swapped array<int>").toArrow()
    features, swapped = ([None if x.values is None else x.values.to_numpy() for x in found[c]] for c in ("features", "swapped"))
    rows = Rows(features)
    of = np.flatnonzero([s is not None for s in swapped])
    return fit(rows, np.ones(len(features)), found["label"].to_numpy(), penalty=1.0,
               swapped=(Rows([swapped[i] for i in of]), of, swap_penalty) if len(of) else None)


def toxicity(text: Column, model: LinearModel) -> Column:
    """How likely a text is toxic, between 0 and 1."""
    known: dict[str, float] = {}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        totals = []
        for text in texts:
            words = set(_WORD.findall((text or "").lower()))
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in words.difference(known):
                known[word] = float(model.weights[list(_word_features(word))].sum())
            totals.append(sum(map(known.__getitem__, words)))
        return pd.Series(sigmoid(np.array(totals, float) + model.bias))

    return score(text)


def training_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the labelled documents that may be learnt from; a third is held out.

    Of contradicting labels on one document, toxic holds.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out(F.col("doc_id")))
    return docs.select("doc_id", "text").join(known, "doc_id")


def held_out(doc_id: Column) -> Column:
    """Whether a document serves to measure the classifier and is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1: toxic) for every row of ``docs``.

    The classifier is trained on ``labels(doc_id, toxic)`` of these documents.
    Null and empty texts get the score of a text without any telling word, and
    so does every text if there are no labels. Repeated rows stay, and columns
    other than ``doc_id`` and ``text`` are not read.
    """
    model = fit_toxicity(training_documents(read_in_small_batches(docs), labels))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier trained on their labels doesn't find toxic."""
    return read_in_small_batches(docs).where(toxicity(F.col("text"), fit_toxicity(training_documents(docs, labels))) < TOXIC_SCORE)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document of the corpus."""
    docs, labels = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    return score_toxicity(docs, labels)
