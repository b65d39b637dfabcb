"""A sparse logistic scorer over hashed text features, small enough to go to every task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

FEATURE_BITS = 18


def feature(name: str) -> int:
    """The number of a named feature."""
    return xxhash.xxh3_64_intdigest(name.encode("utf-8", "surrogatepass")) >> (64 - FEATURE_BITS)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Rows:
    """Sparse rows: the feature numbers of each, a number being listed as often as it counts."""

    def __init__(self, features: Sequence[np.ndarray]):
        self.sizes = np.array([len(f) for f in features], np.int64)
        self.index = np.concatenate([np.empty(0, np.int32), *features]).astype(np.int32)
        self.row = np.repeat(np.arange(len(features), dtype=np.int32), self.sizes)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.index], minlength=len(self.sizes))

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.index, errors[self.row], minlength=1 << FEATURE_BITS)


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float


def fit(rows: Rows, scale: np.ndarray, targets: np.ndarray, penalty: float, steps: int = 100,
        swapped: tuple[Rows, np.ndarray, float] | None = None) -> LinearModel:
    """Fit weights to targets between 0 and 1, or NaN for none; a row's features are multiplied by its ``scale``.

    ``penalty`` is the L1 penalty: a feature needs more evidence than that to
    get a weight. ``swapped`` holds variants of rows, the numbers of the rows
    that they come from, and how strongly a difference between the two scores
    is penalised.
    """
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    seen, seen_bias = np.full(len(weights), 1e-9), 1e-9
    for _ in range(steps):
        score = rows.times(weights) * scale
        error = np.nan_to_num(sigmoid(score + bias) - targets)
        pull = error.copy()
        gradient = np.zeros(len(weights))
        if swapped:
            variants, of, strength = swapped
            apart = strength * (variants.times(weights) * scale[of] - score[of])
            gradient += variants.gradient(apart * scale[of])
            pull -= np.bincount(of, apart, minlength=len(pull))
        gradient += rows.gradient(pull * scale)
        seen += gradient ** 2
        seen_bias += error.sum() ** 2
        step = 1 / np.sqrt(seen)
        weights = weights - step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        bias -= error.sum() / np.sqrt(seen_bias)
    return LinearModel(weights.astype(np.float32), float(bias))
