"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

An anchor's score with a row is their inner product. Anchors that lie close
together score every row alike: the scores of two anchors differ by no more than
their distance times the row's length. The anchors of a block are therefore joined
by a shortest spanning tree and scored from its root outwards. What is known of an
anchor's scores bounds those of its children, and a child scores anew only rows
whose bounds reach into the range of scores that it is looking for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.blocks import meet_in_blocks
from starloom.llm.storage import stored

POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of the positive's score.
LOWEST_PERCENT, HIGHEST_PERCENT = 30, 90
ANCHOR_EVERY = 100
#: Components are compared in steps of one part in so many.
COMPONENT_STEPS = 256
#: Rows and anchors that meet in one task; they bound the memory for the scores' bounds.
BLOCK_ROWS = 1 << 13
BLOCK_ANCHORS = 1 << 10


def whole_components(embedding: Column) -> Column:
    """Components as whole numbers of steps, rounded down, so that equal scores are exactly equal."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * COMPONENT_STEPS).cast("double"))


def labelled_vectors(vectors: DataFrame) -> DataFrame:
    """Rows ``(vec_id, label, embedding)`` that can be scored, components in whole steps.

    Rows without a vec_id or label, and vectors that are null or hold a null,
    NaN or infinite component, take no part.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.coalesce(odd, F.lit(True)))
            .select("vec_id", "label", whole_components(F.col("embedding")).alias("embedding")))


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree that joins all points: an order in which parents come first, each point's parent, and its edge's length."""
    lengths = (points ** 2).sum(axis=1)
    near, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    edge, order, left = np.zeros(len(points)), [0], np.ones(len(points), bool)
    left[0] = False
    while len(order) < len(points):
        new = order[-1]
        apart = np.maximum(lengths + lengths[new] - 2 * points @ points[new], 0)
        closer = left & (apart < near)
        near[closer], parent[closer] = apart[closer], new
        order.append(int(np.argmin(np.where(left, near, np.inf))))
        left[order[-1]] = False
    edge[order[1:]] = np.sqrt(near[order[1:]])
    return np.array(order), parent, edge


class BoundedScores:
    """What is known of the scores of one anchor: bounds for each row, equal where the score is known."""

    def __init__(self, rows: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.rows, self.anchor, self.low, self.high = rows, anchor, low, high

    def settle(self, wanted: np.ndarray) -> None:
        """Score the rows of a mask whose scores aren't known yet."""
        new = np.flatnonzero(wanted & (self.low < self.high))
        self.low[new] = self.high[new] = self.rows[new] @ self.anchor

    def best(self, allowed: np.ndarray, k: int, ids: np.ndarray, lowest: float = -np.inf, highest: float = np.inf) -> np.ndarray:
        """The ``k`` allowed rows with the highest scores within limits, highest first, ties to the smaller id."""
        within = allowed & (self.low >= lowest) & (self.high <= highest)
        least = lowest
        if np.count_nonzero(within) >= k:
            # So many rows certainly reach this score.
            least = max(lowest, np.partition(self.low[within], -k)[-k])
        reach = allowed & (self.high >= least) & (self.low <= highest)
        self.settle(reach)
        found = np.flatnonzero(reach & (self.low >= least) & (self.low <= highest))
        return found[np.lexsort((ids[found], -self.low[found]))[:k]]


def anchor_scores(rows: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[int, BoundedScores]]:
    """Each anchor's number with its scores, bounded by what its parent in the spanning tree has found out."""
    order, parent, edge = spanning_tree(anchors)
    reach = np.sqrt((rows ** 2).sum(axis=1))
    waiting = np.bincount(parent[parent >= 0], minlength=len(anchors))
    known: dict[int, BoundedScores] = {}
    for number in order.tolist():
        if parent[number] < 0:
            exact = rows @ anchors[number]
            scores = BoundedScores(rows, anchors[number], exact, exact.copy())
        else:
            before = known[parent[number]]
            # A little more than the bound, for rounding.
            most = edge[number] * reach * (1 + 1e-9) + 1e-3
            scores = BoundedScores(rows, anchors[number], before.low - most, before.high + most)
            waiting[parent[number]] -= 1
            if not waiting[parent[number]]:
                del known[parent[number]]
        yield number, scores
        if waiting[number]:
            known[number] = scores


def _matrices(*tables: pa.Table) -> list[np.ndarray]:
    """The embeddings of tables as matrices of one width; shorter vectors end in zeros."""
    lists = [t["embedding"].combine_chunks() for t in tables]
    sizes = [x.value_lengths().to_numpy() for x in lists]
    width = max((int(s.max()) for s in sizes if len(s)), default=0)
    found = []
    for values, size in zip(lists, sizes, strict=True):
        matrix = np.zeros((len(size), width))
        matrix[np.arange(width) < size[:, None]] = values.flatten().to_numpy()
        found.append(matrix)
    return found


def _nearest_of_label(k: int, rows: pa.Table, anchors: pa.Table) -> pa.Table:
    found = [np.empty((3, 0), np.int64)]
    if rows.num_rows and anchors.num_rows:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        for number, scores in anchor_scores(*_matrices(rows, anchors)):
            own = anchor_ids[number]
            best = scores.best((labels == anchor_labels[number]) & (ids != own), k, ids)
            found.append(np.stack((np.full(len(best), own), ids[best], scores.low[best].astype(np.int64))))
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found, axis=1), strict=True)))


def _near_misses(k: int, lowest: int, highest: int, rows: pa.Table, anchors: pa.Table) -> pa.Table:
    found = [np.empty((5, 0), np.int64)]
    if rows.num_rows and anchors.num_rows:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].to_pylist()
        for number, scores in anchor_scores(*_matrices(rows, anchors)):
            others = labels != anchor_labels[number]
            for positive in positives[number]:
                score = positive["positive_score"]
                best = scores.best(others, k, ids, -(-lowest * score // 100), highest * score // 100)
                found.append(np.stack((*(np.full(len(best), x) for x in (anchor_ids[number], positive["positive_id"], score)),
                                       ids[best], scores.low[best].astype(np.int64))))
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    return pa.table(dict(zip(names, np.concatenate(found, axis=1), strict=True)))


def _first(found: DataFrame, k: int, keys: list[str], kind: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest_percent: int = LOWEST_PERCENT, highest_percent: int = HIGHEST_PERCENT) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has ``vec_id``, an integer ``label`` and ``embedding``; other
    columns are not read. Anchors are the rows whose vec_id is divisible by
    ``anchor_every``. An anchor's positives are the rows of its label with the
    highest scores. For each of them, the negatives are the highest-scoring rows
    of other labels whose score lies between the two percentages of the
    positive's; there are none if the positive's score is negative. Ties go to
    the smaller vec_id, and fewer rows are returned where there are fewer.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows that :func:`labelled_vectors`
    leaves out take no part. Shorter vectors count as if they ended in zeros, and
    of rows that share a vec_id one counts. Scores are exact below 2^53.
    """
    rows = stored(labelled_vectors(vectors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                  .select("vec_id", "row.*"), "labelled")
    anchors = rows.where(F.col("vec_id") % anchor_every == 0)
    # Of equal vectors of one label, only the first few can be among the best.
    place = F.row_number().over(Window.partitionBy("label", "embedding").orderBy("vec_id"))
    few = stored(rows.withColumn("place", place).where(F.col("place") <= max(positives + 1, negatives)).drop("place"), "distinct")

    near = meet_in_blocks(few, anchors, lambda x, y: _nearest_of_label(positives, x, y),
                          "anchor_id long, positive_id long, positive_score long", BLOCK_ROWS, BLOCK_ANCHORS)
    pairs = stored(_first(near, positives, ["anchor_id"], "positive"), "positives")
    asked = anchors.join(pairs.groupBy(F.col("anchor_id").alias("vec_id"))
                         .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "vec_id")
    missed = meet_in_blocks(few, asked, lambda x, y: _near_misses(negatives, lowest_percent, highest_percent, x, y),
                            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
                            BLOCK_ROWS, BLOCK_ANCHORS)
    return _first(missed, negatives, ["anchor_id", "positive_id"], "negative").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
