"""Approximate nearest neighbours by a permutation index.

A vector is described by the pivots nearest to it, in order: vectors close to each
other see much the same ones in much the same order. Each pivot has an inverted file
of the vectors that name it, with its place in their order. A query reads only the
files of its own pivots. They give the footrule, which tells how far the orders
differ, and vectors are compared by true distance from the smallest footrule on. The
search ends once the latter three quarters of the vectors compared held none of the
nearest. Where the footrule tells little, as inside a large cluster, it goes on, if
need be to the last vector. Equal vectors are searched as one, so that many copies
don't crowd out the others.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.blocks import search_blocks, usable_vectors
from starloom.llm.storage import stored

#: Pivots are a fixed number of distinct vectors, chosen by a hash of their ids.
PIVOTS = 128
#: Each vector is posted under so many of them.
POSTED = 16
#: Vectors that are compared by true distance before the search may end.
COMPARED_LEAST = 512
NEIGHBOURS = 10
QUERY_EVERY = 100


class PivotFiles:
    """The vectors of a block, posted in the inverted files of their nearest pivots."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, self.pivots = vectors, pivots
        named = self.nearest_pivots(vectors)
        self.posted = named.shape[1]
        order = np.argsort(named, axis=None, kind="stable")
        self.members, self.places = np.divmod(order, self.posted)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(named.ravel(), minlength=len(pivots)))))

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        distances = (self.pivots ** 2).sum(1) - 2 * vectors @ self.pivots.T
        return np.argsort(distances, axis=1, kind="stable")[:, :POSTED]

    def agreement(self, named: np.ndarray) -> np.ndarray:
        """How far each vector's order agrees with ``named``: half of what a shared pivot takes off the footrule."""
        files = [slice(self.first[p], self.first[p + 1]) for p in named]
        gains = [self.posted - np.maximum(self.places[f], place) for place, f in enumerate(files)]
        return np.bincount(np.concatenate([self.members[f] for f in files]), np.concatenate(gains), len(self.vectors))

    def search(self, query: np.ndarray, named: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The vectors compared that are as near as the ``k``th nearest of them, with their distances."""
        # Small integers are sorted in one pass.
        order = np.argsort(-self.agreement(named).astype(np.int16), kind="stable")
        distances, compared = np.empty(0), max(COMPARED_LEAST, 4 * k)
        while True:
            if 4 * compared > len(order):
                # From here on, picking vectors out costs more than comparing them all as they lie.
                order, distances = np.arange(len(order)), np.sqrt(((self.vectors - query) ** 2).sum(axis=1))
            else:
                new = order[len(distances):compared]
                distances = np.concatenate((distances, np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))))
            limit = np.partition(distances, k - 1)[k - 1] if len(distances) > k else np.inf
            near = np.flatnonzero(distances <= limit)
            if len(distances) == len(order) or near[-1] < compared // 4:
                return order[near], distances[near]
            compared *= 2


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """Each embedding once, with its smallest ``vec_id`` and, as ``vec_ids``, its ``copies`` smallest ones."""
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.select("vec_id", "embedding").withColumn("place", place).where(F.col("place") <= copies)
    return few.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("vec_ids"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """About the ``k`` vectors at the smallest Euclidean distance from each query, ties to the smaller vec_id.

    Both tables have ``vec_id`` and ``embedding``, all of one length; a query
    is never its own neighbour. Rows that can't be compared have to be left out
    before, see :func:`usable_vectors`; without rows or queries the result is empty. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and the distance in double precision as ``score``; all other
    rows if there are fewer than ``k``.
    """
    # Of equal vectors, only the first few can be among the k nearest.
    distinct = stored(distinct_vectors(vectors, k + 1), "distinct-vectors")
    chosen = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([row["embedding"] for row in chosen], np.float64)

    def matrix(table: pa.Table) -> np.ndarray:
        values = table["embedding"].combine_chunks().values.to_numpy().astype(np.float64)
        return values.reshape(table.num_rows, -1)

    def answer(rows: pa.Table, asked: pa.Table) -> pa.Table:
        columns: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if rows.num_rows and asked.num_rows:
            copies = rows["vec_ids"].combine_chunks()
            ids, sizes = copies.flatten().to_numpy(), copies.value_lengths().to_numpy()
            first = np.cumsum(sizes) - sizes
            files = PivotFiles(matrix(rows), pivots)
            asked_values = matrix(asked)
            for query, value, named in zip(asked["vec_id"].to_numpy(), asked_values, files.nearest_pivots(asked_values), strict=True):
                near, distance = files.search(value, named, k + 1)
                # The places in ids of all copies of the vectors found.
                number = sizes[near]
                places = np.repeat(first[near] - np.cumsum(number) + number, number) + np.arange(number.sum())
                found, distance = ids[places], np.repeat(distance, number)
                best = np.lexsort((found, distance))[:k + 1]
                best = best[found[best] != query][:k]
                columns["query_id"].append(np.full(len(best), query))
                columns["vec_id"].append(found[best])
                columns["score"].append(distance[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.empty(0, kinds[c]), *parts]) for c, parts in columns.items()})

    return search_blocks(distinct, queries, answer, "double", k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten nearest others."""
    vectors = stored(usable_vectors(spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))), "vectors")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
