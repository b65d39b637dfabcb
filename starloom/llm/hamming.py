"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is one or more 64-bit numbers, each cut into four segments with a table
of their own. If a code differs from the query in few bits, one of its segments
differs in at most its share of them. The search therefore looks up the query's segments, then all
segment values one bit away, then two, and so on, and compares the codes found
there in full. It ends once the kth best distance is one that no code outside
the segments seen so far can reach.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.blocks import search_blocks, usable_vectors
from starloom.llm.storage import stored

SEGMENT_BITS = 16
SEGMENTS_A_NUMBER = 64 // SEGMENT_BITS
NEIGHBOURS = 10
QUERY_EVERY = 100

_VALUES = np.arange(1 << SEGMENT_BITS)
_MASKS = [_VALUES[np.bitwise_count(_VALUES) == bits] for bits in range(SEGMENT_BITS + 1)]


class SegmentTables:
    """The codes of a block, sorted by each of their segments; a code is a number or a row of numbers."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes = codes if codes.ndim == 2 else codes[:, None]
        self.segments = SEGMENTS_A_NUMBER * codes.shape[1]
        self.order, self.first = [], []
        for segment in range(self.segments):
            values = self._segment(codes, segment)
            self.order.append(np.argsort(values, kind="stable"))
            self.first.append(np.concatenate(([0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS)))))

    @staticmethod
    def _segment(codes: np.ndarray, segment: int) -> np.ndarray:
        number, place = divmod(segment, SEGMENTS_A_NUMBER)
        return (codes[..., number] >> np.uint64(place * SEGMENT_BITS) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)

    def nearest(self, code: np.uint64 | np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes at least as near as the ``k``th nearest."""
        code = np.atleast_1d(code)
        seen = np.zeros(len(self.codes), bool)
        found, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius, masks in enumerate(_MASKS):
            for segment in range(self.segments):
                values = self._segment(code, segment) ^ masks
                low, high = self.first[segment][values], self.first[segment][values + 1]
                sizes = high - low
                places = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                new = self.order[segment][places]
                new = new[~seen[new]]
                seen[new] = True
                found = np.concatenate((found, new))
                distances = np.concatenate((distances, np.bitwise_count(self.codes[new] ^ code).sum(axis=1, dtype=np.int64)))
                # A code not seen yet differs in more than the radius in the segments
                # up to this one, and in at least the radius in the others.
                covered = self.segments * radius + segment
                if np.count_nonzero(distances <= covered) >= k:
                    near = distances <= np.partition(distances, k - 1)[k - 1]
                    return found[near], distances[near]
        return found, distances


def sign_code(embedding: Column) -> Column:
    """A code with a bit for each component, set where it is positive; every 64 components make a number."""
    def number(first: Column) -> Column:
        bits = F.transform(F.slice(embedding, first, 64), lambda x, i: F.when(x > 0, F.call_function(
            "shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))

    return F.transform(F.sequence(F.lit(1), F.size(embedding), F.lit(64)), number)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` codes at the smallest Hamming distance from each query, ties to the smaller vec_id.

    Both tables have ``vec_id`` and ``code``, a long or an array of longs, all
    of one length; a query is never its own neighbour. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the
    distance as ``score``; all other rows if there are fewer than ``k``.
    """
    def numbers(table: pa.Table) -> np.ndarray:
        codes = table["code"].combine_chunks()
        values = codes.flatten() if pa.types.is_list(codes.type) else codes
        return values.to_numpy().view(np.uint64).reshape(len(codes), -1 if len(codes) else 1)

    def answer(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        tables = SegmentTables(numbers(rows))
        out = [np.empty((3, 0), np.int64)]
        for query, code in zip(asked["vec_id"].to_numpy(), numbers(asked), strict=True) if len(ids) else ():
            places, distances = tables.nearest(code, min(k + 1, len(ids)))
            best = np.lexsort((ids[places], distances))[:k + 1]
            best = best[ids[places[best]] != query]
            out.append(np.stack((np.full(len(best), query), ids[places[best]], distances[best])))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(out, axis=1), strict=True)))

    # Of equal codes, only the first few can be among the k nearest.
    place = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    few = codes.select("vec_id", "code").withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    return search_blocks(stored(few, "codes"), queries.select("vec_id", "code"), answer, "long", k)


def embedding_code_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others whose signs agree most."""
    vectors = usable_vectors(spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet")))
    codes = stored(vectors.select("vec_id", sign_code(F.col("embedding")).alias("code")), "codes")
    return nearest_codes(codes, codes.where(F.col("vec_id") % QUERY_EVERY == 0))
