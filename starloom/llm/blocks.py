"""Nearest-neighbour search of a query set against all rows, block by block."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that meet in one task; they bound its memory.
BLOCK_ROWS = 1 << 15
BLOCK_QUERIES = 1 << 13


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One row ``(vec_id, embedding)`` for each vector that can be compared.

    Vectors that are null or zero, or hold a null, NaN or infinite component,
    take no part, nor do vectors of another length than most. Rows that share
    a vec_id are one vector, the smallest of them.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(odd, F.lit(True))
        & F.exists("embedding", lambda x: x != 0))
    common = found.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (found.where(F.size("embedding") == (common["n"] if common else 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def meet_in_blocks(rows: DataFrame, queries: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                   block_rows: int, block_queries: int) -> DataFrame:
    """Let every row meet every query in one block, and return what ``answer(rows, queries)`` finds in each.

    Both tables are led by ``vec_id``; a block holds about ``block_rows`` and ``block_queries`` of them.
    """
    row_blocks = max(1, -(-rows.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_queries))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Both numbers need one type, or equal ones of the two tables would go to different tasks.
        return df.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), *df.columns)

    left = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
    right = dealt(queries, "query_block", query_blocks, "row_block", row_blocks)
    return (left.groupBy("row_block", "query_block").cogroup(right.groupBy("row_block", "query_block"))
            .applyInArrow(lambda x, y: answer(x.drop(["row_block", "query_block"]), y.drop(["row_block", "query_block"])), schema))


def search_blocks(rows: DataFrame, queries: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table],
                  score_type: str, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` best rows of each query, ties to the smaller vec_id.

    ``answer`` gets a block of rows and a block of queries, both led by
    ``vec_id``, and returns ``query_id``, ``vec_id`` and ``score`` of at least
    the best ``k`` of that block. Every row meets every query in one block, and
    a block sends on only its best rows.
    """
    best = meet_in_blocks(rows, queries, answer, f"query_id long, vec_id long, score {score_type}", BLOCK_ROWS, BLOCK_QUERIES)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
