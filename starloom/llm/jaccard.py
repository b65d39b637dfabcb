"""Documents that share most of their word sequences: a similarity join on sets of shingles.

Documents and shingles form a sparse matrix with a one wherever a document holds a
shingle. Its product with itself counts the shingles that two documents share, and
the counts and sizes give their Jaccard similarity exactly. Multiplying the whole
matrix would compare everything with everything, so it is first cut down to blocks
that can hold a link. All bounds follow from one fact: linked documents lack at most
a fixed share of each other's shingles.

1. Documents with the same set are one row.
2. Each row shows its shingles with the smallest hashes. If too few of them occur in
   another row's, the row has no link.
3. Rows that are left show all their shingles. Of these, the rarest few must include
   one that a linked row has among its own rarest. Rows that share such a shingle
   belong to one block.
4. Each block is multiplied by itself, a few rows at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.repeats import word_hashes
from starloom.llm.storage import read_in_small_batches, stored
from starloom.llm.tokens import small_batches

SHINGLE_WORDS = 4
#: Two documents link at this percentage of shared shingles.
LEAST_PERCENT = 85
#: Entries of the matrix that one task multiplies, and products that it holds at once.
BLOCK_ENTRIES = 1 << 21
PRODUCTS_AT_ONCE = 1 << 22


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct sequences of ``size`` words; of fewer words, the whole sequence.

    Words are what ASCII white space separates, and A-Z count as a-z.
    """
    words = word_hashes((text or "").encode().lower().decode())
    if not len(words):
        return words
    size = min(size, len(words))
    hashes = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[place:len(words) - size + 1 + place]
        hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes * np.uint64(0xD6E8FEB86659FD93))


def _lacking(size: int | Column, least_percent: int) -> int | Column:
    """How many of its shingles a linked document may lack."""
    if isinstance(size, Column):
        return F.floor(size * (100 - least_percent) / 100).cast("int")
    return size * (100 - least_percent) // 100


def _shown(size: int, least_percent: int) -> int:
    """How many of the smallest hashes a row shows first: half as many again as may be lacking."""
    lacking = _lacking(size, least_percent)
    return min(size, lacking + 1 + lacking // 2)


def _digests(docs: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """``doc_id``, the size and digest of each document's set, and the hashes that it shows first."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(text, shingle_words) for text in batch.column(1).to_pylist()]
            shown = [s[:_shown(len(s), least_percent)].view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, shown)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *shown])))],
                ["doc_id", "n", "digest", "shown"])

    return read_in_small_batches(docs.select("doc_id", "text")).mapInArrow(
        scan, f"doc_id {kind}, n long, digest binary, shown array<long>")


def _whole_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``row``, ``n`` and all shingles of the rows of ``docs(row, digest, text)`` whose text has that digest."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(text, shingle_words) for text in batch.column(2).to_pylist()]
            # Another text may carry the same doc_id.
            own = [xxhash.xxh3_128_digest(s.tobytes()) == d for s, d in zip(sets, batch.column(1).to_pylist(), strict=True)]
            sets = [s.view(np.int64) for s, o in zip(sets, own, strict=True) if o]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(own, pa.bool_())), pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *sets])))],
                ["row", "n", "shingles"])

    return docs.select("row", "digest", "text").mapInArrow(scan, "row long, n long, shingles array<long>")


def _shared(entries: DataFrame) -> DataFrame:
    """Shingles found in several rows, with their number. They are stored so that joins can split a frequent one."""
    return stored(entries.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1"), "shared")


def multiply_block(row: np.ndarray, shingle: np.ndarray, least_percent: int = LEAST_PERCENT) -> np.ndarray:
    """Label each row of a sparse matrix with the smallest row that it reaches by links.

    The matrix has a one at each ``(row, shingle)``; rows are numbered from 0
    and ascend. A few rows at a time are multiplied with the whole block. Pairs
    whose count is below what their sizes demand are discarded, the others link.

    Jaccard distance obeys the triangle inequality. So if every row outside a
    group is further from row ``p`` than ``x`` is, by more than a link can span,
    ``x`` has no link to the outside and needs no product of its own. A group of
    near copies takes one product, not one for each member.
    """
    sizes = np.bincount(row)
    first = np.cumsum(sizes) - sizes
    columns = np.unique(shingle, return_inverse=True)[1]
    rows_of = row[np.argsort(columns, kind="stable")]
    held = np.bincount(columns)
    column_start = np.cumsum(held) - held
    work = np.add.reduceat(held[columns], first) + len(sizes)
    label, done = np.arange(len(sizes)), np.zeros(len(sizes), bool)
    wide = 1
    while not done.all():
        # The first few unfinished rows of each group.
        waiting = np.flatnonzero(~done)
        waiting = waiting[np.argsort(label[waiting], kind="stable")]
        place = np.arange(len(waiting)) - np.searchsorted(label[waiting], label[waiting])
        wave = waiting[place < wide]
        wide *= 2
        for part in np.split(wave, np.flatnonzero(np.diff(np.cumsum(work[wave]) // PRODUCTS_AT_ONCE)) + 1):
            entry = np.repeat(first[part] - np.cumsum(sizes[part]) + sizes[part], sizes[part]) + np.arange(sizes[part].sum())
            many = held[columns[entry]]
            at = np.repeat(column_start[columns[entry]] - np.cumsum(many) + many, many) + np.arange(many.sum())
            factor = np.repeat(np.repeat(np.arange(len(part)), sizes[part]), many)
            overlap = np.bincount(factor * len(sizes) + rows_of[at], minlength=len(part) * len(sizes)).reshape(len(part), -1)
            both = sizes[part][:, None] + sizes
            a, b = np.nonzero((100 + least_percent) * overlap >= least_percent * both)
            label = _merged(label, part[a], b)
            distance = 1 - overlap / (both - overlap)
            outside = np.where(label[part][:, None] != label, distance, np.inf).min(axis=1)
            span = 1 - least_percent / 100 + 1e-9
            done |= ((label[part][:, None] == label) & (distance + span < outside[:, None])).any(axis=0)
            done[part] = True
    return label


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked rows under their smallest label."""
    while (apart := label[a] != label[b]).any():
        x, y = label[a[apart]], label[b[apart]]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (further := label[label]).tobytes() != label.tobytes():
            label = further
    return label


def _block_links(sets: DataFrame, least_percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the rows of ``sets(root, row, n, shingles)`` into their groups.

    Rows with one ``root`` meet; several roots share a task. A root with more
    entries than a task should hold is cut into parts, and every two parts meet.
    """
    weights = stored(sets.groupBy("root").agg(F.sum("n").alias("weight")), "weights")
    blocks = 1 + (weights.agg(F.sum("weight")).first()[0] or 0) // BLOCK_ENTRIES
    parts = F.ceil(2 * F.col("weight") / BLOCK_ENTRIES)
    dealt = sets.join(weights.select("root", F.when(F.col("weight") > BLOCK_ENTRIES, parts).otherwise(1).alias("parts")), "root")
    part, other = F.pmod(F.xxhash64("row"), F.col("parts")), F.col("other")
    dealt = dealt.select("row", "shingles", "root", "parts", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    block = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(blocks))).otherwise(
        F.xxhash64("root", F.least("part", other), F.greatest("part", other)))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        names, values = table["row"].to_numpy(), table["shingles"].combine_chunks()
        names, row = np.unique(np.repeat(names, values.value_lengths().to_numpy()), return_inverse=True)
        # A row that came twice counts once.
        entries = np.unique(np.stack((row, values.flatten().to_numpy())), axis=1) if len(names) < table.num_rows else np.stack(
            (row, values.flatten().to_numpy()))
        label = multiply_block(*entries, least_percent)
        moved = label != np.arange(len(label))
        return pa.table({"a": names[moved], "b": names[label[moved]]})

    return dealt.select(block.alias("block"), "row", "shingles").groupBy("block").applyInArrow(
        lambda table: link(table.drop(["block"])), "a long, b long")


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs(doc_id, text)``.

    Two documents link if at least ``least_percent`` of all their distinct
    shingles are in both. The component id is the smallest doc_id reachable by
    links, itself included. Null, empty and blank texts have no shingles and
    link with nothing; so do rows without a doc_id, whose component id is null.
    Repeated rows stay. Other columns of ``docs`` are not read.
    """
    every = stored(_digests(docs, shingle_words, least_percent), "digests")
    usable = every.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    rows = stored(usable.groupBy("digest").agg(F.min(F.struct("doc_id", "n", "shown")).alias("first"))
                  .select(F.monotonically_increasing_id().alias("row"), "digest", "first.*"), "rows")

    # A linked row may be a little smaller, and then shows less.
    smallest = F.ceil(F.col("n") * least_percent / 100)
    demanded = 1 + F.floor(_lacking(smallest, least_percent) / 2)
    shown = rows.select("row", demanded.alias("demanded"), F.explode("shown").alias("shingle"))
    left = (shown.join(_shared(shown), "shingle").groupBy("row", "demanded").agg(F.count("*").alias("common"))
            .where("common >= demanded").select("row"))
    texts = docs.select("doc_id", "text").join(rows.join(left, "row").select("row", "digest", "doc_id"), "doc_id")
    sets = stored(_whole_sets(texts, shingle_words), "sets")

    entries = sets.select("row", "n", F.explode("shingles").alias("shingle"))
    common = (entries.join(_shared(entries), "shingle").groupBy("row", "n")
              .agg(F.array_sort(F.collect_list(F.struct("found", "shingle"))).alias("common")))
    # Shingles of its own are the rarest of all, and use up what a row may lack.
    rarest = _lacking(F.col("n"), least_percent) - F.col("n") + F.size("common") + 1
    keys = stored(common.withColumn("rarest", rarest.cast("int")).where("rarest > 0")
                  .select("row", F.explode(F.slice("common", F.lit(1), F.col("rarest"))["shingle"]).alias("shingle")), "keys")
    firsts = stored(keys.groupBy("shingle").agg(F.min("row").alias("first"), F.max("row").alias("last"))
                    .where("first < last").drop("last"), "firsts")
    meeting = connected_components(keys.join(firsts, "shingle").where("row > first").select(F.col("row").alias("a"), F.col("first").alias("b")))
    links = stored(_block_links(sets.join(stored(meeting, "meeting"), sets["row"] == F.col("node")).select("root", "row", "n", "shingles"),
                                least_percent), "links")

    groups = connected_components(links)
    member = stored(rows.select("row", "digest", "doc_id").join(groups, rows["row"] == groups["node"], "left")
                    .select("digest", "doc_id", F.coalesce("root", "row").alias("root")), "members")
    names = stored(member.groupBy("root").agg(F.min("doc_id").alias("component_id")), "names")
    named = stored(member.join(names, "root").select("digest", "component_id"), "named")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return every.select("doc_id", "n", "digest").join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
