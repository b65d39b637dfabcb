"""Near-duplicate documents by SimHash fingerprints compared in bit-sliced form.

Fingerprints that differ in at most ``max_bits`` bits link their documents. To
find the links without comparing everything, the 64 bits are cut into blocks:
two fingerprints within the radius agree on at least two whole blocks, so each
fingerprint joins one bucket for every pair of blocks. Inside a bucket the
fingerprints are stored as vertical bit planes, 64 fingerprints to a machine
word, and one pass over the planes updates 64 distances at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Buckets with more fingerprints are cut into parts that are compared pairwise.
BUCKET_ROWS = 1 << 17

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLANES_PER_CHECK = 8
_PAIRS_AT_ONCE = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    counts = np.zeros((8, 256), np.int64)
    n = len(words) - size + 1
    for low in range(0, n, 1 << 16):
        high = min(n, low + (1 << 16))
        spans = zip(starts[low:high].tolist(), ends[low + size - 1:high + size - 1].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in spans), np.uint64, high - low)
        for place, column in enumerate(hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T):
            counts[place] += np.bincount(column, minlength=256)
    set_bits = (counts @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed long with the same 64 bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def block_masks(max_bits: int) -> list[int]:
    """Masks that each keep two of ``max_bits + 2`` blocks of the 64 bits."""
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


class BitPlanes:
    """Fingerprints of several buckets stored plane by plane; a word holds 64 of one bucket."""

    def __init__(self, prints: np.ndarray, bucket: np.ndarray):
        """``bucket`` numbers the buckets from 0 and ascends."""
        self.prints = prints
        sizes = np.bincount(bucket)
        self.n_words = (sizes + 63) // 64
        self.first_word = np.cumsum(self.n_words) - self.n_words
        place = np.arange(len(prints)) - (np.cumsum(sizes) - sizes)[bucket]
        lane = (place % 64).astype(np.uint64)
        self.first_row = np.flatnonzero(lane == 0)
        self.planes = [np.bitwise_or.reduceat((prints >> np.uint64(p) & np.uint64(1)) << lane, self.first_row)
                       for p in range(64)]
        self.used = np.bitwise_or.reduceat(np.uint64(1) << lane, self.first_row)

    def within(self, rows: np.ndarray, words: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(row, other row)`` within the radius, comparing each of ``rows`` with the 64 in its word.

        The distances grow in vertical counters: two planes and the ones
        counter pass a carry-save adder, and carries ripple upwards. Words
        whose 64 distances all exceed the radius are abandoned.
        """
        prints = self.prints[rows]
        counters = [np.zeros(len(rows), np.uint64) for _ in range(max_bits.bit_length())]
        over = ~self.used[words]
        for plane in range(0, 64, 2):
            x, y = (self.planes[p][words] ^ (np.uint64(0) - (prints >> np.uint64(p) & np.uint64(1)))
                    for p in (plane, plane + 1))
            ones = counters[0] if counters else np.zeros_like(x)
            half = x ^ y
            carry = x & y | half & ones
            if counters:
                counters[0] = half ^ ones
            else:
                over |= half
            for k in range(1, len(counters)):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if (plane + 2) % _PLANES_PER_CHECK == 0:
                near = ~(over | _exceeds(counters, max_bits))
                left = near != 0
                if not left.all():
                    rows, words, prints, over, near = (a[left] for a in (rows, words, prints, over, near))
                    counters = [c[left] for c in counters]
                if not len(rows):
                    return rows, rows
        lanes = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        pair, lane = np.nonzero(lanes)
        return rows[pair], self.first_row[words[pair]] + lane


def _exceeds(counters: list[np.ndarray], limit: int) -> np.ndarray | np.uint64:
    """Lanes whose vertical counter is greater than ``limit``."""
    greater, equal = np.uint64(0), ~np.uint64(0)
    for k in reversed(range(len(counters))):
        if limit >> k & 1:
            equal = equal & counters[k]
        else:
            greater, equal = greater | equal & counters[k], equal & ~counters[k]
    return greater


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked rows; every row is labelled with the smallest row of its group."""
    while (apart := label[a] != label[b]).any():
        x, y = label[a[apart]], label[b[apart]]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (further := label[label]).tobytes() != label.tobytes():
            label = further
    return label


def linked_rows(prints: np.ndarray, bucket: np.ndarray, max_bits: int) -> np.ndarray:
    """Label each row with the smallest row that it reaches inside its bucket.

    Rows are compared in waves. Once the first row's group has taken in a row,
    that row needs no comparison of its own: rows of one group are linked
    already, and a link to any other row is found from the other side. A
    bucket full of copies of one text thus costs a few passes, not a square.
    """
    planes = BitPlanes(prints, bucket)
    label = np.arange(len(prints))
    first = np.concatenate(([0], np.cumsum(np.bincount(bucket))[:-1]))[bucket]
    waiting, wave = np.arange(len(prints)), np.unique(first)
    while len(waiting):
        counts = planes.n_words[bucket[wave]]
        edges = np.concatenate(([0], np.cumsum(counts)))
        low = 0
        while low < len(wave):
            high = max(low + 1, int(np.searchsorted(edges, edges[low] + _PAIRS_AT_ONCE, "right")) - 1)
            part, n = wave[low:high], counts[low:high]
            rows = np.repeat(part, n)
            words = np.repeat(planes.first_word[bucket[part]], n) + np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
            for at in range(0, len(rows), _PAIRS_AT_ONCE):
                label = _join(label, *planes.within(rows[at:at + _PAIRS_AT_ONCE], words[at:at + _PAIRS_AT_ONCE], max_bits))
            low = high
        done = np.zeros(len(prints), bool)
        done[wave] = True
        waiting = waiting[~done[waiting]]
        waiting = waiting[label[waiting] != label[first[waiting]]]
        # The next wave: up to 64 rows of each bucket.
        at = np.searchsorted(bucket[waiting], bucket[waiting])
        wave = waiting[np.arange(len(waiting)) - at < 64]
    return label


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("key", pa.int64())])


def _link_buckets(batches: Iterator[pa.RecordBatch], max_bits: int, bucket_rows: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each bucket; ``batches(key, print)`` come sorted by key.

    Links are rows ``(a, b, null)`` from a fingerprint to the smallest row of its group.
    The fingerprints of a bucket larger than ``bucket_rows`` are handed on as
    ``(print, null, key)``.
    """
    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(keys):
            return
        bucket = np.cumsum(np.concatenate(([0], keys[1:] != keys[:-1])))
        shared = np.bincount(bucket)[bucket] > 1
        prints, bucket = prints[shared], np.unique(bucket[shared], return_inverse=True)[1]
        if len(prints):
            label = linked_rows(prints.view(np.uint64), bucket, max_bits)
            moved = label != np.arange(len(label))
            if moved.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[moved]), pa.array(prints[label[moved]]), pa.nulls(int(moved.sum()), pa.int64())],
                    schema=_LINKS)

    def too_large(key: int, prints: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(prints), pa.nulls(len(prints), pa.int64()),
                                           pa.array(np.full(len(prints), key))], schema=_LINKS)

    keys = prints = np.empty(0, np.int64)
    passing = None
    for batch in batches:
        keys = np.concatenate((keys, batch.column(0).to_numpy(zero_copy_only=False)))
        prints = np.concatenate((prints, batch.column(1).to_numpy(zero_copy_only=False)))
        if passing is not None:
            end = int(np.searchsorted(keys != passing, True))
            yield too_large(passing, prints[:end])
            keys, prints = keys[end:], prints[end:]
            if not len(keys):
                continue
            passing = None
        if len(keys) <= bucket_rows:
            continue
        # The last bucket may go on in the next batch.
        cut = int(np.argmax(keys == keys[-1]))
        yield from links(keys[:cut], prints[:cut])
        keys, prints = keys[cut:], prints[cut:]
        if len(keys) > bucket_rows:
            passing = int(keys[0])
            yield too_large(passing, prints)
            keys = prints = np.empty(0, np.int64)
    yield from links(keys, prints)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within the radius into their groups.

    ``prints`` has one distinct long column ``print``. Each bucket yields at
    most one link for each of its members, never all pairs. A bucket larger
    than ``bucket_rows`` is cut into parts by a hash of the fingerprint, and
    every two parts meet in a bucket of their own.
    """
    def link(buckets: DataFrame, *keys: str, limit: int) -> DataFrame:
        return (buckets.repartition(*keys).sortWithinPartitions(*keys)
                .select("key", "print")
                .mapInArrow(lambda batches: _link_buckets(batches, max_bits, limit), "a long, b long, key long"))

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(mask))))
                     for i, mask in enumerate(block_masks(max_bits))))
    found = stored(link(prints.select(F.explode(keys).alias("key"), "print"), "key", limit=bucket_rows), "links")
    links = found.where("b IS NOT NULL").select("a", "b")
    large = found.where("key IS NOT NULL").select("key", F.col("a").alias("print"))
    if large.isEmpty():
        return links
    parts = large.groupBy("key").agg(F.ceil(2 * F.count("*") / bucket_rows).alias("parts"))
    part, other = F.pmod(F.xxhash64("print"), F.col("parts")), F.col("other")
    meeting = (large.join(parts, "key")
               .select("key", "print", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
               .select(F.xxhash64("key", F.least("part", other), F.greatest("part", other)).alias("key"), "print"))
    # Parts are a little uneven, and no bucket may be handed on a second time.
    again = stored(link(meeting, "key", limit=1 << 62), "links")
    return links.union(again.select("a", "b"))


def near_duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Return ``(print, root, component_id)`` for each fingerprint of ``prints(doc_id, print)``.

    The root is the smallest fingerprint of the group, and the component id the
    smallest doc_id among its documents. Documents without an id take part in
    the links but never name a group; a group of such documents alone has a
    null id.
    """
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "prints")
    roots = connected_components(fingerprint_links(distinct.select("print"), max_bits))
    member = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "doc_id", F.coalesce("root", "print").alias("root"))
    # Stored, so that the join can split a large group.
    names = stored(member.groupBy("root").agg(F.min("doc_id").alias("component_id")), "names")
    return member.select("print", "root").join(names, "root").select("print", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Null and empty texts have the fingerprint 0 and are linked like any other.
    Repeated rows stay. Other columns of ``docs`` are not read.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "documents")
    groups = near_duplicate_groups(prints, max_bits)
    return prints.join(groups.select("print", "component_id"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Of repeated rows one stays, and of a group without any id its smallest
    row. The result has the columns of ``docs``.
    """
    marked = stored(docs.select(F.struct("*").alias("doc"),
                                fingerprint(F.col("text"), shingle_words).alias("print")), "documents")
    prints = marked.select(F.col("doc.doc_id").alias("doc_id"), "print")
    groups = near_duplicate_groups(prints, max_bits)
    # The fingerprint and id of the document that stays, per group; both are small.
    keepers = (prints.join(groups, "print").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
               .groupBy("root").agg(F.min("print").alias("keep_print"), F.first("component_id").alias("keep_id")))
    kept = marked.join(keepers, (F.col("print") == F.col("keep_print"))
                       & F.col("doc.doc_id").eqNullSafe(F.col("keep_id")), "left_semi")
    return kept.groupBy("print").agg(F.min("doc").alias("doc")).select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
