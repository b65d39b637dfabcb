"""Packing of tokenised documents into training sequences of several lengths.

Context sizes form tiers, longest first. A document fills whole windows of the
longest tier, and what is left of it goes to the shortest tier that holds it.
Each tier's pieces open windows of that length, and the room left in a window
is filled from the shorter tiers, cutting the last piece where needed. Windows
are therefore full, except for the last one of each task.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import read_in_small_batches
from starloom.llm.tokens import default_tokenizer, shared_encoder, small_batches

CONTEXT_SIZES = (1024, 512, 256, 128)
#: Tokens of one training step; every step holds sequences of one length.
STEP_TOKENS = 64 * 1024
END_OF_DOCUMENT = 0
#: Tokens that wait for a window; they bound the memory of a task.
WAITING_TOKENS = 2 << 20


class Piece(NamedTuple):
    """Part of a document; ``doc`` counts the documents of the task."""

    doc: int
    start: int
    ids: np.ndarray


class TierPacker:
    """Deals pieces of documents to windows; ``packed`` collects ``(tier, pieces)``."""

    def __init__(self, context_sizes: tuple[int, ...]):
        self.sizes = sorted(set(context_sizes), reverse=True)
        self.tiers: list[deque[Piece]] = [deque() for _ in self.sizes]
        self.waiting = 0
        self.packed: list[tuple[int, list[Piece]]] = []

    def _route(self, piece: Piece, back: bool = False) -> None:
        """Put a piece into the shortest tier that holds it."""
        tier = max(t for t, size in enumerate(self.sizes) if len(piece.ids) <= size)
        (self.tiers[tier].appendleft if back else self.tiers[tier].append)(piece)
        self.waiting += len(piece.ids)

    def _take(self, tier: int, room: int) -> Piece:
        """The next piece of a tier, cut to ``room``; the rest goes back."""
        piece = self.tiers[tier].popleft()
        self.waiting -= len(piece.ids)
        if len(piece.ids) > room:
            self._route(Piece(piece.doc, piece.start + room, piece.ids[room:]), back=True)
            piece = piece._replace(ids=piece.ids[:room])
        return piece

    def add(self, doc: int, ids: np.ndarray) -> None:
        longest = self.sizes[0]
        whole = len(ids) // longest * longest
        for start in range(0, whole, longest):
            self.packed.append((0, [Piece(doc, start, ids[start:start + longest])]))
        if whole < len(ids):
            self._route(Piece(doc, whole, ids[whole:]))

    def _filler(self, tier: int, room: int) -> int | None:
        """The tier to fill ``room`` from: the longest whose pieces all fit, else the next shorter, else the own."""
        held = [t for t in range(tier + 1, len(self.sizes)) if self.tiers[t]]
        fitting = [t for t in held if self.sizes[t] <= room]
        return fitting[0] if fitting else held[-1] if held else tier if self.tiers[tier] else None

    def pack(self, last: bool) -> None:
        """Build windows from the waiting pieces; unless it is the ``last`` call, an unfilled window goes on waiting."""
        for tier, size in enumerate(self.sizes):
            while self.tiers[tier]:
                window, room = [], size
                while room and (source := self._filler(tier, room) if window else tier) is not None:
                    window.append(self._take(source, room))
                    room -= len(window[-1].ids)
                if room and not last:
                    for piece in window:
                        self._route(piece)
                    return
                self.packed.append((tier, window))


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   context_sizes: tuple[int, ...] = CONTEXT_SIZES, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack every text of ``docs``, one row for each piece of a document.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``ids`` (32-bit little-endian token ids), ``doc_tokens`` (ids of the whole
    document with its end mark), ``sequence_id``, ``offset`` (ids of the sequence
    before the piece), ``context_size`` and ``step_id``. Sequences of one step
    have one length and together ``step_tokens`` ids, so that steps cost the
    same; each task's last step of a length may be smaller.

    Null and empty texts are documents of one id, the end mark. Repeated rows
    are packed again, and other columns of ``docs`` are not read.
    """
    path = tokenizer or default_tokenizer()
    kind = docs.schema["doc_id"].dataType.simpleString()
    sizes = tuple(sorted(set(context_sizes), reverse=True))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(path), TierPacker(sizes)
        names: dict[int, tuple] = {}
        task = TaskContext.get().partitionId() << 40
        sequences, count = 0, [0] * len(sizes)

        def written() -> Iterator[pa.RecordBatch]:
            nonlocal sequences, names
            rows = []
            for tier, window in packer.packed:
                step = count[tier] * sizes[tier] // step_tokens * len(sizes) + tier
                offset = 0
                for piece in window:
                    doc_id, tokens = names[piece.doc]
                    rows.append((doc_id, piece.start, piece.ids.tobytes(), tokens,
                                 task + sequences, offset, sizes[tier], task + step))
                    offset += len(piece.ids)
                sequences += 1
                count[tier] += 1
            packer.packed.clear()
            left = {piece.doc for tier in packer.tiers for piece in tier}
            names = {doc: names[doc] for doc in left}
            if rows:
                doc_ids, *others = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, id_type), *map(pa.array, others, kinds)],
                    ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "context_size", "step_id"])

        doc, id_type = 0, pa.int64()
        for batch in small_batches(batches):
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.append(encoder.encode(text or ""), np.int32(END_OF_DOCUMENT))
                names[doc] = doc_id, len(ids)
                packer.add(doc, ids)
                doc += 1
            if packer.waiting > WAITING_TOKENS:
                packer.pack(last=False)
            yield from written()
        packer.pack(last=True)
        yield from written()

    return read_in_small_batches(docs).select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long, "
              "context_size int, step_id long")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed corpus, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "context_size", "step_id")
