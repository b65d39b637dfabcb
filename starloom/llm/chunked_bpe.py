"""BPE encoding that encodes passages shared by many documents once per worker.

A rolling hash over the text's bytes cuts documents into chunks. The cuts
depend on the content near them alone, so that a passage copied into another
document falls into the same chunks there, wherever it starts. The ids of a
chunk are kept and used again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import read_in_small_batches
from starloom.llm.tokens import Encoder, default_tokenizer, shared_encoder, small_batches

#: Bytes of a chunk on average; a power of two.
CHUNK_BYTES = 512
#: Bytes of token ids that a worker keeps for use in later documents.
REMEMBERED_BYTES = 48 << 20

_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_points(data: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Positions at which a rolling hash of the 32 bytes before them ends in zeros.

    The hash of 2n bytes is the hash of the last n plus that of the n before, shifted by n bits.
    """
    rolling = _BYTE_VALUES[data]
    for span in (1, 2, 4, 8, 16):
        if len(rolling) <= span:
            break
        longer = rolling.copy()
        longer[span:] += rolling[:-span] << np.uint32(span)
        rolling = longer
    # The high bits depend on all 32 bytes.
    return np.flatnonzero(rolling >> np.uint32(33 - chunk_bytes.bit_length()) == 0) + 1


def token_breaks(data: np.ndarray) -> np.ndarray:
    """Positions of spaces and line ends after a visible ASCII character: no token reaches across them."""
    before, after = data[:-1], data[1:]
    return np.flatnonzero((before > 32) & (before < 127) & ((after == 32) | (after == 10))) + 1


class ChunkEncoder:
    """Encodes documents chunk by chunk and repairs the joins between chunks."""

    def __init__(self, encoder: Encoder, chunk_bytes: int = CHUNK_BYTES):
        self.encoder, self.chunk_bytes = encoder, chunk_bytes
        self._known: dict[bytes, np.ndarray] = {}
        self._bytes = 0
        self.reused = 0

    def _chunk(self, chunk: bytes) -> np.ndarray:
        key = xxhash.xxh3_128_digest(chunk)
        ids = self._known.get(key)
        if ids is None:
            ids = self.encoder.encode(chunk.decode())
            if self._bytes + ids.nbytes > REMEMBERED_BYTES:
                self._known.clear()
                self._bytes = 0
            self._known[key] = ids
            self._bytes += ids.nbytes + 200
        else:
            self.reused += 1
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids that the tokenizer gives the whole text.

        A cut may fall inside a word, where the chunks' own ids would differ
        from the document's. The text around each cut is therefore encoded
        anew, from the last position before it to the first after it at which
        tokens always break; from there on the ids agree with the chunks'.
        """
        data = text.encode()
        if len(data) <= self.chunk_bytes // 4:
            return self.encoder.encode(text)
        values = np.frombuffer(data, np.uint8)
        breaks = np.concatenate(([0], token_breaks(values), [len(data)]))
        cuts = cut_points(values, self.chunk_bytes)
        after = np.searchsorted(breaks, cuts)
        ends, starts = breaks[after - (breaks[after] > cuts)], breaks[after]
        joins = set(ends[ends < starts].tolist())
        bounds = np.unique(np.concatenate(([0], ends, starts, [len(data)]))).tolist()
        return np.concatenate([
            self.encoder.encode(data[i:j].decode()) if i in joins else self._chunk(data[i:j])
            for i, j in zip(bounds, bounds[1:], strict=False)])


@lru_cache(maxsize=2)
def _chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(shared_encoder(path))


def encode_documents(docs: DataFrame, tokenizer: str | None = None, decode: bool = False) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of every text, with ``decode`` also the ``text`` they stand for.

    Null texts count as empty and have no ids. Repeated rows stay, and other
    columns of ``docs`` are not read. A worker keeps a bounded number of
    chunks, so its memory doesn't grow with the corpus.
    """
    path = tokenizer or default_tokenizer()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _chunk_encoder(path)
        for batch in small_batches(batches):
            ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            columns = {"doc_id": batch.column(0),
                       "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))}
            if decode:
                columns["text"] = pa.array([encoder.encoder.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return read_in_small_batches(docs).select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>" + ", text string" * decode)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document, to verify a tokenised corpus."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return encode_documents(docs, decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
