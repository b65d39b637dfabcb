"""Byte-level BPE token ids, as the tokenizers library gives them, from a faster encoder."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others from code point 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, without truncation or padding."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        of = _byte_of_character()
        ranks = {bytes(map(of.__getitem__, token)): i
                 for token, i in stated["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as 32-bit integers."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all").astype("<i4", copy=False)
        except ValueError:
            # Its pattern engine gives up on runs of very many spaces.
            tokenizer = Tokenizer.from_file(self.path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, special tokens included."""
        return self._fast.decode_bytes(ids.tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> Encoder:
    """One encoder for each worker process, kept between tasks."""
    return Encoder(path)


def small_batches(batches: Iterator[pa.RecordBatch], text_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches whose last column holds texts into slices of about ``text_bytes``."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + text_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
