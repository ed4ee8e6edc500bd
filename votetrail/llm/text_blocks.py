"""Hashed byte n-grams of whole texts, computed for many documents at once with numpy.

Arrow hands over all texts of a batch in one buffer.  Working on that buffer in
blocks of a few megabytes costs some nanoseconds a byte and keeps memory
bounded; a longer document forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 21


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it: a place for intermediate values."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets of its rows, UTF-8 bytes) of runs of whole texts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The bucket below ``2**bits`` of the n-gram that starts at each byte, ``2**bits`` where its text ends first."""
    mixed = data.astype(np.uint32)
    for k in range(1, min(n, len(data))):
        mixed[:-k] *= np.uint32(0x01000193)
        mixed[:-k] ^= data[k:]
    mixed *= np.uint32(0x9E3779B1)
    buckets = (mixed >> np.uint32(32 - bits)).astype(np.int32)
    cut = offsets[1:, None] - np.arange(1, n)
    buckets[cut[cut >= offsets[:-1, None]]] = 1 << bits
    return buckets


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each row."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]
