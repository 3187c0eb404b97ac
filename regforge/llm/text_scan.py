"""Word scanning over whole Arrow batches of text, in numpy.

Finding and hashing words one Python object at a time costs more than all
later work on them. Here a batch stays one byte array: words are the runs
between separator bytes, and a word's 64-bit hash comes from prefix sums of
a polynomial over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, so that the 8-byte intermediates stay in cache.
BLOCK_BYTES = 1 << 18

_RADIX = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)

#: ASCII white space, as ``bytes.split`` sees it.
WHITE_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in _BYTES])


class Words(NamedTuple):
    """Words of a batch: hash and byte span each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix((_BYTES + 1).astype(np.uint64) * np.uint64(_RADIX))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix modulo 2**64 and of its inverse, from exponent 0."""
    out = []
    for base in (_RADIX, pow(_RADIX, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one UTF-8 byte array and each text's offsets; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def bounded(batches: Iterable[pa.RecordBatch], text: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes in the text column, or one longer text."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(text))[1])
        edges = np.flatnonzero(np.diff(np.cumsum(sizes) // size, prepend=0)).tolist()
        for begin, end in zip([0, *edges], [*edges, len(batch)]):
            if begin < end:
                yield batch.slice(begin, end - begin)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold_case: bool = True) -> np.ndarray:
    """64-bit hash of each byte span; equal spans hash alike wherever they stand."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES)))
        begin, end = int(starts[first]), int(ends[last - 1])
        power, inverse = _powers(1 << max(18, (end - begin).bit_length()))
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(_CODES[fold_case][data[begin:end]] * power[:end - begin], out=sums[1:])
        at = starts[first:last] - begin
        hashes[first:last] = (sums[ends[first:last] - begin] - sums[at]) * inverse[at]
        first = last
    return mix(hashes)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each run without separators, and each text's first word.

    A run never crosses from one text into the next.
    """
    inside = ~separators[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    before[filled] = False
    after[filled[1:] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def scan_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE,
               fold_case: bool = True) -> Words:
    """The words of each text, A-Z and a-z alike if ``fold_case``."""
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, separators)
    return Words(hash_spans(data, starts, ends, fold_case), starts, ends, bounds)


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values (0 for a text without any)."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0, dtype=np.float64)
    return sums
