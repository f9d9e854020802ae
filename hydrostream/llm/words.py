"""Words of whole Arrow text batches as numpy arrays, without a Python loop
over words.

Separators are ASCII, so words are found on the UTF-8 bytes directly.  Texts
are handled in pieces of some hundred kilobytes cut between documents: these
fit a core's cache, and memory is bounded by the longest single document
however large a batch is.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 256 << 10

_BYTES = np.arange(256)
SPACES = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
NOT_ALPHANUMERIC = (_BYTES < 128) & ~(
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

# Odd multipliers, so that they have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


_kept_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64; short tables are kept."""
    kept = _kept_powers.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        kept[0] = 1
        kept = np.multiply.accumulate(kept)
        if n <= 4 * PIECE_BYTES:
            _kept_powers[base] = kept
    return kept[:n]


class SpanHasher:
    """Hashes of any spans of one byte array, from running sums of its bytes."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers(n), out=self.sums[1:])
        self.inverse = powers(n + 1, BASE_INVERSE)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(spans + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, length):
        out = mix(out * np.uint64(3)) + words[k:k + n]
    return mix(out)


def running_least(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by minima from block edges."""
    n = len(keys) - width + 1
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its document offsets (int64)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive documents of about ``most`` bytes."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of some documents: byte spans, and each document's first word."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # document d owns words bounds[d] to bounds[d + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> Words:
    """Longest runs of bytes outside ``separators``, never across documents."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    apart = ~inside  # at i: no word runs on from byte i - 1 into byte i
    apart[offsets] = True
    first = inside.copy()
    first[1:] &= apart[1:] | ~inside[:-1]
    last = inside[:-1] & apart[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each document."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
