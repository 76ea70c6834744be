"""Words and word hashes of many texts at once, for functions that run over Arrow batches.

A word is a run of bytes other than space and the control characters tab to carriage
return.  Everything here works on one Arrow batch inside a task: texts are cut into
slices of bounded size first, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_random = np.random.default_rng(20240601)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and where each text starts (plus the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES, max_rows: int = 65_535) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most ``max_bytes`` of text and ``max_rows`` rows; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = int(np.searchsorted(ends, before + max_bytes, side="right"))
        to = min(max(to, at + 1), at + max_rows)
        yield batch.slice(at, to - at)
        at = to


@dataclass
class Words:
    """Words of several texts: text i owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return span_hashes(self.data, self.starts, self.ends)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``inside``; a run never crosses a text's border."""
    filled = offsets[:-1] < offsets[1:]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z; other letters stay."""
    return _LOWER[data]


def words(texts: pa.Array, lowered: bool = True) -> Words:
    """Words of the texts, by default with A-Z as a-z."""
    data, offsets = text_bytes(texts)
    if lowered:
        data = lower(data)
    starts, ends = spans(~_SPACE[data], offsets)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, which must be in order and not overlap.

    Prefix sums of byte values times powers of an odd base give each span's polynomial
    hash; dividing by the power at its start makes it independent of its position.
    """
    out = np.zeros(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, side="right")))
        low, high = starts[at], ends[to - 1]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * powers(_BASE, high - low), out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * powers(_BASE_INVERSE, high - low)[s] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive word hashes; one value per possible start."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i, factor in enumerate(powers(_BASE, n + 1)[1:]):
        total += words[i:len(words) - n + 1 + i] * factor
    return mix(total + np.uint64(n))


def binary_rows(column: pa.Array, width: int) -> np.ndarray:
    """Binary values of equal length as rows of ``width`` 64-bit words."""
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros((0, width), dtype=np.uint64)
    first = np.frombuffer(offsets, dtype=np.int32)[column.offset]
    return np.frombuffer(data, dtype=np.uint64, count=len(column) * width, offset=int(first)).reshape(-1, width)
