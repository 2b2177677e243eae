"""Words of a whole text column as arrays of positions and 64-bit hashes.

A column arrives in Arrow batches; every step works on the UTF-8 bytes of many
rows at once, so no Python object is made for each word. Rows are taken in
blocks of bounded size, however many a batch holds; a row larger than a block
is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 16
BASE = 0x9E3779B97F4A7C1B
INVERSE = pow(BASE, -1, 1 << 64)
CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


@dataclass(frozen=True)
class Rule:
    """Which bytes belong to words, and the value that each adds to a word's hash."""

    inside: np.ndarray
    codes: np.ndarray


def _rule(inside: np.ndarray, lower: bool) -> Rule:
    codes = CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    return Rule(inside, codes)


def _apart(byte_values) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[list(byte_values)] = False
    return inside


#: Words between white space, as written or with A-Z lower-cased.
SPACED = _rule(_apart(SPACES), lower=False)
SPACED_LOWER = _rule(_apart(SPACES), lower=True)
#: Runs of ASCII letters, digits and any other than ASCII characters, with A-Z lower-cased.
ALPHANUMERIC_LOWER = _rule(_apart([b for b in range(128) if not chr(b).isalnum()]), lower=True)


@dataclass
class Words:
    """Words of a block of rows: byte spans, hashes, and where each row's words begin (one more entry than rows)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    return _make_powers(base, SEGMENT_BYTES + 1)


def _make_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word from running sums, a segment of the bytes at a time."""
    out = np.empty(len(start), np.uint64)
    up, down = _powers(BASE), _powers(INVERSE)
    i = 0
    while i < len(start):
        first = start[i]
        j = max(i + 1, int(np.searchsorted(end, first + SEGMENT_BYTES, "right")))
        part = data[first:end[j - 1]]
        powers = up[:len(part)] if len(part) < len(up) else _make_powers(BASE, len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * powers, out=total[1:])
        at = start[i:j] - first
        out[i:j] = (total[end[i:j] - first] - total[at]) * down[at]
        i = j
    return mixed(out)


def find_words(data: np.ndarray, offsets: np.ndarray, rule: Rule) -> Words:
    """All words of the rows that lie between consecutive ``offsets`` in ``data``; none crosses from row to row."""
    padded = np.zeros(len(data) + 2, bool)
    padded[1:-1] = rule.inside[data]
    starts, ends = padded[1:] & ~padded[:-1], padded[:-1] & ~padded[1:]
    breaks = offsets[1:-1]
    joined = breaks[padded[breaks] & padded[breaks + 1]]
    starts[joined] = True
    ends[joined] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(start, end, _hashes(data, start, end, rule.codes), np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; a caller drops runs that cross rows."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(BASE)
        out += hashes[i:i + n]
    return mixed(out)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, places, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), offsets.astype(np.int64)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's bytes and offsets in runs of rows of at most ``size`` bytes, or one larger row."""
    data, offsets = column_bytes(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1))
        yield data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j
