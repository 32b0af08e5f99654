"""Hashes of the words and word shingles of whole texts, an Arrow batch at a time.

Words are the longest runs of bytes other than space and the controls tab to
carriage return, with A-Z read as a-z.  All arithmetic is on 64-bit unsigned
integers modulo 2**64, so one numpy pass handles many texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled together, in bytes; a task needs about 40 times as much memory.
# One longer text forms a group of its own, and its bytes are hashed in segments
# of this size.
GROUP_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = pow(0x9E3779B97F4A7C15, 1, 1 << 64)
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_POWER_CACHE: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; those for one group are kept."""
    size = max(n, GROUP_BYTES + 1)
    if size not in _POWER_CACHE:
        tables = _powers(_BASE, size), _powers(_INVERSE, size)
        if size > GROUP_BYTES + 1:
            return tables
        _POWER_CACHE[size] = tables
    return _POWER_CACHE[size]


def text_groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into groups of rows of about ``GROUP_BYTES``.

    Yields first row, row after the last, the group's bytes, and the rows'
    offsets in them.  A null text counts as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < rows:
        hi = int(np.searchsorted(offsets, offsets[lo] + GROUP_BYTES, side="right")) - 1
        hi = min(rows, max(hi, lo + 1))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never crosses two texts."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(IS_SPACE[data], out=solid[1:-1])
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    here, before = solid[1:], solid[:-1]
    starts = np.flatnonzero(here & (~before | cut))
    ends = np.flatnonzero(before & (~here | cut))
    return starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a group of texts, and the number of words by text."""
    starts, ends = _word_spans(data, offsets)
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + GROUP_BYTES, side="right")))
        piece = data[base:ends[last - 1]]
        power, inverse = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_CODES[piece] * power[:len(piece)], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[e] - sums[s]) * inverse[s]
        first = last
    counts = np.diff(np.searchsorted(starts, offsets, side="left"))
    return mix(hashes), counts


def _combine(parts: list[np.ndarray], salt: int) -> np.ndarray:
    out = np.full(len(parts[0]), salt, dtype=np.uint64)
    for part in parts:
        out = (out ^ part) * np.uint64(0xD6E8FEB86659FD93)
        out = out ^ (out >> np.uint64(32))
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words by text, sorted within each text.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.  Returns the hashes of all texts one after the
    other, and the number of each.
    """
    words, counts = word_hashes(data, offsets)
    first = np.cumsum(counts) - counts
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.cumsum(sizes) - sizes
    hashes = np.empty(int(sizes.sum()), dtype=np.uint64)
    full = counts >= width
    if full.any():
        rolling = _combine([words[k:len(words) - width + 1 + k] for k in range(width)], width)
        inside = np.repeat(full, sizes)
        shift = np.repeat(first - at, sizes)
        hashes[inside] = rolling[(np.arange(len(hashes)) + shift)[inside]]
    for few in range(1, width):
        rows = np.flatnonzero(counts == few)
        if len(rows):
            hashes[at[rows]] = _combine([words[first[rows] + k] for k in range(few)], few)
    for lo, hi in zip(at.tolist(), (at + sizes).tolist()):
        if hi - lo > 1:
            hashes[lo:hi].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[at[sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return hashes[new], kept[at + sizes] - kept[at]
