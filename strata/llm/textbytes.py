"""Vectorised work on the UTF-8 bytes of an Arrow text column: slices, word hashes, shingles.

Texts are never cut: a slice holds whole texts, at least one, so memory is bounded by the slice budget or by the
longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

#: White space is U+0020 and U+0009 to U+000D; every other byte belongs to a word.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalising step of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_CODES[IS_SPACE] = 0


def text_slices(column: pa.Array, budget: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, bounds)``: rows first to last, their bytes, and where each text begins in them."""
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, body = column.buffers()
    rows = len(column)
    if rows == 0:
        return
    ends = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + budget, side="right")) - 1)
        last = min(last, rows)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, A-Z in lower case, and for each text the index of its first word (one more at the end)."""
    word = ~IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = word[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.full(int(spans.max()), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    hashes = np.add.reduceat(_CODES[data[starts[0] :]] * powers[place], starts - starts[0])
    return mix(hashes), np.searchsorted(starts, bounds)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = words[: len(words) - size + 1]
    for k in range(1, size):
        runs = mix(runs * _BASE + words[k : len(words) - size + 1 + k])
    runs = np.sort(runs)
    return runs[np.append(True, runs[1:] != runs[:-1])]
