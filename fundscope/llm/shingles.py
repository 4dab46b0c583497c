"""Word shingles of whole batches of texts as 64-bit hashes, computed with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, after lower-casing A to Z.  A text's set holds the
distinct runs of ``width`` consecutive words; a text with fewer words has its
whole word sequence as the only member, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_RNG = np.random.Generator(np.random.PCG64(20_240_607))
_BASE = 0x9E3779B97F4A7C15 | 1
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_EXACT_CODES = _RNG.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_CODES = _EXACT_CODES[_FOLD]
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_powers = {"n": 0, "up": np.zeros(0, np.uint64), "down": np.zeros(0, np.uint64)}


def base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for later calls."""
    if _powers["n"] < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            values = np.full(size, base, dtype=np.uint64)
            values[0] = 1
            _powers[name] = np.multiply.accumulate(values)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows with at most ``most`` text bytes, or one longer row: first row, bytes, row offsets.

    Null texts have no bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start and end of every word of the rows, in order; ``fold`` ignores the case of A to Z."""
    inside = ~_SPACES[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    before[rows] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[(offsets[1:] - 1)[offsets[1:] > 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_BYTE_CODES if fold else _EXACT_CODES)[data] * up[:len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    return words, starts, ends


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct shingle hashes."""
    weights = [np.uint64(x | 1) for x in _RNG_WEIGHTS[:width]]
    for _, data, offsets in text_slices(texts):
        words, starts, _ = word_hashes(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k, weight in enumerate(weights):
            runs += words[k:k + len(runs)] * weight
        runs = mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                short = np.uint64(b - a) + sum((w * c for w, c in zip(words[a:b], weights, strict=False)), np.uint64(0))
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


_RNG_WEIGHTS = [int(x) for x in _RNG.integers(1, 2**63, 64)]
np.seterr(over="ignore")
