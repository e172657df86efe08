"""Vectorised word and shingle hashing over Arrow text columns.

Words are maximal runs of bytes other than ASCII white space (space and
0x09-0x0D); A-Z compare equal to a-z.  All arithmetic wraps at 64 bits, so the
same word has the same hash in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix((_FOLD.astype(np.uint64) + np.uint64(1)) * _STEP)
_BASE = _STEP | np.uint64(1)
_POWERS = np.cumprod(np.full(2 * _BLOCK_BYTES, _BASE))
#: What takes a power of the base back to the first; odd numbers have an inverse modulo 2^64.
_BACK = np.cumprod(np.append(np.uint64(1), np.full(_BLOCK_BYTES, np.uint64(pow(int(_BASE), -1, 1 << 64)))))


def text_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, bytes, offsets)`` of consecutive rows of up to ``max_bytes`` together.

    A longer single text comes alone.  Nulls count as empty.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts that ``offsets`` cut out of ``data``.

    ``between`` tells for each of the 256 bytes whether it separates words.
    Returns the hashes in text order and the number of words of each text.
    """
    word = ~between[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = offsets[:-1][np.diff(offsets) > 0]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes = np.empty(len(starts), np.uint64)
    values = np.where(between, np.uint64(0), _BYTE)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _BLOCK_BYTES)))
        block = data[starts[at]:starts[to] if to < len(starts) else len(data)]
        powers = _POWERS if len(block) <= len(_POWERS) else np.cumprod(np.full(len(block), _BASE))
        places = starts[at:to] - starts[at]
        hashes[at:to] = np.add.reduceat(values[block] * powers[:len(block)], places) * _BACK[places]
        at = to
    return mix(hashes), counts


def distinct_shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of ``size`` words of each text, sorted within a text.

    A text with fewer words has its whole sequence as its one shingle, a text
    without words none.  Returns the hashes and their number for each text.
    """
    firsts = np.cumsum(counts) - counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + firsts[owner]
    length = np.minimum(counts, size)[owner]
    hashes = length.astype(np.uint64)
    for k in range(size):
        inside = length > k
        step = words[np.minimum(begin + k, max(len(words) - 1, 0))] if len(words) else hashes
        hashes = np.where(inside, (hashes ^ step) * _STEP + np.uint64(k + 1), hashes)
    hashes = mix(hashes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(counts))
