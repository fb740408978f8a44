"""Hashes of the words of a text, computed over all its bytes at once."""

from __future__ import annotations

import numpy as np

from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

STEP = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words are hashed in pieces of about this many bytes.
PIECE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all bits of its result; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def word_bounds(space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, exclusive, of each maximal run that is not `space`."""
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    outer = [[0] if len(space) and not space[0] else [], [len(space)] if len(space) and not space[-1] else []]
    edges = np.concatenate((outer[0], edges, outer[1])).astype(np.int64)
    return edges[::2], edges[1::2]


def _letter_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, the sum of its bytes times powers of STEP."""
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(sizes.max(), STEP))
    letters = data[place + np.repeat(starts, sizes)] + np.uint64(1)
    return np.add.reduceat(letters * powers[place], first)


def _long_word_sum(data: np.ndarray) -> np.uint64:
    """What `_letter_sums` gives for one word, a piece of it at a time."""
    powers = np.cumprod(np.full(PIECE_BYTES, STEP))
    total, shift = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for at in range(0, len(data), PIECE_BYTES):
        letters = data[at : at + PIECE_BYTES] + np.uint64(1)
        total += shift * (letters * powers[: len(letters)]).sum()
        shift *= powers[-1]
    return total[0]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]`` (bytes): its bytes times powers of STEP, added up and mixed.

    Words must be in order.  They are hashed in pieces, so that a long text takes little more memory than its words.
    """
    sums, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        last = int(np.searchsorted(ends, starts[at] + PIECE_BYTES, "right"))
        if last > at:
            sums[at:last] = _letter_sums(data, starts[at:last], ends[at:last])
        else:
            last = at + 1
            sums[at] = _long_word_sum(data[starts[at] : ends[at]])
        at = last
    return mix(sums + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of `n` words; of all words together if there are fewer."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * STEP + words[i : len(words) - n + 1 + i]
    return mix(total)
