"""Hashes of words and of word sequences, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of the 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every `size` neighbouring word hashes."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * FACTOR + words[i : i + n]
    return mixed(total)


class Powers:
    """Powers of FACTOR and of its inverse, as many as the longest text so far needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(2 * n, f, np.uint64)]) for f in (FACTOR, inverse))
        return self.up[:n], self.down[:n]


POWERS = Powers()
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the text's words, which ASCII white space separates; A-Z count as a-z.

    All are computed at once: sums of bytes times powers of an odd factor, from which each word's part
    is taken and moved to power 0. So no table of words has to be kept.
    """
    data = np.frombuffer(text.encode().lower() + b" ", np.uint8)
    up, down = POWERS.first(len(data))
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((data + np.uint64(1)) * up)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mixed((sums[ends - 1] - before) * down[starts])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of `size` words in ascending order. Fewer words are one shingle, no
    words none."""
    if not len(words):
        return np.empty(0, np.int64)
    return np.unique(sequence_hashes(words, min(size, len(words))).view(np.int64))
