"""Sorting suffixes and hashing stretches of text: the helpers of passage deduplication, on plain arrays."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``length`` at least."""
    if len(_POWERS[0]) <= length:
        for place, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(length + length // 4 + 1, factor, np.uint64)
            steps[0] = 1
            _POWERS[place] = np.multiply.accumulate(steps)
    return _POWERS


class PrefixHashes:
    """Polynomial hashes of any stretch of ``data``, from the hashes of its prefixes."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def rolling(self, length: int) -> np.ndarray:
        """The mixed hash of the stretch of ``length`` at every place."""
        found = (self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length]
        found ^= found >> np.uint64(32)
        found *= MIX
        return found ^ (found >> np.uint64(29))


def _words(data: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """The suffixes' first ``most`` bytes as numbers of eight bytes each, which sort as the bytes do."""
    words = np.zeros((len(starts), -(-most // 8) * 8), np.uint8)
    if len(starts):
        words[:, :most] = np.lib.stride_tricks.sliding_window_view(data, most)[starts]
    return words.view(">u8").astype(np.uint64)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of the suffixes' first ``most`` bytes (all within the data), and the class of each.

    Suffixes of one class agree on those bytes. Classes are numbered from 0.
    """
    words = _words(data, starts, most)
    order = np.lexsort(words.T[::-1])
    words = words[order]
    new = np.ones(len(starts), bool)
    new[1:] = (words[1:] != words[:-1]).any(axis=1)
    return starts[order], np.cumsum(new) - 1


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every window of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values, span = pick(values[:-span], values[span:]), span * 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values
