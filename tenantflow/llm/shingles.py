"""Sets of hashed word n-grams, computed on whole text buffers."""

from __future__ import annotations

import numpy as np

#: Bytes that are hashed at once; cut at white space.
PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all 64."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Shingler:
    """Sets of ``words``-word shingles. Words part at ASCII white space; A to Z count as lower case."""

    def __init__(self, words: int = 5):
        self.words = words
        self.space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        self.lower = np.arange(1, 257, dtype=np.uint64)
        self.lower[65:91] += np.uint64(32)
        self.places = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
        self.grow(PIECE + 1)

    def grow(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            factors = np.full(size + 1, base, np.uint64)
            factors[0] = 1
            return np.cumprod(factors, dtype=np.uint64)

        self.powers, self.inverse = powers(BASE), powers(pow(BASE, -1, 1 << 64))

    def word_hashes(self, text: np.ndarray) -> np.ndarray:
        """One number for each word: its bytes as a polynomial, whose start is shifted to 0."""
        found, at = [], 0
        while at < len(text):
            end = min(at + PIECE, len(text))
            if end < len(text):
                rest = np.flatnonzero(self.space[text[end:end + PIECE]])
                while not len(rest) and end + PIECE < len(text):
                    end += PIECE
                    rest = np.flatnonzero(self.space[text[end:end + PIECE]])
                end = end + int(rest[0]) if len(rest) else len(text)
            part = text[at:end]
            if len(part) >= len(self.powers):
                self.grow(len(part))
            gap = np.ones(len(part) + 2, bool)
            gap[1:-1] = self.space[part]
            edges = np.flatnonzero(gap[1:] != gap[:-1])
            first, last = edges[::2], edges[1::2]
            upto = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.lower[part] * self.powers[:len(part)], out=upto[1:])
            found.append(mixed((upto[last] - upto[first]) * self.inverse[first]))
            at = end
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def shingles(self, text: np.ndarray) -> np.ndarray:
        """The distinct shingles, ascending. A text with fewer words is one shingle, one without words none."""
        w, k = self.word_hashes(text), self.words
        if len(w) < k:
            return mixed((w * self.places[:len(w)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(w))) if len(w) else w
        n = len(w) - k + 1
        total = np.zeros(n, np.uint64)
        for i in range(k):
            total += w[i:i + n] * self.places[i]
        return np.unique(mixed(total))
