"""An FM-index over a sequence of numbers: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np

from landfall.llm.suffix_array import suffix_array


class _Bits:
    """A bit vector that counts the ones before a place, in 1.5 bits a bit."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)[:-1]]).astype(np.int32)

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FmIndex:
    """Finds where patterns occur in ``text``, whose numbers are 1 or more."""

    def __init__(self, text: np.ndarray):
        self.n = len(text)
        #: Where the suffix of each row starts; row 0 is the empty suffix.
        self.starts = np.concatenate([[self.n], suffix_array(text)])
        turned = np.concatenate([[0], text])[self.starts]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(turned))])
        self.levels = []
        for bit in reversed(range(int(turned.max()).bit_length())):
            ones = (turned >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones), int((~ones).sum())))
            turned = np.concatenate([turned[~ones], turned[ones]])

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the patterns that have one more symbol in front than those of rows ``low`` to ``high``."""
        start = np.zeros(len(symbols), np.int64)
        for bit, bits, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            start, low, high = (np.where(one, zeros + c, p - c) for p in (start, low, high) for c in (bits.ones(p),))
        return self.first[symbols] + low - start, self.first[symbols] + high - start

    def windows(self, text: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``size`` symbols from each start of a text; symbols are those of the index.

        The search goes from the last symbol to the first, and ends early where a
        pattern's end stands at one place only: then there is one row, whatever comes before.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.n + 1)
        open_ones = np.arange(len(starts))
        for back in range(size - 1, -1, -1):
            found = self.extend(text[starts[open_ones] + back], low[open_ones], high[open_ones])
            low[open_ones], high[open_ones] = found
            open_ones = open_ones[found[1] - found[0] > 1]
        return low, high
