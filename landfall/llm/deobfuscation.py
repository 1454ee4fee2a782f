"""Restore disguised words: Viterbi decoding of character lattices under a character language model.

A disguised word replaces letters with look-alike digits and signs ("1d10t"),
puts signs or spaces between its letters, is cut by a space, or repeats letters.
Each written character becomes the letters that it may stand for, a word boundary, or
nothing; the cheapest path under a model of four characters, counted over the
corpus itself, is the restored text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from landfall.llm.arrow_text import slices, utf8, words

#: Letters that a digit or sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
_LOOKS_OF = {ord(k): v.encode() for k, v in LOOK_ALIKES.items()}
_SEPARATORS = frozenset(b"*.-_~'^=#")

#: Costs in nats: a look-alike read as a letter, one read as itself, a dropped second and a dropped further repeat, a dropped separator.
SUBSTITUTED, LITERAL, DROP_SECOND, DROP_FURTHER, DROP_SEPARATOR = 0.5, 7.0, 3.0, 0.0, 1.0
#: How much cheaper two words must be as one before the space between them is taken for a disguise, in nats.
SPLIT = 5.0
#: Bytes that are decoded at once; longer spans are decoded piece by piece.
PIECE = 1024

#: Letters that are words of their own in European languages and chats, and may stand beside a spaced word.
_LETTER_WORDS = b"aeiouy"
_WHITE_SPACE = b" \t\n\r\x0b\x0c"

_CLASSES = 32
#: Characters of the language model, and how many sightings the shorter context counts for.
_ORDER, _BACKOFF = 4, 2.0
_STATES = _CLASSES**(_ORDER - 1)
_CLASS = np.zeros(256, np.int64)
_CLASS[ord("a"):ord("z") + 1] = _CLASS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 5
_CLASS_OF = _CLASS.tolist()

_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[32, *range(9, 14)]] = False
_LETTER = _CLASS > 0
_SIGN = np.zeros(256, bool)
_SIGN[list(_LOOKS_OF) + list(_SEPARATORS)] = True
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[list(_SEPARATORS)] = True
_EDGE_SIGN = np.zeros(256, bool)
_EDGE_SIGN[list(b"0134578@$")] = True


def character_costs(docs: DataFrame) -> np.ndarray:
    """Negative log probability of a character after three others, counted over all documents.

    Characters are 26 letters, five groups of non-ASCII bytes, and anything else as a word boundary.
    The result has one cell for each sequence of four, however large the corpus is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CLASSES**_ORDER, np.int64)
        for batch in slices(batches):
            kinds = _CLASS[utf8(batch.column("text"))[0]]
            kinds = kinds[np.append(True, (kinds[1:] > 0) | (kinds[:-1] > 0))[:len(kinds)]]
            if len(kinds) >= _ORDER:
                grams = kinds[:1 - _ORDER]
                for i in range(1, _ORDER):
                    grams = grams * _CLASSES + kinds[i:len(kinds) - _ORDER + 1 + i]
                counts += np.bincount(grams, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])

    total = docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(_CLASSES**_ORDER)
    counts[total["gram"]] = total["n"]
    counts = counts.reshape((_CLASSES,) * _ORDER)
    chance = np.full(_CLASSES, 1 / _CLASSES)
    for before in range(_ORDER):
        seen = counts.sum(axis=tuple(range(_ORDER - 1 - before)))
        chance = (seen + _BACKOFF * chance) / (seen.sum(axis=-1, keepdims=True) + _BACKOFF)
    return -np.log(chance).astype(np.float32).ravel()


def _cost(costs: np.ndarray, *kinds: np.ndarray) -> np.ndarray:
    """Cost of the last of four characters after the others, for arrays of them."""
    cell = kinds[0]
    for kind in kinds[1:]:
        cell = cell * _CLASSES + kind
    return costs[cell]


class Restorer:
    """Restores disguised words of lower-cased text."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs

    def __getstate__(self) -> dict:
        return {"costs": self.costs}

    def _readings(self, word: bytes, i: int, spaced: bool) -> list[tuple[bytes, float]]:
        byte = word[i]
        if _CLASS_OF[byte]:
            repeats = i > 0 and word[i - 1] == byte and (2 if i > 1 and word[i - 2] == byte else 1)
            return [(word[i:i + 1], 0.0)] + ([(b"", DROP_FURTHER if repeats == 2 else DROP_SECOND)] if repeats else [])
        if byte in _LOOKS_OF:
            looks = [(_LOOKS_OF[byte][k:k + 1], SUBSTITUTED) for k in range(len(_LOOKS_OF[byte]))]
            return looks + [(b" ", LITERAL)]
        if spaced and (byte in _WHITE_SPACE or byte in _SEPARATORS):
            return [(b" ", 0.0), (b"", 0.0)]
        return [(b" ", 0.0)] + ([(b"", DROP_SEPARATOR)] if byte in _SEPARATORS else [])

    def _cheapest(self, span: bytes, spaced: bool) -> bytes:
        table = self.__dict__.get("table") or self.__dict__.setdefault("table", self.costs.tolist())
        paths = {0: (0.0, b"")}  # three boundaries stand for the start of a text: any word may follow
        for i in range(len(span)):
            following: dict[int, tuple[float, bytes]] = {}
            readings = self._readings(span, i, spaced)
            for state, (cost, text) in paths.items():
                for letter, price in readings:
                    kind = _CLASS_OF[letter[0]] if letter else 0
                    if kind or (letter and state % _CLASSES):
                        cell = state * _CLASSES + kind
                        after, total, longer = cell % _STATES, cost + price + table[cell], text + letter
                    else:
                        after, total, longer = state, cost + price, text
                    if after not in following or total < following[after][0]:
                        following[after] = (total, longer)
            paths = following
        return min((cost + table[state * _CLASSES] * (state % _CLASSES > 0), text) for state, (cost, text) in paths.items())[1]

    def word(self, word: bytes, spaced: bool = False) -> bytes:
        """The cheapest reading of a lower-cased word; parts that stay apart are joined by a space.

        With ``spaced``, white space and signs between letters are no evidence of
        a boundary: the character model alone decides where words end.
        """
        return b"".join(self._cheapest(word[at:at + PIECE], spaced) for at in range(0, len(word), PIECE)).strip()

    def spaced(self, span: bytes) -> bytes:
        """Readings of a run of single characters: in the likeliest words, and as one word with and without the one-letter words around it.

        A model of a small corpus may not know the one-letter words, so these readings are given too, joined by spaces.
        """
        letters = span.translate(None, _WHITE_SPACE)
        before = 0
        while before < len(letters) and letters[before] in _LETTER_WORDS and letters[before] not in letters[:before]:
            before += 1
        ends = [len(letters)] + [len(letters) - 1] * (letters[-1] in _LETTER_WORDS)
        parts = [letters[start:end] for start in range(before + 1) for end in ends if end - start >= 3]
        return b" ".join(dict.fromkeys([self.word(span, spaced=True), *map(self.word, parts)]))

    def _restored(self, span: bytes) -> bytes:
        parts = span.split()
        if len(parts) == 1:
            return self.word(span)
        if len(parts) >= 3 and all(len(part.translate(None, bytes(_SEPARATORS))) <= 1 for part in parts):
            return self.spaced(span)
        return b" ".join([*map(self.word, parts), self.word(b"".join(parts))])

    def _needless_repeats(self, data: np.ndarray, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where a letter stands twice and the character model would rather have it once."""
        found = np.zeros(len(data), bool)
        twice = np.flatnonzero((data[1:] == data[:-1]) & _LETTER[data[1:]]) + 1
        word = np.searchsorted(starts, twice, "right") - 1
        twice, word = twice[twice > starts[word]], word[twice > starts[word]]
        low, high = starts[word], ends[word]

        def at(shift: int) -> np.ndarray:
            place = twice + shift
            return np.where((place >= low) & (place < high), kinds[np.clip(place, 0, len(data) - 1)], 0)

        a, b, x, y, z = at(-3), at(-2), at(0), at(1), at(2)
        kept = _cost(self.costs, a, b, x, x) + _cost(self.costs, b, x, x, y) + _cost(self.costs, x, x, y, z) * (y > 0)
        dropped = _cost(self.costs, a, b, x, y) + _cost(self.costs, b, x, y, z) * (y > 0)
        found[twice] = kept - dropped > DROP_SECOND
        return found

    def _needless_gaps(self, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word but the first, whether the character model would rather have it joined to the one before."""

        def left(shift: int) -> np.ndarray:
            place = ends[:-1] - shift
            return np.where(place >= starts[:-1], kinds[place], 0)

        def right(shift: int) -> np.ndarray:
            place = starts[1:] + shift
            return np.where(place < ends[1:], kinds[np.minimum(place, len(kinds) - 1)], 0)

        a, b, c, x, y, z = left(3), left(2), left(1), right(0), right(1), right(2)
        none = np.zeros_like(a)
        apart = _cost(self.costs, a, b, c, none) + _cost(self.costs, b, c, none, x) + _cost(self.costs, c, none, x, y)
        apart += _cost(self.costs, none, x, y, z) * (y > 0)
        joined = _cost(self.costs, a, b, c, x) + _cost(self.costs, b, c, x, y) + _cost(self.costs, c, x, y, z) * (y > 0)
        return (c > 0) & (x > 0) & (apart - joined > SPLIT)

    def text(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of lower-cased text with their disguised words restored; other text stays as it is."""
        cached = self.__dict__.get("cached") or self.__dict__.setdefault("cached", lru_cache(1 << 16)(self._restored))
        starts, ends, first = words(data, offsets, _NOT_SPACE)
        if not len(starts):
            return data, offsets
        kinds, signs = _CLASS[data], _SIGN[data]
        repeated = self._needless_repeats(data, kinds, starts, ends)
        repeated[2:] |= (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & _LETTER[data[2:]]
        odd = np.append(0, np.cumsum(signs | repeated))
        letters = np.append(0, np.cumsum(_LETTER[data]))
        readable = np.append(0, np.cumsum(_LETTER[data] | signs))
        begin, last, size = data[starts], data[ends - 1], ends - starts
        disguised = (odd[ends - 1] > odd[starts]) | repeated[ends - 1] | _EDGE_SIGN[last]
        disguised &= (letters[ends] > letters[starts]) & (2 * (readable[ends] - readable[starts]) >= size)
        single = (_LETTER[begin] | _EDGE_SIGN[begin]) & ((size == 1) | ((size == 2) & _SEPARATOR[last]))
        row = np.searchsorted(first, np.arange(len(starts)), "right")
        run = np.flatnonzero(np.append(True, (single[1:] != single[:-1]) | (row[1:] != row[:-1])))
        length = np.diff(np.append(run, len(starts)))
        spaced = np.repeat(single[run] & (length >= 3), length)
        linked = np.zeros(len(starts), bool)
        linked[1:] = (row[1:] == row[:-1]) & np.where(spaced[1:] | spaced[:-1], spaced[1:] & spaced[:-1], self._needless_gaps(kinds, starts, ends))
        group = np.flatnonzero(~linked)
        until = np.append(group[1:], len(starts))
        chosen = (until - group > 1) | (disguised & ~single)[group]
        spans = list(zip(starts[group[chosen]].tolist(), ends[until[chosen] - 1].tolist()))
        if not spans:
            return data, offsets
        text, pieces, at = data.tobytes(), [], 0
        grown = np.zeros(len(spans) + 1, np.int64)
        for k, (start, end) in enumerate(spans):
            restored = cached(text[start:end])
            pieces += (text[at:start], restored)
            at = end
            grown[k + 1] = grown[k] + len(restored) - (end - start)
        pieces.append(text[at:])
        before = np.searchsorted(np.array([end for _, end in spans]), offsets, "right")
        return np.frombuffer(b"".join(pieces), np.uint8), offsets + grown[before]
