"""Hashes of words and word shingles for many texts at once, with numpy.

Words are either maximal runs of characters other than space and the control
characters tab to carriage return (``word_hashes``), or runs of letters
(``letter_words``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Words:
    """Word hashes of several texts; text ``i`` owns ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base that hashes of letter sequences use."""
    return _power("up", _BASE, n)


def inverse_powers(n: int) -> np.ndarray:
    return _power("down", _BASE_INVERSE, n)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES, lengths: pa.Array | None = None) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each, so that temporary arrays stay
    small; a longer text gets a range of its own. ``lengths`` may give other sizes
    than those of the ``texts``."""
    lengths = pc.binary_length(texts) if lengths is None else lengths
    lengths = np.asarray(pc.fill_null(lengths, 0), np.int64)
    start = total = 0
    for row, length in enumerate(lengths.tolist()):
        if total and total + length > size:
            yield start, row
            start, total = row, 0
        total += length
    if start < len(lengths):
        yield start, len(lengths)


def word_hashes(texts: pa.Array) -> Words:
    """A 64-bit hash of every word, with A-Z lower-cased."""
    data, starts = utf8(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    inside = ~((data == 32) | ((data - np.uint8(9)) < 5))
    first_bytes = starts[:-1][starts[:-1] < len(data)]
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = ~inside[:-1]
    breaks[first_bytes] = True
    begins = np.flatnonzero(inside & breaks[:-1])
    breaks[:-1] |= ~inside
    ends = np.flatnonzero(inside & breaks[1:]) + 1
    lowered = data + (((data - np.uint8(65)) < 26).astype(np.uint8) << 5)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lowered.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data)),
              out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[begins]) * _power("down", _BASE_INVERSE, len(data))[begins])
    return Words(hashes, np.searchsorted(begins, starts))


def shingle_sets(texts: pa.Array, width: int) -> Words:
    """The distinct ``width``-word shingles of every text, sorted within it.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    words = word_hashes(texts)
    n_words = np.diff(words.offsets)
    rolled = np.zeros(len(words.hashes), np.uint64)
    for k in range(width):
        term = words.hashes[k:] * np.uint64(pow(int(_BASE), k + 1, 1 << 64))
        rolled[:len(term)] += term
    keep = np.ones(len(rolled), bool)
    for k in range(1, width):
        tails = words.offsets[1:][n_words >= k] - k
        keep[tails] = False
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    for text in short:
        begin, end = words.offsets[text], words.offsets[text + 1]
        value = int(n_words[text])
        for word in words.hashes[begin:end].tolist():
            value = (value * int(_BASE) + word) % (1 << 64)
        rolled[begin], keep[begin] = value, True
    rolled = mix(rolled)
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    values, offsets = rolled[keep], kept_before[words.offsets]
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[begin:end].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][offsets[:-1] < len(values)]] = True
    return Words(values[new], np.concatenate([[0], np.cumsum(new)])[offsets])


#: Later code points hold no letters.
_PLANES = 0x40000
LETTER = np.array([chr(i).isalpha() for i in range(_PLANES)] + [False])
_LOWER = np.array([ord(chr(i).lower()) if len(chr(i).lower()) == 1 else i for i in range(_PLANES)] + [0], np.uint64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass
class LetterWords:
    """Runs of letters in several texts put end to end."""

    points: np.ndarray
    texts: np.ndarray  # where each text starts, and the end of the last
    first: np.ndarray  # where each word starts
    last: np.ndarray  # where it ends
    _sums: np.ndarray

    def hashes(self, words: np.ndarray | slice = slice(None), letters: int | None = None) -> np.ndarray:
        """Hashes of the lower-cased ``words``, or of their first ``letters``."""
        first = self.first[words]
        stop = self.last[words] if letters is None else first + letters
        return mix((self._sums[stop] - self._sums[first]) * _power("down", _BASE_INVERSE, len(self.points))[first])


def letter_words(texts: list[str]) -> LetterWords:
    points = [code_points(t) for t in texts]
    starts = np.cumsum([0, *map(len, points)])
    whole = np.concatenate(points) if points else np.zeros(0, np.uint32)
    known = np.minimum(whole, _PLANES)
    letter = LETTER[known]
    edge = np.ones(len(whole) + 1, bool)
    edge[1:-1] = ~letter[:-1]
    edge[starts] = True
    first = np.flatnonzero(letter & edge[:-1])
    edge[:-1] |= ~letter
    last = np.flatnonzero(letter & edge[1:]) + 1
    sums = np.zeros(len(whole) + 1, np.uint64)
    np.cumsum(_LOWER[known] * _power("up", _BASE, len(whole)), out=sums[1:])
    return LetterWords(whole, starts, first, last, sums)
