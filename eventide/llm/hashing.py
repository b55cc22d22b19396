"""Hashes of words and of word windows for batches of texts, as whole-array NumPy operations.

A window's hash is a polynomial over its words, and a word's over its bytes, so each comes out of one running
sum: the sum over any stretch, divided by the power its first place carries.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
#: Bytes of text hashed at once; a longer text is taken alone.
PIECE = 1 << 19

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_kept_powers = cache(lambda base: _powers(base, PIECE + 1))


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1); each worker keeps one table per base, long enough for a piece."""
    return _kept_powers(base)[:count] if count <= PIECE + 1 else _powers(base, count)


def stretch_sums(terms: np.ndarray, begins: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of the stretches [begin, end) of a sequence; equal stretches hash alike wherever they stand."""
    sums = np.zeros(len(terms) + 1, np.uint64)
    np.cumsum(terms * powers(base, len(terms)), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * powers(pow(base, -1, 1 << 64), len(terms) + 1)[begins])


@dataclass
class Words:
    """The words of a few texts: their hashes, byte ranges in ``data``, and each text's first word."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text and first word of every run of ``size`` words that lies in one text."""
        counts = np.diff(self.first)
        texts = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
        at = np.flatnonzero(self._fits(size))
        return stretch_sums(self.hashes, at, at + size, WORD_BASE), texts, at

    def _fits(self, size: int) -> np.ndarray:
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))
        return left >= size


def pieces(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8, some at a time: the place of the first one, and about PIECE bytes of them."""
    held, size, begin = [], 0, 0
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        if held and size + len(raw) > PIECE:
            yield begin, held
            held, size, begin = [], 0, i
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield begin, held


def words_in(texts: Sequence[bytes], codes: np.ndarray = BYTE_CODES) -> Words:
    """Find and hash the words of some texts; bytes with code 0 do not count for the hash."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(IS_WORD[data])) + 1
    begins, ends = edges[::2], edges[1::2]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    first = np.searchsorted(begins, np.concatenate([[0], np.cumsum(sizes)]) + 1)
    hashes, at = np.empty(len(begins), np.uint64), 0
    while at < len(begins):  # some words at a time, as each byte takes many here
        upto = max(at + 1, int(np.searchsorted(ends, begins[at] + PIECE, "right")))
        low = begins[at]
        hashes[at:upto] = _word_hashes(codes[data[low : ends[upto - 1]]], begins[at:upto] - low, ends[at:upto] - low)
        at = upto
    return Words(data, begins, ends, first, hashes)


def _word_hashes(terms: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    counts = terms != 0
    if not counts.all():  # Close the gaps first, so that what is left out shifts nothing.
        places = np.concatenate([[0], np.cumsum(counts)])
        terms, begins, ends = terms[counts], places[begins], places[ends]
    return stretch_sums(terms, begins, ends, BYTE_BASE)
