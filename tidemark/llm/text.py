"""Vectorised word splitting shared by the text operators.

Documents are handled in slices of a few million characters: each slice becomes
one array of code points, a table gives every code point its class, and a word
is a run of one class.  Words are identified by 64-bit polynomial fingerprints,
so that counting and grouping never touch a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

SLICE_CHARS = 1 << 19
SPACE, WORD, SINGLE, OTHER = 0, 1, 2, 3
CODE_POINTS = 0x110000
SPECIAL = CODE_POINTS  # code points from here on stand for special tokens
_BASE = 0x9E3779B97F4A7C15 | 1


@cache
def symbol_values() -> np.ndarray:
    """A fixed random 64-bit value for every code point and special token."""
    return np.random.default_rng(7).integers(1, 1 << 63, CODE_POINTS + 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def lowered_values() -> np.ndarray:
    """Symbol values under which A-Z equal a-z."""
    values = symbol_values().copy()
    values[65:91] = values[97:123]
    return values


@cache
def white_space_classes() -> np.ndarray:
    """Classes under which words are runs without space, tab, CR, LF, VT or FF."""
    classes = np.full(CODE_POINTS + 16, WORD, np.uint8)
    classes[[32, *range(9, 14)]] = SPACE
    return classes


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        n = max(n, SLICE_CHARS + 1024)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def fingerprints(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of ``symbols[start:end]`` for every pair of bounds."""
    powers, inverse = _power_tables(len(symbols) + 1)
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(values[symbols] * powers[: len(symbols)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` characters each; one long text stays whole."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def joined_symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each text followed by a line feed, and the texts' ends."""
    symbols = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    return symbols, np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)


def white_space_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space, lower-casing A-Z: fingerprint, start and end of each
    in the joined texts, and the number of words of each text."""
    symbols, text_ends = joined_symbols(texts)
    word = white_space_classes()[symbols] != SPACE
    edges = np.flatnonzero(np.diff(word, prepend=False))  # the last symbol is a line feed
    starts, ends = edges[::2], edges[1::2]
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return fingerprints(symbols, starts, ends, lowered_values()), starts, ends, counts


def ragged(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all elements of the runs that begin at ``begin`` and have ``sizes`` elements."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - sizes), sizes)


def cut(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The symbols of the given words, each followed by a line feed."""
    sizes = ends - starts + 1
    out = symbols[np.minimum(ragged(starts, sizes), len(symbols) - 1)]
    out[np.cumsum(sizes) - 1] = 10
    return out


def cut_words(symbols: np.ndarray, special: list[str]) -> list[str]:
    """The words that :func:`cut` joined; a special token stands for its symbol."""
    marks = np.flatnonzero(symbols >= SPECIAL)
    tokens = {int(np.count_nonzero(symbols[:i] == 10)): special[symbols[i] - SPECIAL] for i in marks}
    symbols = np.where(symbols >= SPECIAL, np.uint32(63), symbols)
    words = symbols.tobytes().decode("utf-32-le", "surrogatepass").split("\n")[:-1]
    for at, token in tokens.items():
        words[at] = token
    return words
