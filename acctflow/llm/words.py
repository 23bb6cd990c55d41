"""Words and their hashes, shared by the operators that compare word sequences.

Inside tasks a text is handled as UTF-8 bytes: ``bytes.split()`` then splits on
exactly the ASCII white space (space and U+0009 to U+000D) and ``bytes.lower()``
changes exactly A to Z.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Code points that separate words.
BLANKS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def as_bytes(text: str | Column) -> Column:
    """The text's UTF-8 bytes; null stays null."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def fold_ascii_case(text: Column) -> Column:
    """A to Z in lower case, every other letter unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    all_ascii = F.octet_length(text) == F.length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _power_table(base: int, n: int) -> np.ndarray:
    """base to the powers 0..n-1, modulo 2^64; grown by doubling and kept per worker."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(12, (n - 1).bit_length())
        with np.errstate(over="ignore"):
            table = np.ones(size, dtype=np.uint64)
            table[1:] = np.uint64(base)
            table = np.cumprod(table, dtype=np.uint64)
        _powers[base] = table
    return table[:n]


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive word hashes, by its content alone."""
    n = len(hashes)
    if n < size:
        return np.empty(0, dtype=np.uint64)
    with np.errstate(over="ignore"):
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(hashes * _power_table(_FACTOR, n), dtype=np.uint64, out=sums[1:])
        out = (sums[size:] - sums[:-size]) * _power_table(_INVERSE, n - size + 1)
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over each run of ``size`` values, in log(size) passes."""
    span = 1
    while span * 2 <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return pick(values[:-rest], values[rest:]) if rest else values


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest gram hash of every run of ``window`` grams, ties included.

    Two texts that share ``window`` consecutive grams keep the same grams of that run,
    so they share a kept value. A text with fewer grams keeps its smallest.
    """
    if len(grams) == 0:
        return np.empty(0, dtype=np.int64)
    window = min(window, len(grams))
    lowest = _sliding(grams, window, np.minimum)
    padded = np.zeros(len(lowest) + 2 * (window - 1), dtype=np.uint64)
    padded[window - 1 : window - 1 + len(lowest)] = lowest
    return np.flatnonzero(_sliding(padded, window, np.maximum) == grams)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Mask of the ``n`` words that lie in a run of ``size`` words from one of the starts."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n), -1)
    return np.cumsum(steps[:-1]) > 0
