"""Words of many texts as 64-bit hashes, taken from Arrow buffers without one Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
PORTION_BYTES = 1 << 19
PORTION_ROWS = 1 << 12

# Byte -> value, 0 for bytes between words.  Words end at ASCII signs only, so UTF-8 needs no decoding.
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_values(blank: bytes, fold_case: bool = False) -> np.ndarray:
    """Value of each byte for ``word_hashes``; ``blank`` bytes separate words."""
    values = _VALUES.copy()
    values[list(blank)] = 0
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BLANK_SEPARATED = b" \t\n\x0b\x0c\r"


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, max(16, (n - 1).bit_length()))[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each bit of ``x`` over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges (start, length), one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Ranges:
    """Hashes of any ranges of a sequence, equal for equal content wherever it stands."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if not len(start):
            return np.empty(0, np.uint64)
        back = powers(INVERSE, len(self.sums))
        return mixed((self.sums[end] - self.sums[start]) * back[start])


def portions(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) of about 512 KB and 4,096 texts at most, or one longer text; bounds what numpy holds."""
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1])
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // PORTION_BYTES
    later = np.diff(group) + np.diff(np.arange(len(texts)) // PORTION_ROWS)
    cuts = [0, *(np.flatnonzero(later) + 1).tolist(), len(texts)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield begin, texts.slice(begin, end - begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins, with the end last; NULL is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    return data, (at - at[0]).astype(np.int64)


def word_bounds(data: np.ndarray, at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; words never reach from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = values[data] != 0
    first = np.zeros(len(data) + 2, bool)
    first[at + 1] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[1:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[2:])) + 1
    return starts, ends


def word_hashes(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the index of the first word of each text, end last."""
    data, at = text_bytes(texts)
    starts, ends = word_bounds(data, at, values)
    return Ranges(values[data]).hashes(starts, ends), np.searchsorted(starts, at)
