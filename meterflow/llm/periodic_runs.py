"""Stretches of text that repeat themselves: the same words at a fixed distance, three times and more.

A run of period p covers three neighbouring points of the grid 0, p, 2p, ..., so runs are looked
for there only; over all periods the grids have about n log n points.  Where the words on three
points agree, the run is measured to both sides by the length of the longest common extension of
two places.  For that only the suffixes at the places of a difference cover are sorted: two places
reach such a pair of places after a few words, which are compared one by one, and from there a
sparse table of minima over the sorted suffixes gives the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.hashing import BLANK_SEPARATED, Ranges, byte_values, mixed, portions, spread, text_bytes, word_bounds

LEAST_WORDS = 24
LEAST_PERIODS = 3
GRID_POINTS = 2_000_000  # looked at together

# Every distance modulo STEP is the difference of two places in COVER.
STEP = 13
COVER = (0, 1, 3, 9)
WORDS = byte_values(BLANK_SEPARATED)


def _cover_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per residue its number in COVER, and per two residues the words until both are in COVER."""
    inside = np.isin(np.arange(STEP), COVER)
    shift = np.arange(STEP)
    ahead = np.array([[np.flatnonzero(inside[(a + shift) % STEP] & inside[(b + shift) % STEP])[0]
                       for b in range(STEP)] for a in range(STEP)])
    return np.cumsum(inside) - 1, ahead


NUMBER, AHEAD = _cover_tables()


class Extensions:
    """How many words agree from two places of ``words`` on.

    No two equal stretches may reach the end of ``words``, so it must close with a word of its own.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, -np.arange(1, 3 * STEP + 1)])  # none of them equals another word
        places = (np.arange(0, len(words) + STEP, STEP)[:, None] + np.array(COVER)).ravel()
        blocks = Ranges(mixed(self.words.view(np.uint64)) | np.uint64(1)).hashes(places, places + STEP)
        ranks = [np.unique(blocks, return_inverse=True)[1]]
        reach = len(COVER)
        while ranks[-1].max() + 1 < len(places):  # each round doubles the words that ranks tell apart
            later = np.full(len(places), -1)
            later[:-reach] = ranks[-1][reach:]
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + later + 1, return_inverse=True)[1])
            reach *= 2
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        first, second = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(first), np.int64)
        for level in range(len(ranks) - 2, -1, -1):
            rank = np.append(ranks[level], [-1, -2])
            same = rank[np.minimum(first, len(places))] == rank[np.minimum(second, len(places) + 1)]
            common[same] += 1 << level
            first[same] += len(COVER) << level
            second[same] += len(COVER) << level
        self.least = [common]
        while 2 << len(self.least) - 1 <= len(common):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _agreeing(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words agree, ``most`` at the utmost, by comparing them."""
        found, alive = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(int(most.max(initial=0))):
            alive = alive[(most[alive] > k) & (self.words[a[alive] + k] == self.words[b[alive] + k])]
            found[alive] = k + 1
        return found

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ahead = AHEAD[a % STEP, b % STEP]
        found = self._agreeing(a, b, ahead)
        on = np.flatnonzero(found == ahead)
        a, b = a[on] + ahead[on], b[on] + ahead[on]
        ranks = np.sort([self.rank[x // STEP * len(COVER) + NUMBER[x % STEP]] for x in (a, b)], axis=0)
        level = np.frexp((ranks[1] - ranks[0]).astype(float))[1] - 1
        blocks = np.zeros(len(on), np.int64)
        for k in np.unique(level):
            here = level == k
            low, high = ranks[0][here], ranks[1][here] - (1 << k)
            blocks[here] = np.minimum(self.least[k][low], self.least[k][high])
        same = blocks * STEP
        found[on] += same + self._agreeing(a + same, b + same, np.full(len(on), STEP))
        return found


def _grid(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, period) where the words on three neighbouring grid points begin equal stretches."""
    size = np.diff(at)
    periods = np.where(size >= LEAST_WORDS, size // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(len(size)), periods)
    period = spread(np.ones(len(size), np.int64), periods)
    points = (size[text] - 1) // period - 1
    found = []
    part = (np.cumsum(points) - points) // GRID_POINTS
    for begin, end in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right"))):
        p, n = period[begin:end], points[begin:end]
        pair = np.repeat(np.arange(begin, end), n)
        place = np.repeat(at[text[begin:end]], n) + spread(np.zeros(len(n), np.int64), n) * np.repeat(p, n)
        for k in range(STEP):  # a run goes on for more than a period after its second point
            distance = period[pair]
            same = words[place + np.minimum(k, distance)] == words[place + np.minimum(k, distance) + distance]
            if k == 0:
                same &= words[place] == words[place + 2 * distance]
            pair, place = pair[same], place[same]
        found.append((text[pair], place, period[pair]))
    return tuple(np.concatenate([x[k] for x in found] or [np.empty(0, np.int64)]) for k in range(3))


def runs(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, length, period) of all runs, sorted; ``at`` says where each text begins in ``words``.

    A run has its smallest period, at least three times and 24 words, and cannot be extended.
    """
    text, place, period = _grid(words, at)
    if not len(text):
        return (text,) * 4
    # Only texts with such places are worth sorting; each gets a word of its own behind it.
    texts = np.unique(text)
    size = np.diff(at)[texts]
    begin = np.cumsum(size + 1) - size - 1
    joined = np.zeros(size.sum() + len(texts), np.int64)
    joined[spread(begin, size)] = np.unique(words[spread(at[texts], size)], return_inverse=True)[1]
    joined[begin + size] = len(joined) + np.arange(len(texts))
    ahead, back = Extensions(joined), Extensions(np.append(joined[::-1], 2 * len(joined)))
    number = np.searchsorted(texts, text)
    place = place - at[text] + begin[number]
    found = []
    order = np.lexsort((place, period, number))
    number, place, period = number[order], place[order], period[order]
    # Places of one grid; the first that no run found so far covers is measured next.
    grid = np.flatnonzero(np.diff(number, prepend=-1) | np.diff(period, prepend=-1))
    stop = np.append(grid[1:], len(place))
    key = (np.repeat(np.arange(len(grid)), stop - grid) * np.int64(len(joined) + 1)) + place
    base = np.arange(len(grid)) * np.int64(len(joined) + 1)
    now = grid.copy()
    while len(now):
        a, p = place[now], period[now]
        start = a - back.lengths(len(joined) - a, len(joined) - a - p)
        end = a + p + ahead.lengths(a, a + p)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)
        found.append(np.stack([number[now], start - begin[number[now]], end - start, p])[:, long])
        now = np.maximum(now + 1, np.searchsorted(key, base + end - 2 * p))
        on = now < stop
        now, stop, base = now[on], stop[on], base[on]
    number, start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start, number))
    number, start, length, period = (x[order] for x in (number, start, length, period))
    # A stretch is also found by multiples of its smallest period.
    new = (np.diff(number, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    number, start, length, period = (x[new] for x in (number, start, length, period))
    order = np.lexsort((period, start, number))
    return texts[number[order]], start[order], length[order], period[order]


def _joined(data: np.ndarray, begin: np.ndarray, end: np.ndarray, text: np.ndarray, n: int) -> pa.StringArray:
    """The words (``begin``, ``end`` in ``data``) of each of ``n`` texts, joined by one space."""
    size = end - begin + (np.diff(text, append=-1) == 0)
    out = np.append(data, np.uint8(0x20))[spread(begin, size)]
    out[np.cumsum(size)[np.diff(text, append=-1) == 0] - 1] = 0x20
    ends = np.append(0, np.cumsum(size))[np.searchsorted(text, np.arange(n + 1))]
    return pa.StringArray.from_buffers(n, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out))


def with_runs(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` holds every run as (start, length, period) in words, by start, then period.
    ``collapsed`` is the text with the first period of each run only, its words joined by one space.
    NULL, empty and blank texts have no words.  Each row is judged by its own text, also where
    ``doc_id`` is NULL or repeated.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column("text")):
                data, at = text_bytes(texts)
                begin, end = word_bounds(data, at, WORDS)
                words = Ranges(WORDS[data]).hashes(begin, end).view(np.int64)
                at = np.searchsorted(begin, at)
                text, start, length, period = runs(words, at)
                dropped = np.zeros(len(words) + 1, np.int64)
                np.add.at(dropped, at[text] + start + period, 1)
                np.add.at(dropped, at[text] + start + length, -1)
                kept = np.flatnonzero(np.cumsum(dropped)[:-1] == 0)
                owner = np.repeat(np.arange(len(texts)), np.diff(at))[kept]
                found = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)],
                                                   ["start", "length", "period"])
                ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)), pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(pa.array(ends), found),
                    _joined(data, begin[kept], end[kept], owner, len(texts))], ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the most periods; of equal ones, that with the least start, then period."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def summary(found: DataFrame) -> DataFrame:
    """``with_runs`` as numbers and digests: the most repeated run, all runs, and the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("*", most_repeated(F.col("runs")).alias("best"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
