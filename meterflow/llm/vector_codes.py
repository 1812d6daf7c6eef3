"""Compression of vectors to a few bytes: each part is replaced by the number of the nearest codebook entry.

The vectors are stored once as blocks of integers.  For every part the vectors of a chunk are sorted
along a Hilbert curve and cut into small blocks, which hold near neighbours; each block keeps the
least and greatest value of every component and the sums.  In a round, the distances between a
block's box and the entries leave a shortlist of entries that can be the nearest to any vector in
it.  With one entry left, the block's sums are all that is needed; else the shortlist is compared
exactly.  All arithmetic is on integers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import work_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LIMIT = 1 << 28  # greatest integer component; greater ones count as this one
BLOCK = 32
CURVE_BITS = 8

CHUNK = pa.schema([("vec_id", pa.list_(pa.int64())), ("label", pa.list_(pa.int64())), ("place", pa.list_(pa.int32())),
                   ("value", pa.list_(pa.int32())), ("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int32())),
                   ("total", pa.list_(pa.int64()))])
CHUNK_COLUMNS = ("vec_id array<long>, label array<long>, place array<int>, value array<int>, low array<int>, "
                 "high array<int>, total array<long>")


class Codes(NamedTuple):
    """``rows`` (vec_id, label, code, error) and the codebooks, by part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def curve_keys(points: np.ndarray) -> np.ndarray:
    """The place of each row of ``points`` along a Hilbert curve through their box."""
    points = points[:, :62 // CURVE_BITS]
    low, high = points.min(0), points.max(0)
    x = ((points - low) * ((1 << CURVE_BITS) - 1) // np.maximum(high - low, 1)).T.copy()
    for bit in range(CURVE_BITS - 1, 0, -1):
        below = (1 << bit) - 1
        for k in range(len(x)):
            turned = x[k] >> bit & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ x[k]) & below)
            x[0] ^= np.where(turned, below, swapped)
            if k:
                x[k] ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for bit in range(CURVE_BITS - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(flip)
    for bit in range(CURVE_BITS - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ flip) >> bit & 1
    return key


def usable(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """The rows whose ``embedding`` is complete, finite and of a length that ``parts`` divides."""
    size = F.size("embedding")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (size > 0) & (size % parts == 0) & whole)


def _integers(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)


def _blocks(vectors: DataFrame, parts: int, size: int) -> DataFrame:
    """One row per chunk of vectors: ids, labels, and per part the sorted blocks, all as flat lists."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            whole = _integers(batch.column("embedding").flatten().to_numpy(zero_copy_only=False)).reshape(n, parts, -1)
            starts = np.arange(0, n, BLOCK)
            columns = {name: [] for name in ("place", "value", "low", "high", "total")}
            for part in range(parts):
                place = np.argsort(curve_keys(whole[:, part]), kind="stable")
                value = whole[place, part]
                for name, found in (("place", place), ("value", value), ("low", np.minimum.reduceat(value, starts)),
                                    ("high", np.maximum.reduceat(value, starts)), ("total", np.add.reduceat(value, starts))):
                    columns[name].append(found.ravel())
            lists = [[batch.column("vec_id")], [batch.column("label")],
                     *[[pa.array(np.concatenate(found), CHUNK.field(name).type.value_type)] for name, found in columns.items()]]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x[0])], pa.int32()), x[0]) for x in lists], schema=CHUNK)

    rows = vectors.where(F.size("embedding") == size).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    return rows.mapInArrow(cut, CHUNK_COLUMNS)


class Chunk:
    """A stored chunk and the assignment of its vectors to codebook entries."""

    def __init__(self, row: pa.RecordBatch, parts: int):
        flat = {name: row.column(name).flatten() for name in CHUNK.names}
        self.vec_id, self.label = flat["vec_id"], flat["label"]
        n = len(self.vec_id)
        self.place, self.value, self.low, self.high, self.total = (
            flat[name].to_numpy().astype(np.int64) for name in ("place", "value", "low", "high", "total"))
        self.place = self.place.reshape(parts, n)
        self.value = self.value.reshape(parts, n, -1)
        self.low, self.high, self.total = (
            x.reshape(parts, -1, self.value.shape[2]) for x in (self.low, self.high, self.total))
        self.sizes = np.diff(np.append(np.arange(0, n, BLOCK), n))

    def shortlists(self, part: int, entries: np.ndarray) -> np.ndarray:
        """Per block, which entries can be the nearest to a vector in its box."""
        below = self.low[part][:, None] - entries
        above = entries - self.high[part][:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        furthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        return nearest <= furthest.min(1)[:, None]

    def nearest(self, part: int, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, the first of equal ones, and the squared distance, in sorted order."""
        value = self.value[part]
        best = np.full(len(value), np.iinfo(np.int64).max)
        number = np.zeros(len(value), np.int64)
        rows = np.repeat(listed, self.sizes, axis=0)
        for k, entry in enumerate(entries):
            at = np.flatnonzero(rows[:, k])
            distance = ((value[at] - entry) ** 2).sum(1)
            closer = distance < best[at]
            best[at[closer]] = distance[closer]
            number[at[closer]] = k
        return number, best

    def add_to(self, codebooks: np.ndarray, sums: np.ndarray) -> None:
        """Add each part to the sums and, in the last column, the count of its nearest entry."""
        for part, entries in enumerate(codebooks):
            listed = self.shortlists(part, entries)
            single = listed.sum(1) == 1
            entry = listed[single].argmax(1)
            np.add.at(sums[part], (entry, slice(None, -1)), self.total[part][single])
            np.add.at(sums[part], (entry, -1), self.sizes[single])
            listed[single] = False
            inside = np.repeat(~single, self.sizes)
            number, _ = self.nearest(part, entries, listed)
            np.add.at(sums[part], (number[inside], slice(None, -1)), self.value[part][inside])
            np.add.at(sums[part], (number[inside], -1), 1)

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers of every vector, one column per part, and its whole squared distance."""
        numbers = np.zeros((len(self.vec_id), len(codebooks)), np.uint8)
        error = np.zeros(len(self.vec_id), np.int64)
        for part, entries in enumerate(codebooks):
            number, distance = self.nearest(part, entries, self.shortlists(part, entries))
            numbers[self.place[part], part] = number
            error[self.place[part]] += distance
        return numbers, error


def _chunks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[Chunk]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Chunk(batch.slice(k, 1), parts)


def _refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round; an entry without vectors stays as it is."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for chunk in _chunks(batches, len(codebooks)):
            chunk.add_to(codebooks, sums)
        slot = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(sums.ravel()[slot])], ["slot", "total"])

    sums = np.zeros(shape, np.int64)
    found = blocks.mapInArrow(add, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
    for row in found.collect():  # one number per component of the codebooks at most
        sums.ravel()[row["slot"]] = row["total"]
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), codebooks)


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes:
    """Learn codebooks for ``vectors`` (vec_id, embedding, label) and encode every vector with them.

    A part's codebook starts as that part of the vectors with the smallest ids.  In each round every
    entry becomes the mean, rounded down, of the parts nearest to it.  ``code`` has two hex digits a
    part, ``error`` is the squared distance in units of 1/256.

    Vectors that are NULL, empty, incomplete, not finite, or of another length than the first are
    left out.  Rows with equal ids are vectors of their own, NULL ids come first.  Without vectors
    there are no rows and no codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits a part, for 256 entries at most")
    spark = vectors.sparkSession
    kept = usable(vectors.select("vec_id", "embedding", "label"), parts)
    lead = kept.orderBy("vec_id", "embedding").select("embedding").limit(1).collect()
    if not lead:
        return Codes(spark.createDataFrame([], "vec_id long, label long, code string, error long"), np.empty((parts, 0, 0), int))
    size = len(lead[0]["embedding"])
    first = (kept.where(F.size("embedding") == size).orderBy("vec_id", "embedding").select("embedding").limit(entries))
    start = _integers(np.array([row["embedding"] for row in first.collect()]))
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    path = work_path(spark, "vector-blocks")
    _blocks(kept, parts, size).write.parquet(path)
    blocks = spark.read.schema(CHUNK_COLUMNS).parquet(path)
    for _ in range(rounds):
        codebooks = _refined(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, parts):
            numbers, error = chunk.codes(codebooks)
            text, width = numbers.tobytes().hex(), 2 * parts
            code = [text[k:k + width] for k in range(0, len(text), width)]
            yield pa.RecordBatch.from_arrays([chunk.vec_id, chunk.label, pa.array(code, pa.string()), pa.array(error)],
                                             ["vec_id", "label", "code", "error"])

    return Codes(blocks.mapInArrow(encode, "vec_id long, label long, code string, error long"), codebooks)
