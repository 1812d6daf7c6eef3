"""Near duplicates: documents that share three quarters of their 5-word shingles, with signature trees.

A signature is a bitmap of a document's shingles.  Trees of signatures hold, per node, the
OR of the bitmaps below and the range of their set sizes; two nodes are compared at once, and both
subtrees are left out if even the largest overlap that the bitmaps allow is too small for a link.

Trees are built over documents that share one of their 24 least shingle hashes.  Linked documents
with up to 90 shingles always do; for longer ones the chance that all 24 differ is below 0.25^24,
far less than that of equal 64-bit hashes.  What the trees leave is a graph of possible links;
its components are small families, whose members are then compared by their exact shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import components, labels
from meterflow.llm.hashing import BLANK_SEPARATED, Ranges, byte_values, mixed, portions, word_hashes
from meterflow.llm.text import ids_are_unique, row_id
from meterflow.session import work_path

SHINGLE = 5
LEAST = 24
LEAF, FAN = 32, 8
GROUP_ROWS = 4096
BROADCAST_ROWS = 500_000
WORDS = byte_values(BLANK_SEPARATED, fold_case=True)
ROW_BITS = np.uint64(52)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 52-bit shingle hashes of each text in ascending order, and where each text's begin."""
    hashes, at = word_hashes(texts, WORDS)
    n = np.diff(at)
    count = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(len(n)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + at[row]
    found = Ranges(hashes).hashes(start, np.minimum(start + SHINGLE, at[row + 1]))
    keys = np.sort(row.astype(np.uint64) << ROW_BITS | found >> np.uint64(12))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]
    begins = np.append(np.searchsorted(keys, np.arange(len(n), dtype=np.uint64) << ROW_BITS), len(keys))
    return keys & np.uint64((1 << 52) - 1), begins


def widths(sizes: np.ndarray, per_shingle: int) -> np.ndarray:
    """Bits of each signature: a power of two, ``per_shingle`` times the set size at least."""
    return 1 << np.ceil(np.log2(np.maximum(sizes * per_shingle, 256))).astype(np.int64)


def signatures(sets: np.ndarray, begins: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed bitmaps of all sets, one after another, and the byte where each begins."""
    ends = np.cumsum(width)
    row = np.repeat(np.arange(len(width)), np.diff(begins))
    bits = np.zeros(int(width.sum()), bool)
    bits[(ends - width)[row] + (sets.astype(np.int64) & width[row] - 1)] = True
    return np.packbits(bits, bitorder="little"), np.concatenate([[0], ends]) // 8


def folded(bitmap: bytes, size: int) -> np.ndarray:
    """A signature brought to ``size`` bytes."""
    return np.bitwise_or.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8), axis=0)


def possible_links(bitmaps: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs whose sets may be linked, by dual traversal of one signature tree with itself."""
    order = np.lexsort((bitmaps[:, 0], sizes))
    bitmaps, sizes = bitmaps[order], sizes[order]
    slack = sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)  # shingles that share a bit

    def may_link(a: tuple, b: tuple) -> np.ndarray:
        (bits_a, least_a, most_a, slack_a), (bits_b, least_b, most_b, slack_b) = a, b
        overlap = np.bitwise_count(bits_a & bits_b).sum(-1, dtype=np.int64) + np.minimum(slack_a, slack_b)
        return (7 * overlap >= 3 * (least_a + least_b)) & (4 * most_a >= 3 * least_b) & (4 * most_b >= 3 * least_a)

    levels = [(bitmaps, sizes, sizes, slack)]
    for fan in (LEAF, *[FAN] * 9):
        bits, least, most, loose = levels[-1]
        if len(bits) == 1:
            break
        cut = np.arange(0, len(bits), fan)
        levels.append((np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(least, cut),
                       np.maximum.reduceat(most, cut), np.maximum.reduceat(loose, cut)))
    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, 0, -1):
        fan, below = LEAF if depth == 1 else FAN, levels[depth - 1]
        step = np.arange(fan)
        found = []
        portion = max(1, (1 << 21) // (fan * fan * bitmaps.shape[1]))
        for k in range(0, len(a), portion):
            x = (a[k:k + portion, None, None] * fan + step[:, None] + 0 * step).ravel()
            y = (b[k:k + portion, None, None] * fan + step + 0 * step[:, None]).ravel()
            real = (x < len(below[0])) & (y < len(below[0])) & ((x < y) if depth == 1 else (x <= y))
            x, y = x[real], y[real]
            kept = may_link([part[x] for part in below], [part[y] for part in below])
            found.append((x[kept], y[kept]))
        a, b = (np.concatenate(side) for side in zip(*found)) if found else (a[:0], b[:0])
        if not len(a):
            break
    if len(levels) == 1:
        a = b = a[:0]
    return order[a], order[b]


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups from batches that are sorted by ``keys``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if waiting and any(waiting[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in keys):
            yield pa.Table.from_batches(waiting)
            waiting = []
        cuts = [0, *new.tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if begin:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield pa.Table.from_batches(waiting)


def in_groups(rows: DataFrame, key: str, counts: DataFrame, find: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links (a, b) that ``find`` sees among the rows (``key``, rep, ...) with equal ``key``.

    ``counts`` has the row count ``n`` of each key wanted.  A group above 4,096 rows is cut into
    blocks, and each pair of blocks is a task's work of its own, so no group is held whole.  Per
    group, each component found is returned as links to its least member.
    """
    blocks = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = (rows.join(counts, key).withColumns({"own": own}).withColumn("other", other)
             .withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("own", "other", "n"))
    keys = [key, "one", "two"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in grouped(batches, keys):
            if table.num_rows < 2:
                continue
            reps = table.column("rep").to_numpy()
            order = np.argsort(reps)
            label = labels(len(reps), *(np.argsort(order)[side] for side in find(table)))
            reps = reps[order]
            linked = np.flatnonzero(label != np.arange(len(reps)))
            held.append((reps[linked], reps[label[linked]]))
            size += len(linked)
            if size > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], ["a", "b"])
                held, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], ["a", "b"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long").distinct()


def _possible(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Possible links within a group, on signatures of neighbouring widths."""
    bitmaps, sizes = table.column("bitmap").to_pylist(), table.column("size").to_numpy().astype(np.int64)
    width = np.array(list(map(len, bitmaps)))
    found = [(np.empty(0, np.int64),) * 2]
    for size in np.unique(width).tolist():
        rows = np.flatnonzero((width == size) | (width == 2 * size))
        if len(rows) > 1:
            a, b = possible_links(np.array([folded(bitmaps[k], size) for k in rows]), sizes[rows])
            found.append((rows[a], rows[b]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _exact(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Links within a family: finer signatures first, then the sets, unless already connected."""
    sets = [x.values.to_numpy() for x in table.column("shingles")]
    sizes = np.array(list(map(len, sets)))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    width = widths(sizes, 8)
    packed, at = signatures(np.concatenate(sets), begins, width)
    bitmaps = pa.array([packed[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary())
    a, b = _possible(pa.table({"bitmap": bitmaps, "size": sizes}))
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for x, y in zip(a.tolist(), b.tolist()):
        one, two = root(x), root(y)
        if one != two:
            shared = len(sets[x]) + len(sets[y]) - len(np.union1d(sets[x], sets[y]))
            if 7 * shared >= 3 * (len(sets[x]) + len(sets[y])):
                parent[max(one, two)] = min(one, two)
                links.append((x, y))
    return tuple(np.array(links, np.int64).reshape(-1, 2).T)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set, its least shingle hashes and its signature."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column("text")):
                sets, begins = shingle_sets(texts)
                sizes = np.diff(begins)
                sums = [np.concatenate([[0], np.cumsum(mixed(sets ^ np.uint64(salt)))]).astype(np.uint64) for salt in (1, 2)]
                rank = np.arange(len(sets)) - np.repeat(begins[:-1], sizes)
                ends = np.concatenate([[0], np.cumsum(np.minimum(sizes, LEAST))]).astype(np.int32)
                packed, at = signatures(sets, begins, widths(sizes, 2))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)), pa.array(sizes.astype(np.int64)),
                    *[pa.array((x[begins[1:]] - x[begins[:-1]]).view(np.int64)) for x in sums],
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(sets[rank < LEAST].view(np.int64))),
                    pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(packed)])],
                    ["doc_id", "size", "hash1", "hash2", "least", "bitmap"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, size long, hash1 long, hash2 long, least array<long>, bitmap binary")


def with_shingles(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``, the sorted set of its shingle hashes."""
    others = [c for c in docs.columns if c != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column("text")):
                sets, begins = shingle_sets(texts)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(first, len(texts)) for c in others],
                     pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(sets.view(np.int64)))],
                    [*others, "shingles"])

    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.select(*others, "text").mapInArrow(cut, ", ".join([*kinds, "shingles array<long>"]))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document (integer doc_id, text): ``n_shingles`` and ``component_id``, its group's least doc_id.

    Documents are linked if 100 * intersection >= 75 * union, and grouped by any chain of links.
    Texts of fewer than 5 words are one shingle; those without words, and NULL, stand alone.  Rows
    whose ``doc_id`` is NULL or repeated are compared like all others; a group of NULL ids only has
    a NULL ``component_id``.
    """
    if ids_are_unique(docs):
        return _groups(docs)
    row = row_id(docs)
    ids = docs.select(row.alias("row"), "doc_id").distinct()
    found = _groups(docs.select(row.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "n_shingles", F.col("component_id").alias("group")).join(ids, "row")
    least = found.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "group").select("doc_id", "n_shingles", "component_id")


def _groups(docs: DataFrame) -> DataFrame:
    """``near_duplicate_groups`` where ``doc_id`` is not NULL and names one text."""
    spark = docs.sparkSession
    folder = work_path(spark, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    drawn = stored(sketches(docs), "sketches")
    # Equal sets are one representative from here on.
    reps = stored(drawn.where("size > 0").groupBy("hash1", "hash2", "size").agg(
        F.min("doc_id").alias("rep"), F.first("least").alias("least"), F.first("bitmap").alias("bitmap")), "sets")
    filed = reps.select("rep", F.explode("least").alias("key"))
    counts = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(filed.join(counts.hint("merge"), "key"), "shared")  # either side grows with the corpus
    possible = in_groups(shared.select("key", "rep").join(reps.select("rep", "size", "bitmap"), "rep"), "key",
                         shared.select("key", "n").distinct(), _possible)
    families = stored(components(possible), "families")
    named = families.select(F.col("node").alias("rep"), F.col("component").alias("key"))
    if families.count() <= BROADCAST_ROWS:  # 16 bytes a row; else the texts are shuffled
        named = F.broadcast(named)
    members = with_shingles(docs.select(F.col("doc_id").cast("long").alias("rep"), "text").join(named, "rep"))
    links = in_groups(members, "key", families.groupBy(F.col("component").alias("key")).agg(F.count("*").alias("n")), _exact)
    groups = components(links).withColumnRenamed("node", "rep")
    named = reps.select("hash1", "hash2", "size", "rep").join(groups, "rep", "left").select(
        "hash1", "hash2", "size", F.coalesce("component", "rep").alias("component_id"))
    return drawn.join(named, ["hash1", "hash2", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
