"""Benchmark passages in training text, found through a positional inverted index.

The index is a stored table: per document its length and, for the rarest terms of every benchmark
window, the positions where they stand.  All postings of a document lie in one row, so that a
window's lists are intersected there without a shuffle: the rarest term's list leads, shifted by the
term's offset in the window, and the other lists must agree.  What remains is compared with the text
word for word.  With ``near`` above 0, words may also stand that many places away from their own
(proximity matches, such as a passage with a word put in or two words swapped).  Windows are looked
for in blocks of a fixed size, so that a task holds one block of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.hashing import Ranges, byte_values, portions, spread, word_hashes
from meterflow.llm.text import by_row
from meterflow.session import work_path

WINDOW = 10
RAREST = 3
FILTER_BITS = 1 << 20
BLOCK = 100_000  # windows, about 120 bytes each
CANDIDATES = 1 << 20
BROADCAST_MATCHES = 2_000_000  # 8 bytes each

# A word is a run of digits, letters and signs beyond ASCII; A-Z count as a-z.
TERMS = byte_values(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), fold_case=True)


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every run of ``size`` words of ``items`` (item_id, text), as (item_id, phrase, size, terms).

    A shorter item with any word is one run.  ``phrase`` is the hash of the run, ``terms`` those of
    its words.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text")):
                terms, _ = word_hashes(pa.array([text.as_py()], pa.string()), TERMS)
                n = min(size, len(terms))
                start = np.arange(len(terms) - n + 1 if n else 0)
                phrases = Ranges(terms).hashes(start, start + n).view(np.int64).tolist()
                rows += [{"item_id": item, "phrase": phrase, "size": n, "terms": terms[k:k + n].view(np.int64)}
                         for k, phrase in enumerate(phrases)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("item_id", pa.string()), ("phrase", pa.int64()), ("size", pa.int32()), ("terms", pa.list_(pa.int64()))]))

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item_id string, phrase long, size int, terms array<long>")


def term_filter(terms: DataFrame) -> np.ndarray:
    """A fixed-size table that is true for every hash in ``terms`` and for few others."""
    slots = terms.select(F.col("term").bitwiseAND(FILTER_BITS - 1).cast("int").alias("slot")).distinct()
    found = np.zeros(FILTER_BITS, bool)
    found[[row["slot"] for row in slots.collect()]] = True  # a million rows at most
    return found


def _selected(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return np.flatnonzero(wanted[(hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)])


def term_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """How often each term that passes the filter occurs in all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_hashes(texts, TERMS)[0] for _, texts in portions(batch.column("text"))]
            terms, n = np.unique(np.concatenate([x[_selected(x, wanted)] for x in [np.empty(0, np.uint64), *found]]),
                                 return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def index(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """One row per document: doc_id, n_words, and the terms that pass the filter with their positions."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column("text")):
                hashes, at = word_hashes(texts, TERMS)
                kept = _selected(hashes, wanted)
                ends = np.searchsorted(kept, at)
                places = kept - np.repeat(at[:-1], np.diff(ends))
                ends = pa.array(ends.astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)), pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(ends, pa.array(hashes[kept].view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(places.astype(np.int32)))],
                    ["doc_id", "n_words", "terms", "positions"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        post, f"doc_id {kind}, n_words long, terms array<long>, positions array<int>")


class Phrases:
    """A block of windows as arrays, ordered by the hash of their rarest term."""

    def __init__(self, found: pa.Table):
        size, phrase = found["size"].to_numpy(), found["phrase"].to_numpy()
        words, rare = (found[name].combine_chunks().flatten().to_numpy() for name in ("words", "rare"))
        inside = np.arange(size.max(initial=1)) < size[:, None]
        terms = np.zeros(inside.shape, np.int64)
        terms[inside] = words
        # The offsets of the rarest terms; shorter windows repeat the first.
        ranked = np.arange(RAREST) < size[:, None]
        offsets = np.zeros(ranked.shape, np.int64)
        offsets[ranked] = rare
        offsets = np.where(ranked, offsets, offsets[:, :1])
        lead = terms[np.arange(len(terms)), offsets[:, 0]]
        order = np.argsort(lead, kind="stable")
        self.lead, self.terms, self.offsets = lead[order], terms[order], offsets[order]
        self.size, self.phrase = size[order], phrase[order]


def aligned(terms: np.ndarray, positions: np.ndarray, at: np.ndarray, phrases: Phrases,
            near: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, phrase number, start) where the rarest terms of a phrase all stand within ``near`` of their places.

    ``terms`` and ``positions`` are the postings of all rows in order; row k has those from ``at[k]`` on.
    """
    place = (np.repeat(np.arange(len(at) - 1), np.diff(at)) << 32) + positions
    low = np.searchsorted(phrases.lead, terms, "left")
    n = np.searchsorted(phrases.lead, terms, "right") - low
    shifts = np.arange(-near, near + 1)
    leading = np.flatnonzero(n)
    groups = np.flatnonzero(np.diff(np.cumsum(n[leading]) // CANDIDATES)) + 1
    for chosen in np.split(leading, groups):
        number = np.repeat(spread(low[chosen], n[chosen]), len(shifts))
        lead = np.repeat(np.repeat(place[chosen], n[chosen]), len(shifts))
        start = lead - phrases.offsets[number, 0] + np.tile(shifts, len(number) // len(shifts))
        kept = start >> 32 == lead >> 32  # no start before the first word
        number, start = number[kept], start[kept]
        for k in range(1, RAREST):
            offset = phrases.offsets[number, k]
            hit = np.zeros(len(number), bool)
            for shift in shifts:
                wanted = start + offset + shift
                found = np.minimum(np.searchsorted(place, wanted), len(place) - 1)
                hit |= (place[found] == wanted) & (terms[found] == phrases.terms[number, offset])
            number, start = number[hit], start[hit]
        yield start >> 32, number, start & 0xFFFFFFFF


def intersected(index: DataFrame, phrases: Phrases, near: int = 0) -> DataFrame:
    """(doc_id, found) of the documents in ``index`` where the rarest terms of any phrase stand in place.

    ``found`` lists the phrase's number and the word where it would begin.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, positions = (batch.column(name) for name in ("terms", "positions"))
            at = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
            parts = list(aligned(terms.flatten().to_numpy(), positions.flatten().to_numpy().astype(np.int64), at, phrases, near))
            row, number, start = (np.concatenate(part) for part in zip(*parts))
            order = np.argsort(row, kind="stable")
            rows, first = np.unique(row[order], return_index=True)
            found = pa.StructArray.from_arrays([pa.array(x[order].astype(np.int32)) for x in (number, start)], ["number", "start"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows)),
                pa.ListArray.from_arrays(pa.array(np.append(first, len(row)).astype(np.int32)), found)], ["doc_id", "found"])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.select("doc_id", "terms", "positions").mapInArrow(
        search, f"doc_id {kind}, found array<struct<number:int,start:int>>")


def in_place(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, start: np.ndarray, terms: np.ndarray,
             size: np.ndarray, near: int) -> np.ndarray:
    """Whether all words of each window stand within ``near`` words of their places in a text.

    The text is ``hashes[begin:end]``; the window's first place is word ``start`` of it.
    """
    right = np.ones(len(start), bool)
    for k in range(terms.shape[1]):
        hit = size <= k
        for shift in range(-near, near + 1):
            at = begin + start + k + shift
            inside = (at >= begin) & (at < end)
            hit |= inside & (hashes[np.where(inside, at, 0)] == terms[:, k])
        right &= hit
    return right


def confirmed(docs: DataFrame, matches: DataFrame, phrases: Phrases, near: int = 0) -> DataFrame:
    """(doc_id, phrase, size, start, exact) of the ``matches`` whose other words stand in place too.

    A phrase that a document holds word for word gives no proximity matches there.
    """
    n = matches.agg(F.sum(F.size("found"))).first()[0] or 0
    if n <= BROADCAST_MATCHES:
        matches = F.broadcast(matches)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column("text")):
                hashes, at = word_hashes(texts, TERMS)
                found = batch.column("found").slice(first, len(texts))
                row = np.repeat(np.arange(len(texts)), found.value_lengths())
                number, start = (found.flatten().field(k).to_numpy().astype(np.int64) for k in range(2))
                words = hashes.view(np.int64)
                place = at[row], at[row + 1], start, phrases.terms[number], phrases.size[number]
                exact = in_place(words, *place, 0)
                kept = exact
                if near:
                    key = row * len(phrases.size) + number
                    kept = exact | in_place(words, *place, near) & ~np.isin(key, key[exact])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)).take(pa.array(row[kept])),
                    pa.array(phrases.phrase[number[kept]]), pa.array(phrases.size[number[kept]]),
                    pa.array(start[kept].astype(np.int32)), pa.array(exact[kept])],
                    ["doc_id", "phrase", "size", "start", "exact"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(matches, "doc_id").mapInArrow(
        compare, f"doc_id {kind}, phrase long, size int, start int, exact boolean")


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, near: int = 0) -> DataFrame:
    """Per document (doc_id, text): ``n_words``, ``hits`` (start and end word), ``item_ids`` and ``near_ids``.

    ``items`` has (item_id, text).  Hits are sorted and overlap where windows do.  Documents or
    items without words match nothing; repeated items count once.  Each row is searched on its own,
    also where ``doc_id`` is NULL or repeated.  ``near_ids`` are further items of which the document
    holds no window word for word, but one whose words all stand within ``near`` words of their places.
    """
    return by_row(docs, lambda rows: _contamination(rows, items, size, near))


def _contamination(docs: DataFrame, items: DataFrame, size: int, near: int) -> DataFrame:
    spark = docs.sparkSession
    folder = work_path(spark, "decontamination")
    windows(items, size).distinct().write.parquet(f"{folder}/windows")
    runs = spark.read.parquet(f"{folder}/windows")
    terms = (runs.select("phrase", "size", "terms").dropDuplicates(["phrase", "size"])
             .select("phrase", "size", F.posexplode("terms").alias("offset", "term")))
    counts = term_counts(docs, term_filter(terms))
    # A window with a term that no document has cannot occur, and drops out.
    (terms.join(counts, "term", "left").groupBy("phrase", "size").agg(
        F.min(F.coalesce("n", F.lit(0))).alias("least"),
        F.sort_array(F.collect_list(F.struct("offset", "term")))["term"].alias("words"),
        F.slice(F.sort_array(F.collect_list(F.struct("n", "offset")))["offset"], 1, RAREST).alias("rare"))
     .where("least > 0").drop("least").write.parquet(f"{folder}/query"))
    query = spark.read.parquet(f"{folder}/query")
    rarest = query.select(F.explode(F.transform("rare", lambda k: F.get("words", k))).alias("term"))
    index(docs, term_filter(rarest)).write.parquet(f"{folder}/index")
    indexed = spark.read.parquet(f"{folder}/index")
    blocks = -(-query.count() // BLOCK)
    for k in range(blocks):
        phrases = Phrases(query.where(F.pmod("phrase", F.lit(blocks)) == k).toArrow())
        intersected(indexed, phrases, near).write.parquet(f"{folder}/candidates/{k}")
        candidates = spark.read.parquet(f"{folder}/candidates/{k}").dropDuplicates(["doc_id"])  # equal rows
        confirmed(docs, candidates, phrases, near).write.parquet(f"{folder}/matches/block={k}")
    if not blocks:
        none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
        ids = F.expr("cast(array() as array<string>)")
        return indexed.select("doc_id", "n_words", none.alias("hits"), ids.alias("item_ids"), ids.alias("near_ids"))
    found = (spark.read.parquet(f"{folder}/matches").join(runs.select("phrase", "size", "item_id"), ["phrase", "size"])
             .groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.struct("start", (F.col("start") + F.col("size")).alias("end"))))).alias("hits"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
        F.sort_array(F.collect_set("item_id")).alias("all_ids"))
             .withColumn("near_ids", F.array_except("all_ids", "item_ids")).drop("all_ids"))
    none = [F.coalesce(c, F.expr(f"cast(array() as {found.schema[c].dataType.simpleString()})")).alias(c)
            for c in ("hits", "item_ids", "near_ids")]
    return indexed.select("doc_id", "n_words").join(found, "doc_id", "left").select("doc_id", "n_words", *none)


def covered(hits: Column) -> Column:
    """How many positions the sorted (start, end) ranges in ``hits`` cover together."""
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(hits, begin, lambda s, hit: F.struct(
        F.greatest(s["end"], hit["end"]).alias("end"),
        (s["n"] + F.greatest(hit["end"] - F.greatest(s["end"], hit["start"]), F.lit(0))).alias("n")), lambda s: s["n"])
