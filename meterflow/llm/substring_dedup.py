"""Repeated passages, by a relative Lempel-Ziv parse of each document against earlier ones.

Each run of 50 words is filed under its anchor, the 25-word sequence in it with the least hash, so
that equal runs share an anchor wherever they stand.  The words around one anchor form a block.
The reference index holds every distinct block once, with the place where the first document has it.
A block that an earlier document holds is matched as a whole.  Another block may share its anchor with
the index but differ somewhere; there the single 50-word runs are looked up.  A run is thus matched if
and only if an earlier document has it.

Matches that go on in the same source grow into one.  The parse then walks through a document and
takes, at each place, the match that reaches farthest as the next factor.  Every match has 50 words or
more, also where it crosses the boundary between two factors, so the factors are the repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.hashing import BLANK_SEPARATED, Ranges, byte_values, portions, word_hashes
from meterflow.llm.text import by_row, let, words
from meterflow.session import work_path

RUN = 50
ANCHOR = 25
BROADCAST_RANGES = 2_000_000  # 24 bytes each
WORDS = byte_values(BLANK_SEPARATED)


def sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring keys, by doubling."""
    least, reach = keys, 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return least


def anchored_blocks(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, anchor, block, start, end) of every block of the texts; ``start`` and ``end`` in words."""
    if len(hashes) < RUN:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    ranges = Ranges(hashes)
    first = np.arange(len(hashes) - ANCHOR + 1)
    grams = ranges.hashes(first, first + ANCHOR)
    place = np.uint64(0xFFFFFFFF)
    anchor = sliding_least(grams & ~place | first.astype(np.uint64), RUN - ANCHOR + 1) & place
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(anchor)]
    run = np.flatnonzero(np.arange(len(anchor)) + RUN <= at[row + 1])
    if not len(run):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    anchor = anchor[run].astype(np.int64)
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(run, prepend=-2) != 1))
    start, end = run[new], run[np.append(new[1:], len(run)) - 1] + RUN
    row = row[start]
    return (row, grams[anchor[new]].view(np.int64), ranges.hashes(start, end).view(np.int64),
            start - at[row], end - at[row])


def blocks(docs: DataFrame) -> DataFrame:
    """(doc_id, anchor, block, start, end) of every block of ``docs``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column("text")):
                row, anchor, block, start, end = anchored_blocks(*word_hashes(texts, WORDS))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)).take(pa.array(row)), pa.array(anchor),
                    pa.array(block), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                    ["doc_id", "anchor", "block", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, anchor long, block long, start int, end int")


def runs(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """(doc_id, anchor, run, start) of every 50-word run in the ``ranges`` of ``docs``."""
    grouped = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("ranges"))
    if ranges.count() <= BROADCAST_RANGES:
        grouped = F.broadcast(grouped)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column("text")):
                hashes, at = word_hashes(texts, WORDS)
                found = batch.column("ranges").slice(first, len(texts))
                row = np.repeat(np.arange(len(texts)), found.value_lengths())
                anchor, start, end = (found.flatten().field(k).to_numpy().astype(np.int64) for k in range(3))
                n = end - start - RUN + 1
                place = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                begin = np.repeat(at[row], n) + place
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)).take(pa.array(np.repeat(row, n))),
                    pa.array(np.repeat(anchor, n)), pa.array(Ranges(hashes).hashes(begin, begin + RUN).view(np.int64)),
                    pa.array(place.astype(np.int32))], ["doc_id", "anchor", "run", "start"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(grouped, "doc_id").mapInArrow(
        cut, f"doc_id {kind}, anchor long, run long, start int")


def matches(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, source, shift): word ranges of ``docs`` (doc_id, text) that earlier documents hold.

    The document ``source`` has the same words ``shift`` words further on.  "Earlier" means a smaller
    ``doc_id``, which must name one text.  Ranges of a document may overlap.
    Texts under 50 words, NULL texts and repeats within one document give none.
    """
    spark = docs.sparkSession
    folder = work_path(docs.sparkSession, "passages")
    blocks(docs).write.parquet(f"{folder}/blocks")
    found = spark.read.parquet(f"{folder}/blocks")
    (found.groupBy("anchor", "block").agg(F.min(F.struct("doc_id", "start", "end")).alias("owner"), F.count("*").alias("n"))
     .write.parquet(f"{folder}/index"))
    index = spark.read.parquet(f"{folder}/index")
    repeated = index.where("n > 1").select("anchor", "block", "owner")
    (found.join(repeated, ["anchor", "block"]).where("owner.doc_id < doc_id or owner.start < start")
     .select("doc_id", "anchor", "start", "end", F.col("owner.doc_id").alias("source"),
             (F.col("owner.start") - F.col("start")).alias("shift"), (F.col("owner.doc_id") < F.col("doc_id")).alias("copied"))
     .write.parquet(f"{folder}/repeats"))
    repeats = spark.read.parquet(f"{folder}/repeats")
    copies = repeats.where("copied").select("doc_id", "start", "end", "source", "shift")
    # Blocks of one anchor that differ: the ends of passages.  A block may recur in its first document.
    shared = index.groupBy("anchor").agg(F.count("*").alias("blocks")).where("blocks > 1").select("anchor")
    columns = ["doc_id", "anchor", "start", "end"]
    (index.select("owner.*", "anchor").select(columns).unionByName(repeats.where("not copied").select(columns))
     .join(shared, "anchor").write.parquet(f"{folder}/ends"))
    runs(docs, spark.read.parquet(f"{folder}/ends")).write.parquet(f"{folder}/runs")
    single = spark.read.parquet(f"{folder}/runs")
    first = (single.groupBy("anchor", "run").agg(F.min(F.struct("doc_id", "start")).alias("owner"), F.max("doc_id").alias("last"))
             .where("owner.doc_id < last").drop("last"))
    edges = single.join(first, ["anchor", "run"]).where("owner.doc_id < doc_id").select(
        "doc_id", "start", (F.col("start") + RUN).alias("end"), F.col("owner.doc_id").alias("source"),
        (F.col("owner.start") - F.col("start")).alias("shift"))
    return copies.unionByName(edges)


def grown(found: DataFrame) -> DataFrame:
    """Unite the matches of a document that go on in the same source."""
    line = Window.partitionBy("doc_id", "source", "shift").orderBy("start", "end")
    reached = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    return (found.repartition("doc_id")
            .withColumn("begins", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("match", F.sum("begins").over(line.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "source", "shift", "match").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("match"))


def factors(found: Column, source: str) -> Column:
    """Greedy parse by the matches ``found`` (start, end, source, shift), sorted by start.

    Each factor begins where the one before ends, or at the next match, and takes the match that
    reaches farthest from there.  ``source`` is the type of the sources' ids.
    """
    match = f"struct<start:int,end:int,source:{source},shift:int>"
    begin = F.struct(F.lit(-1).alias("at"), F.expr(f"cast(null as {match})").alias("best"),
                     F.expr(f"cast(array() as array<{match}>)").alias("done"))

    def closed(state: Column) -> Column:
        best = state["best"]
        factor = F.struct(state["at"].alias("start"), best["end"].alias("end"), best["source"].alias("source"), best["shift"].alias("shift"))
        return F.when(best["end"] > state["at"], F.concat(state["done"], F.array(factor))).otherwise(state["done"])

    def step(state: Column, found: Column) -> Column:
        best = state["best"]
        beyond = found["start"] > state["at"]
        return F.struct(
            F.when(beyond, F.greatest(state["at"], best["end"], found["start"])).otherwise(state["at"]).alias("at"),
            F.when(beyond | (found["end"] > best["end"]), found).otherwise(best).alias("best"),
            F.when(beyond, closed(state)).otherwise(state["done"]).alias("done"))

    return F.aggregate(found, begin, step, closed)


def kept_ranges(spans: Column, n: Column) -> Column:
    """What the sorted (start, end) ``spans`` leave of ``n`` words, as (start, end) ranges."""
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("kept"))

    def step(state: Column, span: Column) -> Column:
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] > state["at"], F.concat(state["kept"], F.array(F.struct(
                state["at"].alias("start"), span["start"].alias("end"))))).otherwise(state["kept"]).alias("kept"))

    closed = F.concat(F.coalesce(spans, F.expr("cast(array() as array<struct<start:int,end:int>>)")),
                      F.array(F.struct(n.alias("start"), n.alias("end"))))
    return F.aggregate(closed, begin, step, lambda state: state["kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, ``kept_text`` (its other words joined by spaces) and ``factors``.

    The factors are the removed ranges of words (start, end), each with the ``source`` document that
    has the same words ``shift`` words further on.
    A NULL ``doc_id`` counts as the smallest.  Different texts with one ``doc_id`` count as documents
    in a fixed order; equal rows are one document and keep the same words.
    """
    return by_row(docs, _without_repeats)


def _without_repeats(docs: DataFrame) -> DataFrame:
    kind = docs.schema["doc_id"].dataType
    found = grown(matches(docs)).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "source", "shift"))).alias("found"))
    parsed = found.select("doc_id", factors(F.col("found"), kind.simpleString()).alias("factors"))
    joined = docs.select("doc_id", "text").join(parsed, "doc_id", "left")
    spans = F.transform("factors", lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end")))
    kept = let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.when(F.col("factors").isNull(), w).otherwise(F.flatten(F.transform(
            kept_ranges(spans, F.size(w)),
            lambda r: F.slice(w, r["start"] + 1, r["end"] - r["start"])))).alias("kept")))
    listed = F.coalesce("factors", F.expr(f"cast(array() as {parsed.schema['factors'].dataType.simpleString()})"))
    if isinstance(kind, T.StructType):  # ids paired with a hash of the text
        listed = F.transform(listed, lambda f: f.withField("source", f["source"]["doc_id"]))
    return joined.select("doc_id", kept.alias("k"), listed.alias("factors")).select(
        "doc_id", "k.n_words", (F.col("k.n_words") - F.size("k.kept")).alias("n_removed"),
        F.array_join("k.kept", " ").alias("kept_text"), "factors")
