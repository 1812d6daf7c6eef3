"""Secrets in text: known formats, and strings whose characters look random.

Patterns find assignments, access keys and hexadecimal keys.  Beyond those, every long unbroken
string is a candidate: a window slides over it, the counts of the characters inside are updated
as one enters and one leaves, and the highest Shannon entropy is held against the limit of the
string's character class.  Strings with letters of one case are judged without the signs around
them, as hyphened words look the same.  An allow-list keeps placeholders and the like out.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text import let

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}"
ONE_CASE = r"(?<![A-Za-z0-9])(?:[a-z0-9]{24,}+|[A-Z0-9]{24,}+)(?![A-Za-z0-9])"
WINDOW = 24

# Strings that look random but are no secrets: placeholders, runs, UUIDs and paths of words.
ALLOWED = (
    r"(?i)example|placeholder|dummy|changeme|your[_-]",
    r"(.)\1{5}",
    r"(?i)^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$",
    r"^/?([A-Za-z]{2,12}[/_-])+[A-Za-z]{2,12}$",
)


class CharacterClass(NamedTuple):
    """Strings that match every one of ``shape`` are random from ``bits`` per character on."""

    shape: tuple[str, ...]
    bits: float


CLASSES = (
    CharacterClass((r"^[0-9A-Fa-f]+$", r"[0-9]", r"[A-Fa-f]"), 3.0),
    CharacterClass((r"[0-9]", r"[a-z]", r"[A-Z]"), 3.8),
    # Joined words reach the entropy of random letters, but hold a number in one place at most.
    CharacterClass((r"^[a-z0-9]+$", r"[0-9][a-z]+[0-9]"), 3.5),
    CharacterClass((r"^[A-Z0-9]+$", r"[0-9][A-Z]+[0-9]"), 3.4),
)


POWERS = [1 << k for k in range(31)]
BLOCK_CHARS = 1000


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Each of ``values`` together with all before it, by ``add``, which must accept NULL on the right.

    Each step doubles how many values are taken together, so the work is n log n.
    """
    def over(given: Column) -> Column:
        steps = F.filter(F.array(*map(F.lit, POWERS)), lambda step: step < F.size(given))
        return F.aggregate(steps, given, lambda sums, step: F.transform(
            sums, lambda value, k: add(value, F.get(sums, k - step))))

    return let(values, over)


def _located(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Every match as (start, rank, kind, end, value), in order, by adding up what lies between."""
    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int,value:string>>)")
    pairs = F.filter(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                                lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit"))),
                     lambda pair: pair["hit"].isNotNull())

    def placed(found: Column) -> Column:
        ends = running(F.transform(found, lambda x: x["gap"] + F.length(x["hit"])),
                       lambda value, before: value + F.coalesce(before, F.lit(0)))
        return F.zip_with(found, ends, lambda x, end: F.struct(
            (end - F.length(x["hit"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            end.alias("end"), x["hit"].alias("value")))

    return F.when(text.rlike(pattern), let(pairs, placed)).otherwise(none)


def entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any ``window`` characters of an ASCII string."""
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def over(codes: Column) -> Column:
        begin = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"),
                         F.lit(float(window * window)).alias("least"))

        def step(state: Column, at: Column) -> Column:
            enters, leaves = F.get(codes, at), F.get(codes, at - window)
            before = F.get(state["counts"], enters)
            grown = state["sum"] + F.get(weight, before + 1) - F.get(weight, before)
            held = F.get(state["counts"], leaves) + F.when(enters == leaves, 1).otherwise(0)
            total = F.when(leaves.isNull(), grown).otherwise(
                grown + F.get(weight, held - 1) - F.get(weight, held))
            counts = F.transform(state["counts"], lambda n, k: n + F.when(k == enters, 1).otherwise(0)
                                 - F.when(k == leaves, 1).otherwise(0))
            return F.struct(counts.alias("counts"), total.alias("sum"),
                            F.when(at >= window - 1, F.least(state["least"], total))
                            .otherwise(state["least"]).alias("least"))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), begin, step,
                           lambda state: F.lit(math.log2(window)) - state["least"] / window)

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    return F.when(F.length(value) >= window, let(codes, over))


def looks_random(value: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """True for a string of a known character class above its limit and on no allow-list."""
    wanted = F.lit(False)
    for group in CLASSES:
        shaped = F.lit(True)
        for pattern in group.shape:
            shaped = shaped & value.rlike(pattern)
        wanted = wanted | F.when(shaped, entropy(value) >= group.bits).otherwise(F.lit(False))
    for pattern in allowed:
        wanted = F.when(value.rlike(pattern), F.lit(False)).otherwise(wanted)
    return wanted


def _spans(found: Column) -> Column:
    return F.transform(found, lambda x: F.struct(x["start"], x["rank"], x["kind"], x["end"]))


def _united(spans: Column, touching: bool) -> Column:
    """The sorted ``spans`` as (start, end) ranges that do not overlap, nor touch if ``touching`` ones are joined."""
    def over(given: Column) -> Column:
        return let(running(F.transform(given, lambda x: x["end"]), F.greatest), lambda ends: let(
            F.filter(F.transform(given, lambda x, k: F.when(
                (k == 0) | (x["start"] > F.get(ends, k - 1) if touching else x["start"] >= F.get(ends, k - 1)), k)),
                lambda k: k.isNotNull()),
            lambda firsts: F.transform(firsts, lambda first, k: F.struct(
                F.get(given, first)["start"].alias("start"),
                F.get(ends, F.coalesce(F.get(firsts, k + 1), F.size(given)) - 1).alias("end")))))

    return let(spans, over)


def _covered(x: Column, ranges: Column) -> Column:
    """Whether one of the sorted ``ranges`` holds every character of ``x``, by halving."""
    steps = F.filter(F.array(*map(F.lit, reversed(POWERS))), lambda step: step <= F.size(ranges))
    at = F.aggregate(steps, F.lit(-1), lambda at, step: F.when(
        F.get(ranges, at + step)["start"] <= x["start"], at + step).otherwise(at))
    return F.coalesce(F.get(ranges, at)["end"] >= x["end"], F.lit(False))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` (fixed formats) and ``spans`` (those and random strings).

    A span has ``kind`` (assign, access, hex or entropy), ``start`` and ``end`` in characters, end
    exclusive; spans are sorted by start.  A random string that a fixed format covers in part has a
    span of its own, which overlaps the other.  NULL and empty texts have none.  Columns of these
    names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_enough = F.filter(_located(text, ASSIGN, "assign", 0),
                           lambda x: F.length(F.regexp_extract(x["value"], ASSIGN, 2)) >= 12)
    base = F.sort_array(_spans(F.concat(long_enough, _located(text, ACCESS, "access", 1),
                                        _located(text, HEX, "hex", 2))))
    found = docs.withColumn("base_spans", base).withColumn("spans", F.col("base_spans"))
    for pattern in (CANDIDATE, ONE_CASE):
        more = let(_united(F.col("spans"), True), lambda ranges: F.filter(
            _located(text, pattern, "entropy", 3), lambda x: ~_covered(x, ranges) & looks_random(x["value"])))
        found = found.withColumn("spans", F.sort_array(F.concat("spans", _spans(more))))
    return found


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; nothing else changes.

    Spans that overlap become one mark.  NULL stays NULL.
    """
    marked = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), F.col("text")))
    text = F.col("text")

    def without(blocks: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            """Characters of the text, read from short blocks, as finding a place in a long text takes long."""
            numbers = F.sequence(F.floor(start / BLOCK_CHARS).cast("int"), F.floor((end - 1) / BLOCK_CHARS).cast("int"))
            return F.when(start < end, F.array_join(F.transform(numbers, lambda k: let(
                F.greatest(start - k * BLOCK_CHARS, F.lit(0)),
                lambda skipped: F.substring(F.get(blocks, k), skipped + 1, end - k * BLOCK_CHARS - skipped))), "")).otherwise("")

        return let(_united(F.col("spans"), False), lambda ranges: F.concat(
            F.array_join(F.transform(ranges, lambda x, k: F.concat(
                piece(F.coalesce(F.get(ranges, k - 1)["end"], F.lit(0)), x["start"]), F.lit("[SECRET]"))), ""),
            piece(F.element_at(ranges, -1)["end"], F.length(text))))

    clean = let(F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)), without)
    marked = marked.withColumn("clean", F.when(F.size("spans") > 0, clean).otherwise(text))
    return marked.select(*[F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c)
                           for c in docs.columns])
