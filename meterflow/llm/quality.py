"""Quality rules as a short-circuit cascade, and the text measures behind them.

Rules are plain boolean columns (true rejects).  ``order_rules`` times each rule on a small
sample and sorts by rejected share per second, so that cheap rules which reject much run first;
``cascade`` evaluates them in one CASE expression, which stops at the first rule that rejects.
The order decides what a run costs and which reason a document gets, never whether it is kept.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text import let, words

SYMBOLS = r"[#*$%&|<>]"
SAMPLE_ROWS = 500
SAMPLE_CHARS = 20_000


class Rule(NamedTuple):
    name: str
    rejects: Column


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice in ``word_list``."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.get(starts, k + 1) - at, F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def twice(windows: Column) -> Column:
        again = F.filter(windows, lambda x, k: (F.get(windows, k - 1)["h"] == x["h"])
                         | (F.get(windows, k + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def repeats(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(let(placed, twice), covered))

    def counted(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                             lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) > 3, let(hashes, repeats))

    return F.coalesce(let(word_list, counted), F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def symbols(text: Column) -> Column:
    others = F.length(F.regexp_replace(text, SYMBOLS, ""))
    return F.coalesce(F.length(text) - others, F.lit(0)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    NULL, empty and blank texts measure 0.  Columns of these names are replaced.
    """
    found = docs.withColumn("measures", let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"))))
    return found.withColumns({
        "n_words": F.col("measures.n_words"),
        "word_chars": F.col("measures.word_chars"),
        "n_symbols": symbols(F.col("text")),
        "n_dup_lines": repeated_lines(F.col("text")),
        "n_repeat_words": F.col("measures.n_repeat_words"),
    }).drop("measures")


def length_rules(n_words: Column, n_repeat_words: Column) -> list[Rule]:
    """Too short to learn from, or more than half of it said twice."""
    return [Rule("few_words", n_words < 50),
            Rule("repeated_words", 100 * n_repeat_words > 50 * n_words)]


def prose_rules(text: Column, measures: dict[str, Column] | None = None) -> list[Rule]:
    """Rules that tell running text from tables, markup and boilerplate in any alphabet.

    ``measures`` names columns of ``measured`` to use instead of measuring again.
    """
    known = measures or {}
    n_words = known.get("n_words", F.size(words(text)))
    n_chars = known.get("word_chars", F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")))
    n_lines = F.size(F.split(text, "\n"))
    return [
        Rule("symbols", 10 * known.get("n_symbols", symbols(text)) > n_words),
        Rule("repeated_lines", 2 * known.get("n_dup_lines", repeated_lines(text)) > n_lines),
        Rule("word_length", (n_chars < 2 * n_words) | (n_chars > 20 * n_words)),
        Rule("few_letters", 10 * (F.length(text) - F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+", ""))) < 6 * n_chars),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS,
                sample_chars: int = SAMPLE_CHARS) -> list[Rule]:
    """``rules`` by rejected share per second on a sample, best first.

    The sample holds at most ``sample_rows`` texts of at most ``sample_chars`` characters and is
    taken from as few partitions as fill it.  It only sets the order.
    """
    spark = docs.sparkSession
    rows = (docs.select("text").where(F.length("text") <= sample_chars)
            .sample(fraction=0.2, seed=11).take(sample_rows))
    if not rows:
        return rules
    sample = spark.createDataFrame(rows, "text string").coalesce(1).persist()
    try:
        def timed(rejects: Column) -> tuple[float, float]:
            query = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("double")))
            share, seconds = 0.0, float("inf")
            for _ in range(2):  # the first run also compiles the expression
                began = time.perf_counter()
                share = query.first()[0]
                seconds = min(seconds, time.perf_counter() - began)
            return share, seconds

        timed(F.lit(True))
        _, idle = timed(F.length("text") < 0)
        gain = {}
        for rule in rules:
            share, seconds = timed(rule.rejects)
            gain[rule.name] = share / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def cascade(docs: DataFrame, rules: list[Rule], column: str = "rejected_by") -> DataFrame:
    """Add the name of the first rule that rejects each row; NULL means that it is kept.

    A rule that is NULL for a row, as most are for a NULL text, does not reject it.
    """
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(rule.rejects, F.lit(rule.name)).otherwise(first)
    return docs.withColumn(column, first)


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns only.

    NULL, empty and very short texts go; repeated rows are judged alike.
    """
    text = F.col("text")
    rules = [*length_rules(F.size(words(text)), repeated_words(words(text))), *prose_rules(text)]
    ordered = order_rules(docs, rules)
    judged = cascade(docs, ordered, "__rejected_by")
    return judged.where(F.col("__rejected_by").isNull()).select(*docs.columns)
