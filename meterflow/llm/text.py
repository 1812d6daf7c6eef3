"""Column expressions on text shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space and the five ASCII control characters that end a word.
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def ids_are_unique(docs: DataFrame) -> bool:
    """Whether every row of ``docs`` has a ``doc_id`` of its own."""
    return docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty()


def row_id(docs: DataFrame) -> Column:
    """A long that tells the rows of ``docs`` (integer doc_id, text) apart; only equal rows share one.

    It is ``doc_id`` itself if that does so, else a hash of ``doc_id`` and ``text``.
    """
    return F.col("doc_id").cast("long") if ids_are_unique(docs) else F.xxhash64("doc_id", "text")


def by_row(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, for a ``work`` that takes each ``doc_id`` to name one text.

    Where ids are missing or repeated, each is paired with a hash of its text meanwhile.  They keep
    their order, NULL first.
    """
    if ids_are_unique(docs):
        return work(docs)
    paired = docs.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text")))
    return work(paired).withColumn("doc_id", F.col("doc_id.doc_id"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Inside the lambda of a higher-order function, a plain expression is computed again for
    each element; a bound variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
