"""Token ids as columns, for any tokenizer that encodes lists of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PORTION_CHARS = 500_000


class Tokenizer(Protocol):
    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for NULL and empty text."""

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes that ``ids`` stand for."""


def in_portions(texts: pa.Array, chars: int = PORTION_CHARS) -> Iterator[list[str | None]]:
    """``texts`` in lists of about so many characters, or of one text that is longer."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py())
        size += len(portion[-1] or "")
        if size >= chars:
            yield portion
            portion, size = [], 0
    yield portion


def _lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    values = np.concatenate(found) if found else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))


def encode(text: Column, load: Callable[[], Tokenizer], portion_chars: int = PORTION_CHARS) -> Column:
    """Token ids of each text; none for NULL and empty text.

    ``load`` runs in the Python workers and should keep what it builds.
    """

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load()
        for batch in batches:
            yield _lists([ids for texts in in_portions(batch, portion_chars) for ids in tokenizer.encode(texts)])

    return token_ids(text)


def decode(ids: Column, load: Callable[[], Tokenizer]) -> Column:
    """The bytes that each list of token ids stands for; NULL for a NULL list."""

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load()
        for batch in batches:
            yield pa.array([None if row.values is None else tokenizer.decode(row.values.to_numpy())
                            for row in batch], pa.binary())

    return token_bytes(ids)


def encode_and_decode(text: Column, load: Callable[[], Tokenizer], portion_chars: int = PORTION_CHARS) -> Column:
    """``ids`` of each text and the bytes ``decoded`` from them, in one Python step.

    Two steps in a row would keep two workers, each with its own vocabulary, for every task.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load()
        for batch in batches:
            found = [ids for texts in in_portions(batch, portion_chars) for ids in tokenizer.encode(texts)]
            decoded = pa.array(map(tokenizer.decode, found), pa.binary())
            yield pa.StructArray.from_arrays([_lists(found), decoded], ["ids", "decoded"])

    return both(text)
