"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1.  One linear classifier per bit, over frequencies of
hashed byte n-grams, says which half of the languages a text belongs to; the language whose
codeword costs the least loss wins, bits counting by how well they did in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.hashing import portions, text_bytes

BUCKETS = 2048
SAMPLE_DOCS = 4000
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  # language x bit
    weights: np.ndarray  # bucket x bit
    trust: np.ndarray  # bit


def features(texts: pa.Array) -> np.ndarray:
    """Per text, the square roots of the shares of its hashed 2- and 3-byte sequences."""
    data, at = text_bytes(texts)
    letters = data.astype(np.uint32)
    letters[(letters >= 65) & (letters <= 90)] += 32
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    counts = np.zeros(len(texts) * BUCKETS)
    for n, factor in ((2, 0x9E3779B1), (3, 0x85EBCA6B)):
        size = len(letters) - n + 1
        if size <= 0:
            continue
        grams = sum(letters[k:k + size] << np.uint32(8 * k) for k in range(n)) * np.uint32(factor)
        same = row[:size] == row[n - 1:]
        index = row[:size] * BUCKETS + (grams >> np.uint32(21)).astype(np.int64)
        counts += np.bincount(index[same], minlength=len(counts))
    counts = counts.reshape(len(texts), BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """Every split into two groups for up to 5 languages; beyond, the best of 50 random codes."""
    if languages <= 5:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(17)
    bits = int(np.ceil(10 * np.log2(languages)))
    codes = [rng.choice([-1.0, 1.0], (languages, bits)) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(languages)))


def fit(labels: list[str], rows: np.ndarray, ridge: float = 1e-3) -> Model:
    """Least-squares classifiers for all bits at once; languages weigh alike."""
    languages = sorted(set(labels))
    index = np.searchsorted(languages, labels)
    code = codewords(len(languages))
    weight = 1 / np.bincount(index)[index] / len(languages)
    left = rows.T @ (rows * weight[:, None]) + ridge * np.eye(rows.shape[1])
    weights = np.linalg.solve(left, rows.T @ (code[index] * weight[:, None]))
    right = ((rows @ weights) * code[index] > 0).T @ weight
    trust = np.log(np.clip(right, 0.51, 0.999) / np.clip(1 - right, 0.001, 0.49))
    return Model(languages, code, weights.astype(np.float32), trust / trust.sum())


def decode(model: Model, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language index and its share of belief, from the squared hinge loss of each codeword."""
    margins = (rows @ model.weights)[:, None, :] * model.code[None]
    loss = np.maximum(0, 1 - margins) ** 2 @ model.trust
    belief = np.exp(-6 * (loss - loss.min(1, keepdims=True)))
    belief /= belief.sum(1, keepdims=True)
    return belief.argmax(1), belief.max(1)


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model | None:
    """Fit on about ``sample_docs`` rows of ``docs`` (doc_id, text, lang), spread over the languages.

    Rows without text or ``lang`` are no examples; None if there are none at all.  The driver
    receives the features only, 8 KB a row.
    """
    labelled = docs.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, sample_docs / len(counts) / count).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch.column("text")):
                yield pa.RecordBatch.from_arrays([
                    batch.column("lang").slice(first, len(texts)),
                    pa.array([row.tobytes() for row in features(texts)], pa.binary())], ["lang", "row"])

    found = labelled.where(draw < share).select("text", "lang").mapInArrow(examples, "lang string, row binary").collect()
    if not found:
        return None
    return fit([row["lang"] for row in found], np.array([np.frombuffer(row["row"], np.float32) for row in found]))


def predict(text: Column, model: Model | None, sure: float = 0.6) -> Column:
    """(lang, score, ambiguous) of each text; NULL texts and texts without a letter are ``und``.

    ``ambiguous`` marks texts whose best language holds less than ``sure`` of the belief.
    """
    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def guessed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = np.array(model.languages)
        for batch in batches:
            best, belief = [np.empty(0, int)], [np.empty(0)]
            for _, texts in portions(batch):
                index, share = decode(model, features(texts))
                best.append(index)
                belief.append(share)
            share = np.concatenate(belief).astype(float)
            yield pa.StructArray.from_arrays(
                [pa.array(languages[np.concatenate(best)].tolist(), pa.string()), pa.array(share), pa.array(share < sure)],
                ["lang", "score", "ambiguous"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if model is None:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), guessed(text)).otherwise(unknown)
