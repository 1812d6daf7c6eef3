"""Vector codes and periodic runs against plain Python versions; all vectors and texts are made up for the tests."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from meterflow.llm import periodic_runs, queries, vector_codes

RANDOM = random.Random(7)


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """(vec_id, code, error, label_error, digest) of every usable row, by comparing all with all."""
    kept = [(v, [math.floor(256 * x) for x in e], label) for v, e, label in rows
            if e and None not in e and all(map(math.isfinite, e))]
    size = len(kept[0][1]) // parts
    cut = [(v, [tuple(e[p * size:(p + 1) * size]) for p in range(parts)], label) for v, e, label in kept]
    books = [[e[p] for _, e, _ in sorted(cut)[:entries]] for p in range(parts)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(p, part):
        return min(range(len(books[p])), key=lambda k: (distance(part, books[p][k]), k))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, e, _ in cut:
                groups.setdefault(nearest(p, e[p]), []).append(e[p])
            for k, group in groups.items():
                books[p][k] = tuple(sum(x) // len(group) for x in zip(*group))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = []
    for v, e, label in cut:
        code = [nearest(p, e[p]) for p in range(parts)]
        found.append((v, bytes(code).hex(), sum(distance(e[p], books[p][k]) for p, k in enumerate(code)), label))
    sums = {}
    for _, _, error, label in found:
        sums[label] = sums.get(label, 0) + error
    return sorted((v, code, error, sums[label], digest) for v, code, error, label in found)


def test_vector_codes_equal_a_plain_version(spark, monkeypatch):
    def vector():
        return [float(np.float32(RANDOM.gauss(0, 0.2))) for _ in range(64)]

    same = vector()
    rows = [(k, vector(), RANDOM.choice([None, 1, 2])) for k in range(-20, 400)]
    rows += [(1000 + k, same, 3) for k in range(300)] + [(2000, None, 1), (2001, same[:63] + [None], 1),
                                                        (2002, same[:63] + [math.nan], 1), (2003, same[:63] + [-math.inf], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("clash"))
    for parts in (1, 7):
        monkeypatch.setattr(queries, "read_table", lambda *_: table.repartition(parts))
        assert sorted(map(tuple, queries.vector_compression(spark, "").collect())) == plain_codes(rows)
    monkeypatch.setattr(queries, "read_table", lambda *_: table.limit(0))
    assert queries.vector_compression(spark, "").collect() == []


def test_few_vectors_of_other_lengths_and_equal_ids(spark):
    rows = [(1, [1e30] * 16, 1), (1, [0.5] * 16, 1), (None, [0.0] * 16, None), (2, [0.0] * 32, 1), (3, [0.0] * 15, 1), (4, [], 1)]
    found = vector_codes.compressed(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((r.vec_id or 0, r.code, r.error) for r in found.rows.collect()) == [
        (0, "00" * 16, 0), (1, "01" * 16, 0), (1, "02" * 16, 0)]


def test_curve_neighbours_are_close():
    side = np.arange(1 << vector_codes.CURVE_BITS)
    points = np.stack([x.ravel() for x in np.meshgrid(side, side)], axis=1)
    walk = points[np.argsort(vector_codes.curve_keys(points))]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def plain_runs(words):
    """Every run by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(24, 3 * period):
                found.setdefault((start, at + period - start), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating_text():
    words = [RANDOM.choice("abcdef"[:RANDOM.choice([1, 2, 3, 6])]) for _ in range(RANDOM.choice([3, 24, 60, 400]))]
    for _ in range(RANDOM.randrange(3)):
        start = RANDOM.randrange(len(words))
        period = RANDOM.randint(1, max(1, (len(words) - start) // 3))
        for k in range(start, RANDOM.randint(start, len(words))):
            words[k] = words[start + (k - start) % period]
    return RANDOM.choice(["  ", "\n"]).join(words)


def test_runs_equal_a_plain_version(spark):
    texts = [None, "", " \n", "é " * 5000, "a b c " * 3, "a b c " * 8, *[repeating_text() for _ in range(300)]]
    rows = [*enumerate(texts), (3, "other"), (None, "x " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash")).repartition(3)
    found = periodic_runs.with_runs(docs).collect()
    assert len(found) == len(rows)
    wanted = []
    for k, text in rows:
        words = (text or "").split()
        runs = plain_runs(words) if k != 3 or text == "other" else [(0, 5000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        wanted.append((k, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=repr) == sorted(wanted, key=repr)
    numbers = {r.doc_id: r for r in periodic_runs.summary(periodic_runs.with_runs(docs)).collect()}
    assert tuple(numbers[5])[1:6] == (1, 0, 24, 3, 8000) and tuple(numbers[4])[1:6] == (0, None, None, None, None)
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0
