"""Connected components of a link table, by rounds of joins that halve long chains."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import work_path


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    Each round hangs all neighbours of a node on the least of them, first the greater ones, then
    the others.  Rounds are written out, so a lost executor costs one round at most.  Links from a
    node to itself and repeated links are harmless; NULL ends are dropped.
    """
    spark = links.sparkSession
    folder = work_path(spark, "components")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def hung(pairs: DataFrame) -> DataFrame:
        """(b, least of a's neighbourhood) for every pair (a, b)."""
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return pairs.join(least, "a")

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    state, k = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = hung(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        smaller = hung(greater)
        edges = stored(smaller.select("a", F.col("m").alias("b")).unionByName(
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct(), str(k := k + 1))
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            ends = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                ends.select("node", F.col("node").alias("component")))


def labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` rows in memory linked by ``a`` and ``b``: the least row that each is connected to."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
