"""Joins of the readings with one small row per meter, without shuffling the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import work_path

BROADCAST_ROWS = 500_000


def lookup(table: DataFrame) -> DataFrame:
    """``table`` stored below ``spark.checkpoint.dir`` and, with up to 500,000 rows, sent to every executor.

    Meant for a few numbers per meter (tens of bytes a row).  The row count comes from the stored
    files' footers; larger tables are left to an ordinary join.
    """
    spark = table.sparkSession
    path = work_path(spark, "lookup")
    table.write.parquet(path)
    stored = spark.read.schema(table.schema).parquet(path)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored
