"""Parquet table access by name inside a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.session import work_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` here lets the scan prune the rest."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written below ``spark.checkpoint.dir`` and read back, so that they are made only once."""
    path = work_path(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
