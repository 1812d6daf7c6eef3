"""Idempotent table writers for Parquet folders; ``snapshots`` has the key-based merge.

* ``append_batch``   one sub-folder per micro-batch id, overwritten on replay
* ``replace``        a new complete version per run; readers pick the newest finished one
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEPT_VERSIONS = 5
_made: dict[str, list[int]] = {}  # versions that this process wrote, per table

# Keeps padding in ids and all six decimals of times.
EXACT_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
             "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All appended batches (the ``batch_id`` column is kept), or None before the first one."""
    if not exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def _versions(spark: SparkSession, root: str) -> list[int]:
    p, fs = file_system(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def replace(spark: SparkSession, root: str, df: DataFrame, version: int | None = None) -> int:
    """Write ``df`` as a new complete version; readers never see a partial table
    because a version counts only once its ``_SUCCESS`` marker exists.  Of the versions that this
    process made, the newest ``KEPT_VERSIONS`` stay."""
    done = _versions(spark, root)
    v = version if version is not None else (done[-1] + 1 if done else 1)
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={v}")
    made = _made.setdefault(root, [])
    made.append(v)
    while len(made) > KEPT_VERSIONS:
        folder, fs = file_system(spark, f"{root.rstrip('/')}/v={made.pop(0)}")
        fs.delete(folder, True)
    return v


def read_current(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version (optionally the newest below ``before``), or None."""
    vs = [v for v in _versions(spark, root) if before is None or v < before]
    return spark.read.parquet(f"{root.rstrip('/')}/v={vs[-1]}") if vs else None


def write_csv_per_meter(df: DataFrame, path: str, key: str = "meter_id", order: str = "ts") -> None:
    """One CSV file per meter (folder ``meter=<id>``) with a header row, rows in time order.

    The meter column stays inside the files; the folder name repeats it.
    """
    (df.withColumn("meter", F.col(key)).repartition("meter").sortWithinPartitions("meter", order)
       .write.mode("overwrite").options(**EXACT_CSV).partitionBy("meter").csv(path))
