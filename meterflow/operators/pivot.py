"""Long raw measures -> wide readings, job cursors and audits of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.times import epoch_ms_to_ts, ts_to_epoch_ms
from meterflow.schemas import MEASURE_COLUMNS, WIDE_MEASURES

PIVOT_JOB = "transform_raw_to_measurements"
CLEAN_JOB = "clean_measurements"


def _messages(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("meter_id").isNotNull() & F.col("parent_timestamp_ms").isNotNull())


def pivot_measures(raw: DataFrame) -> DataFrame:
    """One wide row per message (meter_id, parent_timestamp_ms).

    Each column is the greatest raw_data among the message's rows with that
    exact measure name (NaN ranks above numbers; NULLs are ignored).  A
    message whose names are all unknown still yields an all-NULL row.  One
    grouped aggregation with ten conditional maxima.
    """
    by_col = {col: name for name, col in MEASURE_COLUMNS.items()}
    aggs = [F.max(F.when(F.col("measure_name") == F.lit(by_col[c]), F.col("raw_data"))).alias(c)
            for c in WIDE_MEASURES]
    return (_messages(raw).groupBy("meter_id", "parent_timestamp_ms").agg(*aggs)
            .select("meter_id", epoch_ms_to_ts("parent_timestamp_ms").alias("ts"), *WIDE_MEASURES))


def unknown_measures(raw: DataFrame) -> DataFrame:
    """Measure names the pivot ignores, with row and distinct-meter counts."""
    known = list(MEASURE_COLUMNS)
    return (raw.where(F.col("measure_name").isNotNull() & ~F.col("measure_name").isin(known))
               .groupBy("measure_name")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("meter_id").alias("n_meters")))


def unpivoted_messages(raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Raw messages whose (meter_id, ts) never reached the wide table."""
    msgs = (_messages(raw).groupBy("meter_id", "parent_timestamp_ms").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("meter_id", epoch_ms_to_ts("parent_timestamp_ms").alias("ts"), "n_rows"))
    return msgs.join(readings.select("meter_id", "ts"), ["meter_id", "ts"], "left_anti")


def since_cursor(raw: DataFrame, cursor_ms: int) -> DataFrame:
    """Raw rows strictly after the cursor; a literal bound that reaches the Parquet scan."""
    return raw.where(F.col("parent_timestamp_ms") > F.lit(cursor_ms))


def read_cursor(cursors: DataFrame, job: str) -> int:
    """The job's cursor in epoch ms (0 when the job has none). Reads one row."""
    row = cursors.where(F.col("job_name") == job).select("last_timestamp_ms").first()
    return int(row[0]) if row and row[0] is not None else 0


def advance_cursors(cursors: DataFrame, raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Next cursor of each job: the greater of the stored value and the newest time it read.

    The pivot job reads raw parent_timestamp_ms, the cleaning job readings ts
    (epoch ms, truncated).  A cursor never moves back.
    """
    newest = (raw.agg(F.max("parent_timestamp_ms").alias("_m")).select(F.lit(PIVOT_JOB).alias("job_name"), "_m")
              .unionByName(readings.agg(F.max(ts_to_epoch_ms("ts")).alias("_m"))
                           .select(F.lit(CLEAN_JOB).alias("job_name"), "_m")))
    return (cursors.join(newest, "job_name", "left")
                   .select("job_name", F.greatest("last_timestamp_ms", F.coalesce("_m", "last_timestamp_ms"))
                           .cast("long").alias("last_timestamp_ms")))


def insert_if_absent(new: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows unchanged (is_new false) plus new rows with an unseen key (is_new true)."""
    fresh = new.join(stored.select(*key), key, "left_anti")
    return (stored.withColumn("is_new", F.lit(False))
                  .unionByName(fresh.withColumn("is_new", F.lit(True)), allowMissingColumns=True))
