"""Incremental jobs on Structured Streaming: pivot, clean, refresh, last seen, live chain.

Each ``foreachBatch`` handler logs the batch's input by batch id (a replay
overwrites the same folder), recomputes only the meters or messages the
batch touches from the logged input, and merges the result into the target
tables with key-based upserts.  The final tables therefore equal the batch
jobs over all input, whatever the split into batches, the order of arrival
or restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.times import utc_day
from meterflow.functions.values import is_finite
from meterflow.operators import cleaning, curves, day_figures, pivot, summaries
from meterflow.operators import ingest as ingest_ops
from meterflow.operators.lookup import lookup
from meterflow.sources import sinks, snapshots
from meterflow.sources.tables import stored
from meterflow.streaming.ingest import parsed_and_accepted
from meterflow.schemas import WIDE_MEASURES


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "20 seconds")


def refresh_days(spark: SparkSession, work: str, rows: DataFrame, bins: int) -> tuple[DataFrame, DataFrame]:
    """Store new clean rows and count their days again.

    Returns the figures of all days of the meters in ``rows``, and (meter_id, day) of the new rows.
    """
    clean_path, days_path = f"{work}/clean_log", f"{work}/days"
    snapshots.upsert(spark, clean_path, rows, ["meter_id", "ts"], by="ts", stamp=None)
    changed = lookup(rows.select("meter_id", utc_day("ts").alias("day")).distinct())
    fresh = day_figures.day_figures(_of_days(spark, clean_path, changed))
    touched = changed.select("meter_id").distinct()
    if snapshots.current(spark, days_path) is not None:
        others = snapshots.read(spark, days_path, like=changed).join(touched, "meter_id", "left_semi").join(
            changed, day_figures.KEY, "left_anti")
        fresh = others.unionByName(fresh, allowMissingColumns=True)
    else:
        fresh = fresh.selectExpr("*", "double(null) as lo", "double(null) as hi", "cast(null as map<int,bigint>) as counts")
    fresh = stored(fresh)
    ranges = lookup(day_figures.flow_ranges(fresh))
    old = fresh.drop("lo", "hi", "counts").join(ranges, "meter_id", "left")
    same = fresh.join(ranges, ["meter_id", "lo", "hi"], "left_semi").where("counts is not null").select(*day_figures.KEY, "counts")
    recount = lookup(fresh.where("n_flow > 0").select(*day_figures.KEY).join(same, day_figures.KEY, "left_anti"))
    counted = day_figures.day_bins(_of_days(spark, clean_path, recount), ranges, bins).select(*day_figures.KEY, "counts")
    days = stored(old.join(same.unionByName(counted), day_figures.KEY, "left"))
    snapshots.upsert(spark, days_path, days, day_figures.KEY, stamp=None)
    return days, changed


def _of_days(spark: SparkSession, path: str, days: DataFrame) -> DataFrame:
    """The rows of the table at ``path`` that fall on the (meter_id, day) in ``days``."""
    near = snapshots.read(spark, path, like=days.select(F.col("day").alias("ts")))
    return near.withColumn("day", utc_day("ts")).join(days, ["meter_id", "day"], "left_semi").drop("day")


def start_incremental_refresh(spark: SparkSession, clean_stream: DataFrame, meters: DataFrame, work: str,
                              checkpoint: str, available_now: bool = True,
                              processing_time: str | None = None, bins: int = 100) -> StreamingQuery:
    """Keep stats, histogram and curve tables current from a stream of clean-table inserts.

    Sums and counts are kept per meter and day.  A batch counts only the days that it touches again,
    and a meter's other days if the range of its flow has grown.
    """
    cols = ["meter_id", "ts", "flow_ls_smoothed", "is_outlier"]
    meters = meters.select("meter_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("meter_id is not null and ts is not null").dropDuplicates(["meter_id", "ts"])
        if rows.isEmpty():
            return
        days, changed = refresh_days(spark, work, rows, bins)
        starts = lookup(day_figures.window_starts(days))
        stats = day_figures.meter_stats(days, _of_days(spark, f"{work}/clean_log", starts))
        snapshots.upsert(spark, f"{work}/stats", stats.where("total_measurements > 0"), ["meter_id"])
        binned = summaries.dense_bins(day_figures.flow_ranges(days), day_figures.bin_counts(days), ["meter_id"], bins)
        snapshots.upsert(spark, f"{work}/histogram", summaries.histogram_table(binned),
                         ["meter_id", "window_start", "window_end", "bin_index"])
        curve = curves.rank_days(day_figures.daily_means(days).join(meters, "meter_id", "left_semi"))
        old = sinks.read_current(spark, f"{work}/curve", before=batch_id + 1)
        if old is not None:
            curve = old.join(changed.select("meter_id").distinct(), "meter_id", "left_anti").unionByName(curve)
        sinks.replace(spark, f"{work}/curve", curve, batch_id + 1)

    w = clean_stream.select(*cols).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def start_incremental_clean(spark: SparkSession, readings_stream: DataFrame, clean_path: str, cursor_path: str,
                            work: str, checkpoint: str, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Clean wide readings as they arrive; the clean table equals filtering each whole history.

    The readings seen so far are kept by day, with an index of finite readings per meter and day.  It
    tells which days lie within the windows that a batch changes; only those are read, filtered and
    merged into the clean table, which is divided by ``ts``.  Then the clean job's cursor moves to the
    newest reading time seen.
    """
    cols = ["meter_id", "ts", "instant_flow_rate_2"]
    readings_path, index_path = f"{work}/readings", f"{work}/finite_readings"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.select(*cols).where("meter_id is not null and ts is not null").dropDuplicates(["meter_id", "ts"])
        snapshots.upsert(spark, readings_path, rows, ["meter_id", "ts"], by="ts", stamp=None)
        changed = lookup(rows.select("meter_id", utc_day("ts").alias("day")).distinct())
        stored = snapshots.read(spark, readings_path, like=changed.select(F.col("day").alias("ts")))
        counts = (stored.withColumn("day", utc_day("ts")).join(changed, ["meter_id", "day"], "left_semi")
                  .groupBy("meter_id", "day").agg(F.count_if(is_finite("instant_flow_rate_2")).alias("n_finite")))
        snapshots.upsert(spark, index_path, counts, ["meter_id", "day"], stamp=None)
        index = snapshots.read(spark, index_path, like=changed).join(changed.select("meter_id").distinct(), "meter_id", "left_semi")
        marked = index.join(changed.withColumn("changed", F.lit(True)), ["meter_id", "day"], "left").na.fill(False, ["changed"])
        days = lookup(cleaning.affected_days(marked))
        near = snapshots.read(spark, readings_path, like=days.select(F.col("day").alias("ts")))
        snapshots.upsert(spark, clean_path, cleaning.clean_days(near, days), ["meter_id", "ts"], by="ts")
        _advance_cursor(spark, cursor_path, rows, batch_id)

    w = readings_stream.select(*cols).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def _advance_cursor(spark: SparkSession, path: str, rows: DataFrame, batch_id: int) -> None:
    """Store the newest time cleaned so far; it never moves back."""
    old = sinks.read_current(spark, path, before=batch_id + 1)
    seen = rows.select(F.unix_millis("ts").alias("v"))
    if old is not None:
        seen = seen.unionByName(old.select(F.col("last_timestamp_ms").alias("v")))
    newest = seen.agg(F.coalesce(F.max("v"), F.lit(0)).cast("long").alias("last_timestamp_ms")).select(
        F.lit(pivot.CLEAN_JOB).alias("job_name"), "last_timestamp_ms", F.current_timestamp().alias("updated_at"))
    sinks.replace(spark, path, newest, batch_id + 1)


def start_incremental_pivot(spark: SparkSession, raw_stream: DataFrame, stored_keys: DataFrame, inserted_path: str,
                            work: str, checkpoint: str, available_now: bool = True,
                            processing_time: str | None = None, cursor_ms: int = 0) -> StreamingQuery:
    """Pivot raw rows as they arrive and insert messages whose key the stored table lacks.

    Messages up to ``cursor_ms``, where earlier runs stopped, are left out.

    Rows of one message may arrive in different batches, so a batch re-pivots
    every logged row of the messages it touches; keys of the stored table
    always win and are never written.
    """
    cols = ["meter_id", "parent_timestamp_ms", "measure_name", "raw_data"]
    keys = stored_keys.select("meter_id", "ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch.select(*cols), f"{work}/raw_log", batch_id)
        logged = sinks.read_batches(spark, f"{work}/raw_log").drop("batch_id")
        msgs = batch.select("meter_id", "parent_timestamp_ms").distinct()
        rows = logged.join(msgs, ["meter_id", "parent_timestamp_ms"], "left_semi")
        new = pivot.pivot_measures(rows).join(keys, ["meter_id", "ts"], "left_anti")
        new = new.withColumn("created_at", F.current_timestamp())
        snapshots.upsert(spark, inserted_path, new, ["meter_id", "ts"])

    w = pivot.since_cursor(raw_stream, cursor_ms).select(*cols).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def start_last_seen(spark: SparkSession, clean_stream: DataFrame, table_path: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Latest reading time per meter; Spark's aggregation state keeps one value per meter
    and only changed meters are merged into the table (update mode)."""
    agg = clean_stream.groupBy("meter_id").agg(F.max("ts").alias("last_ts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshots.upsert(spark, table_path, batch, ["meter_id"], stamp=None)

    w = agg.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def start_live_chain(spark: SparkSession, envelopes: DataFrame, work: str, checkpoint: str,
                     min_gap_s: float = ingest_ops.DEFAULT_MIN_GAP_S, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Envelopes to statistics in one query: ingest, pivot, clean, summarise per batch.

    Per batch: append accepted raw rows (and quarantine refused measures);
    re-pivot the touched messages, which may have begun in an earlier batch, into the wide table;
    re-filter the touched meters into the clean table; refresh their stats.
    Each write is keyed or batch-id addressed, and the stream offsets are
    committed only after the handler returns.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _, accepted = parsed_and_accepted(batch, f"{work}/last_accepted", batch_id, min_gap_s)
        raw = ingest_ops.measures(accepted)
        sinks.append_batch(raw, f"{work}/raw", batch_id)
        sinks.append_batch(ingest_ops.measure_rejects(accepted), f"{work}/quarantine", batch_id)
        logged = sinks.read_batches(spark, f"{work}/raw").drop("batch_id")
        msgs = raw.select("meter_id", "parent_timestamp_ms").distinct()
        wide = pivot.pivot_measures(logged.join(msgs, ["meter_id", "parent_timestamp_ms"], "left_semi"))
        snapshots.upsert(spark, f"{work}/wide", wide, ["meter_id", "ts"])
        touched = raw.select("meter_id").distinct()
        history = snapshots.read(spark, f"{work}/wide").join(touched, "meter_id", "left_semi")
        clean = cleaning.clean_measurements(history.select("meter_id", "ts", *WIDE_MEASURES))
        snapshots.upsert(spark, f"{work}/clean", clean, ["meter_id", "ts"])
        clean_hist = snapshots.read(spark, f"{work}/clean").join(touched, "meter_id", "left_semi")
        snapshots.upsert(spark, f"{work}/stats", summaries.meter_stats(clean_hist), ["meter_id"])

    w = envelopes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def stats_columns(df: DataFrame) -> DataFrame:
    return df.select("meter_id", "total_measurements", "first_measurement", "last_measurement",
                     "avg_24h", "avg_7d", "avg_30d", "avg_360d", "avg_all_time")


