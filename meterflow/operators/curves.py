"""Flow-duration curves: daily means ranked per meter, Q80 and chart points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.summaries import daily_mean

CURVE_POINT_CAP = 20_000
CURVE_FLOOR = -50.0


def rank_days(daily: DataFrame) -> DataFrame:
    """Rank each meter's days by mean descending (ties: earlier day first).

    m = 1..n, p_exceed = m / (n + 1) * 100.  The window holds one meter's
    days, which the calendar bounds (a few hundred rows per meter).
    """
    w = Window.partitionBy("meter_id").orderBy(F.col("flow_avg_day").desc(), F.col("day").asc())
    n = F.count(F.lit(1)).over(Window.partitionBy("meter_id"))
    return (daily.withColumn("m", F.row_number().over(w).cast("long"))
                 .withColumn("n", n.cast("long"))
                 .withColumn("p_exceed", F.col("m") / (F.col("n") + 1) * 100))


def duration_curve(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Daily duration curve of every registered meter (rows of unknown meters are left out)."""
    registered = clean.join(meters.select("meter_id"), "meter_id", "left_semi")
    return rank_days(daily_mean(registered)).select("meter_id", "day", "flow_avg_day", "m", "n", "p_exceed")


def flow_at_exceedance(curve: DataFrame, percent: float = 80.0, value: str = "flow_avg_day",
                       with_days: bool = False) -> DataFrame:
    """Linear interpolation of each curve at ``percent`` exceedance (Q80 by default).

    A point exactly at ``percent`` is returned as is; otherwise the two points
    around it are interpolated; outside the curve the result is NULL.  One
    grouped aggregation: the bracketing points are the max/min structs below
    and above the target.  ``with_days`` adds ``n_days`` from the same pass.
    """
    p, y, target = F.col("p_exceed"), F.col(value), F.lit(float(percent))
    agg = curve.groupBy("meter_id").agg(
        F.max(F.when(p == target, F.struct(p.alias("p"), y.alias("y")))).alias("_hit"),
        F.max(F.when(p < target, F.struct(p.alias("p"), y.alias("y")))).alias("_a"),
        F.min(F.when(p > target, F.struct(p.alias("p"), y.alias("y")))).alias("_b"),
        F.max("n").alias("n_days"),
    )
    a, b = F.col("_a"), F.col("_b")
    interp = a["y"] + (target - a["p"]) / (b["p"] - a["p"]) * (b["y"] - a["y"])
    q = (F.when(F.col("_hit").isNotNull(), F.col("_hit")["y"])
          .when(a.isNotNull() & b.isNotNull(), interp))
    return agg.select("meter_id", *(["n_days"] if with_days else []), q.alias("q80"))


def curve_points(curve: DataFrame, cap: int = CURVE_POINT_CAP) -> DataFrame:
    """Curve ordered by exceedance, thinned to every floor(n / cap)-th point when n > cap.

    p_exceed grows with the rank m, so a point's position is m - 1 and no
    extra sort or window is needed.
    """
    pos = F.col("m") - 1
    step = F.when(F.col("n") > cap, F.floor(F.col("n") / cap)).otherwise(F.lit(1))
    return (curve.where(F.pmod(pos, step) == 0)
                 .select("meter_id", (pos / step).cast("int").alias("seq"), "p_exceed", "flow_avg_day"))


def curve_floor(curve: DataFrame, floor: float = CURVE_FLOOR) -> DataFrame:
    """Drop missing points and points below the plausibility floor (the floor itself is kept)."""
    return (curve.where(F.col("flow_avg_day").isNotNull() & (F.col("flow_avg_day") >= F.lit(floor)))
                 .select("meter_id", "day", "flow_avg_day", "p_exceed"))
