"""Per-meter sequence numbering and neighbour lookup that stay balanced under skew.

A window partitioned by meter alone puts a meter's whole history into one
task.  These helpers partition by (meter, calendar day) instead and stitch
days together through a small per-(meter, day) summary, so no task holds
more than one meter-day of rows.  A meter reports at most once per 5 s after
throttling, which bounds a meter-day at 17,280 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(order: str) -> Column:
    return F.to_date(F.col(order))


def number_rows(df: DataFrame, key: str, order: str, counted: str | None = None,
                pos: str = "_pos", total: str | None = None, order_tie: str | None = None) -> DataFrame:
    """Add ``pos``: 0-based rank of each row within its ``key`` by ``order``.

    With ``counted`` (a non-negative integer weight column, usually 0/1) the
    position is the sum of the weights of the rows before; an uncounted row
    thus gets the position of the next counted row.  ``order`` must be unique
    within a key, or made unique by ``order_tie``.
    With ``total`` the number of counted rows of the key is added too.
    """
    flag = F.col(counted) if counted else F.lit(1)
    d = df.withColumn("_seq_day", _day(order)).withColumn("_seq_flag", flag.cast("long"))
    sort = [order, order_tie] if order_tie else [order]
    in_day = Window.partitionBy(key, "_seq_day").orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_seq_before", F.coalesce(F.sum("_seq_flag").over(in_day), F.lit(0)))
    per_day = d.groupBy(key, "_seq_day").agg(F.sum("_seq_flag").alias("_seq_cnt"))
    prior = Window.partitionBy(key).orderBy("_seq_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_seq_off", F.coalesce(F.sum("_seq_cnt").over(prior), F.lit(0)))
    keep = [key, "_seq_day", "_seq_off"]
    if total:
        per_day = per_day.withColumn(total, F.sum("_seq_cnt").over(Window.partitionBy(key)))
        keep.append(total)
    out = d.join(per_day.select(*keep), [key, "_seq_day"])
    return (out.withColumn(pos, F.col("_seq_off") + F.col("_seq_before"))
               .drop("_seq_day", "_seq_flag", "_seq_before", "_seq_off"))


def with_neighbours(df: DataFrame, key: str, order: str | list[str], value: str | None = None,
                    prev: str | None = "_prev", nxt: str | None = "_next") -> DataFrame:
    """Add the ``value`` of the previous and/or next row within each ``key``.

    ``order`` is one column or a list (the first must be a timestamp and
    picks the day); ``value`` defaults to the first order column.  Inside a
    day a (meter, day) window gives lag/lead; the first and last row of a day
    take the neighbour from the closest non-empty day of a per-day summary.
    """
    order = [order] if isinstance(order, str) else list(order)
    value = value or order[0]
    d = df.withColumn("_nb_day", _day(order[0]))
    w = Window.partitionBy(key, "_nb_day").orderBy(*order)
    if prev:
        d = d.withColumn(prev, F.lag(value).over(w))
    if nxt:
        d = d.withColumn(nxt, F.lead(value).over(w))
    row = F.struct(*[F.col(c) for c in order], F.col(value).alias("_nb_v"))
    bounds = (d.groupBy(key, "_nb_day")
               .agg(F.min(row)["_nb_v"].alias("_nb_first"), F.max(row)["_nb_v"].alias("_nb_last")))
    days = Window.partitionBy(key).orderBy("_nb_day")
    cols = [key, "_nb_day"]
    if prev:
        bounds = bounds.withColumn("_nb_prev_last", F.lag("_nb_last").over(days))
        cols.append("_nb_prev_last")
    if nxt:
        bounds = bounds.withColumn("_nb_next_first", F.lead("_nb_first").over(days))
        cols.append("_nb_next_first")
    d = d.join(bounds.select(*cols), [key, "_nb_day"])
    if prev:
        d = d.withColumn(prev, F.coalesce(F.col(prev), F.col("_nb_prev_last"))).drop("_nb_prev_last")
    if nxt:
        d = d.withColumn(nxt, F.coalesce(F.col(nxt), F.col("_nb_next_first"))).drop("_nb_next_first")
    return d.drop("_nb_day")
