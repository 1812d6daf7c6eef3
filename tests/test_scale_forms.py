"""Forms chosen for scale give the same answers as the plain forms."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from meterflow.operators import sequence
from meterflow.sources.tables import read_table


def test_day_stitched_numbering_equals_row_number(spark, sf01):
    clean = read_table(spark, sf01, "clean_readings", ["meter_id", "ts"])
    got = sequence.number_rows(clean, "meter_id", "ts", pos="pos")
    want = clean.withColumn("pos", F.row_number().over(Window.partitionBy("meter_id").orderBy("ts")) - 1)
    assert got.select("meter_id", "ts", "pos").exceptAll(want).count() == 0


def test_day_stitched_neighbours_equal_lead(spark, sf01):
    clean = read_table(spark, sf01, "clean_readings", ["meter_id", "ts"])
    got = sequence.with_neighbours(clean, "meter_id", "ts", prev="p", nxt="n")
    w = Window.partitionBy("meter_id").orderBy("ts")
    want = clean.withColumn("p", F.lag("ts").over(w)).withColumn("n", F.lead("ts").over(w))
    assert got.select("meter_id", "ts", "p", "n").exceptAll(want).count() == 0
