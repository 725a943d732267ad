"""Global positions equal a plain row number, also when the rows fill many partitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from dinerlake.operators.shaping import global_position


def test_positions_of_many_rows(spark):
    rows = spark.range(0, 200_000, 1, 7).select("id", F.pmod(F.xxhash64("id"), F.lit(5_000)).alias("k"))
    order = [F.col("k").desc(), F.col("id").asc()]
    placed = global_position(rows, order, ["k", "id"], ["id"], partitions=9)
    wrong = placed.withColumn("n", F.row_number().over(Window.orderBy(*order))).where("n <> position")
    assert placed.count() == 200_000 and wrong.isEmpty()
