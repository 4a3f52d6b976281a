"""Range-partitioned ordinal positions agree with a plain window, hot groups included."""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from plateview.operators.ranking import ordinal_positions


def test_positions_match_row_number_with_a_hot_group(spark):
    # Group 0 holds half of the rows; a null group is present too.
    rows = spark.range(20000).select(
        F.when(F.col("id") % 2 == 0, F.lit(0))
        .when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.col("id") % 13).cast("long").alias("g"),
        (F.col("id") * 7919 % 20011).alias("k"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 31).alias("k2"),
    ).dropDuplicates(["g", "k", "k2"])
    order = [F.col("k2").desc_nulls_last(), F.col("k").asc()]
    got = ordinal_positions(rows, ["g"], order, num_partitions=16)
    w = Window.partitionBy("g").orderBy(*order)
    want = rows.withColumn("pos", F.row_number().over(w))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert got.where(F.col("g").isNull()).count() > 0


def test_weights_give_start_positions_and_no_group_numbers_everything(spark):
    rows = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, 5)], "k int, n int")
    got = ordinal_positions(rows, [], [F.col("k").desc()], weight="n", num_partitions=3)
    assert {r["k"]: r["pos"] for r in got.collect()} == {4: 1, 3: 6, 2: 8, 1: 9}
