"""What happened from one inspection day to the next: visits, violations found again, and periods of a grade.

All of these first reduce the feed to one row per restaurant and day (or visit),
by aggregates that combine before the shuffle and ignore copies. What follows
compares the days of a restaurant, of which there are no more than the calendar
has, however many rows it has.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateview.operators.profiles import history_entry
from plateview.session import broadcast_if_small, scratch_path

# The date of restaurants that have not been inspected yet.
NOT_INSPECTED = dt.date(1900, 1, 1)


def inspected_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows that belong to an inspection of a known restaurant on a known day."""
    return clean.where(F.col("camis").isNotNull() & (F.col("inspection_date") != F.lit(NOT_INSPECTED)))


def first_known(field: str) -> Column:
    """The first value of a field in list order that is not null, as an aggregate."""
    return F.max(F.when(F.col(field).isNotNull(), history_entry()))[field].alias(field)


def inspection_visits(clean: DataFrame) -> DataFrame:
    """One row per restaurant, day and inspection type (a null type is one too).

    ``action``, ``score`` and ``grade`` are each the first known value in list
    order. ``violations`` counts different codes, ``critical_violations`` those
    that at least one row marks as critical.
    """
    codes = lambda when: F.size(F.collect_set(F.when(when, F.col("violation_code")))).cast("long")
    return inspected_rows(clean).groupBy("camis", "inspection_date", "inspection_type").agg(
        first_known("action"), first_known("score"), first_known("grade"),
        codes(F.lit(True)).alias("violations"), codes(F.col("critical_flag") == "Critical").alias("critical_violations"),
    )


def repeat_violations(clean: DataFrame) -> DataFrame:
    """Violations cited on an inspection day and on the restaurant's inspection day just before.

    One row per restaurant and code: on how many days it repeats, the last of
    them, and whether that is the restaurant's latest inspection day.
    """
    days = inspected_rows(clean).groupBy("camis", "inspection_date").agg(F.collect_set("violation_code").alias("codes"))
    order = Window.partitionBy("camis").orderBy("inspection_date")
    again = days.select(
        "camis", "inspection_date", F.lead("inspection_date").over(order).isNull().alias("latest"),
        F.array_intersect("codes", F.lag("codes").over(order)).alias("codes"),
    )
    return again.select("camis", "inspection_date", "latest", F.explode("codes").alias("violation_code")).groupBy("camis", "violation_code").agg(
        F.count("*").alias("repeats"), F.max("inspection_date").alias("last_repeat"), F.bool_or("latest").alias("still_found"),
    )


def grade_periods(clean: DataFrame) -> DataFrame:
    """The periods over which each restaurant held a grade: from a day that gave it to the next that gave another.

    ``valid_to`` is the first day on which the grade no longer holds, null for the
    current one. A day's grade is the first in list order.
    """
    graded = inspected_rows(clean).where(F.col("grade").isNotNull() & (F.col("inspection_date") > F.lit(NOT_INSPECTED)))
    days = graded.groupBy("camis", "inspection_date").agg(first_known("grade"))
    order = Window.partitionBy("camis").orderBy("inspection_date")
    begins = days.withColumn("before", F.lag("grade").over(order)).where(~F.col("grade").eqNullSafe(F.col("before")))
    return begins.select(
        "camis", F.col("inspection_date").alias("valid_from"), F.lead("inspection_date").over(order).alias("valid_to"), "grade",
    )


def violations_together(clean: DataFrame, min_share: float) -> DataFrame:
    """``(codes, visits, share, lift)`` for every set of codes that at least ``min_share`` of the visits cited in full.

    Only visits with a code count. ``lift`` compares the share with the one that
    codes cited independently of each other would have.
    """
    spark = clean.sparkSession
    folder = scratch_path(spark, "violation-sets")
    keys = ["camis", "inspection_date", "inspection_type"]
    cited = inspected_rows(clean).where(F.col("violation_code").isNotNull()).groupBy(*keys).agg(F.collect_set("violation_code").alias("codes"))
    cited.select("codes").write.parquet(f"{folder}/visits")
    cited = spark.read.parquet(f"{folder}/visits")
    total = max(cited.count(), 1)
    # Half a visit less than the fewest that are enough, so that rounding can't move the limit.
    fewest = max(math.ceil(Fraction(str(min_share)) * total), 1)
    model = FPGrowth(itemsCol="codes", minSupport=(fewest - 0.5) / total).fit(cited)
    sets = model.freqItemsets.select(F.array_sort("items").alias("codes"), F.col("freq").alias("visits"))
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets").withColumn("share", F.col("visits") / total)
    alone = sets.where(F.size("codes") == 1).select(F.col("codes")[0].alias("code"), F.col("share").alias("alone"))
    members = sets.select("*", F.explode("codes").alias("code")).join(broadcast_if_small(alone), "code")
    return members.groupBy("codes", "visits", "share").agg((F.col("share") / F.product("alone")).alias("lift"))
