"""How likely a visit is to find a critical violation, from what earlier visits found.

A restaurant's own share of critical visits is drawn towards the share of the
visit's type, as if ``weight`` visits of that kind had been seen before. The
weight is learned: it is the one that would have predicted the visits before the
cutoff best, each from those before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateview.session import broadcast_if_small, join_null_safe, scratch_path

WEIGHTS = [2.0**k for k in range(-1, 13)]


def _risk(weight: float) -> Column:
    return (F.col("found") + weight * F.col("usual")) / (F.col("seen") + weight)


def with_history(visits: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add what was known before each visit: ``seen`` earlier visits and the ``found`` critical ones among them.

    Only visits before the cutoff are ever known. Those of the same day are not.
    """
    day = F.unix_date("inspection_date")
    earlier = Window.partitionBy("camis").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    known = F.col("inspection_date") < F.lit(cutoff)
    count = lambda when: F.coalesce(F.sum(when.cast("long")).over(earlier), F.lit(0))
    return visits.select(
        "camis", "inspection_date", "inspection_type", (F.col("critical_violations") > 0).alias("critical"), known.alias("known"),
    ).withColumns({"seen": count(F.col("known")), "found": count(F.col("known") & F.col("critical"))})


def visit_risk(visits: DataFrame, cutoff: dt.date) -> DataFrame:
    """``(camis, inspection_date, inspection_type, critical, risk)`` for the visits from ``cutoff`` on.

    ``risk`` lies between 0 and 1, ends excluded. Without any earlier visit it is a half.
    """
    path = scratch_path(visits.sparkSession, "visit-history")
    with_history(visits, cutoff).write.parquet(path)
    history = visits.sparkSession.read.parquet(path)
    past = history.where("known")
    total = past.agg(F.count("*").alias("visits"), F.count_if("critical").alias("critical")).first()
    overall = (total["critical"] + 1) / (total["visits"] + 2)
    types = past.groupBy("inspection_type").agg(((F.count_if("critical") + overall) / (F.count("*") + 1)).alias("usual"))
    known = join_null_safe(history, broadcast_if_small(types), ["inspection_type"], "left").withColumn("usual", F.coalesce("usual", F.lit(overall)))
    loss = lambda risk: F.avg(-F.ln(F.when(F.col("critical"), risk).otherwise(1 - risk)))
    losses = known.where("known").agg(*(loss(_risk(w)) for w in WEIGHTS)).first()
    weight = min(zip(losses, WEIGHTS))[1] if total["visits"] else WEIGHTS[0]
    return known.where("not known").select("camis", "inspection_date", "inspection_type", "critical", _risk(weight).alias("risk"))
