"""Ordinal positions inside groups, without putting a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends every row of
a group to one task, so one hot group (a food hall holding a tenth of all
rows) becomes one huge task. ``ordinal_positions`` instead range-partitions
on ``(g, k)``: Spark samples the keys and cuts the sorted key space into
balanced ranges, so a hot group is spread over many consecutive partitions.
Each partition computes running totals for the slice of each group it holds;
a small table of per-(partition, group) totals then gives every slice its
offset. Only that table, with at most one row per partition and group, is
ever grouped by the group key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plateview.session import checkpoint_root, shuffle_partitions

_PID = "_range_part"


def _null_free_keys(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Add, per group column, a null flag and a null-free value.

    Plain equality on these keys equals null-safe equality on the originals, so
    the window and the join on them share one hash partitioning (a null-safe
    condition would hash different expressions and shuffle the rows again).
    """
    keys = []
    for c in cols:
        kind = df.schema[c].dataType
        filler = F.lit("") if isinstance(kind, StringType) else F.lit(0).cast(kind)
        df = df.withColumns({f"_n_{c}": F.col(c).isNull(), f"_v_{c}": F.coalesce(F.col(c), filler)})
        keys += [f"_n_{c}", f"_v_{c}"]
    return df, keys


def ordinal_positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    weight: str | None = None,
    out: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 1 plus the total weight of the rows before this one in its group.

    ``order`` is a list of sort expressions (for example
    ``F.col('d').desc_nulls_last()``) that must order the rows of a group
    totally; fold exact duplicates into ``weight`` first. With weight 1 the
    result is the row number, and over distinct keys it is the dense rank. An
    empty ``group_cols`` numbers the whole frame; null group values form a
    group of their own.

    The range-partitioned rows are written as a reliable checkpoint in the
    session's checkpoint folder, so the partition number each row received is
    fixed data for both later uses and the lineage is cut.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or shuffle_partitions(spark)
    w = F.col(weight) if weight else F.lit(1)
    sort_keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)

    keyed, gkeys = _null_free_keys(df.withColumn("_w", w.cast("long")), group_cols)
    ranged = (
        keyed.repartitionByRange(n, *sort_keys)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    slice_keys = [_PID, *gkeys]
    local = Window.partitionBy(*slice_keys).orderBy(*order)
    with_local = ranged.withColumn(
        "_before",
        F.coalesce(
            F.sum("_w").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )

    totals = ranged.groupBy(*slice_keys).agg(F.sum("_w").alias("_slice_total"))
    across = Window.partitionBy(*gkeys).orderBy(_PID) if gkeys else Window.orderBy(_PID)
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_slice_total").over(across.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_slice_total")

    joined = with_local.join(offsets, slice_keys, "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_before") + 1).alias(out))
