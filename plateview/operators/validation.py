"""Load checks: per raw column, how many values are missing, tokens or unreadable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateview.functions.dates import parse_day_first
from plateview.functions.text import (
    MISSING_TOKENS,
    ascii_digits_to_long,
    decimal_to_double,
    digits_to_int,
    is_missing_token,
    strip_point_zero,
)
from plateview.schema import RAW_COLUMNS

# How cleaning reads each column that has a typed form; a present, non-token
# value it turns into null is unreadable. Columns not listed are only normalised.
_READERS = {
    "camis": ascii_digits_to_long,
    "inspection_date": parse_day_first,
    "grade_date": parse_day_first,
    "score": lambda c: digits_to_int(strip_point_zero(c)),
    "latitude": decimal_to_double,
    "longitude": decimal_to_double,
}


def validate_inspections(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """One row per raw column: row_count, raw_nulls, tokens, unreadable and kept.

    All counts come from a single aggregation pass over the table, combined
    map-side, and are then unpivoted into rows.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(RAW_COLUMNS):
        v = F.col(c)
        token = v.isNotNull() & is_missing_token(v, tokens)
        aggs.append(F.count_if(v.isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(token).alias(f"t{i}"))
        reader = _READERS.get(c)
        bad = (v.isNotNull() & ~token & reader(v).isNull()) if reader else F.lit(False)
        aggs.append(F.count_if(bad).alias(f"u{i}"))
    totals = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("raw_nulls"),
            F.col(f"t{i}").alias("tokens"),
            F.col(f"u{i}").alias("unreadable"),
        )
        for i, c in enumerate(RAW_COLUMNS)
    ])).alias("r")
    long = totals.select("row_count", rows)
    return long.select(
        "r.column_name",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("r.raw_nulls").cast("long").alias("raw_nulls"),
        F.col("r.tokens").cast("long").alias("tokens"),
        F.col("r.unreadable").cast("long").alias("unreadable"),
        (F.col("row_count") - F.col("r.raw_nulls") - F.col("r.tokens") - F.col("r.unreadable"))
        .cast("long").alias("kept"),
    )
