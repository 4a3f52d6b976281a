"""The neighbourhood lookup: one JSON object whose keys are codes and values names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_neighborhoods(spark: SparkSession, path: str) -> DataFrame:
    """One row per key of the JSON object: ``code`` and ``name`` exactly as written.

    The whole file is one value (the lookup is a small, bounded dimension), so
    line breaks and key order play no part.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.explode(F.from_json("value", "map<string,string>")).alias("code", "name")
    )

