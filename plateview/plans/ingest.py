"""Loading the public CSV export into the stored inspection table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateview.sources.csv_source import read_inspections_csv
from plateview.sources.tables import preview_rows, read_table, replace_table


def ingest_inspections(spark: SparkSession, csv_path: str, target: str, fmt: str = "parquet",
                       options=None, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Replace the stored table at ``target`` with every row of the CSV at ``csv_path``.

    Returns ``(loaded, preview)``: one row ``loaded_rows`` counted on read-back
    of the stored table, and five stored records in a fixed order as a load
    check. Running it twice leaves the same table and count.
    """
    rows = read_inspections_csv(spark, csv_path, multi_line=multi_line)
    replace_table(rows, target, fmt, options)
    stored = read_table(spark, target, fmt, rows.schema, options)
    loaded = stored.agg(F.count(F.lit(1)).cast("long").alias("loaded_rows"))
    return loaded, preview_rows(stored)
