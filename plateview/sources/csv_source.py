"""The public CSV export of inspection rows: Latin-1 text with a header row."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateview.functions.text import ascii_digits_to_long, decimal_to_double
from plateview.schema import CSV_HEADER_TO_COLUMN, RAW_COLUMNS

CSV_ENCODING = "ISO-8859-1"

CSV_OPTIONS = {
    "header": "true",
    "encoding": CSV_ENCODING,
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
}


def read_inspections_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Rows of a Latin-1 inspection CSV, bound to our column names by header name.

    Quoted fields keep commas and doubled quotes; an empty field is null.
    Columns the file lacks are null and extra columns are ignored. ``camis``
    becomes a bigint when it is ASCII digits and the coordinates doubles when
    they are decimal numbers; every other field stays text exactly as written.

    Quoted commas and doubled quotes need nothing more. ``multi_line`` also
    lets a quoted field span lines, at the price of reading each file as a
    single split; leave it off for exports with one record per line, so large
    files are read in parallel. Files of a folder may order their columns
    differently: each header is looked at, and files with the same one are read
    together.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    raw = reader.csv(path)
    if len(raw.inputFiles()) < 2:
        return _bind_columns(raw)
    layouts = _first_lines(spark, path).groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    return reduce(DataFrame.unionByName, [_bind_columns(reader.csv([unquote(f) for f in r["files"]])) for r in layouts])


def _first_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, header)``: the first line of every file, found in one pass however many files there are."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # One task reads the lines of a file's first block, in order.
    numbered = lines.where("file_block_start = 0").withColumn("number", F.monotonically_increasing_id())
    return numbered.groupBy(F.col("file_path").alias("file")).agg(F.min_by("value", "number").alias("header"))


def _bind_columns(raw: DataFrame) -> DataFrame:
    """Our typed columns from the columns of one header."""
    present = set(raw.columns)
    by_name = {}
    for header, ours in CSV_HEADER_TO_COLUMN.items():
        by_name[ours] = F.col(f"`{header}`") if header in present else F.lit(None).cast("string")
    typed = dict(by_name)
    typed["camis"] = ascii_digits_to_long(by_name["camis"])
    typed["latitude"] = decimal_to_double(by_name["latitude"])
    typed["longitude"] = decimal_to_double(by_name["longitude"])
    return raw.select(*[typed[c].alias(c) for c in RAW_COLUMNS])

