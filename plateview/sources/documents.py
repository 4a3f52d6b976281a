"""The stored document collection: inspection rows as a loader inferred their types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateview.operators.cleaning import documents_to_clean_rows
from plateview.schema import DOCUMENT_SCHEMA
from plateview.sources.tables import read_table


def read_documents(spark: SparkSession, source: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Scan the collection with its fixed schema, never an inferred one."""
    return read_table(spark, source, fmt, DOCUMENT_SCHEMA, options)


def read_stored_documents(spark: SparkSession, source: str, fmt: str = "parquet",
                          options=None) -> DataFrame:
    """The collection as cleaned inspection rows, one per document, ``_id`` dropped."""
    return documents_to_clean_rows(read_documents(spark, source, fmt, options))
