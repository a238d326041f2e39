"""Stored Parquet tables of the quote feed.

``read_table(spark, folder, name)`` reads ``<folder>/<name>.parquet``.
The scan is lazy: projections and filters written later reach the Parquet
reader as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.session import prepare


def table_path(folder: str, name: str) -> str:
    """Location of the stored table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder`` (lazy; projections and filters reach the scan)."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def one_row(spark: SparkSession, values: tuple, schema: str) -> DataFrame:
    """A table of one row, made by one task without a Python worker."""
    fields = T.StructType.fromDDL(schema)
    return spark.range(0, 1, 1, 1).select(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, fields, strict=True)))


def daily_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quote rows: Date, Cryptomonnaie, PrixOuverture, PrixCloture, Volume."""
    return read_table(spark, folder, "daily_quotes")


def quote_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Quote-topic records: offset, partition, topic, timestamp, key, value."""
    return read_table(spark, folder, "quote_ticks")


def scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Raw scoring request bodies: request_id, received_at, body."""
    return read_table(spark, folder, "scoring_requests")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """A landing tree as rows: path, modified, content."""
    return read_table(spark, folder, "landing_files")


def file_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Quote rows of files landing in a watched folder: drop_file, landed_at, quote columns."""
    return read_table(spark, folder, "file_drops")
