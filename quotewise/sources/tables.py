"""Scans of the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotewise.sources import schemas


def scan_table(
    spark: SparkSession,
    source: str,
    schema: StructType | None = None,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Load a stored table from ``source`` in any Spark format.

    The schema is declared, not inferred, unless the caller passes ``None``
    for a format that can infer one. Options go to the reader unchanged, so
    a connector-backed store works the same way as files.
    """
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``data_dir`` with its schema."""
    return scan_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assets")


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")


def read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings")


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def read_asset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_pages")


def read_market_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_pages")
