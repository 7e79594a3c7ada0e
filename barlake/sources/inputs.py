"""Readers for a data directory, where each input table is a file or directory named `<name>.parquet` or `<name>`.

A warehouse with no active writer is therefore also a valid data directory, containing tickers, calendar and bars.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.functions.prices import volatility
from barlake.operators.calendar import build_calendar
from barlake.sources.folders import Folders
from barlake.sources.table import by_year

INPUT_SCHEMAS = {
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "dim_tickers": schemas.TICKERS_SCHEMA,
    "fact_ohlcv": schemas.EXPORTED_BARS_SCHEMA,
    "raw_bars": schemas.RAW_BARS_SCHEMA,
    "provider_files": schemas.PROVIDER_FILES_SCHEMA,
    "bar_corrections": schemas.CORRECTIONS_SCHEMA,
    "agent_requests": schemas.AGENT_REQUESTS_SCHEMA,
    "price_lookups": schemas.PRICE_LOOKUPS_SCHEMA,
    "model_versions": schemas.MODEL_VERSIONS_SCHEMA,
    "forecasts": schemas.FORECASTS_SCHEMA,
    "forecast_feedback": schemas.FEEDBACK_SCHEMA,
}


def table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Resolve a table's path under `data_dir`. The table does not have to exist."""
    parquet_path = f"{data_dir}/{table_name}.parquet"
    return (
        parquet_path
        if Folders(spark, parquet_path).exists(parquet_path)
        else f"{data_dir}/{table_name}"
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = INPUT_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(spark, data_dir, table_name))
        .select(schema.names)
    )


def read_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported ticker dimension."""
    return read_table(spark, data_dir, "dim_tickers")


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calendar dimension. Exports usually omit it, so fall back to the warehouse's seed calendar."""
    path = table_path(spark, data_dir, "dimtime")
    table_exists = Folders(spark, path).exists(path)
    return (
        spark.read.schema(schemas.CALENDAR_SCHEMA).parquet(path)
        if table_exists
        else build_calendar(spark)
    )


def read_bars(
    spark: SparkSession, data_dir: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Read the fact table and derive the volatility column, which exports omit.

    `days` is an optional inclusive date range. If the table is partitioned by year, other years are pruned.
    """
    bars_df = spark.read.schema(schemas.EXPORTED_BARS_SCHEMA).parquet(
        table_path(spark, data_dir, "fact_ohlcv")
    )
    if days:
        partitioning = by_year("date")
        bars_df = bars_df.filter(
            partitioning.spans(*days)
            if partitioning.column in bars_df.columns
            else bars_df["date"].between(*days)
        )
    return bars_df.select(schemas.EXPORTED_BARS_SCHEMA.names).withColumn(
        "volatility", volatility()
    )
