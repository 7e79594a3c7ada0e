"""Run the data quality checks against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.quality import anomalies, gaps, integrity, reconciliation
from barlake.sources.inputs import read_bars, read_calendar, read_table, read_tickers


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each star schema constraint."""
    return integrity.build_integrity_report(
        *(read(spark, data_dir) for read in (read_tickers, read_calendar, read_bars))
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's stored price history."""
    return gaps.trading_gaps(read_bars(spark, data_dir))


def ticker_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the watchlist, the ticker dimension and the stored bars."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return reconciliation.reconcile_tickers(
        watchlist, read_tickers(spark, data_dir), read_bars(spark, data_dir)
    )


def provider_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving and restated provider bars that the incremental load would skip."""
    return reconciliation.reconcile_provider(
        read_table(spark, data_dir, "raw_bars"), read_bars(spark, data_dir)
    )


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that pass the constraints but have impossible OHLCV values."""
    return anomalies.implausible_bars(read_bars(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars with an unchanged close."""
    return anomalies.stale_price_runs(read_bars(spark, data_dir))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier returns per symbol, such as those caused by unadjusted splits or mistyped closes."""
    return anomalies.return_outliers(read_bars(spark, data_dir))
