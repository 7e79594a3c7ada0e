"""Resampling of the provider's intraday (minute or hourly) bars into longer candles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.logic import all_of
from barlake.functions.prices import is_finite
from barlake.operators.dedupe import deduplicate_by_max
from barlake.schemas import RAW_PRICE_COLUMNS

# Deduplication keeps the most recently landed version of a bar; the other columns are tie-breakers.
VERSION_ORDER = ["landed_at", "volume", "close", "high", "low", "open"]


def short_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the intraday bars (`datetime` set, `date` null) that have finite prices and non-negative volume."""
    is_intraday = F.isnull("date") & F.isnotnull("datetime")
    is_valid = all_of(is_finite(price_col) for price_col in RAW_PRICE_COLUMNS) & (
        F.col("volume") >= 0
    )
    return raw_bars.filter(is_intraday & is_valid).select(
        "symbol", "datetime", *RAW_PRICE_COLUMNS, "volume", "landed_at"
    )


def aggregate_candles(bars: DataFrame, period: Column) -> DataFrame:
    """Aggregate the latest version of each intraday bar into one OHLCV candle per symbol and `period`."""
    return (
        deduplicate_by_max(bars, ["symbol", "datetime"], VERSION_ORDER)
        .groupBy("symbol", period)
        .agg(
            F.min_by("open", "datetime").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "datetime").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )
