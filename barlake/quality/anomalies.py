"""Anomaly detection for stored bars that pass all constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.returns import symbol_window, cumulative_window, compute_returns
from barlake.operators.validation import violated_rules
from barlake.schemas import BAR_PRICE_COLUMNS

# Symbols with a median absolute deviation below this vary too little for outlier scoring.
MIN_DEVIATION = 1e-9


def implausible_bars(bars: DataFrame) -> DataFrame:
    """Find bars with impossible OHLCV values, returning one row per bar and `issue`."""
    high = F.col("high_price")
    low = F.col("low_price")
    rules = {
        "HIGH_BELOW_LOW": high < low,
        "OPEN_OUTSIDE_RANGE": (high >= low) & ~F.col("open_price").between(low, high),
        "CLOSE_OUTSIDE_RANGE": (high >= low) & ~F.col("close_price").between(low, high),
        "PRICE_NOT_POSITIVE": F.least(*BAR_PRICE_COLUMNS) <= 0,
        "MOVE_WITHOUT_VOLUME": (F.col("volume") == 0) & (high != low),
    }
    return (
        bars.withColumn("issues", violated_rules(rules))
        .filter(F.col("issues") != "")
        .select(
            "symbol",
            "date",
            F.explode(F.split("issues", ",")).alias("issue"),
            "close_price",
            "volume",
        )
    )


def stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` consecutive bars with the same close, as in a trading halt or stale feed."""
    close_changed = F.col("close_price") != F.lag("close_price").over(symbol_window())
    return (
        bars.withColumns(
            {
                "has_moved": close_changed,
                "is_latest": F.lead("date").over(symbol_window()).isNull(),
            }
        )
        .withColumn("run", F.count_if("has_moved").over(cumulative_window()))
        .groupBy("symbol", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("bar_count"),
            F.min("close_price").alias("close_price"),
            F.sum("volume").alias("total_volume"),
            F.bool_or("is_latest").alias("is_ongoing"),
        )
        .filter(F.col("bar_count") >= min_bars)
        .drop("run")
    )


def return_outliers(
    bars: DataFrame, threshold: float = 10.0, min_returns: int = 30
) -> DataFrame:
    """Find log returns more than `threshold` median absolute deviations from their symbol's median.

    Medians are used because, unlike means, they are robust to the splits and data entry errors being detected.
    """
    by_symbol = Window.partitionBy("symbol")
    return (
        compute_returns(bars)
        .withColumns(
            {
                "excess": F.col("log_return") - F.median("log_return").over(by_symbol),
                "return_count": F.count("*").over(by_symbol),
            }
        )
        .filter(F.col("return_count") >= min_returns)
        .withColumn("deviation", F.median(F.abs("excess")).over(by_symbol))
        .withColumn("score", F.try_divide("excess", "deviation"))
        .filter((F.col("deviation") >= MIN_DEVIATION) & (F.abs("score") > threshold))
        .select(
            "symbol", "date", "previous_close", "close_price", "log_return", "score"
        )
    )
