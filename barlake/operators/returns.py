"""Bar-to-bar returns, the input to most features and statistics.

A symbol has at most one bar per day, so the size of a per-symbol window is bounded by the number of calendar days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.functions.prices import price_ratio
from barlake.operators.coverage import bars_in_effect

# Log returns are clipped to this magnitude for models, so that stock splits and mistyped closes don't dominate a fit.
RETURN_CLIP_LIMIT = 0.1


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a per-symbol window over all rows up to and including the current row."""
    return symbol_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_window(window_size: int) -> WindowSpec:
    """Return a per-symbol window over the last `window_size` rows, including the current row."""
    return symbol_window().rowsBetween(1 - window_size, Window.currentRow)


def moving_average(column: str, window_size: int) -> Column:
    """Return the mean of a symbol's last `window_size` values, valid only once the window is full.

    Spark computes `sum` over a sliding window much faster than `avg`.
    """
    return F.sum(column).over(trailing_window(window_size)) / window_size


def filter_positive_close(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close. The warehouse allows others, but they can't be used in price ratios."""
    return bars.filter(F.col("close_price") > 0)


def with_returns(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close and add `previous_close`, `daily_return` and `log_return`.

    All three are null on a symbol's first bar.
    """
    ratio = price_ratio(F.col("close_price"), F.col("previous_close"))
    return (
        filter_positive_close(bars)
        .withColumn("previous_close", F.lag("close_price").over(symbol_window()))
        .withColumns({"daily_return": ratio - 1, "log_return": F.log(ratio)})
    )


def compute_returns(bars: DataFrame) -> DataFrame:
    """Apply `with_returns` and drop the bars that have no previous close."""
    return with_returns(bars).filter(F.isnotnull("previous_close"))


def compute_returns_for_year(bars: DataFrame, year: int) -> DataFrame:
    """Compute the returns dated in `year` without shuffling the full bar history."""
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    return compute_returns(
        bars_in_effect(filter_positive_close(bars), start_date, end_date)
    )
