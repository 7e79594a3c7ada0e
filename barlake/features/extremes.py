"""Features based on a symbol's highs and lows: the trailing 52-week range and maximum drawdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.prices import price_ratio, round_ratio
from barlake.operators.returns import (
    symbol_window,
    cumulative_window,
    filter_positive_close,
)

LOOKBACK_DAYS = 52 * 7 - 1


def year_range(bars: DataFrame) -> DataFrame:
    """Compute the 52-week closing high and low for each bar with a positive close, and flag new highs and lows.

    Spark rescans the whole frame for every row of a sliding maximum. To avoid this, dates are bucketed into blocks
    the length of the lookback period. A bar's lookback is then a prefix of its own block plus a suffix of the
    previous one, and both are running aggregates that cost O(1) per row.
    """
    epoch_day = F.unix_date("date")
    close = F.col("close_price")
    bars_by_block = (
        filter_positive_close(bars)
        .repartition("symbol")
        .withColumn("blocks_ahead", F.explode(F.array(F.lit(0), F.lit(1))))
        .select(
            "symbol",
            "date",
            (F.floor(epoch_day / LOOKBACK_DAYS) + F.col("blocks_ahead")).alias("block"),
            F.pmod(epoch_day, F.lit(LOOKBACK_DAYS)).alias("offset"),
            F.when(F.col("blocks_ahead") == 0, close).alias("close_price"),
            F.when(F.col("blocks_ahead") == 1, close).alias("carried"),
        )
    )
    block_window = Window.partitionBy("symbol", "block")
    suffix_window = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_window = block_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        bars_by_block.withColumns(
            {
                "earlier_bars": F.count("carried").over(suffix_window),
                "earlier_high": F.max("carried").over(suffix_window),
                "earlier_low": F.min("carried").over(suffix_window),
            }
        )
        .filter(close.isNotNull())
        .withColumns(
            {
                "earlier_bars": F.col("earlier_bars")
                + F.count("*").over(prefix_window),
                "earlier_high": F.greatest(
                    "earlier_high", F.max(close).over(prefix_window)
                ),
                "earlier_low": F.least("earlier_low", F.min(close).over(prefix_window)),
            }
        )
        .select(
            "symbol",
            "date",
            "close_price",
            (F.col("earlier_bars") + 1).alias("window_bars"),
            F.greatest(close, "earlier_high").alias("high_52w"),
            F.least(close, "earlier_low").alias("low_52w"),
            F.coalesce(close > F.col("earlier_high"), F.lit(False)).alias(
                "is_new_high"
            ),
            F.coalesce(close < F.col("earlier_low"), F.lit(False)).alias("is_new_low"),
        )
    )


def drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates.

    Ties are broken by the earliest trough. The dates are null for a symbol with no drawdown.
    """
    close, peak = F.col("close_price"), F.col("peak")
    is_new_peak = ~peak.eqNullSafe(F.lag("peak").over(symbol_window()))
    trough_candidate = F.struct(
        (-round_ratio("drawdown")).alias("rank"), "date", "peak", "peak_date"
    )
    has_recovered = (F.col("date") > F.col("worst.date")) & (
        close >= F.col("worst.peak")
    )
    return (
        filter_positive_close(bars)
        .withColumn("peak", F.max(close).over(cumulative_window()))
        .withColumns(
            {
                "drawdown": 1 - price_ratio(close, peak),
                "peak_date": F.when(is_new_peak, F.col("date")),
            }
        )
        .withColumn("peak_date", F.max("peak_date").over(cumulative_window()))
        .withColumn(
            "worst",
            F.min(F.when(close < peak, trough_candidate)).over(
                Window.partitionBy("symbol")
            ),
        )
        .groupBy("symbol")
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            F.first("worst.peak_date").alias("peak_date"),
            F.first("worst.date").alias("trough_date"),
            F.min(F.when(has_recovered, F.col("date"))).alias("recovery_date"),
        )
    )
