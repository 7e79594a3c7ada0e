"""Market-wide metrics: top movers, breadth, sector indices and momentum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import month_index, month_start
from barlake.functions.prices import price_ratio, round_ratio
from barlake.operators.calendar import cumulative_calendar_window
from barlake.operators.ordered import with_position
from barlake.operators.returns import filter_positive_close, compute_returns

INDEX_BASE = 100


def daily_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` gainers and losers. Spark applies the limit within each task before the shuffle."""
    rank_window = Window.partitionBy("date", "side").orderBy(F.desc("size"), "symbol")
    return (
        compute_returns(bars)
        .filter(F.col("close_price") != F.col("previous_close"))
        .withColumn("side", F.when(F.col("daily_return") > 0, "gain").otherwise("loss"))
        .withColumn("size", round_ratio(F.abs("daily_return")))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select("date", "side", "position", "symbol", "close_price", "daily_return")
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancing and declining symbols per day and compute the cumulative advance-decline line."""
    close = F.col("close_price")
    previous_close = F.col("previous_close")
    daily_breadth = (
        compute_returns(bars)
        .groupBy("date")
        .agg(
            F.count_if(close > previous_close).alias("advancers"),
            F.count_if(close < previous_close).alias("decliners"),
            F.count_if(close == previous_close).alias("unchanged"),
            F.sum(F.when(close > previous_close, F.col("volume")).otherwise(0)).alias(
                "up_volume"
            ),
            F.sum(F.when(close < previous_close, F.col("volume")).otherwise(0)).alias(
                "down_volume"
            ),
        )
    )
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        cumulative_calendar_window("date")
    )
    return daily_breadth.withColumn("advance_decline_line", advance_decline_line)


def sector_index(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute an equal-weighted price index per sector, compounded daily."""
    sectors = tickers.select("symbol", "sector").dropna()
    daily_growth = (
        compute_returns(bars)
        .join(sectors, "symbol")
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("member_count"),
            (1 + F.avg("daily_return")).alias("growth"),
        )
    )
    cumulative_growth = F.product("growth").over(
        Window.partitionBy("sector").orderBy("date")
    )
    return daily_growth.withColumn("index_level", INDEX_BASE * cumulative_growth)


def momentum_ranks(bars: DataFrame, lookback_months: int = 3) -> DataFrame:
    """Rank symbols each month by their return over `lookback_months`, and include the next month's return."""
    monthly_closes = (
        filter_positive_close(bars)
        .groupBy("symbol", month_start("date").alias("month_start"))
        .agg(F.max_by("close_price", "date").alias("close"))
    )

    def close_at(offset: int) -> Column:
        offset_window = (
            Window.partitionBy("symbol").orderBy("month").rangeBetween(offset, offset)
        )
        return F.max("close").over(offset_window)

    monthly_momentum = (
        monthly_closes.withColumn("month", month_index("month_start"))
        .select(
            "symbol",
            "month_start",
            (price_ratio(F.col("close"), close_at(-lookback_months)) - 1).alias(
                "momentum"
            ),
            (price_ratio(close_at(1), F.col("close")) - 1).alias("next_return"),
        )
        .filter(F.isnotnull("momentum"))
        .withColumn("strength", round_ratio("momentum"))
    )
    decile = F.expr("1 + (10 * (position - 1)) div group_size").cast("int")
    return with_position(
        monthly_momentum, ["month_start"], [F.desc("strength"), "symbol"]
    ).select(
        "symbol",
        "month_start",
        "momentum",
        "position",
        decile.alias("decile"),
        "next_return",
    )
