"""Bar aggregations by calendar period and by star schema dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import is_month_end
from barlake.operators.coverage import symbol_coverage
from barlake.operators.ordered import exact_median, with_position
from barlake.operators.returns import symbol_window
from barlake.schemas import FIRST_DAY, LAST_SEEDED_DAY

PERIODS = ["week", "month", "quarter", "year"]


def coverage_report(bars: DataFrame) -> DataFrame:
    """Return each symbol's bar count and date range, with its `position` when sorted by symbol."""
    return with_position(symbol_coverage(bars), [], ["symbol"]).drop("group_size")


def period_bars(bars: DataFrame) -> DataFrame:
    """Resample daily bars to weekly, monthly, quarterly and yearly bars in one pass. Weeks start on Monday."""
    periods = [
        F.struct(
            F.lit(name).alias("period"), F.trunc("date", name).alias("period_start")
        )
        for name in PERIODS
    ]
    return (
        # Repartition by symbol before exploding so that the aggregation does not shuffle four copies of each bar.
        bars.repartition("symbol")
        .select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.max("date").alias("last_date"),
            F.min_by("open_price", "date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )


def calendar_fill(
    bars: DataFrame, start_date: date = FIRST_DAY, end_date: date = LAST_SEEDED_DAY
) -> DataFrame:
    """Return a close for every day between a symbol's first and last bar, forward-filling non-trading days."""
    valid_to = F.coalesce(F.date_sub(F.lead("date").over(symbol_window()), 1), "date")
    fill_ranges = bars.select(
        "symbol",
        F.col("date").alias("bar_date"),
        "close_price",
        "volume",
        F.greatest("date", F.lit(start_date)).alias("start"),
        F.least(valid_to, F.lit(end_date)).alias("end"),
    ).filter(F.col("start") <= F.col("end"))
    is_filled = F.col("date") > F.col("bar_date")
    return (
        fill_ranges.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("end", "start")))
        )
        .withColumn("date", F.date_add("start", "offset"))
        .select(
            "symbol",
            "date",
            "bar_date",
            "close_price",
            F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
            is_filled.alias("is_filled"),
            is_month_end("date").alias("is_month_end"),
        )
    )


def star_rollup(bars: DataFrame, tickers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up bars by year, quarter, market and sector; `depth` is the number of levels a row is grouped by.

    Pre-aggregating by symbol and quarter cuts the input to the ticker join and the five grouping sets by about 60x.
    """
    rollup_columns = ["year", "quarter", "market", "sector"]
    quarterly_totals = (
        bars.join(calendar, "date")
        .groupBy("symbol", "year", "quarter")
        .agg(
            F.count("*").alias("bar_count"),
            F.count_if("is_weekend").alias("weekend_bars"),
            F.sum("volume").alias("total_volume"),
            F.sum(F.col("close_price") * F.col("volume")).alias("traded_value"),
            F.sum("volatility").alias("volatility_sum"),
            F.count("volatility").alias("volatility_count"),
        )
    )
    totals = (
        quarterly_totals.join(tickers, "symbol")
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("bar_count").alias("bar_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.sum("weekend_bars").alias("weekend_bars"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("traded_value").alias("traded_value"),
            F.try_divide(
                F.sum("volatility_sum").cast("double"), F.sum("volatility_count")
            ).alias("mean_volatility"),
        )
    )
    return totals.select("depth", *totals.drop("depth").columns)


def weekday_profile(
    bars: DataFrame, tickers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute trading statistics by market, day of week and month-end flag.

    The data is skewed towards one market, so the median uses `exact_median`, which splits each group into slices.
    """
    group_keys = ["market", "day_of_week", "is_month_end"]
    enriched_bars = bars.join(calendar, "date").join(tickers, "symbol")
    means = enriched_bars.groupBy(*group_keys).agg(
        F.count("*").alias("bar_count"),
        F.avg("volume").alias("mean_volume"),
        F.avg((F.col("close_price") > F.col("open_price")).cast("int")).alias(
            "up_share"
        ),
        F.avg(F.col("volatility").cast("double")).alias("mean_volatility"),
    )
    return means.join(
        exact_median(enriched_bars, group_keys, "volume"), group_keys
    ).select(
        *group_keys,
        "bar_count",
        "mean_volume",
        F.col("median").alias("median_volume"),
        "up_share",
        "mean_volatility",
    )
