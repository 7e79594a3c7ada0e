"""Entry points that run the analytical queries against the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.analytics import correlations, lookups, market, peers, summaries
from barlake.defaults import RUN_DAY, ANALYSIS_YEAR
from barlake.functions.dates import to_calendar_date
from barlake.operators.calendar import build_calendar
from barlake.operators.candles import aggregate_candles, short_bars
from barlake.sources.inputs import read_bars, read_table, read_tickers


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count and date range stored for each symbol."""
    return summaries.coverage_report(read_bars(spark, data_dir))


def latest_bars(spark: SparkSession, data_dir: str, today: date = RUN_DAY) -> DataFrame:
    """Return each symbol's latest bar before `today`."""
    return lookups.latest_bars(read_bars(spark, data_dir), today)


def price_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close before each logged lookup, for every ticker matched by name or symbol."""
    requests = read_table(spark, data_dir, "price_lookups")
    return lookups.price_by_name(
        requests, read_tickers(spark, data_dir), read_bars(spark, data_dir)
    )


def history_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the date range requested by each logged lookup."""
    requests = read_table(spark, data_dir, "price_lookups")
    return lookups.history_lookups(
        requests, read_tickers(spark, data_dir), read_bars(spark, data_dir)
    )


def symbol_history(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "ZUBTCA-USD",
    start_date: date = date(2024, 7, 1),
    end_date: date = date(2025, 6, 30),
) -> DataFrame:
    """Return one symbol's bars over an inclusive date range."""
    return lookups.symbol_history(
        read_bars(spark, data_dir, (start_date, end_date)), symbol, start_date, end_date
    )


def cross_section(
    spark: SparkSession, data_dir: str, day: date = date(2026, 1, 30)
) -> DataFrame:
    """Return all bars for a single day, enriched with ticker details."""
    return lookups.cross_section(
        read_bars(spark, data_dir, (day, day)), read_tickers(spark, data_dir), day
    )


def top_bars(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    """Return the all-time top bars by volume and by close price."""
    return lookups.top_bars(read_bars(spark, data_dir), top_n)


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and subtotals by year, quarter, market and sector."""
    return summaries.star_rollup(
        read_bars(spark, data_dir), read_tickers(spark, data_dir), build_calendar(spark)
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading statistics by market, day of week and month-end flag."""
    return summaries.weekday_profile(
        read_bars(spark, data_dir), read_tickers(spark, data_dir), build_calendar(spark)
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly, quarterly and yearly bars."""
    return summaries.period_bars(read_bars(spark, data_dir))


def intraday_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday bars, which the load would reject as duplicates, into one bar per symbol and day."""
    return aggregate_candles(
        short_bars(read_table(spark, data_dir, "raw_bars")),
        to_calendar_date("datetime").alias("date"),
    )


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's close over every calendar day of its history."""
    return summaries.calendar_fill(read_bars(spark, data_dir))


def daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.daily_movers(read_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per day and compute the advance-decline line."""
    return market.market_breadth(read_bars(spark, data_dir))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily price index per sector."""
    return market.sector_index(
        read_bars(spark, data_dir), read_tickers(spark, data_dir)
    )


def momentum_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols each month by their three-month return."""
    return market.momentum_ranks(read_bars(spark, data_dir))


def return_correlations(
    spark: SparkSession, data_dir: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Find same-sector symbol pairs with highly correlated returns in `year`."""
    return correlations.find_correlated_pairs(
        read_bars(spark, data_dir), read_tickers(spark, data_dir), year
    )


def correlation_groups(
    spark: SparkSession, data_dir: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Group symbols into the connected components of the return correlation graph for `year`."""
    return correlations.find_correlation_groups(
        read_bars(spark, data_dir), read_tickers(spark, data_dir), year
    )


def approx_correlated_peers(
    spark: SparkSession, data_dir: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Find up to five approximate nearest neighbours per symbol across the market, by return similarity in `year`."""
    return peers.find_correlated_peers(read_bars(spark, data_dir), year)
