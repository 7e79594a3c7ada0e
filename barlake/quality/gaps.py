"""Detect gaps in stored price history, which the incremental load never backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.calendar import cumulative_calendar_window
from barlake.operators.coverage import symbol_coverage
from barlake.operators.returns import symbol_window
from barlake.sources.scratch import pin


def trading_gaps(bars: DataFrame) -> DataFrame:
    """Return one row per pair of a symbol's consecutive bars with missing trading days between them.

    No exchange calendar is needed: a date is a trading day if more than half of the symbols then listed have a bar.
    """
    date_pairs = bars.select(
        "symbol", "date", F.lag("date").over(symbol_window()).alias("previous_date")
    )
    calendar = pin(_trading_days(bars))
    start_lookup = calendar.select(
        F.col("date").alias("previous_date"), "trading_days_through", "next_trading_day"
    )
    end_lookup = calendar.select("date", "trading_days_before", "previous_trading_day")
    missing_days = F.col("trading_days_before") - F.col("trading_days_through")
    return (
        date_pairs.filter(F.datediff("date", "previous_date") > 1)
        .join(start_lookup, "previous_date")
        .join(end_lookup, "date")
        .filter(missing_days > 0)
        .select(
            "symbol",
            "previous_date",
            F.col("date").alias("next_date"),
            missing_days.cast("int").alias("missing_days"),
            F.col("next_trading_day").alias("first_missing"),
            F.col("previous_trading_day").alias("last_missing"),
        )
    )


def _trading_days(bars: DataFrame) -> DataFrame:
    """Return each date that has bars, with cumulative trading day counts and the previous and next trading day."""
    listing_events = symbol_coverage(bars).selectExpr(
        "stack(2, first_date, 'start', last_date, 'end') AS (date, event)"
    )
    events = bars.select("date", F.lit("bar").alias("event")).union(listing_events)
    count_exprs = [
        F.count_if(F.col("event") == name).alias(name)
        for name in ("bar", "start", "end")
    ]
    daily_counts = events.groupBy("date").agg(*count_exprs)

    running_window = cumulative_calendar_window("date")
    preceding_window = cumulative_calendar_window("date", include_current=False)
    following_window = cumulative_calendar_window(F.desc("date"), include_current=False)
    listed_count = F.sum(F.col("start") - F.col("end")).over(running_window) + F.col(
        "end"
    )
    return daily_counts.withColumn(
        "trading_day", F.when(F.col("bar") * 2 > listed_count, F.col("date"))
    ).select(
        "date",
        F.count("trading_day").over(running_window).alias("trading_days_through"),
        F.count("trading_day").over(preceding_window).alias("trading_days_before"),
        F.max("trading_day").over(preceding_window).alias("previous_trading_day"),
        F.min("trading_day").over(following_window).alias("next_trading_day"),
    )
