"""Helpers for computing date coverage and selecting the bars in effect over a date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import date_literal


def symbol_coverage(bars: DataFrame) -> DataFrame:
    """Return one row per symbol with its `bar_count`, `first_date` and `last_date`."""
    return bars.groupBy("symbol").agg(
        F.count("*").alias("bar_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each symbol."""
    agg_exprs = [
        F.max_by(name, "date").alias(name) for name in bars.columns if name != "symbol"
    ]
    return bars.groupBy("symbol").agg(*agg_exprs)


def bars_in_effect(
    bars: DataFrame, start: Column | date, end: Column | date
) -> DataFrame:
    """Return the bars from `start` to `end` inclusive, plus each symbol's latest bar before `start`."""
    start, end = (
        date_literal(bound) if isinstance(bound, date) else bound
        for bound in (start, end)
    )
    prior_bars = get_latest_bars(bars.filter(F.col("date") < start))
    return bars.filter(F.col("date").between(start, end)).unionByName(prior_bars)


def get_date_range(
    df: DataFrame, start_col: str, end_col: str | None = None, margin_days: int = 0
) -> tuple[date, date] | None:
    """Return the min date of `start_col` and max date of `end_col`, padded by `margin_days`, or None if `df` is empty.

    `end_col` defaults to `start_col`. Using the bounds as filter literals enables partition pruning.
    """
    start, end = df.agg(
        *[
            F.unix_date(bound.cast("date"))
            for bound in (F.min(start_col), F.max(end_col or start_col))
        ]
    ).first()
    return (
        None
        if start is None
        else (
            _to_clamped_date(start - margin_days),
            _to_clamped_date(end + margin_days),
        )
    )


def _to_clamped_date(epoch_days: int) -> date:
    """Convert epoch days to a date, clamped to Python's range so a sentinel such as 9999-12-31 cannot fail a job."""
    ordinal = date(1970, 1, 1).toordinal() + epoch_days
    return date.fromordinal(
        min(max(ordinal, date.min.toordinal()), date.max.toordinal())
    )
