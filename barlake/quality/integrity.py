"""Validate the star schema's constraints on tables that were imported or edited manually."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.logic import any_of
from barlake.operators.validation import Rules, flag_key_exists, flag_duplicates
from barlake.schemas import (
    BAR_KEY,
    BAR_PRICE_COLUMNS,
    CALENDAR_SCHEMA,
    TICKER_MAX_LENGTHS,
)


def build_integrity_report(
    tickers: DataFrame, calendar: DataFrame, bars: DataFrame
) -> DataFrame:
    """Count checked and violating rows per table and rule. A valid warehouse has no violations."""
    ticker_rules = {
        f"{column.upper()}_TOO_LONG": F.length(column) > max_length
        for column, max_length in TICKER_MAX_LENGTHS.items()
    }
    flagged_bars = flag_key_exists(
        bars, tickers.select("symbol").distinct(), ["symbol"], "has_ticker"
    )
    flagged_bars = flag_key_exists(
        flagged_bars, calendar.select("date").distinct(), ["date"], "has_day"
    )
    has_volatility_inputs = (
        F.isnotnull("high_price")
        & F.isnotnull("low_price")
        & (F.col("close_price") != 0)
    )
    bar_rules = {
        "NEGATIVE_OPEN": F.col("open_price") < 0,
        "NEGATIVE_VOLUME": F.col("volume") < 0,
        "ZERO_CLOSE": F.col("close_price") == 0,
        "VOLATILITY_OVERFLOW": has_volatility_inputs & F.isnull("volatility"),
        "UNKNOWN_SYMBOL": F.isnotnull("symbol") & ~F.col("has_ticker"),
        "OUTSIDE_CALENDAR": F.isnotnull("date") & ~F.col("has_day"),
    }
    return (
        _count_violations(
            "dim_tickers", tickers, ["symbol"], ["name", "market"], ticker_rules
        )
        .union(
            _count_violations("dimtime", calendar, ["date"], CALENDAR_SCHEMA.names, {})
        )
        .union(
            _count_violations(
                "fact_ohlcv",
                flagged_bars,
                BAR_KEY,
                [*BAR_PRICE_COLUMNS, "volume"],
                bar_rules,
            )
        )
    )


def _count_violations(
    table: str,
    df: DataFrame,
    key_columns: Sequence[str],
    required_columns: Sequence[str],
    rules: Rules,
) -> DataFrame:
    is_incomplete = any_of(
        F.isnull(column) for column in (*key_columns, *required_columns)
    )
    rules = {
        "MISSING_VALUE": is_incomplete,
        "DUPLICATE_KEY": F.col("is_repeated"),
        **rules,
    }
    count_exprs = [
        F.count_if(is_violated).alias(code) for code, is_violated in rules.items()
    ]
    return (
        flag_duplicates(df, key_columns)
        .agg(F.count("*").alias("row_count"), *count_exprs)
        .unpivot("row_count", list(rules), "rule", "broken_rows")
        .select(F.lit(table).alias("table_name"), "rule", "row_count", "broken_rows")
    )
