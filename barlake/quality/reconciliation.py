"""Reconcile the warehouse tables against each other, the watchlist and the provider data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import to_calendar_date
from barlake.functions.prices import to_price
from barlake.functions.tickers import market
from barlake.operators.candles import VERSION_ORDER
from barlake.operators.coverage import symbol_coverage
from barlake.operators.dedupe import deduplicate_by_max
from barlake.operators.joins import join_salted
from barlake.schemas import BAR_KEY, BAR_PRICE_COLUMNS, FIRST_DAY, RAW_PRICE_COLUMNS


def reconcile_tickers(
    watchlist: DataFrame, tickers: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return one row per symbol and `issue`. Value mismatches include the stored and expected values as strings."""
    watchlist_attrs = watchlist.select(
        "symbol", F.struct("name", market().alias("market")).alias("watched")
    )
    ticker_attrs = tickers.select(
        "symbol", F.struct("name", "market", "first_date", "last_date").alias("ticker")
    )
    date_ranges = symbol_coverage(bars).select(
        "symbol", F.struct("first_date", "last_date").alias("bars")
    )
    is_watched, has_ticker, has_bars = (
        F.isnotnull(source) for source in ("watched", "ticker", "bars")
    )
    null = F.lit(None)

    def build_finding(
        issue: str,
        condition: Column,
        stored_value: Column = null,
        expected: Column = null,
    ) -> Column:
        values = stored_value.cast("string").alias("stored_value"), expected.cast(
            "string"
        ).alias("expected_value")
        return F.when(condition, F.struct(F.lit(issue).alias("issue"), *values))

    def compare_field(field: str, source: str) -> Column:
        stored_value = F.col("ticker")[field]
        expected = F.col(source)[field]
        is_mismatch = (
            has_ticker & F.isnotnull(source) & ~stored_value.eqNullSafe(expected)
        )
        return build_finding(field.upper(), is_mismatch, stored_value, expected)

    findings = F.array(
        build_finding("NEVER_LOADED", is_watched & ~has_ticker & ~has_bars),
        build_finding("NOT_WATCHED", has_ticker & ~is_watched),
        build_finding("NO_BARS", has_ticker & ~has_bars),
        build_finding("NO_TICKER", has_bars & ~has_ticker),
        compare_field("name", "watched"),
        compare_field("market", "watched"),
        compare_field("first_date", "bars"),
        compare_field("last_date", "bars"),
    )
    return (
        watchlist_attrs.unionByName(ticker_attrs, allowMissingColumns=True)
        .unionByName(date_ranges, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            *[
                F.first(source, ignorenulls=True).alias(source)
                for source in ("watched", "ticker", "bars")
            ]
        )
        .select("symbol", F.inline(F.array_compact(findings)))
    )


def reconcile_provider(raw_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Find daily provider bars that the load skips because they are at or before their symbol's high-water mark.

    The `finding` is 'missing' if no bar is stored for that date, or 'restated' if the stored bar differs.
    """
    provider_bars = raw_bars.select(
        "symbol",
        to_calendar_date("date").alias("date"),
        *[to_price(F.col(column)).alias(column) for column in RAW_PRICE_COLUMNS],
        "volume",
        "landed_at",
    ).dropna()
    historical_bars = (
        join_salted(
            provider_bars,
            symbol_coverage(bars).select("symbol", "last_date"),
            ["symbol"],
        )
        .filter(F.col("date").between(FIRST_DAY, F.col("last_date")))
        .drop("last_date")
    )
    latest_versions = deduplicate_by_max(
        historical_bars, BAR_KEY, VERSION_ORDER
    ).withColumnsRenamed(dict(zip(RAW_PRICE_COLUMNS, BAR_PRICE_COLUMNS)))
    ohlcv = F.struct(*BAR_PRICE_COLUMNS, "volume")
    return (
        latest_versions.join(
            bars.select(*BAR_KEY, ohlcv.alias("stored")), BAR_KEY, "left"
        )
        .filter(~ohlcv.eqNullSafe(F.col("stored")))
        .select(
            *BAR_KEY,
            F.when(F.isnull("stored"), "missing")
            .otherwise("restated")
            .alias("finding"),
            *BAR_PRICE_COLUMNS,
            "volume",
            "landed_at",
            F.col("stored.close_price").alias("stored_close"),
            F.col("stored.volume").alias("stored_volume"),
        )
    )
