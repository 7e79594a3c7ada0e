"""Warehouse constraint checks. Parquet doesn't enforce constraints, so every row is validated before it is written.

Rules map error codes to boolean columns. A null condition is not a violation, so a missing value violates only the
missing-value rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.logic import any_of
from barlake.functions.prices import to_price, volatility
from barlake.operators.joins import join_salted
from barlake.schemas import BAR_PRICE_COLUMNS, RAW_PRICE_COLUMNS
from barlake.sources.scratch import Materializer

Rules = Mapping[str, Column]


def with_storage_prices(df: DataFrame) -> DataFrame:
    """Add `open`, `high`, `low` and `close` cast to their storage type, plus `volatility`. Overflows become null."""
    prices = {
        stored: to_price(F.col(raw))
        for raw, stored in zip(RAW_PRICE_COLUMNS, BAR_PRICE_COLUMNS)
    }
    return df.withColumns(prices).withColumn("volatility", volatility())


def value_rules() -> Rules:
    """Return the domain and type rules for the output of `with_storage_prices`.

    A negative close or a high below the low is not a violation: such bars are stored and reported as implausible.
    """
    overflows = {
        raw: F.isnotnull(raw) & ~F.isnan(raw) & F.isnull(stored)
        for raw, stored in zip(RAW_PRICE_COLUMNS, BAR_PRICE_COLUMNS)
    }
    has_range = (
        F.isnotnull("high_price")
        & F.isnotnull("low_price")
        & (F.col("close_price") != 0)
    )
    return {
        "NEGATIVE_OPEN": (F.col("open_price") < 0)
        | (overflows["open"] & (F.col("open") < 0)),
        "NEGATIVE_VOLUME": F.col("volume") < 0,
        "ZERO_CLOSE": F.col("close_price") == 0,
        "PRICE_OVERFLOW": any_of(overflows.values()),
        "VOLATILITY_OVERFLOW": has_range & ~overflows["open"] & F.isnull("volatility"),
    }


def violated_rules(rules: Rules) -> Column:
    """Return the comma-separated codes of the violated rules in order, or an empty string if the row is valid."""
    return F.concat_ws(
        ",", *[F.when(is_violated, code) for code, is_violated in rules.items()]
    )


def flag_duplicates(
    df: DataFrame,
    key_cols: Sequence[str],
    among: Column | None = None,
    pin: Materializer | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add `is_repeated`, true if the row's non-null key occurs more than once, counting only rows that match `among`.

    Key counts are aggregated and joined back with a salted join, so no shuffle sends all rows of a hot key to one task.
    Passing `pin` materializes the duplicate keys, so Spark knows their size when it plans the join and can broadcast
    them instead of shuffling `df`.
    """
    candidates = df if among is None else df.filter(among)
    duplicate_keys = candidates.groupBy(*key_cols).count().filter(F.col("count") > 1)
    return flag_key_exists(
        df,
        pin(duplicate_keys) if pin else duplicate_keys,
        key_cols,
        "is_repeated",
        spread_by,
    )


def flag_key_exists(
    df: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    flag_col: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add `flag_col`, true if the row's key exists in `lookup` (a foreign-key check). Lookup keys must be unique."""
    joined = join_salted(
        df,
        lookup.select(*key_cols, F.lit(True).alias(flag_col)),
        key_cols,
        "left",
        spread_by,
    )
    return joined.withColumn(flag_col, F.isnotnull(flag_col))
