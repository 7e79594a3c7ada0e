"""Column expressions for prices and volumes. They never raise on invalid values, regardless of ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.logic import any_of
from barlake.schemas import PRICE, RATIO


def is_finite(value: Column | str) -> Column:
    """Check that `value` is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < math.inf


def is_incomplete(price_cols: Iterable[str]) -> Column:
    """Check whether `volume` is null or any of `price_cols` is null or NaN. Never returns null."""
    return F.isnull("volume") | any_of(
        F.isnull(price_col) | F.isnan(price_col) for price_col in price_cols
    )


def to_price(value: Column) -> Column:
    """Cast to the four-decimal price type, rounding half away from zero. Returns null on overflow."""
    return value.try_cast(PRICE)


def volatility() -> Column:
    """Compute (high - low) / close to four decimal places. Returns null on a zero close or overflow."""
    return F.try_divide(
        F.col("high_price") - F.col("low_price"), F.col("close_price")
    ).try_cast(RATIO)


def price_ratio(price: Column, base: Column) -> Column:
    """Divide `price` by a positive `base` in double precision."""
    return price.cast("double") / base.cast("double")


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to [-limit, limit]. Preserves nulls, unlike `least` and `greatest`."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def round_ratio(value: Column | str) -> Column:
    """Round a ratio to ten decimal places so floating-point error does not affect equality comparisons."""
    return F.round(value, 10)
