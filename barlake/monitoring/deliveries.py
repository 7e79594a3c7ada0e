"""Figures on what the provider delivers each day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import bar_day, bar_time, to_calendar_date, week_start
from barlake.functions.prices import is_incomplete
from barlake.schemas import RAW_PRICE_COLUMNS

# 2**14 registers give a standard error of 0.8% in a sketch of at most 16 kB.
HLL_LG_CONFIG_K = 14


def landing_quality(raw: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each landing day's rows, counted by what is wrong with them.

    A day's repeats are its dated rows less the bars that first landed on it. Counted that way, the copies of one
    bar are reduced to a minimum where they lie and never have to be put in order.
    """
    landing_date = to_calendar_date("landed_at")
    kinds = {
        "row_count": F.lit(True),
        "undated_rows": bar_time().isNull(),
        "incomplete_rows": is_incomplete(RAW_PRICE_COLUMNS),
        "late_rows": bar_day() < landing_date,
        "future_rows": bar_day() > landing_date,
    }
    days = (
        raw.groupBy(landing_date.alias("landing_date"), "symbol")
        .agg(*[F.count_if(applies).alias(name) for name, applies in kinds.items()])
        .join(
            watchlist.select("symbol", F.lit(True).alias("is_watched")),
            "symbol",
            "left",
        )
        .groupBy("landing_date")
        .agg(
            F.count("*").alias("symbol_count"),
            F.sum(F.when(F.col("is_watched"), 0).otherwise(F.col("row_count"))).alias(
                "unwatched_rows"
            ),
            *[F.sum(name).alias(name) for name in kinds],
        )
    )
    first_landings = (
        raw.filter(bar_time().isNotNull())
        .groupBy("symbol", bar_time())
        .agg(F.min(landing_date).alias("landing_date"))
        .groupBy("landing_date")
        .agg(F.count("*").alias("new_bars"))
    )
    repeats = (
        F.col("row_count") - F.col("undated_rows") - F.coalesce("new_bars", F.lit(0))
    )
    return days.join(first_landings, "landing_date", "left").select(
        "landing_date",
        "row_count",
        "symbol_count",
        "undated_rows",
        "incomplete_rows",
        "unwatched_rows",
        "late_rows",
        "future_rows",
        repeats.alias("repeated_rows"),
    )


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Each landing day's row count and HyperLogLog sketches of its symbols and bars, which merge over any days."""
    bar = F.when(bar_day().isNotNull(), F.xxhash64("symbol", bar_day()))
    return raw.groupBy(to_calendar_date("landed_at").alias("landing_date")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("symbol"), HLL_LG_CONFIG_K).alias("symbols"),
        F.hll_sketch_agg(bar, HLL_LG_CONFIG_K).alias("bars"),
    )


def activity_between(sketches: DataFrame, first: date, last: date) -> DataFrame:
    """The rows, and the estimated distinct symbols and bars, that landed from `first` through `last`."""
    return sketches.filter(F.col("landing_date").between(first, last)).agg(
        *_activity_aggregates()
    )


def activity_by_period(sketches: DataFrame) -> DataFrame:
    """The rows, and the estimated distinct symbols and bars, of each day, of each week and of all time."""
    starts = {
        "day": F.col("landing_date"),
        "week": week_start("landing_date"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(level).alias("level"), start.alias("period_start"))
        for level, start in starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("level", "period_start")
        .agg(*_activity_aggregates())
    )


def _activity_aggregates() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_estimate"),
    ]
