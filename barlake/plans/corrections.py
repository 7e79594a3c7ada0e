"""Corrections to stored bars. Loads only add dates after a symbol's latest bar, so corrections are upserted directly.

The warehouse records which correction was applied to each bar. Applying corrections is therefore idempotent and
order-independent: an older correction never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.prices import is_incomplete, to_price
from barlake.operators.coverage import get_date_range
from barlake.operators.dedupe import deduplicate_by_max
from barlake.operators.validation import (
    violated_rules,
    flag_key_exists,
    value_rules,
    with_storage_prices,
)
from barlake.schemas import (
    BAR_KEY,
    BAR_PRICE_COLUMNS,
    BARS_SCHEMA,
    CORRECTIONS_SCHEMA,
    RAW_PRICE_COLUMNS,
)
from barlake.sources.parallel import run_in_parallel
from barlake.sources.scratch import workspace
from barlake.sources.warehouse import Warehouse

PRECEDENCE = ["issued_at", "correction_id"]


def apply_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Quarantine invalid corrections and upsert the latest valid one for each bar. Tickers are not modified."""
    with warehouse.writing(), workspace(warehouse.spark) as pin:
        validated = pin(
            validate_corrections(
                corrections, warehouse.tickers.read(), warehouse.calendar.read()
            )
        )
        valid = validated.filter(F.col("reasons") == "").drop("reasons", "raw")
        invalid = validated.filter(F.col("reasons") != "").select("raw.*", "reasons")

        def upsert() -> None:
            if date_range := get_date_range(valid, "date"):
                applied = warehouse.applied_corrections.read(*date_range)
                bars = warehouse.bars.read(*date_range)
                latest_corrections = pin(
                    select_latest_corrections(valid, applied, bars)
                )
                # Record the corrections first: once a bar is stored, a retry can't tell an insert from an update.
                warehouse.applied_corrections.upsert(latest_corrections)
                warehouse.upsert_bars(latest_corrections)

        run_in_parallel(
            warehouse.spark,
            upsert,
            lambda: warehouse.correction_rejects.insert_missing(invalid.distinct()),
        )


def validate_corrections(
    corrections: DataFrame, tickers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Cast corrections to the bar schema, adding rejection `reasons` and, for invalid rows, the `raw` values."""
    df = corrections.withColumn("raw", F.struct(*CORRECTIONS_SCHEMA.names))
    df = with_storage_prices(
        df.withColumnsRenamed(dict(zip(BAR_PRICE_COLUMNS, RAW_PRICE_COLUMNS)))
    )
    df = flag_key_exists(
        flag_key_exists(df, tickers, ["symbol"], "has_ticker"),
        calendar,
        ["date"],
        "has_day",
    )
    rules = {
        "MISSING_VALUE": F.isnull("symbol")
        | F.isnull("date")
        | is_incomplete(RAW_PRICE_COLUMNS),
        **value_rules(),
        "UNKNOWN_SYMBOL": F.isnotnull("symbol") & ~F.col("has_ticker"),
        "OUTSIDE_CALENDAR": F.isnotnull("date") & ~F.col("has_day"),
    }
    return df.withColumns(
        {"adj_close": to_price(F.col("adj_close")), "reasons": violated_rules(rules)}
    ).select(
        *BARS_SCHEMA.names,
        *PRECEDENCE,
        "reasons",
        F.when(F.col("reasons") != "", F.col("raw")).alias("raw"),
    )


def select_latest_corrections(
    valid: DataFrame, applied: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return each bar's latest correction and its upsert `outcome`, unless a newer one has already been applied."""
    applied_versions = applied.select(
        *BAR_KEY, F.struct(*PRECEDENCE).alias("applied"), "outcome"
    )
    version = F.struct(*PRECEDENCE)
    outcome = (
        F.when(version == F.col("applied"), F.col("outcome"))
        .when(F.col("is_stored"), "updated")
        .otherwise("inserted")
    )
    latest = deduplicate_by_max(valid, BAR_KEY, PRECEDENCE)
    return (
        latest.join(applied_versions, BAR_KEY, "left")
        .filter(F.isnull("applied") | (version >= F.col("applied")))
        .join(_find_existing_keys(bars, latest), BAR_KEY, "left")
        .select(*BARS_SCHEMA.names, *PRECEDENCE, outcome.alias("outcome"))
    )


def _find_existing_keys(bars: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `keys` that exist in `bars`.

    Unlike an outer join, a semi join avoids shuffling `bars` when `keys` is small.
    """
    return bars.join(keys, BAR_KEY, "left_semi").select(
        *BAR_KEY, F.lit(True).alias("is_stored")
    )
