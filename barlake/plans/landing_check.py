"""Validation of all landed rows against every warehouse constraint, whether or not a load would select them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import bar_day
from barlake.functions.prices import is_incomplete
from barlake.operators.validation import (
    violated_rules,
    flag_key_exists,
    flag_duplicates,
    value_rules,
    with_storage_prices,
)
from barlake.schemas import (
    BARS_SCHEMA,
    RAW_BARS_SCHEMA,
    RAW_PRICE_COLUMNS,
    STRING,
    TICKER_MAX_LENGTHS,
    make_schema,
)
from barlake.sources.parallel import run_in_parallel
from barlake.sources.scratch import Materializer, workspace

INVALID_ROWS_SCHEMA = make_schema(RAW_BARS_SCHEMA, rules=STRING)


class ValidationResult(NamedTuple):
    """Rows that passed and failed validation. Every landed row is in exactly one of the two DataFrames."""

    passing: DataFrame
    failing: DataFrame


def validate_landed(
    raw_bars: DataFrame,
    symbols: DataFrame,
    calendar: DataFrame,
    pin: Materializer | None = None,
) -> DataFrame:
    """Cast landed rows to the bar schema, adding the violated `rules` and, for invalid rows, the `raw` values."""
    df = flag_duplicates(
        raw_bars.withColumn("day", bar_day()), ["symbol", "day"], pin=pin
    )
    df = flag_key_exists(
        df, symbols.select("symbol").distinct(), ["symbol"], "is_known"
    )
    df = flag_key_exists(
        df, calendar.select(F.col("date").alias("day")), ["day"], "has_day"
    )
    rules = {
        "MISSING_VALUE": F.isnull("day") | is_incomplete(RAW_PRICE_COLUMNS),
        **value_rules(),
        "SYMBOL_TOO_LONG": F.length("symbol") > TICKER_MAX_LENGTHS["symbol"],
        "UNKNOWN_SYMBOL": ~F.col("is_known"),
        "OUTSIDE_CALENDAR": F.isnotnull("day") & ~F.col("has_day"),
        "DUPLICATE_KEY": F.col("is_repeated"),
    }
    return (
        with_storage_prices(df)
        .withColumn("rules", violated_rules(rules))
        .withColumn(
            "raw", F.when(F.col("rules") != "", F.struct(*RAW_BARS_SCHEMA.names))
        )
        .withColumns({"date": F.col("day"), "adj_close": F.col("close_price")})
        .select(*BARS_SCHEMA.names, "rules", "raw")
    )


def split_landed(
    raw_bars: DataFrame, symbols: DataFrame, calendar: DataFrame, out_dir: str
) -> ValidationResult:
    """Write valid rows to `out_dir`/passing as bars and invalid rows to `out_dir`/failing with their raw values.

    Both directories must not already exist.
    """
    spark = raw_bars.sparkSession
    with workspace(spark) as pin:
        validated = pin(validate_landed(raw_bars, symbols, calendar, pin))
        run_in_parallel(
            spark,
            lambda: validated.filter(F.col("rules") == "")
            .select(BARS_SCHEMA.names)
            .write.parquet(f"{out_dir}/passing"),
            lambda: validated.filter(F.col("rules") != "")
            .select("raw.*", "rules")
            .write.parquet(f"{out_dir}/failing"),
        )
    return ValidationResult(
        spark.read.schema(BARS_SCHEMA).parquet(f"{out_dir}/passing"),
        spark.read.schema(INVALID_ROWS_SCHEMA).parquet(f"{out_dir}/failing"),
    )


def count_violations(invalid_rows: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, per symbol and date."""
    violations = invalid_rows.select(
        "symbol",
        bar_day().alias("date"),
        F.explode(F.split("rules", ",")).alias("rule"),
    )
    return violations.groupBy("symbol", "date", "rule").agg(
        F.count("*").alias("row_count")
    )
