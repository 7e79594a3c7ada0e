"""End-to-end runs of the warehouse jobs against a data directory.

Each function runs on a temporary copy of the warehouse and returns the job's output, so it can be used as a
dry run. The data directory is never modified.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.defaults import RUN_AT, RUN_DAY
from barlake.functions.dates import bar_day
from barlake.operators.calendar import build_calendar
from barlake.plans import load
from barlake.plans.corrections import apply_corrections
from barlake.plans.evening import run_evening
from barlake.plans.landing_check import split_landed, count_violations
from barlake.plans.repairs import repair_from_provider
from barlake.plans.weekday_loads import run_weekday_loads, fail_once
from barlake.schemas import BAR_KEY, FIRST_DAY, LAST_SEEDED_DAY
from barlake.sources.inputs import read_bars, read_table, read_tickers
from barlake.sources.provider_files import import_files
from barlake.sources.scratch import new_scratch_path, pin
from barlake.sources.warehouse import (
    Warehouse,
    create_temp_warehouse,
    copy_to_temp_warehouse,
)


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and populate a warehouse, then rerun setup; return the calendar with daily bar counts."""
    warehouse = _create_empty_warehouse(spark, data_dir)
    warehouse.import_tables(read_tickers(spark, data_dir), read_bars(spark, data_dir))
    warehouse.set_up()
    return _with_daily_count(
        warehouse.calendar.read(), warehouse.bars.read(), F.col("date"), "stored_bars"
    )


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, calendar_end: date = date(2027, 12, 31)
) -> DataFrame:
    """Rebuild a populated warehouse with a calendar through `calendar_end`; return row counts before and after."""
    warehouse = copy_to_temp_warehouse(spark, data_dir)
    warehouse.extend_calendar(FIRST_DAY, calendar_end)
    counts_before = pin(warehouse.row_counts()).withColumnRenamed(
        "row_count", "rows_before"
    )
    warehouse.rebuild(discard_all_rows=True)
    return counts_before.join(
        warehouse.row_counts().withColumnRenamed("row_count", "rows_after"),
        "table_name",
    )


def calendar_extend(
    spark: SparkSession, data_dir: str, run_day: date = date(2027, 1, 5)
) -> DataFrame:
    """Extend the seeded calendar through the year of `run_day`; return it with daily counts of landed rows."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.extend_calendar(FIRST_DAY, LAST_SEEDED_DAY)
    seeded = pin(
        warehouse.calendar.read().select("date", F.lit(False).alias("is_added"))
    )
    warehouse.extend_calendar(FIRST_DAY, date(run_day.year, 12, 31))
    calendar = (
        warehouse.calendar.read()
        .join(seeded, "date", "left")
        .fillna(True, ["is_added"])
    )
    return _with_daily_count(
        calendar, read_table(spark, data_dir, "raw_bars"), bar_day(), "raw_rows"
    )


def load_windows(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the date range that a load on `run_day` would fetch for each watchlist symbol."""
    windows = load.load_windows(
        read_table(spark, data_dir, "watchlist"), read_bars(spark, data_dir), run_day
    )
    return load.build_fetch_plan(windows, run_day)


def daily_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the incremental load and return the fact table."""
    return _load_from_inputs(
        copy_to_temp_warehouse(spark, data_dir), data_dir, run_at
    ).bars.read()


def daily_load_tickers(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the incremental load and return the ticker dimension."""
    return _load_from_inputs(
        copy_to_temp_warehouse(spark, data_dir), data_dir, run_at
    ).tickers.read()


def daily_load_report(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the incremental load and return the outcome and coverage for each watchlist symbol."""
    return load.build_load_report(
        _load_from_inputs(copy_to_temp_warehouse(spark, data_dir), data_dir, run_at),
        run_at,
    )


def daily_load_rejects(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the incremental load and return the quarantined rows with their rejection reasons."""
    rejects = _load_from_inputs(
        copy_to_temp_warehouse(spark, data_dir), data_dir, run_at
    ).load_rejects.read()
    return rejects.select(
        "symbol", F.col("bar_date").alias("date"), "volume", "landed_at", "reasons"
    )


def history_backfill(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Backfill the full history into an empty warehouse; return summary statistics per symbol and year."""
    warehouse = _load_from_inputs(
        _create_empty_warehouse(spark, data_dir), data_dir, run_at
    )
    yearly_stats = (
        warehouse.bars.read()
        .groupBy("symbol", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("bar_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("volume").alias("total_volume"),
            F.max_by("close_price", "date").alias("last_close"),
        )
    )
    return yearly_stats.join(
        warehouse.tickers.read().select("symbol", "market", "avg_volume"), "symbol"
    )


def scheduled_loads(
    spark: SparkSession,
    data_dir: str,
    start_date: date = RUN_DAY,
    end_date: date = RUN_DAY + timedelta(days=4),
) -> DataFrame:
    """Simulate a week of evening loads, with the first failing midway and retried; return the bars each added."""
    warehouse = copy_to_temp_warehouse(spark, data_dir)
    run_weekday_loads(
        warehouse,
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "raw_bars"),
        start_date,
        end_date,
        retry_delay=timedelta(0),
        on_step=fail_once(start_date, load.TICKERS_WRITTEN),
    )
    return load.get_loaded_bars(warehouse, start_date, end_date)


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections; return the fact table with each bar marked 'inserted', 'updated' or 'kept'."""
    warehouse = copy_to_temp_warehouse(spark, data_dir)
    apply_corrections(warehouse, read_table(spark, data_dir, "bar_corrections"))
    outcomes = warehouse.applied_corrections.read().select(*BAR_KEY, "outcome")
    return (
        warehouse.bars.read()
        .join(outcomes, BAR_KEY, "left")
        .fillna("kept", ["outcome"])
    )


def bars_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows that violate each warehouse constraint, per symbol and day."""
    tickers, watchlist = (
        read_table(spark, data_dir, name).select("symbol")
        for name in ("dim_tickers", "watchlist")
    )
    landed = read_table(spark, data_dir, "raw_bars")
    validation = split_landed(
        landed,
        tickers.union(watchlist),
        build_calendar(spark),
        new_scratch_path(spark, "checked"),
    )
    return count_violations(validation.failing)


def provider_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the provider files into typed bars, identified by file and line."""
    return import_files(
        spark,
        read_table(spark, data_dir, "provider_files"),
        new_scratch_path(spark, "import"),
    ).bars


def provider_files_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Import the provider files and run the incremental load on them; return the bars it added."""
    imported = import_files(
        spark,
        read_table(spark, data_dir, "provider_files"),
        new_scratch_path(spark, "import"),
    )
    warehouse = copy_to_temp_warehouse(spark, data_dir)
    load.run_load(
        warehouse,
        read_table(spark, data_dir, "watchlist"),
        imported.landed_rows(),
        run_at,
    )
    return load.get_loaded_bars(warehouse, run_at.date(), run_at.date()).drop(
        "loaded_on"
    )


def provider_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving and restated provider bars; return the fact table with the `finding` for each change."""
    warehouse = copy_to_temp_warehouse(spark, data_dir)
    repairs = repair_from_provider(warehouse, read_table(spark, data_dir, "raw_bars"))
    return warehouse.bars.read().join(
        repairs.select(*BAR_KEY, "finding"), BAR_KEY, "left"
    )


def nightly_digest(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the evening job; return each user's followed symbols with their last two closes and live predictions."""
    table_names = ("watchlist", "raw_bars", "model_versions", "price_lookups")
    return run_evening(
        copy_to_temp_warehouse(spark, data_dir),
        *(read_table(spark, data_dir, name) for name in table_names),
        run_at,
    )


def _create_empty_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_temp_warehouse(spark, data_dir)
    warehouse.set_up()
    return warehouse


def _load_from_inputs(
    warehouse: Warehouse, data_dir: str, run_at: datetime
) -> Warehouse:
    watchlist, landed = (
        read_table(warehouse.spark, data_dir, name)
        for name in ("watchlist", "raw_bars")
    )
    load.run_load(warehouse, watchlist, landed, run_at)
    return warehouse


def _with_daily_count(
    calendar: DataFrame, df: DataFrame, date_expr: Column, count_column: str
) -> DataFrame:
    counts = df.groupBy(date_expr.alias("date")).agg(F.count("*").alias(count_column))
    return calendar.join(counts, "date", "left").fillna(0, [count_column])
