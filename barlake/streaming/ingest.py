"""Streaming ingestion from a landing folder, equivalent to a single incremental load over all of its files.

The batch load advances a symbol's load window past each stored bar, which would drop late-arriving rows.
Here the window is fixed when the stream first sees the symbol, and each micro-batch is validated together with all
earlier rows for the same days. Late rows are therefore still loaded, and a stored bar is deleted if its day turns
out to be duplicated. A row dated after the run day is quarantined, then loaded by the first run on or after its
date. Each micro-batch reads only the year partitions it has rows for.

While in use, this job must be the warehouse's only loader. It needs a new state folder after a warehouse rebuild.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from barlake.functions.dates import bar_day
from barlake.operators.coverage import get_date_range
from barlake.operators.joins import join_salted
from barlake.plans import load
from barlake.schemas import (
    BAR_KEY,
    DATE,
    FIRST_DAY,
    INT,
    LONG,
    RAW_BARS_SCHEMA,
    STRING,
    TICKERS_SCHEMA,
    make_schema,
)
from barlake.sources.folders import Folders
from barlake.sources.parallel import run_in_parallel
from barlake.sources.scratch import workspace
from barlake.sources.table import Table, by_year
from barlake.sources.warehouse import Warehouse
from barlake.streaming.deliveries import process_available_batches

START_POSITIONS_SCHEMA = make_schema(
    symbol=STRING, last_loaded=DATE, start_date=DATE, ticker=TICKERS_SCHEMA
)
BATCH_ROWS_SCHEMA = make_schema(RAW_BARS_SCHEMA, bar_date=DATE, delivery=INT, year=INT)
YEAR_TOTALS_SCHEMA = make_schema(
    symbol=STRING,
    year=INT,
    rows_loaded=LONG,
    loaded_from=DATE,
    loaded_through=DATE,
    total_volume=DecimalType(30, 0),
)
_YEAR_PARTITIONING = by_year("bar_date")


def ingest(
    landing: DataFrame,
    warehouse: Warehouse,
    watchlist: DataFrame,
    run_at: datetime,
    folder: str,
) -> DataFrame:
    """Load the files that have landed since the last call; return all bars that the stream has added so far."""
    spark = warehouse.spark
    run_day = run_at.date()
    fs = Folders(warehouse.spark, folder)
    start_positions = Table(
        spark, f"{folder}/starts", START_POSITIONS_SCHEMA, ["symbol"]
    )
    totals_table = Table(
        spark, f"{folder}/year_totals", YEAR_TOTALS_SCHEMA, ["symbol", "year"]
    )

    def read_staged_rows() -> DataFrame:
        return spark.read.schema(BATCH_ROWS_SCHEMA).parquet(f"{folder}/rows")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_start_date = join_salted(
            batch_df,
            windows.select("symbol", "start_date"),
            ["symbol"],
            spread_by=["datetime"],
        )
        rows_in_window = with_start_date.withColumn("bar_date", bar_day()).filter(
            "bar_date >= start_date"
        )
        writer = rows_in_window.select(
            *RAW_BARS_SCHEMA.names, "bar_date", _YEAR_PARTITIONING.of_rows()
        ).write
        writer.parquet(
            f"{folder}/rows/delivery={batch_id}",
            mode="overwrite",
            partitionBy=_YEAR_PARTITIONING.column,
        )
        staged_rows = read_staged_rows()
        is_new = F.col("delivery") == batch_id
        _reprocess_affected_days(
            warehouse,
            windows,
            totals_table,
            staged_rows.filter(is_new),
            staged_rows.filter(~is_new),
            run_at,
        )

    with warehouse.writing(), workspace(spark) as materialize:
        totals_table.recover()
        run_in_parallel(
            spark,
            lambda: warehouse.extend_calendar(FIRST_DAY, date(run_day.year, 12, 31)),
            lambda: _record_new_start_positions(
                start_positions, warehouse, watchlist, run_day
            ),
        )
        windows = materialize(
            start_positions.read()
            .join(watchlist, "symbol")
            .withColumn("is_due", F.col("start_date") <= run_day)
        )
        fs.make(f"{folder}/rows")
        last_run_day = max(
            map(date.fromisoformat, fs.names(f"{folder}/run_days")), default=run_day
        )
        if last_run_day > run_day:
            raise ValueError(
                f"the stream has run for {last_run_day} already and can't go back to {run_day}"
            )
        if last_run_day < run_day:
            due_rows = read_staged_rows().filter(
                _YEAR_PARTITIONING.spans(last_run_day + timedelta(days=1), run_day)
            )
            _reprocess_affected_days(
                warehouse, windows, totals_table, due_rows, due_rows.limit(0), run_at
            )
        fs.make(f"{folder}/run_days/{run_day}")
        process_available_batches(landing, folder, process_batch)
    return _filter_bars_since_start(warehouse.bars.read(), start_positions.read())


def _record_new_start_positions(
    start_positions: Table, warehouse: Warehouse, watchlist: DataFrame, run_day: date
) -> None:
    new_symbols = watchlist.join(start_positions.read(), "symbol", "left_anti")
    if not new_symbols.isEmpty():
        tickers = warehouse.tickers.read().select(
            "symbol", F.struct(*TICKERS_SCHEMA.names).alias("ticker")
        )
        start_positions.append(
            load.load_windows(new_symbols, warehouse.positions(), run_day).join(
                tickers, "symbol", "left"
            )
        )


def _reprocess_affected_days(
    warehouse: Warehouse,
    windows: DataFrame,
    totals_table: Table,
    new_rows: DataFrame,
    previous_rows: DataFrame,
    run_at: datetime,
) -> None:
    """Revalidate and rewrite each symbol and day in `new_rows`, including its matching `previous_rows`."""
    if not (date_range := get_date_range(new_rows, "bar_date")):
        return
    run_day = run_at.date()
    with workspace(warehouse.spark) as materialize:
        affected_days = materialize(new_rows.select("symbol", "bar_date").distinct())
        rows = new_rows.unionByName(
            join_salted(
                previous_rows.filter(_YEAR_PARTITIONING.spans(*date_range)),
                affected_days,
                affected_days.columns,
                "left_semi",
            )
        )
        validated = materialize(
            load.validate_batch(
                rows.select(RAW_BARS_SCHEMA.names), windows, run_day, materialize
            )
        )
        accepted = load.accepted_bars(validated)
        rejected = load.rejected_rows(validated, run_day)
        keys = affected_days.toDF(*BAR_KEY)

        def write_rejects() -> None:
            reject_columns = {
                "reasons": F.lit("AFTER_RUN_DAY"),
                "run_day": F.lit(run_day),
            }
            future_rows = (
                rows.filter(F.col("bar_date") > run_day)
                .withColumns(reject_columns)
                .select(rejected.columns)
            )
            warehouse.load_rejects.replace(
                affected_days.withColumn("run_day", F.lit(run_day)),
                rejected.union(future_rows),
            )

        def write_tickers() -> None:
            affected_years = affected_days.select(
                "symbol", _YEAR_PARTITIONING.of_rows()
            ).distinct()
            streamed_bars = _filter_bars_since_start(
                warehouse.bars.read_alongside(keys), windows
            )
            merged_bars = (
                streamed_bars.join(keys, BAR_KEY, "left_anti")
                .union(accepted)
                .withColumn("year", F.year("date"))
            )
            totals_table.replace(
                affected_years,
                _aggregate_year_totals(merged_bars).join(
                    affected_years, affected_years.columns, "left_semi"
                ),
            )
            summary = materialize(
                _summarize_load_windows(
                    totals_table.read(),
                    windows.join(affected_days, "symbol", "left_semi"),
                )
            )
            tickers = load.merge_tickers(warehouse.tickers.read(), summary, run_at)
            with_rejects = summary.join(rejected.select("symbol").distinct(), "symbol")
            warehouse.tickers.overwrite(_restore_tickers(tickers, with_rejects))

        run_in_parallel(warehouse.spark, write_rejects, write_tickers)
        warehouse.bars.replace(keys, accepted)


def _aggregate_year_totals(bars: DataFrame) -> DataFrame:
    total_volume = F.sum(F.col("volume").cast("decimal(20,0)"))
    totals = bars.groupBy("symbol", "year").agg(
        F.count("*"), F.min("date"), F.max("date"), total_volume
    )
    return totals.toDF(*YEAR_TOTALS_SCHEMA.names)


def _summarize_load_windows(year_totals: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each load window with the count, date range and average volume of all its streamed bars."""
    symbol_totals = year_totals.groupBy("symbol").agg(
        F.expr("sum(total_volume) div sum(rows_loaded)").alias("avg_volume"),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.min("loaded_from").alias("loaded_from"),
        F.max("loaded_through").alias("loaded_through"),
    )
    return windows.join(symbol_totals, "symbol", "left").fillna(0, ["rows_loaded"])


def _filter_bars_since_start(bars: DataFrame, start_positions: DataFrame) -> DataFrame:
    return (
        bars.join(start_positions.select("symbol", "start_date"), "symbol")
        .filter("date >= start_date")
        .drop("start_date")
    )


def _restore_tickers(tickers: DataFrame, summary: DataFrame) -> DataFrame:
    """Revert symbols with no streamed bars left to their initial ticker row, if any, preserving the current sector."""
    empty_symbols = summary.filter(F.col("rows_loaded") == 0).select("symbol", "ticker")
    restored = tickers.join(empty_symbols.dropna(), "symbol").select(
        F.col("ticker").withField("sector", F.col("sector"))
    )
    return tickers.join(empty_symbols, "symbol", "left_anti").union(
        restored.toDF("ticker").select("ticker.*")
    )
