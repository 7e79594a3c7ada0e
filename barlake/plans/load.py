"""Incremental load that brings all watchlist symbols up to the run date in a single query plan.

A symbol's high-water mark is its latest stored bar, so bars are committed last and atomically. A run that fails
before the commit advances no high-water mark and is replayed exactly on retry; after it, the retry completes the run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barlake.functions.dates import bar_day, to_calendar_date, timestamp_ntz_literal
from barlake.functions.prices import is_incomplete
from barlake.functions.tickers import is_too_long, market
from barlake.operators.coverage import symbol_coverage, get_date_range
from barlake.operators.joins import join_salted
from barlake.operators.validation import (
    violated_rules,
    flag_duplicates,
    value_rules,
    with_storage_prices,
)
from barlake.schemas import (
    BAR_PRICE_COLUMNS,
    BARS_SCHEMA,
    FIRST_DAY,
    RAW_BARS_SCHEMA,
    RAW_PRICE_COLUMNS,
)
from barlake.sources.parallel import run_in_parallel
from barlake.sources.scratch import Materializer, workspace
from barlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
DROPPED = "dropped"
REJECTED = "rejected"
CHECKED = "rows checked"
TICKERS_WRITTEN = "tickers written"
BARS_WRITTEN = "bars written"

StepListener = Callable[[datetime, str], None]


class RowsRejected(ValueError):
    """Raised when rows fail validation in a strict load, before anything is written."""


def log_step(run_at: datetime, step: str) -> None:
    """Log a completed load step."""
    log.info("load of %s: %s", run_at, step)


def run_load(
    warehouse: Warehouse,
    watchlist: DataFrame,
    landed: DataFrame,
    run_at: datetime,
    *,
    strict: bool = False,
    on_step: StepListener = log_step,
) -> None:
    """Load new provider rows from `landed` for the watchlist symbols, through the date of `run_at`.

    Rejected rows are quarantined with their reasons. With `strict`, they fail the run before anything is written.
    Raises `Busy` if another job is writing to the warehouse.
    """
    with warehouse.writing():
        run_load_under_lease(
            warehouse, watchlist, landed, run_at, strict=strict, on_step=on_step
        )


def run_load_under_lease(
    warehouse: Warehouse,
    watchlist: DataFrame,
    landed: DataFrame,
    run_at: datetime,
    *,
    strict: bool = False,
    on_step: StepListener = log_step,
) -> None:
    """Run the same load as `run_load`, for callers that already hold the `warehouse.writing()` lease."""
    run_day = run_at.date()
    with workspace(warehouse.spark) as materialize:
        windows = materialize(load_windows(watchlist, warehouse.positions(), run_day))
        observation = Observation()
        count_exprs = [
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in (ACCEPTED, REJECTED)
        ]
        batch = materialize(
            validate_batch(landed, windows, run_day, materialize).observe(
                observation, *count_exprs
            )
        )
        accepted_count = observation.get[ACCEPTED]
        rejected_count = observation.get[REJECTED]
        if strict and rejected_count:
            raise RowsRejected(
                f"{rejected_count} landed rows break the warehouse's rules"
            )
        on_step(run_at, CHECKED)

        def write_summaries() -> None:
            summary = materialize(
                summarise_batch(batch, windows).withColumn(
                    "run_at", timestamp_ntz_literal(run_at)
                )
            )
            outcomes = warehouse.load_outcomes
            tickers = warehouse.tickers
            writes = [
                lambda: outcomes.upsert(
                    _outcomes_to_record(summary, outcomes.read(run_day, run_day))
                )
            ]
            if accepted_count:
                writes.append(
                    lambda: tickers.overwrite(
                        merge_tickers(tickers.read(), summary, run_at)
                    )
                )
            run_in_parallel(warehouse.spark, *writes)

        def write_supporting_tables() -> None:
            run_in_parallel(
                warehouse.spark,
                write_summaries,
                lambda: warehouse.load_rejects.insert_missing(
                    rejected_rows(batch, run_day)
                ),
                lambda: warehouse.extend_calendar(
                    FIRST_DAY, date(run_day.year, 12, 31)
                ),
            )
            on_step(run_at, TICKERS_WRITTEN)

        if accepted_count:
            warehouse.add_bars(accepted_bars(batch), after=[write_supporting_tables])
        else:
            write_supporting_tables()
        on_step(run_at, BARS_WRITTEN)


def load_windows(watchlist: DataFrame, bars: DataFrame, run_day: date) -> DataFrame:
    """Return each watchlist symbol's high-water mark and first date to load. Earlier gaps are never backfilled."""
    high_water_marks = bars.groupBy("symbol").agg(F.max("date").alias("last_loaded"))
    start = F.coalesce(F.date_add("last_loaded", 1), F.lit(FIRST_DAY))
    return watchlist.join(high_water_marks, "symbol", "left").select(
        "symbol",
        "name",
        "last_loaded",
        start.alias("start_date"),
        (start <= run_day).alias("is_due"),
    )


def build_fetch_plan(windows: DataFrame, run_day: date) -> DataFrame:
    """Build the date range to fetch per symbol. The provider expects date strings and an exclusive end date."""
    is_due = F.col("is_due")
    return windows.drop("name").withColumns(
        {
            "fetch_from": F.when(is_due, F.col("start_date").cast("string")),
            "fetch_until": F.when(is_due, (run_day + timedelta(days=1)).isoformat()),
            "day_count": F.when(
                is_due, F.datediff(F.lit(run_day), "start_date") + 1
            ).otherwise(0),
        }
    )


def validate_batch(
    landed: DataFrame,
    windows: DataFrame,
    run_day: date,
    materialize: Materializer | None = None,
) -> DataFrame:
    """Filter landed rows to their symbol's load window, cast them to bar types and assign each an `outcome`.

    Incomplete rows are marked as dropped before validation. All rows with a duplicate key are rejected, since there
    is no way to tell which is correct. Rejected rows keep their `reasons` and the original provider record in `raw`.
    If `materialize` is given, the filtered rows are materialized once before validation.
    """
    is_complete = ~is_incomplete(RAW_PRICE_COLUMNS)
    due_windows = windows.filter("is_due").select(
        "symbol", "start_date", is_too_long().alias("is_too_long")
    )
    min_start, _ = get_date_range(due_windows, "start_date") or (run_day, run_day)
    recent = landed.filter(
        _in_date_range("date", min_start, run_day)
        | _in_date_range("datetime", min_start, run_day)
    )
    joined = join_salted(
        recent.withColumn("day", bar_day()),
        due_windows,
        ["symbol"],
        spread_by=["date", "datetime"],
    )
    in_window = joined.filter(F.col("day").between(F.col("start_date"), run_day)).drop(
        "start_date"
    )
    salt_columns = []
    if materialize:
        # Materialized row IDs are stable across task retries and distinguish even exact duplicates.
        in_window = materialize(
            in_window.withColumn("row_no", F.monotonically_increasing_id())
        )
        salt_columns = ["row_no"]
    rules = {
        "DUPLICATE_KEY": F.col("is_repeated"),
        **value_rules(),
        "TICKER_TOO_LONG": F.col("is_too_long"),
    }
    outcome = (
        F.when(~is_complete, DROPPED)
        .when(F.col("reasons") != "", REJECTED)
        .otherwise(ACCEPTED)
    )
    return (
        with_storage_prices(
            flag_duplicates(
                in_window,
                ["symbol", "day"],
                among=is_complete,
                pin=materialize,
                spread_by=salt_columns,
            )
        )
        .withColumn("reasons", violated_rules(rules))
        .withColumn("outcome", outcome)
        .select(
            "symbol",
            F.col("day").alias("date"),
            *BAR_PRICE_COLUMNS,
            "volume",
            "volatility",
            "outcome",
            "reasons",
            F.when(
                F.col("outcome") == REJECTED, F.struct(*RAW_BARS_SCHEMA.names)
            ).alias("raw"),
        )
    )


def accepted_bars(batch: DataFrame) -> DataFrame:
    """Return the accepted bars to store. Prices are unadjusted, so `adj_close` is a copy of the close."""
    return (
        batch.filter(F.col("outcome") == ACCEPTED)
        .withColumn("adj_close", F.col("close_price"))
        .select(BARS_SCHEMA.names)
    )


def rejected_rows(batch: DataFrame, run_day: date) -> DataFrame:
    """Return the rejected rows to quarantine, with their raw values."""
    rejected = batch.filter(F.col("outcome") == REJECTED)
    return rejected.select(
        "raw.*",
        F.col("date").alias("bar_date"),
        "reasons",
        F.lit(run_day).alias("run_day"),
    )


def summarise_batch(batch: DataFrame, windows: DataFrame) -> DataFrame:
    """Summarise each load window: `status`, row counts by outcome, and date range and mean volume of accepted bars."""
    is_accepted = F.col("outcome") == ACCEPTED
    outcome_by_column = {
        "rows_dropped": DROPPED,
        "rows_rejected": REJECTED,
        "rows_loaded": ACCEPTED,
    }
    totals = batch.groupBy("symbol").agg(
        *[
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in outcome_by_column.items()
        ],
        F.min(F.when(is_accepted, F.col("date"))).alias("loaded_from"),
        F.max(F.when(is_accepted, F.col("date"))).alias("loaded_through"),
        F.sum(F.when(is_accepted, F.col("volume").cast("decimal(20,0)"))).alias(
            "total_volume"
        ),
    )
    status = (
        F.when(~F.col("is_due"), "up_to_date")
        .when(F.col("rows_loaded") > 0, "loaded")
        .otherwise("no_new_rows")
    )
    return (
        windows.join(totals, "symbol", "left")
        .fillna(0, list(outcome_by_column))
        .withColumns(
            {
                "status": status,
                "avg_volume": F.expr("total_volume div nullif(rows_loaded, 0)"),
            }
        )
        .drop("total_volume")
    )


def merge_tickers(
    existing: DataFrame, summary: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the ticker dimension with the batch summary upserted. Only symbols with new bars change.

    `avg_volume` covers this batch only, not the full history. Existing `sector` and `created_at` values are
    preserved even if null, as is `first_date` for symbols that already had bars.
    """
    loaded = summary.filter(F.col("rows_loaded") > 0)
    preserved = existing.select(
        "symbol", "sector", "first_date", "created_at", F.lit(True).alias("is_stored")
    )
    upserts = loaded.join(preserved, "symbol", "left").select(
        "symbol",
        "name",
        market().alias("market"),
        "sector",
        F.when(F.isnull("last_loaded"), F.col("loaded_from"))
        .otherwise(F.col("first_date"))
        .alias("first_date"),
        F.col("loaded_through").alias("last_date"),
        "avg_volume",
        F.when(F.col("is_stored"), F.col("created_at"))
        .otherwise(timestamp_ntz_literal(run_at))
        .alias("created_at"),
    )
    return existing.join(loaded, "symbol", "left_anti").unionByName(upserts)


def build_load_report(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Report each watchlist symbol's outcome for the `run_at` load and its current warehouse coverage."""
    outcomes = warehouse.load_outcomes.read(run_at.date(), run_at.date()).filter(
        F.col("run_at") == timestamp_ntz_literal(run_at)
    )
    return (
        outcomes.select(
            "symbol", "status", "rows_dropped", "rows_rejected", "rows_loaded"
        )
        .join(symbol_coverage(warehouse.bars.read()), "symbol", "left")
        .fillna(0, ["bar_count"])
    )


def get_loaded_bars(warehouse: Warehouse, first_run: date, last_run: date) -> DataFrame:
    """Return the bars added by the runs from `first_run` through `last_run`, with the run date as `loaded_on`."""
    loaded_ranges = warehouse.load_outcomes.read(first_run, last_run).filter(
        F.col("rows_loaded") > 0
    )
    return (
        warehouse.bars.read(FIRST_DAY, last_run)
        .join(loaded_ranges, "symbol")
        .filter(F.col("date").between(F.col("loaded_from"), F.col("loaded_through")))
        .select(*BARS_SCHEMA.names, to_calendar_date("run_at").alias("loaded_on"))
    )


def _in_date_range(timestamp_column: str, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter on a timestamp column that supports Parquet predicate pushdown."""
    start_ts = datetime.combine(start_date, time.min)
    end_ts = datetime.combine(end_date, time.max)
    return F.col(timestamp_column).between(
        timestamp_ntz_literal(start_ts), timestamp_ntz_literal(end_ts)
    )


def _outcomes_to_record(summary: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the outcomes to upsert, so a no-op rerun never overwrites the outcome of an attempt that loaded bars."""
    has_loaded = F.col("rows_loaded") > 0
    noop_outcomes = summary.filter(~has_loaded).join(
        existing.filter(has_loaded), ["run_at", "symbol"], "left_anti"
    )
    return summary.filter(has_loaded).unionByName(noop_outcomes)
