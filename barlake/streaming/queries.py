"""Entry points that run the streaming jobs over all available input files in a data folder.

Each job returns its output table. Given a `state_dir`, it stores its tables and checkpoint there and resumes from
them; otherwise it starts with empty state in a scratch folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barlake.defaults import RUN_AT
from barlake.sources.inputs import INPUT_SCHEMAS, read_bars, read_table
from barlake.sources.scratch import new_scratch_path
from barlake.sources.warehouse import copy_to_temp_warehouse
from barlake.streaming import feedback, prices, requests
from barlake.streaming.deliveries import read_landing_stream
from barlake.streaming.ingest import ingest


def stream_ingest(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Stream the raw bars into a copy of the warehouse and return the added bars."""
    landing = _read_input_stream(spark, data_dir, "raw_bars")
    watchlist = read_table(spark, data_dir, "watchlist")
    return ingest(
        landing,
        copy_to_temp_warehouse(spark, data_dir),
        watchlist,
        run_at,
        new_scratch_path(spark, "stream"),
    )


def stream_latest_quote(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the latest known price for each symbol."""
    return prices.follow_latest_quotes(
        _read_input_stream(spark, data_dir, "raw_bars"),
        _resolve_state_dir(spark, state_dir),
    )


def stream_hourly_candles(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate intraday bars into hourly candles, updating them as late and restated rows arrive."""
    return prices.follow_hourly_candles(
        _read_input_stream(spark, data_dir, "raw_bars"),
        _resolve_state_dir(spark, state_dir),
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return daily alerts for prices that deviate from the symbol's last stored close by more than the threshold."""
    raw = _read_input_stream(spark, data_dir, "raw_bars")
    return prices.update_price_alerts(
        raw, read_bars(spark, data_dir), _resolve_state_dir(spark, state_dir)
    )


def stream_statement_audit(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Audit the assistant's statements and return hourly counts per verdict."""
    return requests.follow_verdicts(
        _read_input_stream(spark, data_dir, "agent_requests"),
        _resolve_state_dir(spark, state_dir),
    )


def stream_agent_sessions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's requests to the assistant."""
    return requests.follow_sessions(
        _read_input_stream(spark, data_dir, "agent_requests"),
        _resolve_state_dir(spark, state_dir),
    )


def stream_feedback_match(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return feedback given within a week of its forecast, joined to that forecast."""
    feedback_stream = _read_input_stream(spark, data_dir, "forecast_feedback")
    forecast_stream = _read_input_stream(spark, data_dir, "forecasts")
    return feedback.follow_feedback(
        feedback_stream, forecast_stream, _resolve_state_dir(spark, state_dir)
    )


def _read_input_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return read_landing_stream(
        spark, f"{data_dir}/{{{table_name}.parquet}}", INPUT_SCHEMAS[table_name]
    )


def _resolve_state_dir(spark: SparkSession, state_dir: str | None) -> str:
    return state_dir or new_scratch_path(spark, "stream")
