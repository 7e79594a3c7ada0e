"""Entry points that run the monitors on the tables in a data directory.

Monitors that persist metrics write them under `metrics_dir`, or to a scratch directory if none is given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.models.versions import with_live_version
from barlake.monitoring import deliveries, drift, feedback, forecasts, profiles
from barlake.monitoring.store import MetricsStore
from barlake.sources.inputs import read_bars, read_table, read_tickers
from barlake.sources.scratch import new_scratch_path, pin


def landing_quality_metrics(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Compute and store daily data quality metrics for missing values, duplicates and late-arriving rows."""
    raw_bars = read_table(spark, data_dir, "raw_bars")
    watchlist = read_table(spark, data_dir, "watchlist")
    return _open_metrics_store(spark, metrics_dir).upsert(
        "landing_quality", deliveries.landing_quality(raw_bars, watchlist)
    )


def approx_active_symbols(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches and merge them to estimate distinct symbols and bars per period."""
    sketches = deliveries.build_daily_sketches(read_table(spark, data_dir, "raw_bars"))
    return deliveries.activity_by_period(
        _open_metrics_store(spark, metrics_dir).upsert("delivery_sketches", sketches)
    )


def approx_volatility_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of volatility and volume."""
    return profiles.monthly_quantiles(read_bars(spark, data_dir))


def approx_popular_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently searched names and symbols, with approximate counts."""
    return profiles.popular_terms(read_table(spark, data_dir, "price_lookups"))


def volatility_drift(
    spark: SparkSession,
    data_dir: str,
    baseline: drift.DayRange = (date(2025, 1, 1), date(2025, 9, 30)),
    current: drift.DayRange = (date(2025, 11, 1), date(2026, 1, 31)),
    metrics_dir: str | None = None,
) -> DataFrame:
    """Compute and store each sector's volatility drift from the baseline period."""
    return _open_metrics_store(spark, metrics_dir).replace(
        "volatility_drift",
        drift.volatility_drift(
            read_bars(spark, data_dir), read_tickers(spark, data_dir), baseline, current
        ),
        baseline_from=baseline[0],
        baseline_through=baseline[1],
        current_from=current[0],
        current_through=current[1],
    )


def return_drift(
    spark: SparkSession,
    data_dir: str,
    divided_on: date = date(2025, 11, 1),
    metrics_dir: str | None = None,
) -> DataFrame:
    """Compute and store each symbol's drift in returns, comparing those on or after `divided_on` with earlier ones."""
    metrics = drift.return_drift(read_bars(spark, data_dir), divided_on)
    return _open_metrics_store(spark, metrics_dir).replace(
        "return_drift", metrics, divided_on=divided_on
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Compute and store forecast error metrics per model version and symbol."""
    metrics = forecasts.forecast_accuracy(
        read_table(spark, data_dir, "forecasts"), read_bars(spark, data_dir)
    )
    return _open_metrics_store(spark, metrics_dir).upsert("forecast_accuracy", metrics)


def forecast_error_alerts(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Compute and store daily alert flags for versions that clearly underperform a naive no-change baseline."""
    metrics = forecasts.error_alerts(
        read_table(spark, data_dir, "forecasts"), read_bars(spark, data_dir)
    )
    return _open_metrics_store(spark, metrics_dir).upsert("forecast_alerts", metrics)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's accuracy with its predecessor's."""
    forecast_log = read_table(spark, data_dir, "forecasts")
    versions = read_table(spark, data_dir, "model_versions")
    return forecasts.compare_versions(
        forecast_log, read_bars(spark, data_dir), versions
    )


def served_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged forecast with the model version that was live at prediction time."""
    return with_live_version(
        read_table(spark, data_dir, "forecasts"),
        read_table(spark, data_dir, "model_versions"),
    )


def retraining_triggers(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Return weekly vote metrics per model version and store a retraining request for each flagged week."""
    feedback_log = read_table(spark, data_dir, "forecast_feedback")
    forecast_log = read_table(spark, data_dir, "forecasts")
    weekly_metrics = pin(feedback.weekly_votes(feedback_log, forecast_log))
    requests = weekly_metrics.filter("needs_retraining").drop("needs_retraining")
    _open_metrics_store(spark, metrics_dir).insert_missing(
        "retraining_requests", requests
    )
    return weekly_metrics


def feedback_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent positive and negative feedback phrases per model version."""
    feedback_log = read_table(spark, data_dir, "forecast_feedback")
    forecast_log = read_table(spark, data_dir, "forecasts")
    return feedback.feedback_themes(feedback_log, forecast_log)


def _open_metrics_store(spark: SparkSession, metrics_dir: str | None) -> MetricsStore:
    return MetricsStore(spark, metrics_dir or new_scratch_path(spark, "metrics"))
