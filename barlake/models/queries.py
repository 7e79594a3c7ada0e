"""Entry points for the model jobs, which read their input tables from a data directory.

Jobs that persist models or predictions write them under `models_dir`, or to scratch space if it is not set.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barlake.defaults import RUN_AT, RUN_DAY, TRAINING_CUTOFF
from barlake.models import (
    autoregression,
    clusters,
    forecasting,
    lstm,
    retraining,
    sentiment,
)
from barlake.models.linear import ModelStore
from barlake.models.versions import live_versions
from barlake.monitoring.feedback import weekly_votes
from barlake.sources.inputs import read_bars, read_table
from barlake.sources.scratch import new_scratch_path


def next_close_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    models_dir: str | None = None,
) -> DataFrame:
    """Train and save a model on the bars before `cutoff`, and predict the next close of every later bar."""
    store = ModelStore(spark, models_dir or new_scratch_path(spark, "models"))
    return forecasting.forecast_next_close(read_bars(spark, data_dir), cutoff, store)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on the bars before `cutoff`, and predict the next volatility of every later bar."""
    return forecasting.forecast_volatility(read_bars(spark, data_dir), cutoff)


def symbol_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoregressive model for each symbol and predict its next close."""
    return autoregression.symbol_autoregression(read_bars(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining over the full history against a naive no-change baseline."""
    return autoregression.walk_forward_backtest(read_bars(spark, data_dir))


def lstm_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    models_dir: str | None = None,
) -> DataFrame:
    """Score every symbol with every valid LSTM model version, and store the predictions."""
    bars = read_bars(spark, data_dir)
    versions = read_table(spark, data_dir, "model_versions")
    predictions = lstm.run_scoring(
        bars, versions, run_day, models_dir or new_scratch_path(spark, "models")
    )
    return predictions.select(lstm.SCORES_SCHEMA.names)


def model_retraining(
    spark: SparkSession,
    data_dir: str,
    at: datetime = RUN_AT,
    cutoff: date = TRAINING_CUTOFF,
    models_dir: str | None = None,
) -> DataFrame:
    """Retrain live LSTM models with too much negative feedback, and register the results as new versions."""
    registry = retraining.ModelRegistry(
        spark, models_dir or new_scratch_path(spark, "models")
    )
    registry.versions.insert_missing(read_table(spark, data_dir, "model_versions"))
    votes = weekly_votes(
        read_table(spark, data_dir, "forecast_feedback"),
        read_table(spark, data_dir, "forecasts"),
    )
    return retraining.retrain(registry, votes, read_bars(spark, data_dir), at, cutoff)


def forecast_explanations(
    spark: SparkSession, data_dir: str, at: datetime = RUN_AT
) -> DataFrame:
    """Explain each live model's latest predictions by zeroing one lagged return at a time."""
    live_df = live_versions(read_table(spark, data_dir, "model_versions"), at)
    return lstm.explain(read_bars(spark, data_dir), live_df, at.date())


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five groups by volatility, volume and price level."""
    return clusters.cluster_symbols(read_bars(spark, data_dir))


def feedback_sentiment(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 12, 1)
) -> DataFrame:
    """Classify remarks on or after `cutoff` as negative or positive, using a model trained on earlier remarks."""
    return sentiment.classify_remarks(
        read_table(spark, data_dir, "forecast_feedback"), cutoff
    )
