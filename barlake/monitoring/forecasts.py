"""Evaluation of logged forecasts against actual closing prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import to_calendar_date
from barlake.functions.prices import is_finite
from barlake.operators.dedupe import deduplicate_by_max
from barlake.operators.joins import join_bar_as_of
from barlake.operators.returns import filter_positive_close
from barlake.sources.scratch import pin

ALERT_DAYS = 7
ALERT_MIN_FORECASTS = 20
ALERT_RATIO = 1.2

# A forecast counts as a win only if its error is lower than the previous version's by more than this tolerance.
WIN_MARGIN = 1e-9


def score_forecasts(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest forecast per model, symbol and target date, with the actual `close` and absolute `error`.

    Only finite forecasts made before the target date are scored, and only against bars with a positive close.
    """
    valid = forecasts.filter(
        is_finite("predicted_close")
        & (to_calendar_date("made_at") < F.col("target_date"))
    )
    latest = deduplicate_by_max(
        valid, ["model_id", "symbol", "target_date"], ["made_at", "forecast_id"]
    )
    actuals = filter_positive_close(bars).select(
        "symbol",
        F.col("date").alias("target_date"),
        F.col("close_price").cast("double").alias("close"),
    )
    error = F.abs(F.col("predicted_close") - F.col("close"))
    return latest.join(actuals, ["symbol", "target_date"]).withColumn("error", error)


def forecast_accuracy(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and MAPE per model version and symbol."""
    error = F.col("error")
    return (
        score_forecasts(forecasts, bars)
        .groupBy("model_id", "symbol")
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg(error).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error / F.col("close")).alias("mape"),
        )
    )


def error_alerts(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each version's rolling weekly MAPE with a naive no-change baseline and flag clear underperformance."""
    naive_closes = filter_positive_close(bars).select(
        "symbol", "date", F.col("close_price").cast("double").alias("naive")
    )
    scored = pin(
        score_forecasts(forecasts, bars).withColumn(
            "made_on", to_calendar_date("made_at")
        )
    )
    daily_errors = (
        join_bar_as_of(scored, naive_closes, "made_on")
        .filter(F.isnotnull("naive"))
        .groupBy("model_id", "target_date")
        .agg(
            F.count("*").alias("forecasts"),
            F.sum(F.col("error") / F.col("close")).alias("model_errors"),
            F.sum(F.abs(F.col("naive") - F.col("close")) / F.col("close")).alias(
                "naive_errors"
            ),
        )
    )

    def rolling_sum(column: str) -> Column:
        window = (
            Window.partitionBy("model_id")
            .orderBy("day_number")
            .rangeBetween(1 - ALERT_DAYS, Window.currentRow)
        )
        return F.sum(column).over(window)

    exceeds_threshold = F.col("model_mape") > ALERT_RATIO * F.col("naive_mape")
    return (
        daily_errors.withColumn("day_number", F.unix_date("target_date"))
        .select(
            "model_id",
            "target_date",
            rolling_sum("forecasts").alias("forecast_count"),
            (rolling_sum("model_errors") / rolling_sum("forecasts")).alias(
                "model_mape"
            ),
            (rolling_sum("naive_errors") / rolling_sum("forecasts")).alias(
                "naive_mape"
            ),
        )
        .withColumn(
            "is_alert",
            (F.col("forecast_count") >= ALERT_MIN_FORECASTS) & exceeds_threshold,
        )
    )


def compare_versions(
    forecasts: DataFrame, bars: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compare each model version with its predecessor on the symbols and target dates that both predicted."""
    predecessor = F.lag("model_id").over(
        Window.partitionBy("model_name").orderBy("version_no")
    )
    lineage = versions.select(
        "model_id", predecessor.alias("previous_model_id"), "model_name"
    )
    scored = score_forecasts(forecasts, bars)
    previous_errors = scored.select(
        F.col("model_id").alias("previous_model_id"),
        "symbol",
        "target_date",
        F.col("error").alias("previous_error"),
    )
    return (
        scored.join(lineage, "model_id")
        .join(previous_errors, ["previous_model_id", "symbol", "target_date"])
        .groupBy("model_id", "previous_model_id", "model_name")
        .agg(
            F.count("*").alias("shared_count"),
            F.avg(F.col("error") / F.col("close")).alias("mape"),
            F.avg(F.col("previous_error") / F.col("close")).alias("previous_mape"),
            F.count_if(F.col("previous_error") - F.col("error") > WIN_MARGIN).alias(
                "win_count"
            ),
        )
    )
