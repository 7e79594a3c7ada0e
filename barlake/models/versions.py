"""Point-in-time lookups of live model versions in the model registry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import timestamp_ntz_literal


def live_versions(versions: DataFrame, at: datetime) -> DataFrame:
    """Return each model's most recently deployed version as of `at`, breaking ties by highest version number."""
    return (
        _with_retired_at(versions)
        .filter(_is_live(timestamp_ntz_literal(at)))
        .drop("retired_at")
    )


def with_live_version(forecasts: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each forecast to its model's live version as of `made_at`, and add its own version's `role` at that time."""
    registered = versions.select(
        "model_id",
        "model_name",
        "version_no",
        F.col("deployed_at").alias("own_deployed_at"),
    )
    live_intervals = _with_retired_at(versions).select(
        F.col("model_name").alias("live_name"),
        F.col("model_id").alias("live_model_id"),
        "deployed_at",
        "retired_at",
    )
    role = (
        F.when(F.isnull("model_name"), "unknown")
        .when(F.col("model_id") == F.col("live_model_id"), "live")
        .when(F.col("own_deployed_at") <= F.col("made_at"), "retired")
        .otherwise("trial")
    )
    return (
        forecasts.select("forecast_id", "model_id", "made_at")
        .distinct()
        .join(registered, "model_id", "left")
        .join(
            live_intervals,
            (F.col("model_name") == F.col("live_name")) & _is_live(F.col("made_at")),
            "left",
        )
        .select(
            "forecast_id",
            "model_id",
            "model_name",
            "version_no",
            "live_model_id",
            role.alias("role"),
        )
    )


def _with_retired_at(versions: DataFrame) -> DataFrame:
    """Filter to deployed versions and add `retired_at`, the time of the same model's next deployment."""
    window = Window.partitionBy("model_name").orderBy("deployed_at", "version_no")
    return versions.filter(F.isnotnull("deployed_at")).withColumn(
        "retired_at", F.lead("deployed_at").over(window)
    )


def _is_live(at: Column) -> Column:
    return (F.col("deployed_at") <= at) & (
        F.isnull("retired_at") | (at < F.col("retired_at"))
    )
