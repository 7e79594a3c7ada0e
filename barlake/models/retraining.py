"""Retrain live models flagged by negative user feedback and register the results as new, undeployed versions.

Retraining is idempotent: it first reserves a model ID and version number. A retry after an interruption reuses that
reservation, so no version is registered twice.
"""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.models import training
from barlake.models.layer import LSTMLayer
from barlake.models.versions import live_versions
from barlake.schemas import DATE, DOUBLE, INT, LONG, MODEL_VERSIONS_SCHEMA, make_schema
from barlake.sources.folders import Folders
from barlake.sources.lease import sole_writer
from barlake.sources.scratch import workspace
from barlake.sources.table import Table

RETRAININGS_SCHEMA = make_schema(
    parent_id=LONG, cutoff=DATE, model_id=LONG, version_no=INT
)
TRAINING_ERRORS_SCHEMA = make_schema(
    model_id=LONG, train_count=LONG, test_count=LONG, train_mae=DOUBLE, test_mae=DOUBLE
)


class ModelRegistry:
    """LSTM registry tables under `root`: model `versions`, the `retrainings` that produced them and their `errors`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.versions = Table(
            spark, f"{root}/model_versions", MODEL_VERSIONS_SCHEMA, ["model_id"]
        )
        self.retrainings = Table(
            spark, f"{root}/retrainings", RETRAININGS_SCHEMA, ["parent_id", "cutoff"]
        )
        self.errors = Table(
            spark, f"{root}/training_errors", TRAINING_ERRORS_SCHEMA, ["model_id"]
        )


def retrain(
    registry: ModelRegistry,
    weekly_votes: DataFrame,
    bars: DataFrame,
    at: datetime,
    cutoff: date,
) -> DataFrame:
    """Retrain live versions flagged in a week starting before the date of `at`, and report on all live versions.

    A new version inherits its parent's lookback and units, and trains on every example whose target precedes `cutoff`.
    Later examples, up to the day before `at`, form the test set. Versions with an invalid shape or no training
    examples are skipped.
    """
    spark = bars.sparkSession
    with sole_writer(Folders(spark, registry.root), registry.root) as lease, workspace(
        spark
    ) as pin:
        series = pin(
            training.build_input_series(bars.filter(F.col("date") < at.date()), cutoff)
        )
        has_examples = F.col("lookback").between(
            1, series.agg(F.max("n_training") - 1).scalar()
        )
        flagged_weeks = weekly_votes.filter(
            F.col("needs_retraining") & (F.col("week_start") < at.date())
        )
        live_df = live_versions(registry.versions.read(), at)
        to_retrain = pin(
            live_df.join(flagged_weeks, "model_id", "left_semi").filter(
                has_examples & (F.col("units") > 0)
            )
        )
        if not to_retrain.isEmpty():
            blocks = training.group_into_blocks(series)
            lease.confirm()
            new_versions = pin(_reserve_next_versions(registry, to_retrain, cutoff))
            if pending := new_versions.join(
                registry.versions.read(), "model_id", "left_anti"
            ).collect():
                initial = {
                    row.model_id: training.Model(
                        row.lookback, LSTMLayer.untrained(row.units)
                    )
                    for row in pending
                }
                trained = training.train(blocks, initial).items()
                rows = [
                    {"model_id": model_id, "weights": model.layer._asdict()}
                    for model_id, model in trained
                ]
                weights = spark.createDataFrame(pa.Table.from_pylist(rows))
                lease.confirm()
                registry.versions.append(
                    new_versions.join(weights, "model_id").to(MODEL_VERSIONS_SCHEMA)
                )
            stored = (
                registry.versions.read()
                .join(new_versions, "model_id", "left_semi")
                .collect()
            )
            models = {
                row.model_id: training.Model(
                    row.lookback, LSTMLayer(*map(np.array, row.weights))
                )
                for row in stored
            }
            registry.errors.insert_missing(training.errors(blocks, models))
    return _build_retraining_report(registry, at, cutoff)


def _reserve_next_versions(
    registry: ModelRegistry, to_retrain: DataFrame, cutoff: date
) -> DataFrame:
    """Reserve or reuse a model ID and version number per retraining, and return the new versions without weights."""
    versions = registry.versions.read()
    reservations = registry.retrainings.read()
    parent_names = versions.select(F.col("model_id").alias("parent_id"), "model_name")
    id_cols = ["model_name", "model_id", "version_no"]
    allocated_ids = versions.select(id_cols).union(
        reservations.join(parent_names, "parent_id").select(id_cols)
    )
    parents = to_retrain.selectExpr(
        "model_id AS parent_id", "model_name", "lookback", "units"
    )
    parents = parents.withColumn("cutoff", F.lit(cutoff))
    next_versions = allocated_ids.groupBy("model_name").agg(
        (F.max("version_no") + 1).alias("version_no")
    )
    next_id = allocated_ids.agg(F.max("model_id")).scalar() + F.row_number().over(
        Window.orderBy("parent_id")
    )
    registry.retrainings.insert_missing(
        parents.join(next_versions, "model_name").withColumn("model_id", next_id)
    )
    return parents.join(registry.retrainings.read(), ["parent_id", "cutoff"])


def _build_retraining_report(
    registry: ModelRegistry, at: datetime, cutoff: date
) -> DataFrame:
    versions = registry.versions.read()
    new_versions = (
        registry.retrainings.read()
        .filter(F.col("cutoff") == cutoff)
        .join(versions.select("model_id", "weights.*"), "model_id")
        .join(registry.errors.read(), "model_id")
        .drop("model_id", "cutoff")
        .withColumnsRenamed({"parent_id": "model_id", "version_no": "new_version_no"})
    )
    live_df = (
        live_versions(versions, at)
        .select("model_id", "model_name")
        .join(new_versions, "model_id", "left")
    )
    is_retrained = F.isnotnull("new_version_no").alias("is_retrained")
    return live_df.select(
        "model_id", "model_name", is_retrained, *new_versions.columns[1:]
    )
