"""Storage for monitoring metrics. Each table has a primary key, so rerunning a monitor is idempotent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.logic import all_of
from barlake.sources.scratch import workspace
from barlake.sources.table import Table, partition_by_day, by_year

# Table name -> (key columns, partitioning). Partitioning is for tables that grow with every run.
TABLE_LAYOUTS = {
    "landing_quality": (["landing_date"], None),
    "delivery_sketches": (["landing_date"], by_year("landing_date")),
    "volatility_drift": (
        [
            "baseline_from",
            "baseline_through",
            "current_from",
            "current_through",
            "sector",
        ],
        None,
    ),
    "return_drift": (["divided_on", "symbol"], partition_by_day("divided_on")),
    "forecast_accuracy": (["model_id", "symbol"], None),
    "forecast_alerts": (["model_id", "target_date"], None),
    "retraining_requests": (["model_id", "week_start"], None),
}


class MetricsStore:
    """Manages the metrics tables under `root`. Each table's schema comes from the DataFrame written to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def upsert(self, name: str, metrics: DataFrame) -> DataFrame:
        """Upsert `metrics` by key and return the full table."""
        table = self._open(name, metrics)
        with workspace(self.spark) as materialize:
            table.upsert(materialize(metrics) if table.exists() else metrics)
        return table.read()

    def insert_missing(self, name: str, df: DataFrame) -> DataFrame:
        """Insert the rows whose keys don't exist yet and return the full table."""
        table = self._open(name, df)
        table.insert_missing(df)
        return table.read()

    def replace(self, name: str, metrics: DataFrame, **labels: date) -> DataFrame:
        """Overwrite the rows matching `labels` with `metrics` and return the new rows without the label columns."""
        table = self._open(
            name,
            metrics.withColumns(
                {label: F.lit(value) for label, value in labels.items()}
            ),
        )
        with workspace(self.spark) as materialize:
            table.replace_slice(
                materialize(metrics) if table.exists() else metrics, **labels
            )
        return (
            table.read()
            .filter(all_of(F.col(label) == value for label, value in labels.items()))
            .drop(*labels)
        )

    def _open(self, name: str, df: DataFrame) -> Table:
        table = Table(
            self.spark,
            f"{self.root}/{name}",
            df.schema.toNullable(),
            *TABLE_LAYOUTS[name],
        )
        table.recover()
        return table
