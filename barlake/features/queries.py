"""Entry points that run the feature jobs on the tables in a data directory. All writes go to scratch space."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.defaults import TRAINING_CUTOFF
from barlake.features import exponential, extremes, returns, rolling
from barlake.plans.corrections import apply_corrections
from barlake.sources.inputs import read_bars, read_table
from barlake.sources.scratch import new_scratch_path
from barlake.sources.warehouse import copy_to_temp_warehouse


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's simple, log and overnight returns."""
    return returns.daily_returns(read_bars(spark, data_dir))


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the table of moving averages, return volatility and average volume."""
    features = rolling.feature_table(spark, new_scratch_path(spark, "features"))
    features.append(rolling.rolling_metrics(read_bars(spark, data_dir)))
    return features.read()


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply bar corrections, refresh the stored feature table, and return the recomputed rows."""
    warehouse = copy_to_temp_warehouse(spark, data_dir)
    features = rolling.feature_table(spark, warehouse.root)
    features.append(rolling.rolling_metrics(warehouse.bars.read()))
    corrections = read_table(spark, data_dir, "bar_corrections")
    apply_corrections(warehouse, corrections)
    applied_corrections = warehouse.applied_corrections.read().join(
        corrections, "correction_id", "left_semi"
    )
    return rolling.refresh_features(
        features, warehouse.bars.read(), applied_corrections
    )


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trailing 52-week closing high and low."""
    return extremes.year_range(read_bars(spark, data_dir))


def drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return extremes.drawdowns(read_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the rest of the market."""
    return returns.market_beta(read_bars(spark, data_dir))


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's exponential moving averages and relative strength index."""
    return exponential.exponential_indicators(read_bars(spark, data_dir))


def sequence_windows(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Build sliding-window examples for the sequence model and write them partitioned by train/test split."""
    examples = returns.build_sequence_windows(read_bars(spark, data_dir), cutoff)
    return returns.write_splits(examples, new_scratch_path(spark, "sequences"))
