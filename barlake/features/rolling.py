"""Build the rolling metrics table and refresh it incrementally after bar corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.returns import (
    symbol_window,
    cumulative_window,
    trailing_window,
    moving_average,
    with_returns,
)
from barlake.schemas import BAR_KEY, DATE, DOUBLE, STRING, make_schema
from barlake.sources.scratch import pin
from barlake.sources.table import Table, by_year

SHORT_WINDOW, LONG_WINDOW = 20, 50

FEATURE_SCHEMA = make_schema(
    symbol=STRING,
    date=DATE,
    sma_20=DOUBLE,
    sma_50=DOUBLE,
    mean_volume_20=DOUBLE,
    return_std_20=DOUBLE,
)


def feature_table(spark: SparkSession, root: str) -> Table:
    """Return the rolling metrics table under `root`."""
    return Table(
        spark, f"{root}/rolling_metrics", FEATURE_SCHEMA, BAR_KEY, by_year("date")
    )


def rolling_metrics(bars: DataFrame) -> DataFrame:
    """Compute moving averages and volatility for bars with a positive close. Each is null until its window is full."""
    return _with_rolling_metrics(bars).select(FEATURE_SCHEMA.names)


def refresh_features(
    features: Table, bars: DataFrame, corrected_keys: DataFrame
) -> DataFrame:
    """Refresh `features` from `bars` after the bars in `corrected_keys` changed, and return the recomputed rows.

    Only the histories of corrected symbols are shuffled, and only rows whose windows span a corrected date are
    replaced. If a bar's close is no longer positive, its feature row is deleted and later windows skip it.
    """
    features.recover()
    corrected_keys = corrected_keys.select(BAR_KEY)
    annotated_bars = (
        bars.join(corrected_keys, "symbol", "left_semi")
        .join(corrected_keys.withColumn("corrected_on", F.col("date")), BAR_KEY, "left")
        .withColumn("corrected_on", F.max("corrected_on").over(cumulative_window()))
    )
    window_start = F.coalesce(
        F.lag("date", LONG_WINDOW - 1).over(symbol_window()), "corrected_on"
    )
    refreshed = _with_rolling_metrics(annotated_bars).withColumn(
        "is_affected", F.col("corrected_on") >= window_start
    )
    refreshed = pin(refreshed.filter("is_affected").select(FEATURE_SCHEMA.names))
    features.replace(refreshed.select(BAR_KEY).union(corrected_keys), refreshed)
    return refreshed


def _with_rolling_metrics(bars: DataFrame) -> DataFrame:
    bar_number = F.row_number().over(symbol_window())
    metrics = {
        "sma_20": F.when(
            bar_number >= SHORT_WINDOW, moving_average("close", SHORT_WINDOW)
        ),
        "sma_50": F.when(
            bar_number >= LONG_WINDOW, moving_average("close", LONG_WINDOW)
        ),
        "mean_volume_20": F.when(
            bar_number >= SHORT_WINDOW, moving_average("volume", SHORT_WINDOW)
        ),
        "return_std_20": F.when(
            bar_number > SHORT_WINDOW,
            F.stddev_samp("log_return").over(trailing_window(SHORT_WINDOW)),
        ),
    }
    double_columns = {
        "close": F.col("close_price").cast("double"),
        "volume": F.col("volume").cast("double"),
    }
    return with_returns(bars).withColumns(double_columns).withColumns(metrics)
