"""Next-close and next-volatility forecasting models, each trained on the pooled histories of all symbols.

Models train only on examples whose target is dated before the cutoff, and predict for bars on or after it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.prices import clip, price_ratio
from barlake.models.linear import LinearModel, ModelStore, fit_linear
from barlake.operators.returns import (
    RETURN_CLIP_LIMIT,
    symbol_window,
    moving_average,
    filter_positive_close,
    with_returns,
)
from barlake.sources.scratch import pin

NEXT_CLOSE = "next_close"

# Number of earlier bars a symbol must have before a bar is used as an example.
WARM_UP_BARS = 20

RETURN_FEATURES = {"last_return": 0, "second_last_return": 1, "third_last_return": 2}

# Volatility over the last day, week and month of bars, as in Corsi's heterogeneous autoregression (2009).
VOLATILITY_FEATURES = {"day_level": 1, "week_level": 5, "month_level": 20}

# Volatility is modelled as log(volatility + floor), which stays finite during trading halts.
VOLATILITY_FLOOR = 0.005


def forecast_next_close(
    bars: DataFrame,
    cutoff: date,
    store: ModelStore,
    input_limit: float = RETURN_CLIP_LIMIT,
) -> DataFrame:
    """Train a new version on lagged returns, save it, predict with the saved version and record its test errors.

    Log returns are clipped to `input_limit` so that stock splits and mistyped closes don't dominate the fit.
    """
    features = {
        name: F.lag("move", lag).over(symbol_window())
        for name, lag in RETURN_FEATURES.items()
    }
    returns_df = with_returns(bars).withColumn(
        "move", clip(F.col("log_return"), input_limit)
    )
    passthrough_cols = [
        "close_price",
        F.lead("close_price").over(symbol_window()).alias("next_close"),
    ]
    train_df, test_df = _train_test_split(
        returns_df, features, "move", passthrough_cols, cutoff
    )

    naive_model = LinearModel(0.0, dict.fromkeys(features, 0.0))
    version_no = store.save(
        NEXT_CLOSE, fit_linear(train_df, list(features), "target", naive_model), cutoff
    )
    growth_factor = F.exp(store.load(NEXT_CLOSE, version_no).predict())
    predictions = test_df.select(
        "symbol",
        "date",
        "close_price",
        "next_close",
        (F.col("close_price") * growth_factor).alias("predicted_close"),
    )
    store.record_errors(NEXT_CLOSE, version_no, _compute_test_errors(predictions))
    return predictions


def forecast_volatility(
    bars: DataFrame, cutoff: date, input_limit: float = 0.5
) -> DataFrame:
    """Predict each bar's next volatility. The model is fitted in log space, so it predicts a median, not a mean.

    Volatilities are clipped to `input_limit` so that data entry errors don't dominate the fit.
    """
    features = {
        name: moving_average("level", window_size)
        for name, window_size in VOLATILITY_FEATURES.items()
    }
    clipped = F.least(F.abs("volatility").cast("double"), F.lit(input_limit))
    log_vol_df = (
        filter_positive_close(bars)
        .filter(F.isnotnull("volatility"))
        .withColumn("level", F.log(clipped + VOLATILITY_FLOOR))
    )
    passthrough_cols = [
        "volatility",
        F.lead("volatility").over(symbol_window()).alias("next_volatility"),
    ]
    train_df, test_df = _train_test_split(
        log_vol_df, features, "level", passthrough_cols, cutoff
    )

    model = fit_linear(
        train_df,
        list(features),
        "target",
        fallback=LinearModel(0.0, {"month_level": 1.0}),
    )
    predicted = F.greatest(F.exp(model.predict()) - VOLATILITY_FLOOR, F.lit(0.0))
    return test_df.select(
        "symbol",
        "date",
        "volatility",
        "next_volatility",
        predicted.alias("predicted_volatility"),
    )


def _train_test_split(
    df: DataFrame,
    features: dict[str, Column],
    value_col: str,
    passthrough_cols: list[Column | str],
    cutoff: date,
) -> tuple[DataFrame, DataFrame]:
    """Build training and test sets in one pass over the histories, with the next bar's `value_col` as `target`."""
    examples = df.select(
        "symbol",
        "date",
        *passthrough_cols,
        *[feature.alias(name) for name, feature in features.items()],
        F.lead(value_col).over(symbol_window()).alias("target"),
        (F.lead("date").over(symbol_window()) < cutoff).alias("is_training"),
        (F.row_number().over(symbol_window()) > WARM_UP_BARS).alias("is_warm"),
    )
    examples = pin(examples.filter("is_warm"))
    return examples.filter("is_training"), examples.filter(F.col("date") >= cutoff)


def _compute_test_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and of a naive no-change baseline."""

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(
            F.abs(F.log(price_ratio(F.col(prediction_col), F.col("next_close"))))
        )

    return predictions.agg(
        F.count("next_close").alias("test_count"),
        mean_abs_log_error("predicted_close").alias("model_error"),
        mean_abs_log_error("close_price").alias("naive_error"),
    )
