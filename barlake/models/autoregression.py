"""Batch least-squares regressions: one per symbol, or one per month of a backtest.

Each fit needs only a few sufficient statistics, so all fits come from one aggregation and are solved in closed form.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import month_start
from barlake.functions.prices import clip
from barlake.operators.calendar import cumulative_calendar_window
from barlake.operators.returns import RETURN_CLIP_LIMIT, symbol_window, with_returns

LAGS = (1, 2, 3)

# If the determinant of the lags' correlation matrix is below this, they are numerically collinear and no fit is unique.
_SINGULARITY_TOLERANCE = 1e-12


def symbol_autoregression(bars: DataFrame, min_examples: int = 60) -> DataFrame:
    """Fit an AR(3) model to each symbol's returns and predict its next close."""
    return_cols = [f"move_{lag}" for lag in (0, *LAGS)]
    lag_pairs = [(i, j) for i, j in combinations_with_replacement((0, *LAGS), 2) if j]
    symbol_stats = (
        _build_lagged_examples(bars, len(LAGS))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("example_count"),
            F.max("date").alias("last_date"),
            *[
                F.max_by(name, "date").alias(f"last_{name}")
                for name in ["close_price", *return_cols[:-1]]
            ],
            *[F.avg(name).alias(f"mean_{name}") for name in return_cols],
            *[
                F.covar_pop(return_cols[i], return_cols[j]).alias(f"cov_{i}_{j}")
                for i, j in lag_pairs
            ],
        )
        .filter(F.col("example_count") >= min_examples)
    )

    def build_cov_matrix(column_lags: tuple[int, ...]) -> list[list[Column]]:
        return [
            [F.col(f"cov_{min(i, j)}_{max(i, j)}") for j in column_lags] for i in LAGS
        ]

    # Cramer's rule: solve for each lag's weight by replacing its matrix column with that of the target (lag 0).
    is_solvable = F.col("determinant") > _SINGULARITY_TOLERANCE * F.col(
        "cov_1_1"
    ) * F.col("cov_2_2") * F.col("cov_3_3")
    weights = {
        f"weight_{lag}": F.when(
            is_solvable,
            _determinant(build_cov_matrix(tuple(0 if j == lag else j for j in LAGS)))
            / F.col("determinant"),
        )
        for lag in LAGS
    }
    intercept = F.col("mean_move_0") - sum(
        F.col(f"weight_{lag}") * F.col(f"mean_move_{lag}") for lag in LAGS
    )
    predicted_return = intercept + sum(
        F.col(f"weight_{lag}") * F.col(f"last_move_{lag - 1}") for lag in LAGS
    )
    return (
        symbol_stats.withColumn("determinant", _determinant(build_cov_matrix(LAGS)))
        .withColumns(weights)
        .select(
            "symbol",
            "example_count",
            intercept.alias("intercept"),
            *weights,
            "last_date",
            (F.col("last_close_price") * F.exp(predicted_return)).alias(
                "predicted_close"
            ),
        )
    )


def walk_forward_backtest(bars: DataFrame, min_examples: int = 100) -> DataFrame:
    """For each month, fit an AR(1) model to the returns of all earlier months and evaluate it on that month.

    Training statistics are running totals of the monthly aggregates, so the bars are not rescanned for each fit.
    """
    x, y = F.col("move_1"), F.col("move_0")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    train_window = cumulative_calendar_window("month_start", include_current=False)
    stats = (
        _build_lagged_examples(bars, 1)
        .groupBy(month_start("date").alias("month_start"))
        .agg(
            F.min(x).alias("low"),
            F.max(x).alias("high"),
            *[F.sum(term).alias(name) for name, term in terms.items()],
        )
        .withColumns(
            {f"train_{name}": F.sum(name).over(train_window) for name in terms}
        )
        .withColumn(
            "x_varies",
            F.min("low").over(train_window) < F.max("high").over(train_window),
        )
        .filter((F.col("train_n") >= min_examples) & F.col("x_varies"))
    )

    train = {name: F.col(f"train_{name}") / F.col("train_n") for name in terms}
    test = {name: F.col(name) / F.col("n") for name in terms}
    slope = F.col("slope")
    intercept = F.col("intercept")
    test_mse = (
        test["yy"]
        - 2 * (intercept * test["y"] + slope * test["xy"])
        + (
            intercept * intercept
            + 2 * intercept * slope * test["x"]
            + slope * slope * test["xx"]
        )
    )
    return (
        stats.withColumn(
            "slope",
            F.try_divide(
                train["xy"] - train["x"] * train["y"], train["xx"] - train["x"] ** 2
            ),
        )
        .withColumn("intercept", train["y"] - slope * train["x"])
        .select(
            "month_start",
            F.col("train_n").alias("train_count"),
            F.col("n").alias("test_count"),
            "slope",
            "intercept",
            F.sqrt(F.abs(test_mse)).alias("model_rmse"),
            F.sqrt(test["yy"]).alias("naive_rmse"),
        )
    )


def _build_lagged_examples(bars: DataFrame, max_lag: int) -> DataFrame:
    """Add the clipped log return `move_0` and `max_lag` lags, `move_1` being the most recent; drop incomplete rows."""
    return (
        with_returns(bars)
        .withColumn("move_0", clip(F.col("log_return"), RETURN_CLIP_LIMIT))
        .withColumns(
            {
                f"move_{lag}": F.lag("move_0", lag).over(symbol_window())
                for lag in range(1, max_lag + 1)
            }
        )
        .filter(F.isnotnull(f"move_{max_lag}"))
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
