"""Check exact models against reference implementations, and trained models for accuracy on held-out data."""

from __future__ import annotations

import math
from datetime import timedelta
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.models import lstm, queries
from barlake.models.autoregression import symbol_autoregression
from barlake.models.clusters import FEATURES, cluster_symbols
from barlake.models.forecasting import (
    NEXT_CLOSE,
    forecast_next_close,
    forecast_volatility,
)
from barlake.models.linear import ModelStore
from barlake.models.sentiment import classify_remarks
from barlake.models.versions import live_versions
from barlake.schemas import FEEDBACK_SCHEMA, MODEL_VERSIONS_SCHEMA
from barlake.sources.inputs import read_bars
from tests.builders import at, bar, make_bars_df, make_daily_bars, day, make_df
from tests.compare import assert_same_rows, collect_rows

RUN_DAY = day("2025-01-09")
HISTORIES = {
    "A": [10, 11, 9, 9, 12, 10, 13, 14],
    "B": [5, 6, 7, 0.07],
    "C": [5, 6, 7],
    "D": [3, 4, 3, 4, 5, 3],
}


def version(number: int, lookback: int | None = 3, units: int = 2, **overrides) -> dict:
    rng = Random(number)
    sizes = {
        "input_w": 4 * units,
        "hidden_w": 4 * units * units,
        "gate_bias": 4 * units,
        "output_w": units,
    }
    weights = {
        name: [rng.gauss(0, 1) for _ in range(size)] for name, size in sizes.items()
    }
    model_params = {"lookback": lookback, "units": units, "weights": weights}
    return {
        "model_id": number,
        "model_name": "close",
        "version_no": number,
        **model_params,
        **overrides,
    }


def make_version_with_weights(number: int, **overrides) -> dict:
    return version(number, weights=version(number)["weights"] | overrides)


def compute_reference_prediction(
    model: dict, closes: list[float], masked_lag: int = 0
) -> float:
    weights, units = model["weights"], model["units"]
    inputs = [100 * math.log(curr / prev) for prev, curr in zip(closes, closes[1:])][
        -model["lookback"] :
    ]
    if masked_lag:
        inputs[-masked_lag] = 0
    hidden, cell = [0.0] * units, [0.0] * units
    for value in inputs:
        preactivations = [
            weights["input_w"][row] * value
            + np.dot(weights["hidden_w"][row * units : (row + 1) * units], hidden)
            + weights["gate_bias"][row]
            for row in range(4 * units)
        ]
        gates = [1 / (1 + math.exp(min(-z, 700))) for z in preactivations]
        cell = [
            gates[units + n] * cell[n]
            + gates[n] * math.tanh(preactivations[2 * units + n])
            for n in range(units)
        ]
        hidden = [gates[3 * units + n] * math.tanh(cell[n]) for n in range(units)]
    return closes[-1] * math.exp(np.dot(weights["output_w"], hidden) / 100)


VALID_MODELS = [version(1), version(2, lookback=5, units=3), version(3, lookback=50)]
RUNNABLE_CASES = [
    (model, *entry)
    for model in VALID_MODELS
    for entry in HISTORIES.items()
    if len(entry[1]) > model["lookback"]
]


@pytest.fixture
def short_histories(spark, monkeypatch):
    """Return bars scored in several symbol and model batches. Scoring ignores non-positive closes and bars past the cutoff."""
    monkeypatch.setattr(lstm, "SYMBOLS_PER_BLOCK", 1)
    monkeypatch.setattr(lstm, "WEIGHTS_PER_PACK", 30)
    rows = [
        row
        for symbol, closes in HISTORIES.items()
        for row in make_daily_bars(symbol, closes)
    ]
    return make_bars_df(spark, rows + make_daily_bars("D", [0, -1, 99], "2025-01-07"))


def bar_date(closes: list[float], lag: int = 1):
    return day("2025-01-01") + timedelta(days=len(closes) - lag)


def test_scoring_is_idempotent_and_reports_invalid_versions(
    spark, short_histories, tmp_path
):
    invalid_cases = [
        (version(4, lookback=None), "BAD_SHAPE"),
        (version(5, units=0), "BAD_SHAPE"),
        (version(6, weights=None), "MISSING_WEIGHTS"),
        (make_version_with_weights(7, output_w=[1.0]), "WRONG_WEIGHT_COUNT"),
        (version(8) | {"units": 2**31 - 1}, "WRONG_WEIGHT_COUNT"),
        (make_version_with_weights(9, output_w=[1.0, math.nan]), "WEIGHT_NOT_FINITE"),
        (make_version_with_weights(10, output_w=[1.0, None]), "WEIGHT_NOT_FINITE"),
    ]
    versions_df = make_df(
        spark,
        MODEL_VERSIONS_SCHEMA,
        VALID_MODELS + [model for model, _ in invalid_cases],
    )
    for _ in range(2):
        scores_df = lstm.run_scoring(
            short_histories, versions_df, RUN_DAY, str(tmp_path)
        )
    assert_same_rows(
        scores_df.select(lstm.SCORES_SCHEMA.names),
        [
            (
                model["model_id"],
                symbol,
                bar_date(closes),
                compute_reference_prediction(model, closes),
            )
            for model, symbol, closes in RUNNABLE_CASES
        ],
    )
    assert_same_rows(
        scores_df.drop(*lstm.SCORES_SCHEMA.names).distinct(),
        [("close", 1, RUN_DAY), ("close", 2, RUN_DAY)],
    )
    reported_df = (
        lstm.unusable_version_table(spark, str(tmp_path))
        .read()
        .select("model_id", "problem")
    )
    assert_same_rows(
        reported_df, [(model["model_id"], problem) for model, problem in invalid_cases]
    )


def test_explanations_mask_one_input_at_a_time(spark, short_histories):
    explanations = collect_rows(
        lstm.explain(
            short_histories,
            make_df(spark, MODEL_VERSIONS_SCHEMA, VALID_MODELS),
            RUN_DAY,
        )
    )
    assert_same_rows(
        explanations,
        [
            (model["model_id"], symbol, lag, bar_date(closes, lag))
            + (
                compute_reference_prediction(model, closes),
                compute_reference_prediction(model, closes, lag),
            )
            for model, symbol, closes in RUNNABLE_CASES
            for lag in range(1, model["lookback"] + 1)
        ],
    )
    (zero_return_row,) = [row for row in explanations if row[:3] == (2, "A", 5)]
    assert zero_return_row[-1] == zero_return_row[-2]


def test_live_version_is_latest_deployed(spark):
    deploy_times = [
        "2025-01-01",
        "2025-02-01",
        "2025-02-01",
        "2025-01-15",
        "2025-02-02",
        None,
    ]
    versions = [
        version(number, deployed_at=time and at(time))
        for number, time in enumerate(deploy_times, 1)
    ]
    live_df = live_versions(
        make_df(spark, MODEL_VERSIONS_SCHEMA, versions), at("2025-02-01")
    )
    assert [row.model_id for row in live_df.collect()] == [3]


def test_autoregression_matches_least_squares_when_full_rank(spark):
    rng = np.random.default_rng(0)
    walk = (100 * np.exp(rng.normal(0, 0.06, 200).cumsum())).round(4)
    histories = {
        "WALK": walk,
        "JUST": walk[:64],
        "SHORT": walk[:63],
        "FLAT": [5] * 80,
        "SEESAW": [5, 5.1] * 40,
    }
    histories |= {
        "CYCLE": [5, 5.1, 5.3] * 30,
        "SOARING": (1.15 ** np.arange(80)).round(4),
    }
    histories["CALM"] = (walk / 1e3 + 1e4).round(4)
    expected = []
    for symbol, closes in histories.items():
        returns = np.log(np.divide(closes[1:], closes[:-1])).clip(-0.1, 0.1)
        design_matrix = np.column_stack(
            [np.ones(len(returns) - 3), returns[2:-1], returns[1:-2], returns[:-3]]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(
            design_matrix, returns[3:], rcond=1e-10
        )
        predicted = closes[-1] * math.exp(coefficients @ [1, *returns[:-4:-1]])
        values = (
            [*map(float, coefficients), float(predicted)] if rank == 4 else [None] * 5
        )
        if len(design_matrix) >= 60:
            expected.append(
                (symbol, len(design_matrix), *values[:4], bar_date(closes), values[4])
            )
    rows = [
        row
        for symbol, closes in histories.items()
        for row in make_daily_bars(symbol, closes)
    ]
    assert_same_rows(symbol_autoregression(make_bars_df(spark, rows)), expected)


def test_next_close_forecast_meets_accuracy_thresholds_on_held_out_bars(
    spark, sample_dir
):
    pdf = (
        queries.next_close_forecast(spark, sample_dir)
        .dropna()
        .drop("symbol", "date")
        .toPandas()
        .astype(float)
    )
    predicted, actual = (
        np.log(pdf[name] / pdf["close_price"])
        for name in ("predicted_close", "next_close")
    )
    assert len(pdf) >= 3000
    assert (predicted - actual).abs().mean() <= 1.02 * actual.abs().mean()
    assert predicted.rank().corr(actual.rank()) >= 0.04


def test_volatility_forecast_beats_naive_and_median_baselines(spark, sample_dir):
    pdf = (
        queries.volatility_forecast(spark, sample_dir)
        .dropna()
        .drop("symbol", "date")
        .toPandas()
        .astype(float)
    )
    train_df = read_bars(spark, sample_dir).where(
        "date < '2025-10-01' AND close_price > 0"
    )
    mae = (pdf["predicted_volatility"] - pdf["next_volatility"]).abs().mean()
    assert pdf["predicted_volatility"].between(0, 1).all()
    for baseline in (
        pdf["volatility"],
        train_df.agg(F.median("volatility")).first()[0],
    ):
        assert mae <= 0.95 * (baseline - pdf["next_volatility"]).abs().mean()


def test_predictions_have_no_lookahead_bias(spark, sample_dir, tmp_path):
    bars_df = read_bars(spark, sample_dir)
    cutoff = day("2025-10-01")
    store = ModelStore(spark, str(tmp_path))
    for forecast in (partial(forecast_next_close, store=store), forecast_volatility):
        with_future_df = forecast(bars_df, cutoff).where(F.col("date") == cutoff)
        without_future_df = forecast(bars_df.where(F.col("date") <= cutoff), cutoff)
        assert_same_rows(
            *[
                df.drop("next_close", "next_volatility")
                for df in (with_future_df, without_future_df)
            ]
        )


def test_retraining_adds_version_and_preserves_previous_versions(spark, tmp_path):
    bars_df = make_bars_df(spark, make_daily_bars("A", [10, 10.2] * 30))
    store = ModelStore(spark, str(tmp_path))
    untrained_rows = forecast_next_close(bars_df, day("2025-01-01"), store).collect()
    assert len(untrained_rows) == 40 and all(
        row.predicted_close == float(row.close_price) for row in untrained_rows
    )
    first_model = store.load(NEXT_CLOSE, 1)

    forecast_next_close(bars_df, day("2025-02-15"), store)
    assert store.load(NEXT_CLOSE, 1) == first_model != store.load(NEXT_CLOSE, 2)
    cutoffs_df = store.models.read().select("version_no", "trained_before")
    assert_same_rows(cutoffs_df, [(1, day("2025-01-01")), (2, day("2025-02-15"))])
    errors_df = store.test_errors.read().selectExpr(
        "version_no", "test_count", "round(model_error / naive_error, 2)"
    )
    assert_same_rows(errors_df, [(1, 39, 1.0), (2, 14, 0.0)])


def test_models_handle_constant_prices(spark, tmp_path):
    bars_df = make_bars_df(spark, make_daily_bars("A", [5] * 60))
    cutoff = day("2025-02-15")
    predictions_df = forecast_next_close(
        bars_df, cutoff, ModelStore(spark, str(tmp_path))
    )
    assert {row.predicted_close for row in predictions_df.collect()} == {5}
    assert all(
        0 <= row.predicted_volatility < 1e-9
        for row in forecast_volatility(bars_df, cutoff).collect()
    )


def test_clustering_converges_with_low_inertia(spark, sample_dir):
    pdf = queries.symbol_clusters(spark, sample_dir).toPandas()
    scaled = (pdf[FEATURES] - pdf[FEATURES].mean()) / pdf[FEATURES].std(ddof=0)
    centroids = scaled.groupby(pdf["cluster"]).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert set(pdf["cluster"]) <= set(range(5))
    assert (centroids.index[distances.argmin(axis=1)] == pdf["cluster"]).mean() >= 0.98
    assert (
        (scaled - centroids.loc[pdf["cluster"]].to_numpy()) ** 2
    ).sum().sum() <= 0.6 * (scaled**2).sum().sum()


def test_symbols_with_identical_features_share_a_cluster(spark):
    histories = {"A": [2] * 30, "B": [2] * 40, "C": [9] * 30, "D": [*[9] * 29, 0]}
    rows = [
        row
        for symbol, closes in histories.items()
        for row in make_daily_bars(symbol, closes)
    ]
    actual = {
        row.symbol: row for row in cluster_symbols(make_bars_df(spark, rows)).collect()
    }
    assert set(actual) == {"A", "B", "C"}
    assert actual["A"].cluster == actual["B"].cluster != actual["C"].cluster
    assert actual["C"][1:4] == pytest.approx((0, math.log(1001), math.log(9)))


def test_sentiment_meets_balanced_accuracy_threshold_on_held_out_remarks(
    spark, sample_dir
):
    pdf = queries.feedback_sentiment(spark, sample_dir).toPandas()
    assert set(pdf["predicted_label"]) == {"negative", "positive"}
    assert (pdf["label"] == pdf["predicted_label"]).groupby(
        pdf["label"]
    ).mean().mean() >= 0.8


def test_sentiment_learns_negation_emoji_and_unsegmented_text(spark):
    # Synthetic remarks.
    train_cases = [("not bad", 5), ("good", 4), ("预测很准", 5), ("👍", 5)] * 20
    train_cases += [("not good", 1), ("bad", 2), ("预测太差", 1), ("👎", 1)] * 3
    test_cases = {
        "NOT BAD": "positive",
        "Not good!": "negative",
        "太差了": "negative",
        "很准": "positive",
        "so 👎": "negative",
    }
    rows = [
        {"remark": remark, "rating": rating, "given_at": at("2025-11-30 23:59")}
        for remark, rating in train_cases
    ]
    rows = [
        {"remark": remark, "given_at": at("2025-12-01")}
        for remark in [*test_cases, " \n", None]
    ] + rows
    feedback_df = make_df(
        spark,
        FEEDBACK_SCHEMA,
        [row | {"feedback_id": i} for i, row in enumerate(rows)] * 2,
    )
    expected = [(i, None, label) for i, label in enumerate(test_cases.values())]
    assert_same_rows(classify_remarks(feedback_df, day("2025-12-01")), expected)

    single_class_df = classify_remarks(
        feedback_df.where("rating IS NULL OR rating < 3"), day("2025-12-01")
    )
    assert {row.predicted_label for row in single_class_df.collect()} == {"negative"}


def test_forecasts_are_not_capped(spark, tmp_path):
    rng = np.random.default_rng(0)
    cutoff = day("2025-03-12")
    closes = np.exp(np.cumsum(rng.uniform(0.18, 0.22, 80)))
    bars_and_highs = zip(
        make_daily_bars("A", closes), closes * rng.uniform(1.8, 1.9, 80)
    )
    bars_df = make_bars_df(
        spark,
        [
            bar("A", row["date"], row["close_price"], high_price=high)
            for row, high in bars_and_highs
        ],
    )
    predictions_df = forecast_next_close(
        bars_df, cutoff, ModelStore(spark, str(tmp_path)), input_limit=1.0
    )
    assert (
        min(
            row.predicted_close / float(row.close_price)
            for row in predictions_df.collect()
        )
        > 1.15
    )
    assert (
        min(
            row.predicted_volatility
            for row in forecast_volatility(bars_df, cutoff, input_limit=1.0).collect()
        )
        > 0.7
    )
