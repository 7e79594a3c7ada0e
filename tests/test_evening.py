"""Tests for the evening pipeline run and LSTM retraining."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barlake.defaults import RUN_AT, TRAINING_CUTOFF
from barlake.models.layer import LSTMLayer
from barlake.models.lstm import prediction_table, version_validation_error
from barlake.models.retraining import ModelRegistry, retrain
from barlake.plans.evening import outbox_table, run_evening
from barlake.schemas import (
    MODEL_VERSIONS_SCHEMA,
    PRICE_LOOKUPS_SCHEMA,
    RAW_BARS_SCHEMA,
    TICKERS_SCHEMA,
)
from barlake.sources.inputs import read_bars
from barlake.sources.lease import Busy
from tests.builders import at, bar, make_bars_df, day, make_df, raw, ticker, watchlist
from tests.compare import assert_same_rows
from tests.faults import stopped_in_write_to

# One LSTM unit with all gates at 0.5 and a saturated candidate: after a positive return it predicts tanh(1 / 2) / 2 percent.
WEIGHTS = {
    "input_w": [0, 0, 100, 0],
    "hidden_w": [0] * 4,
    "gate_bias": [0] * 4,
    "output_w": [1],
}


def version(
    model_id: int,
    model_name: str,
    version_no: int,
    deployed_at: str | None = "2026-01-01",
    **overrides,
) -> dict:
    metadata = {
        "model_id": model_id,
        "model_name": model_name,
        "version_no": version_no,
    }
    metadata["deployed_at"] = deployed_at and at(deployed_at)
    return metadata | {"lookback": 1, "units": 1, "weights": WEIGHTS} | overrides


def test_evening_run_notifies_each_user_once_across_retries(spark, warehouse):
    bars = [
        bar("A", "2026-01-30", 100),
        bar("LONE", "2025-01-02", 7),
        bar("B", "2026-01-29"),
        bar("B", "2026-01-30"),
    ]
    warehouse.import_tables(
        make_df(spark, TICKERS_SCHEMA, map(ticker, ["A", "B", "LONE", "BARE"])),
        make_bars_df(spark, bars),
    )
    lookups = [
        (1, " a works", RUN_AT),
        (1, "A", RUN_AT),
        (1, "lone", RUN_AT),
        (2, "BARE", RUN_AT),
        (None, "B", RUN_AT),
    ]
    lookups += [(3, "B", at("2026-02-02 18:00:01")), (4, "unknown", RUN_AT)]
    inputs = (
        watchlist(spark, "A"),
        make_df(spark, RAW_BARS_SCHEMA, [raw("A", "2026-02-02")]),
        make_df(
            spark,
            MODEL_VERSIONS_SCHEMA,
            [
                version(1, "m", 1, "2025-01-01"),
                version(2, "m", 2),
                version(3, "m", 3, None),
            ],
        ),
        make_df(
            spark,
            PRICE_LOOKUPS_SCHEMA,
            [dict(zip(["user_id", "term", "asked_at"], row)) for row in lookups],
        ),
        RUN_AT,
    )
    predictions = prediction_table(spark, warehouse.root)
    with warehouse.writing(), pytest.raises(Busy):
        run_evening(warehouse, *inputs)
    with stopped_in_write_to(warehouse.bars.path):
        run_evening(warehouse, *inputs)
    assert not predictions.exists() and not outbox_table(warehouse).exists()
    run_evening(warehouse, *inputs)
    assert_same_rows(
        run_evening(warehouse, *inputs),
        [
            (
                1,
                "A",
                2,
                "A Works",
                day("2026-02-02"),
                102,
                100,
                102 * math.exp(math.tanh(0.5) / 200),
            ),
            (1, "LONE", None, "LONE Works", day("2025-01-02"), 7, None, None),
            (2, "BARE", None, "BARE Works", None, None, None, None),
        ],
    )
    assert_same_rows(
        predictions.read().select("symbol", "version_no"), [("A", 2), ("B", 2)]
    )
    assert_same_rows(outbox_table(warehouse).read().select("user_id"), [(1,), (2,)])


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer = LSTMLayer.untrained(3)
    inputs = rng.normal(size=(20, 5))
    targets = rng.normal(size=20)
    weights = rng.normal(0, 0.5, len(np.concatenate(layer)))

    def compute_mae(flat_weights: np.ndarray) -> float:
        return np.abs(layer.with_values(flat_weights).outputs(inputs) - targets).mean()

    numerical_gradient = [
        (compute_mae(weights + step) - compute_mae(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert layer.with_values(weights).gradient(inputs, targets) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_retraining_beats_naive_baseline_and_registers_once_after_retry(
    spark, sample_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    bars_df = read_bars(spark, sample_dir)
    versions = [
        version(1, "disliked", 1, lookback=10, units=4),
        version(7, "disliked", 5, None),
        version(2, "liked", 1),
    ]
    versions += [
        version(3, "too_long", 1, lookback=9000),
        version(4, "shapeless", 1, units=0),
        version(5, "late", 1),
    ]
    registry.versions.append(make_df(spark, MODEL_VERSIONS_SCHEMA, versions))
    weekly_votes = [
        (model_id, day("2026-02-02" if model_id == 5 else "2026-01-26"), model_id != 2)
        for model_id in (1, 2, 3, 4, 5, 7)
    ]
    votes_df = spark.createDataFrame(
        weekly_votes, "model_id long, week_start date, needs_retraining boolean"
    )
    with stopped_in_write_to(registry.errors.path):
        retrain(registry, votes_df, bars_df, RUN_AT, TRAINING_CUTOFF)
    retrained, *skipped = (
        retrain(registry, votes_df, bars_df, RUN_AT, TRAINING_CUTOFF)
        .orderBy("model_id")
        .collect()
    )

    assert [row[2:] for row in skipped] == [(False, *[None] * 9)] * 4
    new_versions_df = (
        registry.versions.read()
        .where("model_id > 7")
        .select("version_no", "deployed_at", version_validation_error())
    )
    assert (
        retrained.is_retrained,
        retrained.new_version_no,
        new_versions_df.collect(),
    ) == (True, 6, [(6, None, None)])

    bars_pdf = (
        bars_df.where("close_price > 0 AND date < '2026-02-02'")
        .toArrow()
        .to_pandas()
        .sort_values("date")
    )
    baseline_errors = (
        100
        * np.log(bars_pdf["close_price"].astype(float))
        .groupby(bars_pdf["symbol"])
        .diff()
        .abs()
    )
    is_target = bars_pdf.groupby("symbol").cumcount() > 10
    is_training = bars_pdf["date"] < TRAINING_CUTOFF
    train_baseline = baseline_errors[is_target & is_training]
    test_baseline = baseline_errors[is_target & ~is_training]
    assert (retrained.train_count, retrained.test_count) == (
        len(train_baseline),
        len(test_baseline),
    )
    assert (
        retrained.train_mae <= 0.995 * train_baseline.mean()
        and retrained.test_mae <= 1.02 * test_baseline.mean()
    )
