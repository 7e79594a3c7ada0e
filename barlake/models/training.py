"""Distributed LSTM training on all symbols' histories using iterative parameter averaging.

Symbols are hash-partitioned into blocks of bounded size. In each epoch, every block updates the weights on its own
examples, and Spark averages the results weighted by example count. See McDonald et al., "Distributed Training
Strategies for the Structured Perceptron" (2010). Sliding windows are built inside each task to avoid shuffling them
between executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value
from barlake.models.layer import LSTMLayer
from barlake.models.lstm import PERCENT
from barlake.operators.returns import compute_returns

register_pickle_by_value(__name__)

INPUTS_PER_BLOCK = 25_000
BATCH_SIZE = 256
LEARNING_RATES = (0.02, 0.02, 0.01, 0.004)


class Model(NamedTuple):
    """An LSTM layer and its input sequence length."""

    lookback: int
    layer: LSTMLayer


def build_input_series(bars: DataFrame, cutoff: date) -> DataFrame:
    """Collect each symbol's `inputs` in date order; the first `n_training` are dated before `cutoff`."""
    observation = F.struct("date", (PERCENT * F.col("log_return")).alias("input"))
    return (
        compute_returns(bars)
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(observation))["input"].alias("inputs"),
            F.count_if(F.col("date") < cutoff).alias("n_training"),
        )
    )


def group_into_blocks(series: DataFrame) -> GroupedData:
    """Hash-partition the series by symbol into blocks of about `INPUTS_PER_BLOCK` inputs, one task per block."""
    (n_inputs,) = series.agg(F.sum(F.size("inputs"))).first()
    n_blocks = math.ceil((n_inputs or 1) / INPUTS_PER_BLOCK)
    bucketed = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)))
    return bucketed.repartition(2 * n_blocks, "block").groupBy("block")


def train(blocks: GroupedData, models: Mapping[int, Model]) -> dict[int, Model]:
    """Train the models for one epoch at each of the `LEARNING_RATES`. Every model must have training examples."""
    for learning_rate in LEARNING_RATES:
        models = _train_epoch(blocks, models, learning_rate)
    return dict(models)


def errors(blocks: GroupedData, models: Mapping[int, Model]) -> DataFrame:
    """Compute the example count and mean absolute error on the training and test sets for each `model_id`."""

    def evaluate_block(block: pd.DataFrame) -> pd.DataFrame:
        results = []
        for model_id, model in models.items():
            splits = _build_examples(block, model.lookback)
            train_errors, test_errors = (
                np.abs(model.layer.outputs(split[:, :-1]) - split[:, -1])
                for split in splits
            )
            results.append(
                (
                    model_id,
                    len(train_errors),
                    train_errors.sum(),
                    len(test_errors),
                    test_errors.sum(),
                )
            )
        return pd.DataFrame(results)

    stats = blocks.applyInPandas(
        evaluate_block,
        "model_id long, n_train long, train double, n_test long, test double",
    )
    return stats.groupBy("model_id").agg(
        *[F.sum(f"n_{split}").alias(f"{split}_count") for split in ("train", "test")],
        *[
            F.try_divide(F.sum(split), F.sum(f"n_{split}")).alias(f"{split}_mae")
            for split in ("train", "test")
        ],
    )


def _train_epoch(
    blocks: GroupedData, models: Mapping[int, Model], learning_rate: float
) -> dict[int, Model]:
    def train_block(block: pd.DataFrame) -> pd.DataFrame:
        results = []
        for model_id, model in models.items():
            examples, _ = _build_examples(block, model.lookback)
            results.append(
                (
                    model_id,
                    len(examples),
                    _adam_pass(model.layer, examples, learning_rate),
                )
            )
        return pd.DataFrame(results)

    block_weights = blocks.applyInPandas(
        train_block, "model_id long, n long, weights array<double>"
    )
    weights = block_weights.select(
        "model_id", "n", F.posexplode("weights").alias("place", "weight")
    )
    weighted_mean = (F.sum(F.col("n") * F.col("weight")) / F.sum("n")).alias("weight")
    avg_weights = (
        weights.groupBy("model_id", "place")
        .agg(weighted_mean)
        .toArrow()
        .sort_by("place")
        .to_pandas()
    )
    return {
        model_id: Model(
            models[model_id].lookback,
            models[model_id].layer.with_values(group["weight"].to_numpy()),
        )
        for model_id, group in avg_weights.groupby("model_id")
    }


def _build_examples(
    block: pd.DataFrame, lookback: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the block's training and test examples as rows of `lookback` inputs followed by the target."""
    train_windows = [np.empty((0, lookback + 1))]
    test_windows = [np.empty((0, lookback + 1))]
    for series in block.sort_values("symbol").itertuples():
        if len(series.inputs) > lookback:
            windows = sliding_window_view(series.inputs, lookback + 1)
            n_training = max(0, series.n_training - lookback)
            train_windows.append(windows[:n_training])
            test_windows.append(windows[n_training:])
    return np.concatenate(train_windows), np.concatenate(test_windows)


def _adam_pass(
    layer: LSTMLayer, examples: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Run one pass of Adam (Kingma and Ba, 2015) over the shuffled examples and return the flat weight vector."""
    weights = np.concatenate(layer)
    moment1 = 0.0
    moment2 = 0.0
    shuffled = np.random.default_rng(0).permutation(examples)
    batches = (
        np.array_split(shuffled, math.ceil(len(examples) / BATCH_SIZE))
        if len(examples)
        else []
    )
    for step, batch in enumerate(batches, 1):
        gradient = layer.with_values(weights).gradient(batch[:, :-1], batch[:, -1])
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights = weights - learning_rate * (moment1 / (1 - 0.9**step)) / (
            np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
        )
    return weights
