"""Batch scoring and prediction explanations for stored versions of the single-layer LSTM model.

Symbols are hash-partitioned by `block` and model versions by `pack`, both into buckets of bounded size. Each pair of
buckets is cogrouped and scored in one task using matrix products. Neither side is broadcast or collected, so both
can scale.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.functions.kernels import register_pickle_by_value
from barlake.functions.logic import all_of
from barlake.functions.prices import is_finite
from barlake.models.layer import LSTMLayer
from barlake.operators.returns import filter_positive_close
from barlake.schemas import DATE, DOUBLE, INT, LONG, STRING, make_schema
from barlake.sources.scratch import pin
from barlake.sources.table import Table, partition_by_day, create_empty_df

register_pickle_by_value(__name__)

# Model inputs and outputs are log returns in percent.
PERCENT = 100

SYMBOLS_PER_BLOCK = 500
WEIGHTS_PER_PACK = 1_000_000

SCORES_SCHEMA = make_schema(
    model_id=LONG, symbol=STRING, last_date=DATE, predicted_close=DOUBLE
)
EXPLANATIONS_SCHEMA = make_schema(
    model_id=LONG,
    symbol=STRING,
    lag=INT,
    input_date=DATE,
    predicted_close=DOUBLE,
    close_without=DOUBLE,
)
_VERSION_SCHEMA = make_schema(model_name=STRING, version_no=INT, run_day=DATE)


def prediction_table(spark: SparkSession, root: str) -> Table:
    """Return the predictions table under `root`, partitioned by run day."""
    key = ["run_day", "model_id", "symbol"]
    return Table(
        spark,
        f"{root}/predictions",
        make_schema(SCORES_SCHEMA, _VERSION_SCHEMA),
        key,
        partition_by_day("run_day"),
    )


def unusable_version_table(spark: SparkSession, root: str) -> Table:
    """Return the table of invalid versions skipped on each run day, with the validation error in `problem`."""
    schema = make_schema(_VERSION_SCHEMA, model_id=LONG, problem=STRING)
    return Table(
        spark,
        f"{root}/unusable_versions",
        schema,
        ["run_day", "model_id"],
        partition_by_day("run_day"),
    )


def run_scoring(
    bars: DataFrame, versions: DataFrame, run_day: date, root: str
) -> DataFrame:
    """Score valid versions and record invalid ones, overwriting the `run_day` partitions. Return the predictions."""
    predictions = prediction_table(bars.sparkSession, root)
    unusable = unusable_version_table(bars.sparkSession, root)
    scores = score(bars, versions, run_day).join(
        versions.select("model_id", "model_name", "version_no"), "model_id"
    )
    invalid_versions = versions.withColumn("problem", version_validation_error()).where(
        F.isnotnull("problem")
    )
    for table, df in ((predictions, scores), (unusable, invalid_versions)):
        table.recover()
        table.replace_slice(df, run_day=run_day)
    return predictions.read(run_day, run_day)


def version_validation_error() -> Column:
    """Return the error code of a version's first failed validation check, or null if it is valid."""
    units = F.col("units").cast("decimal(10,0)")
    expected_sizes = {
        "input_w": 4 * units,
        "hidden_w": 4 * units * units,
        "gate_bias": 4 * units,
        "output_w": units,
    }
    weights = {name: F.col("weights")[name] for name in expected_sizes}
    checks = {
        "BAD_SHAPE": (F.col("lookback") > 0) & (units > 0),
        "MISSING_WEIGHTS": all_of(array.isNotNull() for array in weights.values()),
        "WRONG_WEIGHT_COUNT": all_of(
            F.size(weights[name]) == size for name, size in expected_sizes.items()
        ),
        "WEIGHT_NOT_FINITE": F.forall(F.concat(*weights.values()), is_finite),
    }
    return F.coalesce(
        *[
            F.when(~condition.eqNullSafe(True), error_code)
            for error_code, condition in checks.items()
        ]
    )


def score(bars: DataFrame, versions: DataFrame, run_day: date) -> DataFrame:
    """Predict the next close with each valid version for every symbol that has enough bars before `run_day`."""
    return _apply_versions(bars, versions, run_day, _score_block, SCORES_SCHEMA)


def explain(bars: DataFrame, versions: DataFrame, run_day: date) -> DataFrame:
    """Explain each `score` prediction by feature ablation, zeroing one input at a time. Lag 1 is the most recent."""
    return _apply_versions(bars, versions, run_day, _explain_block, EXPLANATIONS_SCHEMA)


def _apply_versions(
    bars: DataFrame,
    versions: DataFrame,
    run_day: date,
    kernel: Callable[..., pd.DataFrame],
    schema: StructType,
) -> DataFrame:
    """Apply `kernel` to every pair of valid version and symbol block, skipping symbols with too little history."""
    valid_versions = versions.where(version_validation_error().isNull()).select(
        "model_id", "lookback", "weights.*"
    )
    max_lookback, weight_count = valid_versions.agg(
        F.max("lookback"), F.sum(F.size("hidden_w"))
    ).first()
    if max_lookback is None:
        return create_empty_df(bars.sparkSession, schema)
    latest_closes = pin(_collect_latest_closes(bars, run_day, max_lookback + 1))
    bucket_counts = {
        "block": max(1, math.ceil(latest_closes.count() / SYMBOLS_PER_BLOCK)),
        "pack": math.ceil(weight_count / WEIGHTS_PER_PACK),
    }

    def bucket_and_replicate(
        df: DataFrame, key: str, bucket_col: str, replica_col: str
    ) -> GroupedData:
        bucketed = df.withColumn(
            bucket_col,
            F.pmod(F.xxhash64(key), F.lit(bucket_counts[bucket_col])).cast("int"),
        )
        replica_id = F.explode(
            F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))
        )
        # Without an explicit count, Spark would coalesce these small partitions, though each takes seconds to process.
        n_tasks = 2 * math.prod(bucket_counts.values())
        return (
            bucketed.withColumn(replica_col, replica_id)
            .repartition(n_tasks, *bucket_counts)
            .groupBy(*bucket_counts)
        )

    def apply_kernel(
        symbols_pdf: pd.DataFrame, versions_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        results = []
        for version in versions_pdf.itertuples():
            eligible = symbols_pdf[symbols_pdf["closes"].map(len) > version.lookback]
            if len(eligible):
                closes = np.stack(
                    [closes[-version.lookback - 1 :] for closes in eligible["closes"]]
                )
                results.append(
                    kernel(
                        version,
                        eligible,
                        PERCENT * np.log(closes[:, 1:] / closes[:, :-1]),
                        closes[:, -1],
                    )
                )
        return pd.concat(results) if results else pd.DataFrame(columns=schema.names)

    symbol_groups = bucket_and_replicate(
        latest_closes, "symbol", bucket_col="block", replica_col="pack"
    )
    version_groups = bucket_and_replicate(
        valid_versions, "model_id", bucket_col="pack", replica_col="block"
    )
    return symbol_groups.cogroup(version_groups).applyInPandas(apply_kernel, schema)


def _collect_latest_closes(bars: DataFrame, run_day: date, count: int) -> DataFrame:
    """Collect each symbol's last `count` positive `closes` before `run_day` and their `dates`, oldest first."""
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("date"))
    )
    return (
        filter_positive_close(bars)
        .where(F.col("date") < run_day)
        .withColumn("age", recency_rank)
        .where(F.col("age") <= count)
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "close_price"))).alias("tail")
        )
        .selectExpr(
            "symbol",
            "tail.date AS dates",
            "CAST(tail.close_price AS ARRAY<DOUBLE>) AS closes",
        )
    )


def _score_block(
    version, symbols: pd.DataFrame, inputs: np.ndarray, last_close: np.ndarray
) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "model_id": version.model_id,
            "symbol": symbols["symbol"],
            "last_date": symbols["dates"].str[-1],
            "predicted_close": _predict(version, inputs, last_close),
        }
    )


def _explain_block(
    version, symbols: pd.DataFrame, inputs: np.ndarray, last_close: np.ndarray
) -> pd.DataFrame:
    scores = _score_block(version, symbols, inputs, last_close).drop(
        columns="last_date"
    )

    def ablate_lag(lag: int) -> pd.DataFrame:
        ablated_inputs = inputs.copy()
        ablated_inputs[:, -lag] = 0
        ablated_close = _predict(version, ablated_inputs, last_close)
        return scores.assign(
            lag=lag, input_date=symbols["dates"].str[-lag], close_without=ablated_close
        )

    return pd.concat(ablate_lag(lag) for lag in range(1, version.lookback + 1))


def _predict(version, inputs: np.ndarray, last_close: np.ndarray) -> np.ndarray:
    layer = LSTMLayer(
        version.input_w, version.hidden_w, version.gate_bias, version.output_w
    )
    return last_close * np.exp(layer.outputs(inputs) / PERCENT)
