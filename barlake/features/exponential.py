"""Exponential moving averages (EMA) and relative strength index (RSI), which depend on a symbol's full history."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barlake.functions.kernels import register_pickle_by_value
from barlake.operators.returns import filter_positive_close

register_pickle_by_value(__name__)

FAST_SPAN, SLOW_SPAN, STRENGTH_PERIOD = 12, 26, 14
KEY = ["symbol", "date"]
INDICATORS = ["ema_12", "ema_26", "rsi_14"]


def exponential_indicators(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMA and the 14-bar RSI for each bar with a positive close.

    Window functions cannot be recursive, so Spark sorts each symbol's history and a vectorised step processes it
    one Arrow batch at a time. That step's memory use is independent of the symbol count and the history length.
    """
    closes = filter_positive_close(bars).select(
        *KEY, F.col("close_price").cast("double").alias("close")
    )
    schema = StructType(
        [
            *closes.select(KEY).schema,
            *[StructField(name, DoubleType()) for name in INDICATORS],
        ]
    )
    return (
        closes.repartition("symbol")
        .sortWithinPartitions(*KEY, "close")
        .mapInArrow(_smooth, schema)
    )


def _smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute indicators over sorted bars, prepending the previous bar to carry state across batches."""
    last_symbol = None
    close = fast_ema = slow_ema = avg_gain = avg_abs_change = np.array([np.nan])
    for batch in batches:
        symbols = pa.concat_arrays(
            [pa.array([last_symbol], batch["symbol"].type), batch["symbol"]]
        )
        symbol_ids = symbols.dictionary_encode(
            null_encoding="encode"
        ).indices.to_numpy()
        last_symbol = symbols[-1].as_py()
        close = np.append(close[-1], batch["close"].to_numpy())
        change = np.where(symbol_ids[1:] == symbol_ids[:-1], np.diff(close), np.nan)

        fast_ema = _compute_ema(fast_ema[-1], close[1:], symbol_ids, span=FAST_SPAN)
        slow_ema = _compute_ema(slow_ema[-1], close[1:], symbol_ids, span=SLOW_SPAN)
        avg_gain = _compute_ema(
            avg_gain[-1], change.clip(min=0), symbol_ids, alpha=1 / STRENGTH_PERIOD
        )
        avg_abs_change = _compute_ema(
            avg_abs_change[-1], np.abs(change), symbol_ids, alpha=1 / STRENGTH_PERIOD
        )
        rsi = 100 * np.divide(
            avg_gain,
            avg_abs_change,
            out=np.full(len(close), np.nan),
            where=avg_abs_change > 0,
        )
        columns = [
            pa.array(values[1:], from_pandas=True)
            for values in (fast_ema, slow_ema, rsi)
        ]
        yield pa.record_batch(
            [*batch.select(KEY).columns, *columns], names=KEY + INDICATORS
        )


def _compute_ema(
    previous_ema: float, values: np.ndarray, symbol_ids: np.ndarray, **ewm_kwargs: float
) -> np.ndarray:
    """Compute the EMA per symbol. The result starts with `previous_ema`, the first symbol's prior EMA (NaN if none)."""
    return (
        pd.Series(np.append(previous_ema, values))
        .groupby(symbol_ids)
        .ewm(adjust=False, **ewm_kwargs)
        .mean()
        .to_numpy()
    )
