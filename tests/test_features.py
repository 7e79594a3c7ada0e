"""Tests for features with no reference SQL and for feature table maintenance."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path
from random import Random

import pytest

from barlake.features import exponential
from barlake.features.exponential import exponential_indicators
from barlake.features.extremes import year_range
from barlake.features.returns import build_sequence_windows, write_splits
from barlake.features.rolling import feature_table, refresh_features, rolling_metrics
from tests.builders import bar, make_bars_df, make_daily_bars, day
from tests.compare import assert_same_rows


def compute_ema(values: list[float], alpha: float) -> list[float]:
    return list(
        accumulate(
            map(float, values), lambda ema, value: alpha * value + (1 - alpha) * ema
        )
    )


def test_exponential_indicators_match_reference_recurrence(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = Random(0)
    histories = {
        "LONG": [rng.randrange(1, 500) for _ in range(6000)],
        "ONE": [5],
        "FLAT": [5] * 30,
        "LATE": [5, 5, 5, 4, 4, 6],
        "ODD": [3, 0, -2, 4],
    }
    rows, expected = [], []
    for symbol, series in histories.items():
        rows += make_daily_bars(symbol, series)
        dates = [
            row["date"]
            for row in make_daily_bars(symbol, series)
            if row["close_price"] > 0
        ]
        closes = [close for close in series if close > 0]
        gains = compute_ema(
            [max(curr - prev, 0) for prev, curr in zip(closes, closes[1:])], 1 / 14
        )
        losses = compute_ema(
            [max(prev - curr, 0) for prev, curr in zip(closes, closes[1:])], 1 / 14
        )
        rsi = [
            None,
            *[
                100 * gain / (gain + loss) if gain + loss else None
                for gain, loss in zip(gains, losses)
            ],
        ]
        expected += [
            (symbol, *row)
            for row in zip(
                dates, compute_ema(closes, 2 / 13), compute_ema(closes, 2 / 27), rsi
            )
        ]
    assert_same_rows(
        exponential_indicators(make_bars_df(spark, rng.sample(rows, len(rows)))),
        expected,
    )


def test_long_histories_are_smoothed_in_bounded_batches(spark, settings, monkeypatch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    original_smooth = exponential._smooth

    def smooth_with_size_check(batches):
        batches = list(batches)
        max_batch_size = max(map(len, batches), default=0)
        assert max_batch_size <= 50
        return original_smooth(iter(batches))

    monkeypatch.setattr(exponential, "_smooth", smooth_with_size_check)
    closes = Random(0).choices(range(1, 500), k=420)
    rows = [row for symbol in "ABC" for row in make_daily_bars(symbol, closes)]
    expected = [
        (row["symbol"], row["date"], ema)
        for row, ema in zip(rows, compute_ema(closes, 2 / 27) * 3)
    ]
    assert_same_rows(
        exponential_indicators(make_bars_df(spark, rows)).select(
            "symbol", "date", "ema_26"
        ),
        expected,
    )


@pytest.mark.parametrize("batch_size", [1, 2, 5, 100])
def test_smoothing_carries_state_across_batches_with_null_and_duplicate_keys(
    spark, settings, batch_size
):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size),
            "spark.sql.shuffle.partitions": "1",
        }
    )
    dates = [
        None,
        day("2025-01-01"),
        day("2025-01-02"),
        day("2025-01-02"),
        day("2025-01-09"),
    ]
    closes = [5, 5, 4, 17, 17]
    rsi = [None, None, 0.0, 100 * 14 / 15, 100 * 14 / 15]
    indicators = list(
        zip(dates, compute_ema(closes, 2 / 13), compute_ema(closes, 2 / 27), rsi)
    )
    rows, expected = [], []
    for symbol in (None, "", "A"):
        rows += [
            bar(symbol, "2025-01-01", close) | {"date": date}
            for date, close in zip(dates, closes)
        ]
        expected += [(symbol, *row) for row in indicators]
    assert_same_rows(
        exponential_indicators(make_bars_df(spark, reversed(rows))), expected
    )


def test_year_range_lookback_is_exactly_363_days(spark):
    bars_df = make_bars_df(
        spark,
        [
            bar("A", "2025-01-01", 9),
            bar("A", "2025-12-30", 5),
            bar("A", "2025-12-31", 6),
        ],
    )
    ranges_df = (
        year_range(bars_df)
        .orderBy("date")
        .select("window_bars", "high_52w", "is_new_high", "is_new_low")
    )
    assert ranges_df.collect() == [
        (1, 9, False, False),
        (2, 9, False, True),
        (2, 6, True, False),
    ]


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    rows = make_daily_bars("A", range(1, 201), "2024-12-31") + make_daily_bars(
        "B", range(1, 80)
    )
    corrections = [
        bar("A", "2024-12-31", -1),
        bar("A", "2025-04-01", 500),
        bar("C", "2026-01-01"),
    ]
    corrected_df = make_bars_df(
        spark,
        {(row["symbol"], row["date"]): row for row in rows + corrections}.values(),
    )
    features = feature_table(spark, str(tmp_path))
    features.append(rolling_metrics(make_bars_df(spark, rows)))
    for _ in range(2):
        affected_df = refresh_features(
            features, corrected_df, make_bars_df(spark, corrections)
        )
        assert dict(affected_df.groupBy("symbol").count().collect()) == {
            "A": 49 + 50,
            "C": 1,
        }
        assert_same_rows(features.read(), rolling_metrics(corrected_df))


def test_train_and_test_splits_are_written_to_separate_partitions(spark, tmp_path):
    cutoff = day("2025-01-25")
    path = f"{tmp_path}/examples"
    write_splits(
        build_sequence_windows(
            make_bars_df(spark, make_daily_bars("A", range(1, 31))), cutoff
        ),
        path,
    )
    assert {partition_dir.name for partition_dir in Path(path).glob("split=*")} == {
        "split=train",
        "split=test",
    }
    target_dates = sorted(
        row.target_date for row in spark.read.parquet(f"{path}/split=train").collect()
    )
    assert target_dates == [day("2025-01-22"), day("2025-01-23"), day("2025-01-24")]
