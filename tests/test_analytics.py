"""Tests for lookups with edge-case parameters, and for similarity searches against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from barlake.analytics import lookups
from barlake.analytics.correlations import (
    find_correlated_pairs,
    find_correlation_groups,
)
from barlake.analytics.peers import find_correlated_peers
from barlake.schemas import TICKERS_SCHEMA
from barlake.sources.inputs import read_bars
from tests.builders import make_bars_df, make_daily_bars, day, make_df, ticker
from tests.compare import assert_same_rows, collect_rows


def compute_daily_close_ratios(rows: list[dict]) -> pd.DataFrame:
    """Return the ratio of each positive close to the previous one, pivoted by date and symbol, from 2025 onward."""
    bars_pdf = (
        pd.DataFrame(rows)
        .astype({"close_price": float})
        .query("close_price > 0")
        .sort_values("date")
    )
    bars_pdf["ratio"] = (
        bars_pdf["close_price"] / bars_pdf.groupby("symbol")["close_price"].shift()
    )
    return bars_pdf[bars_pdf["date"] >= day("2025-01-01")].pivot(
        index="date", columns="symbol", values="ratio"
    )


def log_returns_to_prices(log_returns: np.ndarray) -> np.ndarray:
    return 100 * np.exp(log_returns.cumsum())


@pytest.fixture(scope="module")
def sector() -> list[dict]:
    """Return bars for a chain where only neighbours correlate, a clique, and constant, late-starting or outlier series."""
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.01, (30, 200))
    closes = {
        f"CHAIN{7 * n % 20}": log_returns_to_prices(factors[n : n + 5].sum(axis=0))
        for n in range(20)
    }
    closes |= {
        f"TWIN{n}": log_returns_to_prices(factors[29] + rng.normal(0, 0.001, 200))
        for n in range(8)
    }
    rows = [
        row
        for symbol, series in closes.items()
        for row in make_daily_bars(symbol, series, "2024-12-20")
    ]
    rows = [row for row in rows if rng.random() > 0.01]
    rows += make_daily_bars("FLAT", [5] * 200) + make_daily_bars(
        "SHORT", closes["TWIN0"][:70], "2024-12-20"
    )
    rows += make_daily_bars("HALTED", [5, 7, 3, *[6] * 150]) + make_daily_bars(
        "WAKING", [*[2] * 150, 3, 9], "2025-01-10"
    )
    rows += make_daily_bars("MISTYPED", [0.0001, 9e7, -1, *closes["TWIN0"][15:]])
    return rows + make_daily_bars("LATE", closes["TWIN0"][43:], "2025-02-01")


def compute_expected_pairs(rows: list[dict]) -> list[tuple]:
    ratios = compute_daily_close_ratios(rows)
    pairs = []
    for symbol_a, symbol_b in combinations(sorted(ratios), 2):
        overlap = ratios[[symbol_a, symbol_b]].dropna()
        if (
            len(overlap) >= 60
            and overlap.nunique().min() > 1
            and (correlation := np.corrcoef(overlap.T)[0, 1]) >= 0.7
        ):
            pairs.append((symbol_a, symbol_b, "Tech", len(overlap), float(correlation)))
    return pairs


def make_sector_inputs(spark, rows: list[dict]) -> tuple:
    tickers = [
        ticker(symbol, sector="Tech") for symbol in {row["symbol"] for row in rows}
    ]
    return make_bars_df(spark, rows), make_df(spark, TICKERS_SCHEMA, tickers), 2025


@pytest.mark.parametrize("block_size", [3, 1000])
def test_blockwise_search_finds_each_correlated_pair_once(spark, sector, block_size):
    expected = compute_expected_pairs(sector)
    assert ("LATE", "MISTYPED") in [pair[:2] for pair in expected]
    assert_same_rows(
        find_correlated_pairs(
            *make_sector_inputs(spark, sector), block_size=block_size
        ),
        expected,
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_correlation_groups_are_connected_components_across_blocks(
    spark, sector, block_size
):
    groups = {row["symbol"]: {row["symbol"]} for row in sector}
    for symbol_a, symbol_b, *_ in compute_expected_pairs(sector):
        merged = groups[symbol_a] | groups[symbol_b]
        groups.update(dict.fromkeys(merged, merged))
    assert len(groups["CHAIN0"]) == 20
    expected = [(symbol, min(group), len(group)) for symbol, group in groups.items()]
    assert_same_rows(
        find_correlation_groups(
            *make_sector_inputs(spark, sector), block_size=block_size
        ),
        expected,
    )


@pytest.mark.parametrize("block_size", [1000, 60, 4])
def test_peers_approximate_nearest_neighbours_with_exact_similarities(
    spark, block_size
):
    rng = np.random.default_rng(1)
    factors = rng.normal(0, 0.02, (30, 90))
    closes = {
        f"S{n:03}": log_returns_to_prices(factors[n % 30] + rng.normal(0, 0.012, 90))
        for n in range(240)
    }
    closes |= {f"COPY{n}": closes["S000"] for n in range(8)} | {
        "FLAT": [5] * 90,
        "SHORT": closes["S000"][:60],
    }
    rows = [
        row
        for symbol, series in closes.items()
        for row in make_daily_bars(symbol, series)
    ]
    assert_nearest_peers(
        collect_rows(
            find_correlated_peers(
                make_bars_df(spark, rows), 2025, block_size=block_size
            )
        ),
        rows,
    )


def test_peers_approximate_nearest_neighbours_on_sample_data(spark, sample_dir):
    bars_df = read_bars(spark, sample_dir)
    assert_nearest_peers(
        collect_rows(find_correlated_peers(bars_df, 2025)),
        bars_df.toArrow().to_pylist(),
    )


def assert_nearest_peers(actual: list[tuple], rows: list[dict]) -> None:
    log_returns = np.log(
        compute_daily_close_ratios(rows).loc[: day("2025-12-31")]
    ).clip(-0.1, 0.1)
    vectors = log_returns.loc[
        :, (log_returns.count() >= 60) & (log_returns.abs().max() > 0)
    ].fillna(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    cosine_similarities = vectors.T @ vectors
    expected_pairs = set()
    for symbol in cosine_similarities:
        top_peers = (
            cosine_similarities[symbol]
            .drop(symbol)
            .round(10)
            .sort_values(ascending=False, kind="stable")[:5]
        )
        expected_pairs |= {(symbol, peer) for peer in top_peers.index[top_peers >= 0.7]}

    assert all(
        score >= 0.7 and score == pytest.approx(cosine_similarities[symbol][peer])
        for symbol, peer, score in actual
    )
    assert Counter(row[0] for row in actual) <= Counter(
        symbol for symbol, _ in expected_pairs
    )
    assert (
        len(expected_pairs & {row[:2] for row in actual})
        >= 0.9 * len(expected_pairs)
        > 0
    )


def test_symbol_history_prevents_sql_injection(spark):
    bars_df = make_bars_df(
        spark, make_daily_bars("A", [1, 2]) + make_daily_bars("' OR ''='", [3])
    )
    start_date = day("2025-01-01")
    end_date = day("2025-01-02")
    assert [
        row.close_price
        for row in lookups.symbol_history(
            bars_df, "' OR ''='", start_date, end_date
        ).collect()
    ] == [3]
    assert lookups.symbol_history(bars_df, "A", end_date, start_date).isEmpty()


@pytest.mark.parametrize("count", [0, 501])
def test_top_bars_rejects_out_of_range_count(spark, count):
    with pytest.raises(ValueError, match="1 to 500"):
        lookups.top_bars(make_bars_df(spark, []), count)
