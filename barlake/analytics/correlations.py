"""Exact pairwise correlations of daily returns within each sector, and the connected components they form."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value
from barlake.operators.components import connected_components
from barlake.operators.joins import join_lookup
from barlake.operators.returns import compute_returns_for_year
from barlake.operators.tiles import (
    BLOCK_SIZE,
    Tile,
    compare_in_tiles,
    collect_year_series,
)
from barlake.sources.scratch import pin

register_pickle_by_value(__name__)

# Below this ratio of centred to raw sum of squares, catastrophic cancellation makes the one-pass variance unreliable.
_CANCELLATION_TOLERANCE = 1e-5


@dataclass(frozen=True)
class CorrelationThresholds:
    """Minimum return correlation and number of shared days for two symbols to count as correlated."""

    min_correlation: float = 0.7
    min_days: int = 60


def find_correlated_pairs(
    bars: DataFrame,
    tickers: DataFrame,
    year: int,
    thresholds: CorrelationThresholds = CorrelationThresholds(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all same-sector pairs that meet the thresholds.

    The Pearson correlation is computed over only the days on which both symbols have a return.
    """

    def find_tile_pairs(tile: Tile) -> pa.Table:
        src, dst, shared_days, correlation = _find_tile_edges(tile, thresholds)
        return pa.table(
            {
                "symbol_a": tile.symbols.take(src),
                "symbol_b": tile.symbols.take(dst),
                "sector": pa.repeat(tile.group[0], len(src)),
                "shared_days": shared_days.astype(np.int64),
                "correlation": correlation,
            }
        )

    schema = "symbol_a string, symbol_b string, sector string, shared_days bigint, correlation double"
    return compare_in_tiles(
        _build_sector_series(bars, tickers, year, thresholds),
        ["sector"],
        find_tile_pairs,
        schema,
        block_size,
    )


def find_correlation_groups(
    bars: DataFrame,
    tickers: DataFrame,
    year: int,
    thresholds: CorrelationThresholds = CorrelationThresholds(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Label each ticker with the minimum symbol and the size of its connected component in the correlation graph.

    Each tile emits a spanning forest, which preserves connectivity with at most one edge per symbol at any density.
    """

    def build_spanning_forest(tile: Tile) -> pa.Table:
        src, dst, _, _ = _find_tile_edges(tile, thresholds)
        root = _connected_components(len(tile.symbols), src, dst)
        members = np.flatnonzero(root != np.arange(len(root)))
        return pa.table(
            {
                "member": tile.symbols.take(members),
                "root": tile.symbols.take(root[members]),
            }
        )

    series = _build_sector_series(bars, tickers, year, thresholds)
    roots = connected_components(
        compare_in_tiles(
            series,
            ["sector"],
            build_spanning_forest,
            "member string, root string",
            block_size,
        )
    )
    roots = roots.toDF("symbol", "group_symbol")
    group_sizes = roots.groupBy("group_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = tickers.join(roots, "symbol", "left").withColumn(
        "group_symbol", F.coalesce("group_symbol", "symbol")
    )
    return join_lookup(members, group_sizes, ["group_symbol"], "left").select(
        "symbol", "group_symbol", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def _build_sector_series(
    bars: DataFrame, tickers: DataFrame, year: int, thresholds: CorrelationThresholds
) -> DataFrame:
    series = collect_year_series(
        compute_returns_for_year(bars, year), F.col("daily_return"), thresholds.min_days
    )
    non_constant_series = series.filter(F.array_min("values") < F.array_max("values"))
    return pin(
        non_constant_series.join(tickers.select("symbol", "sector").dropna(), "symbol")
    )


def _find_tile_edges(
    tile: Tile, thresholds: CorrelationThresholds
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's correlated pairs as arrays of lower row index, higher row index, shared days and correlation."""
    shared_days, correlation = _pairwise_pearson(
        tile.series[tile.left], tile.series[tile.right], thresholds.min_days
    )
    is_correlated = (shared_days >= thresholds.min_days) & (
        correlation >= thresholds.min_correlation
    )
    rows, columns = np.nonzero(
        np.triu(is_correlated, 1) if tile.is_diagonal else is_correlated
    )
    endpoints = tile.left[rows], tile.right[columns]
    return (
        np.minimum(*endpoints),
        np.maximum(*endpoints),
        shared_days[rows, columns],
        correlation[rows, columns].clip(-1, 1),
    )


def _pairwise_pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared day count and the correlation over those days for each pair of left and right rows.

    The correlation is NaN if either series is constant.
    """
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x, y = _mean_centre(left), _mean_centre(right)
    count = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / count
        sum_sq_dev_y = sum_sq_y - sum_y**2 / count
        correlation = (x @ y.T - sum_x * sum_y / count) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
        is_unstable = (sum_sq_dev_x <= _CANCELLATION_TOLERANCE * sum_sq_x) | (
            sum_sq_dev_y <= _CANCELLATION_TOLERANCE * sum_sq_y
        )
        is_unstable &= count >= min_days
        for row in np.flatnonzero(is_unstable.any(axis=1)):
            correlation[row, is_unstable[row]] = _two_pass_pearson(
                left[row], right[is_unstable[row]]
            )
    return count, correlation


def _two_pass_pearson(series: np.ndarray, other_series: np.ndarray) -> np.ndarray:
    """Correlate one series with several others, mean-centring each pair over its shared days."""
    x = np.where(np.isnan(other_series), np.nan, series)
    y = np.where(np.isnan(series), np.nan, other_series)
    has_variance = (np.nanmin(x, axis=1) < np.nanmax(x, axis=1)) & (
        np.nanmin(y, axis=1) < np.nanmax(y, axis=1)
    )
    x, y = _mean_centre(x), _mean_centre(y)
    return np.where(
        has_variance,
        (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)),
        np.nan,
    )


def _mean_centre(series: np.ndarray) -> np.ndarray:
    return np.nan_to_num(series - np.nanmean(series, axis=1, keepdims=True))


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    return root
