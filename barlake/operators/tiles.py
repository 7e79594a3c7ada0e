"""Pairwise comparison of symbols' daily series without materializing a row per pair.

Each group's symbols are hashed into blocks, and each pair of blocks forms a tile. A tile is processed in one task as
a single matrix product and emits only the matches, so task size stays bounded regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value
from barlake.operators.joins import join_salted

register_pickle_by_value(__name__)

DAYS_IN_YEAR = 366

# At this block size, each of a tile's matrices takes about 8 MB.
BLOCK_SIZE = 1000


class Tile(NamedTuple):
    """A tile's symbols in ascending order and their series, with one row per symbol and NaN for missing days.

    `left` and `right` are the row indices to compare with each other. In a diagonal tile, both cover all rows.
    """

    group: tuple
    symbols: pa.Array
    series: np.ndarray
    left: np.ndarray
    right: np.ndarray
    is_diagonal: bool


def collect_year_series(df: DataFrame, value: Column, min_days: int) -> DataFrame:
    """Collect one year's rows into per-symbol arrays of `values` and `days` (zero-based day of year).

    Symbols with fewer than `min_days` rows are dropped.
    """
    point = F.struct(
        (F.dayofyear("date") - 1).cast("short").alias("day"), value.alias("value")
    )
    return (
        df.groupBy("symbol")
        .agg(F.collect_list(point).alias("points"))
        .filter(F.size("points") >= min_days)
        .select(
            "symbol",
            F.col("points.day").alias("days"),
            F.col("points.value").alias("values"),
        )
    )


def to_matrix(days: pa.Array, values: pa.Array, fill_value: float) -> np.ndarray:
    """Convert `days` and `values` from `collect_year_series` to a matrix with a row per symbol and a column per day."""
    matrix = np.full((len(days), DAYS_IN_YEAR), fill_value)
    row_indices = np.repeat(np.arange(len(days)), pc.list_value_length(days).to_numpy())
    matrix[row_indices, pc.list_flatten(days).to_numpy()] = pc.list_flatten(
        values
    ).to_numpy()
    return matrix


def compare_in_tiles(
    series: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[Tile], pa.Table],
    schema: str,
    block_size: int = BLOCK_SIZE,
    build_matrix: Callable[[pa.Table], np.ndarray] = lambda table: to_matrix(
        table["days"], table["values"], np.nan
    ),
) -> DataFrame:
    """Run `compare` on tiles that together cover each pair of symbols in a group exactly once.

    `series` is read twice, so it should be materialized. It must come from `collect_year_series` unless a custom
    `build_matrix` builds the tile's matrix from other columns.
    """

    def process_tile(key: tuple, table: pa.Table) -> pa.Table:
        *group_values, low, high = (part.as_py() for part in key)
        table = table.sort_by("symbol")
        block_ids = table["block"].to_numpy()
        matrix = build_matrix(table)
        left = np.flatnonzero(block_ids == low)
        right = np.flatnonzero(block_ids == high)
        return compare(
            Tile(
                tuple(group_values),
                table["symbol"].combine_chunks(),
                matrix,
                left,
                right,
                low == high,
            )
        )

    block_counts = series.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return (
        join_salted(series, block_counts, group_cols, spread_by=["symbol"])
        .withColumn("block", F.pmod(F.xxhash64("symbol"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*series.columns, "low", "high", "block")
        .groupBy(*group_cols, "low", "high")
        .applyInArrow(process_tile, schema)
    )
