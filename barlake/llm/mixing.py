"""Mix sources to target weights by resampling whole documents at entropy-balanced rates. Targets are word counts.

Every document gets floor(rate) copies. Within a cell (a combination of column values), the fractional part of the rate
is met by giving documents an extra copy in order of a seeded hash of their ids, up to the cutoff closest to the
remaining word count. Each cell is therefore within half a document of its target, and a document's copy count can be
computed from its cell's row alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.balancing import solve_sampling_rates
from barlake.llm.text import as_numpy, word_count
from barlake.operators.columns import unique_column_name
from barlake.operators.joins import join_salted
from barlake.operators.ordered import with_running_total
from barlake.sources.scratch import pin, workspace

# Maps a column's distinct values to weights. Values are passed as strings in code point order, with None last.
WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each value in `weights`."""
    return lambda values: [weights.get(value, default) for value in values]


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a weight function that assigns `weights` to the values in round-robin order."""
    return lambda values: list(islice(cycle(weights), len(values)))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan stratified by `columns`.

    `sizes` has each document's doc_id, `size` and columns. `groups` has each `column` and `value` with its
    `group_size` and `target`. `cells` has each combination of values as `cell`, with its `rate` and `cutoff`.
    """

    columns: tuple[str, ...]
    seed: int
    sizes: DataFrame
    groups: DataFrame
    cells: DataFrame

    def with_copies(self, docs: DataFrame, output_col: str = "copies") -> DataFrame:
        """Add each row's copy count, which is 0 for combinations of values that are not in the plan."""
        cell_col = unique_column_name("cell", docs)
        plan_col = unique_column_name("plan", docs)
        plans = self.cells.select(
            F.col("cell").alias(cell_col), F.struct("rate", "cutoff").alias(plan_col)
        )
        joined = join_salted(
            docs.withColumn(cell_col, _cell_key(self.columns)),
            plans,
            [cell_col],
            "left",
            spread_by=["doc_id"],
        )
        extra_copy = F.when(
            _sampling_hash(self.seed) <= F.col(plan_col)["cutoff"], 1
        ).otherwise(0)
        return joined.withColumn(
            output_col, F.zeroifnull(F.floor(F.col(plan_col)["rate"])) + extra_copy
        ).drop(cell_col, plan_col)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample `docs` by emitting each row once per planned copy. Copies keep their doc_id."""
        copies_col = unique_column_name("copies", docs)
        sampled = self.with_copies(docs, copies_col).filter(F.col(copies_col) > 0)
        return sampled.withColumn(
            copies_col, F.explode(F.sequence(F.lit(1), copies_col))
        ).drop(copies_col)


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str, WeightFunction],
    share: float = 1.0,
    max_rate: int = 3,
    seed: int = 0,
    max_groups: int = 1_000_000,
) -> MixPlan:
    """Plan a mix with `share` of the corpus's words, allocated by weight across the values of each named column.

    Group targets are capped at `max_rate` times the group size, and documents at `max_rate` copies. Null text has size
    0, null values form their own group, and groups with no words or zero weight are excluded. Rows in one cell with the
    same or a null doc_id are all counted and get the same number of copies. Empty input gives an empty mix.

    The solver keeps a few numbers per group in memory, so more than `max_groups` groups raises a ValueError.
    """
    spark, columns = docs.sparkSession, tuple(weights)
    sizes = pin(docs.select("doc_id", word_count("text").alias("size"), *columns))
    with workspace(spark) as materialize:
        cells = materialize(
            sizes.groupBy(_cell_key(columns).alias("cell")).agg(
                F.sum("size").alias("size")
            )
        )
        cell_values = cells.select("*", F.posexplode("cell").alias("place", "value"))
        groups = pin(
            spark.createDataFrame(
                _compute_group_targets(
                    cell_values, weights, share, max_rate, max_groups
                )
            )
        )
        join_key = F.struct("place", "value").alias("key")
        cell_values = join_salted(
            cell_values.select("cell", "size", join_key),
            groups.select("number", join_key),
            ["key"],
        )
        cells = materialize(
            cell_values.groupBy("cell", "size").agg(
                F.sort_array(F.collect_list("number")).alias("groups")
            )
        )
        targets = as_numpy(
            groups.select("number", "target").toArrow().sort_by("number")["target"]
        )
        rates = materialize(
            cells.select(
                "cell", solve_sampling_rates(cells, targets, max_rate).alias("rate")
            )
        )
        plans = pin(
            rates.join(
                _compute_sampling_cutoffs(sizes, rates, columns, seed), "cell", "left"
            )
        )
    return MixPlan(
        columns,
        seed,
        sizes,
        groups.select("column", "value", "group_size", "target"),
        plans,
    )


def allocate_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_rate: float
) -> np.ndarray:
    """Allocate `total` by weight, capping each target at `max_rate` times its size and redistributing the excess."""
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("weights must be finite and not negative")
    caps = max_rate * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        scale = (total - caps[is_capped].sum()) / (weights[~is_capped].sum() or 1.0)
        targets = np.where(is_capped, caps, weights * scale)
        if np.all(targets <= caps):
            return targets
        is_capped |= targets > caps


def _compute_group_targets(
    cell_values: DataFrame,
    weights: Mapping[str, WeightFunction],
    share: float,
    max_rate: int,
    max_groups: int,
) -> pa.Table:
    """Return one row per group with its sequential number, size and target."""
    groups = (
        cell_values.groupBy("place", "value")
        .agg(F.sum("size").alias("group_size"))
        .limit(max_groups + 1)
        .toArrow()
    )
    if groups.num_rows > max_groups:
        raise ValueError(f"the columns to mix by have more than {max_groups} values")
    groups = groups.sort_by([("place", "ascending"), ("value", "ascending")])
    column_indices, values, sizes = map(as_numpy, groups.columns)
    targets = np.zeros(groups.num_rows)
    for column_index, weight_func in enumerate(weights.values()):
        mask = column_indices == column_index
        group_weights = np.array(weight_func(values[mask].tolist()), float)
        targets[mask] = allocate_capped_targets(
            sizes[mask], group_weights, share * sizes[mask].sum(), max_rate
        )
    new_columns = {
        "column": pa.array(list(weights)).take(column_indices),
        "number": np.arange(groups.num_rows, dtype=np.int32),
        "target": targets,
    }
    return pa.table(dict(zip(groups.column_names, groups.columns)) | new_columns)


def _compute_sampling_cutoffs(
    sizes: DataFrame, rates: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Return each cell's largest sampling hash with over half its words within the fractional rate's word budget."""
    sizes_by_hash = sizes.groupBy(
        _cell_key(columns).alias("cell"), _sampling_hash(seed).alias("draw")
    ).agg(F.sum("size").alias("size"))
    running_totals = with_running_total(
        sizes_by_hash, ["cell"], ["draw"], F.col("size")
    )
    running_totals = join_salted(running_totals, rates, ["cell"], spread_by=["draw"])
    word_budget = (F.col("rate") - F.floor("rate")) * F.col("group_total")
    sampled = running_totals.filter(
        F.col("running_total") - F.col("size") / 2 < word_budget
    )
    return sampled.groupBy("cell").agg(F.max("draw").alias("cutoff"))


def _cell_key(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(name).cast("string") for name in columns])


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")
