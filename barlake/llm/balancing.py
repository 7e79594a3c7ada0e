"""Entropy balancing: find the sampling rates closest to 1 that meet each document group's target word count.

Minimising the relative entropy, the sum of size * (rate * log(rate) - rate + 1), under linear constraints has a convex
dual with one multiplier per group. At its optimum a document's rate is exp(sum of its groups' multipliers). See
Hainmueller, "Entropy Balancing for Causal Effects" (2012).

Documents that belong to the same groups form a cell and share a rate. Each Newton iteration is one Spark job that
aggregates the sparse Hessian over all cells. Only the Newton system (one unknown per group) is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.text import as_numpy

register_pickle_by_value(__name__)

TOLERANCE = 1e-9
# Regularises the Newton system, which is otherwise singular because each column's groups cover the same words.
DAMPING = 1e-9


class InfeasibleTargetsError(ValueError):
    """Raised when the targets cannot all be met within the maximum sampling rate."""


def solve_sampling_rates(
    cells: DataFrame, targets: np.ndarray, max_rate: float, max_iterations: int = 60
) -> Column:
    """Return a sampling rate expression for `cells`, which must have `size` and `groups` (group indices) columns.

    Cells whose rate would exceed `max_rate` are capped, and the remaining cells are rebalanced.
    """
    multipliers = np.where(targets > 0, 0.0, -np.inf)
    # A cell is capped if its rate exceeded `max_rate` in the last converged solution.
    converged_multipliers = np.full(len(targets), -np.inf)
    for _ in range(max_iterations):
        sums = _aggregate_newton_terms(
            cells, multipliers, converged_multipliers, max_rate
        )
        on_diagonal = sums["row"] == sums["column"]
        residual = targets - np.bincount(
            sums["row"][on_diagonal], sums["taken"][on_diagonal], len(targets)
        )
        if np.any(np.abs(residual) > TOLERANCE * targets):
            step = _solve_newton_system(
                sums, DAMPING * np.maximum(targets, TOLERANCE), residual
            )
            multipliers = multipliers + step / max(1.0, np.abs(step).max())
        elif sums["n_misheld"].any():
            converged_multipliers = multipliers
        else:
            return F.arrow_udf(
                lambda groups: pa.array(_compute_rates(groups, multipliers, max_rate)),
                "double",
            )("groups")
    raise InfeasibleTargetsError(
        f"the targets weren't met in {max_iterations} iterations with rates up to {max_rate}"
    )


def _aggregate_newton_terms(
    cells: DataFrame,
    multipliers: np.ndarray,
    converged_multipliers: np.ndarray,
    max_rate: float,
) -> dict[str, np.ndarray]:
    """Aggregate the cells shared by each group pair (`row`, `column`) into the sampled word count (`taken`), the dual's
    Hessian entry from uncapped cells (`curvature`), and the number of wrongly capped or uncapped cells (`n_misheld`).
    """

    def compute_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = _group_matrix(batch["groups"])
            raw_rate = np.exp(multipliers[groups].sum(axis=1))
            is_capped = np.exp(converged_multipliers[groups].sum(axis=1)) > max_rate
            sampled_words = batch["size"].to_numpy() * np.where(
                is_capped, max_rate, raw_rate
            )
            is_cap_stale = (
                np.where(is_capped, max_rate - raw_rate, raw_rate - max_rate)
                > 100 * TOLERANCE * max_rate
            )
            for row in groups.T:
                for column in groups.T:
                    yield pa.record_batch(
                        {
                            "row": row,
                            "column": column,
                            "taken": sampled_words,
                            "is_held": is_capped,
                            "is_misheld": is_cap_stale,
                        }
                    )

    schema = "row int, column int, taken double, is_held boolean, is_misheld boolean"
    pairs = (
        cells.filter(F.col("size") > 0)
        .select("groups", "size")
        .mapInArrow(compute_terms, schema)
    )
    sums = pairs.groupBy("row", "column").agg(
        F.sum("taken").alias("taken"),
        F.sum(F.when(F.col("is_held"), 0.0).otherwise(F.col("taken"))).alias(
            "curvature"
        ),
        F.count_if("is_misheld").alias("n_misheld"),
    )
    return dict(zip(sums.columns, map(as_numpy, sums.coalesce(1).toArrow().columns)))


def _solve_newton_system(
    hessian: dict[str, np.ndarray], damping: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve the sparse Newton system using conjugate gradients with a Jacobi (diagonal) preconditioner."""
    rows = hessian["row"]
    columns = hessian["column"]
    values = hessian["curvature"]
    diagonal = np.bincount(rows, values * (rows == columns), len(rhs)) + damping
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / diagonal
    initial_error = error = residual @ direction
    for _ in range(2 * len(rhs)):
        hessian_product = (
            np.bincount(rows, values * direction[columns], len(rhs))
            + damping * direction
        )
        step_size = error / (direction @ hessian_product)
        solution = solution + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        if error <= 1e-12 * initial_error:
            break
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _compute_rates(
    groups: pa.Array, multipliers: np.ndarray, max_rate: float
) -> np.ndarray:
    return np.minimum(np.exp(multipliers[_group_matrix(groups)].sum(axis=1)), max_rate)


def _group_matrix(groups: pa.Array) -> np.ndarray:
    return groups.flatten().to_numpy().reshape(len(groups), -1)
