"""Tests for mixture targets, entropy-balanced sampling rates and rounding to copy counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from barlake.llm import queries
from barlake.llm.balancing import InfeasibleTargetsError, solve_sampling_rates
from barlake.llm.mixing import (
    weights_by_name,
    allocate_capped_targets,
    round_robin_weights,
    plan_mix,
)
from tests.llm.corpus import documents, add_conflicting_columns


def collect_sampling_rates(spark, cells, targets, max_rate, **solver_options):
    df = (
        spark.createDataFrame(cells, "groups array<int>, size bigint")
        .coalesce(1)
        .cache()
    )
    return [
        rate
        for (rate,) in df.select(
            solve_sampling_rates(df, np.array(targets), max_rate, **solver_options)
        ).collect()
    ]


def test_excess_over_cap_is_fully_redistributed():
    targets = allocate_capped_targets(
        np.array([10, 100, 890, 0]), np.array([5.0, 2, 1, 5]), 1000, 3
    )
    assert targets.tolist() == [30, 300, 670, 0]
    with pytest.raises(ValueError, match="weights"):
        allocate_capped_targets(np.array([1]), np.array([-1.0]), 1, 3)


def test_two_column_rates_match_iterative_proportional_fitting(spark):
    sizes = np.array([[100.0, 300], [400, 200]])
    fitted = sizes.copy()
    for _ in range(200):
        fitted *= np.array([[600], [400]]) / fitted.sum(axis=1, keepdims=True)
        fitted *= np.array([700, 300]) / fitted.sum(axis=0)
    cells = [([0, 2], 100), ([0, 3], 300), ([1, 2], 400), ([1, 3], 200)]
    targets = [600.0, 400, 700, 300]
    assert collect_sampling_rates(spark, cells, targets, 10) == pytest.approx(
        (fitted / sizes).ravel()
    )
    assert (fitted / sizes).max() > 3.2
    assert collect_sampling_rates(spark, cells, targets, 3.2) == pytest.approx(
        [3.2, 280 / 300, 380 / 400, 20 / 200]
    )


def test_rejects_infeasible_targets(spark):
    with pytest.raises(InfeasibleTargetsError):
        collect_sampling_rates(
            spark, [([0, 2], 10), ([1, 3], 10)], [15.0, 5, 5, 15], 3, max_iterations=4
        )


def test_mix_with_edge_cases_meets_targets_within_half_a_document(spark):
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["rare"] * 5 + [None] * 100 + ["unwanted"] * 20
    texts = ["w " * rng.randint(1, 40) for _ in sources] + [
        None,
        "",
        "twice given",
        "twice given",
        "no id",
    ]
    sources += ["blank", "blank", "rare", "rare", "rare"]
    docs = add_conflicting_columns(
        documents(spark, texts, [*range(427), 500, 500, None], source=sources)
    )
    mix = plan_mix(
        docs, {"source": weights_by_name({"hot": 1, "rare": 5, None: 1, "blank": 3})}
    )
    mixed = mix.apply(docs).collect()
    assert list(mixed[0].asDict()) == docs.columns and mixed[0].copies == "mine"
    assert Counter(mixed) == Counter(mix.apply(docs.repartition(5)).collect())

    copy_counts = Counter(row.doc_id for row in mixed)
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(row.text.split())
    assert (copy_counts.pop(500), copy_counts[None], max(copy_counts.values())) == (
        6,
        3,
        3,
    )
    groups = {group.value: group for group in mix.groups.collect()}
    assert sum(group.target for group in groups.values()) == pytest.approx(
        len(" ".join(filter(None, texts)).split())
    )
    assert word_counts["rare"] == groups["rare"].target == 3 * groups["rare"].group_size
    assert word_counts["unwanted"] == word_counts["blank"] == 0
    assert all(
        abs(word_counts[source] - groups[source].target) <= 20
        for source in ("hot", None)
    )


def test_empty_input(spark):
    docs = documents(spark, [], source=[])
    assert (
        plan_mix(docs, {"source": round_robin_weights(1)}).apply(docs).collect() == []
    )


def test_query_meets_targets_and_is_deterministic(spark, sample_dir):
    first, second = (
        queries.source_mix(spark, sample_dir).toArrow().sort_by("doc_id")
        for _ in range(2)
    )
    assert first == second
    for _, rows in first.to_pandas().groupby("source"):
        assert rows["size"].sum() == rows["source_size"].iloc[0]
        assert (
            abs(rows["taken"].sum() - rows["target"].iloc[0])
            <= rows["size"].max() / 2 + 1
        )
        assert (rows["taken"] <= 3 * rows["size"]).all()
