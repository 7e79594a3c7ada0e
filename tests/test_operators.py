"""Check the skew-handling operators against brute-force results."""

from __future__ import annotations

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from barlake.operators.components import connected_components
from barlake.operators.joins import join_bar_as_of
from barlake.operators.ordered import exact_median, with_position
from barlake.schemas import DATE, LONG, STRING, make_schema
from tests.builders import bar, make_bars_df, day, make_df
from tests.compare import assert_same_rows

VALUES_SCHEMA = make_schema(group=STRING, id=LONG, value=LONG)


@pytest.fixture
def values(settings) -> list[dict]:
    """Return rows skewed towards one group, with coalescing disabled so that the group spans many partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(0)
    groups = ["hot"] * 400 + [None] * 31 + ["pair"] * 2 + ["single"]
    return [
        {"group": group, "id": row_id, "value": rng.randrange(-90, 90)}
        for row_id, group in enumerate(groups)
    ]


def test_positions_are_consecutive_across_partitions(spark, values):
    expected = []
    for group in {row["group"] for row in values}:
        members = sorted(
            (-row["value"], row["id"]) for row in values if row["group"] == group
        )
        expected += [
            (row_id, position, len(members))
            for position, (_, row_id) in enumerate(members, 1)
        ]
    ranked_df = with_position(
        make_df(spark, VALUES_SCHEMA, values), ["group"], [F.desc("value"), "id"]
    )
    assert_same_rows(ranked_df.select("id", "position", "group_size"), expected)


def test_median_is_exact_for_odd_and_even_counts(spark, values):
    expected = [
        (
            group,
            float(
                statistics.median(
                    row["value"] for row in values if row["group"] == group
                )
            ),
        )
        for group in {row["group"] for row in values}
    ]
    with_nulls_df = make_df(
        spark, VALUES_SCHEMA, [*values, {"group": "pair"}, {"group": "void"}]
    )
    assert_same_rows(exact_median(with_nulls_df, ["group"], "value"), expected)


def test_as_of_join_returns_latest_bar_on_or_before_date(spark):
    bars_df = make_bars_df(
        spark,
        [
            bar("A", "2020-01-02", 1),
            bar("A", "2024-01-05", 2),
            bar("B", "2019-01-01", 3),
        ],
    )
    cases = [
        ("A", "2020-01-01", None),
        ("A", "2024-01-04", 1),
        *[("A", "2024-01-05", 2)] * 2,
        ("A", None, None),
    ]
    cases += [("C", "2024-01-05", None), (None, "2024-01-05", None)]
    rows = [
        {"id": i, "symbol": symbol, "on": as_of and day(as_of)}
        for i, (symbol, as_of, _) in enumerate(cases)
    ]
    joined_df = join_bar_as_of(
        make_df(spark, make_schema(id=LONG, symbol=STRING, on=DATE), rows),
        bars_df,
        "on",
    )
    assert [row.close_price for row in joined_df.orderBy("id").collect()] == [
        close for *_, close in cases
    ]


def test_connected_components_handles_chains_stars_duplicate_edges_and_self_loops(
    spark,
):
    chain = Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(50, 99)],
        (1, 2),
        (2, 1),
        (1, 2),
        (7, 7),
    ]
    roots_df = connected_components(
        make_df(
            spark, make_schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
        )
    )
    nodes_by_root = {1: [2], 50: range(51, 100), 100: range(101, 160)}
    assert_same_rows(
        roots_df,
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )
