"""Tests for applying corrections and provider repairs to stored bars."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from barlake.plans.corrections import apply_corrections
from barlake.plans.repairs import repair_from_provider
from barlake.schemas import CORRECTIONS_SCHEMA, RAW_BARS_SCHEMA, TICKERS_SCHEMA
from barlake.sources.warehouse import Warehouse
from tests.builders import bar, make_bars_df, make_correction, day, make_df, raw, ticker
from tests.compare import assert_same_rows
from tests.faults import list_data_files, stopped_in_write_to

ISSUED_CORRECTIONS = [
    make_correction(1, "A", "2024-01-02", 40.0),
    *[make_correction(2, "A", "2024-01-02", 50.0, adj_close=math.nan)] * 2,
    *[make_correction(3, "A", "2024-01-02", 0.0)] * 2,
    make_correction(4, "A", "2025-01-02", 20.0, adj_close=19.0),
    make_correction(5, "B", "2027-01-04"),
    make_correction(6, None, None),
]


@pytest.fixture
def stored(spark, warehouse) -> Warehouse:
    bars = [
        bar("A", bar_date) for bar_date in ("2023-12-29", "2024-01-02", "2024-01-05")
    ]
    warehouse.import_tables(
        make_df(spark, TICKERS_SCHEMA, [ticker("A")]), make_bars_df(spark, bars)
    )
    return warehouse


def apply(warehouse: Warehouse, corrections: list[dict]) -> None:
    apply_corrections(
        warehouse, make_df(warehouse.spark, CORRECTIONS_SCHEMA, corrections)
    )


def assert_corrected(warehouse: Warehouse) -> None:
    assert_same_rows(
        warehouse.bars.read().select("date", "close_price", "adj_close", "volatility"),
        [
            (day("2023-12-29"), 100, 100, 0),
            (day("2024-01-02"), 50, None, Decimal("0.2")),
            (day("2024-01-05"), 100, 100, 0),
            (day("2025-01-02"), 20, 19, Decimal("0.5")),
        ],
    )
    applied_df = warehouse.applied_corrections.read().select("correction_id", "outcome")
    assert_same_rows(applied_df, [(2, "updated"), (4, "inserted")])
    assert_same_rows(
        warehouse.correction_rejects.read().select("correction_id", "reasons"),
        [
            (3, "ZERO_CLOSE"),
            (5, "UNKNOWN_SYMBOL,OUTSIDE_CALENDAR"),
            (6, "MISSING_VALUE"),
        ],
    )


def test_upserts_latest_valid_correction_without_rewriting_unaffected_files(stored):
    unaffected_files = list_data_files(
        f"{stored.bars.path}/year=2023"
    ) | list_data_files(stored.tickers.path)
    for _ in range(2):
        apply(stored, ISSUED_CORRECTIONS)
        assert_corrected(stored)
    assert (
        list_data_files(f"{stored.bars.path}/year=2023")
        | list_data_files(stored.tickers.path)
        == unaffected_files
    )


def test_older_correction_does_not_overwrite_newer(stored):
    apply(stored, ISSUED_CORRECTIONS[1:])
    apply(stored, ISSUED_CORRECTIONS[:1])
    assert_corrected(stored)


@pytest.mark.parametrize(
    "table",
    ["correction_rejects", "applied_corrections", "_staging/fact_ohlcv", "fact_ohlcv"],
)
def test_retry_after_write_failure_is_idempotent(stored, table):
    with stopped_in_write_to(f"{stored.root}/{table}"):
        apply(stored, ISSUED_CORRECTIONS)
    apply(stored, ISSUED_CORRECTIONS)
    assert_corrected(stored)


def test_repairs_backfill_gaps_and_preserve_corrected_bars(spark, stored):
    apply(stored, ISSUED_CORRECTIONS[:1])
    raw_bars = [
        raw("A", bar_date)
        for bar_date in ("2023-12-29", "2024-01-02", "2024-01-03", "2024-01-08")
    ]
    raw_bars_df = make_df(
        spark, RAW_BARS_SCHEMA, [*raw_bars, raw("A", "2024-01-04", volume=-1)]
    )
    repairs_df = repair_from_provider(stored, raw_bars_df)
    expected_findings = [
        (day("2023-12-29"), "restated"),
        (day("2024-01-03"), "missing"),
    ]
    assert_same_rows(repairs_df.select("date", "finding"), expected_findings)
    assert [
        row.close_price for row in stored.bars.read().orderBy("date").collect()
    ] == [102, 40, 102, 100]
    assert repair_from_provider(stored, raw_bars_df).isEmpty()
