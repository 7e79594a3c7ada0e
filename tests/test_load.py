"""Tests for each step of the incremental load and for recovery from a failure at each write."""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import Decimal

import pytest

from barlake.plans import load
from barlake.plans.weekday_loads import scheduled_run_times, run_weekday_loads
from barlake.schemas import RAW_BARS_SCHEMA, TICKERS_SCHEMA
from barlake.sources.lease import Busy
from barlake.sources.warehouse import Warehouse
from tests.builders import at, bar, make_bars_df, day, make_df, raw, ticker, watchlist
from tests.compare import assert_same_rows, collect_rows
from tests.faults import list_data_files, stopped_in_write_to, unreadable

FIRST_RUN = at("2024-01-02 18:00")
SECOND_RUN = at("2024-01-03 18:00")

LANDED_ROWS = [
    raw("CHIP", "2019-12-31"),
    raw("CHIP", "2023-12-29", volume=100),
    raw("CHIP", "2024-01-02", volume=201),
    raw("CHIP", "2024-01-03", volume=900),
    raw("WIDE", "2023-12-29", close=math.nan),
    raw("WIDE", "2024-01-02", volume=0, adj_close=None),
    raw("BTC-X", None, datetime=at("2023-12-31 23:30"), volume=10),
    *[raw("BTC-X", "2023-12-30")] * 2,
    raw("UNWATCHED", "2024-01-02"),
]


def run(warehouse: Warehouse, run_at=FIRST_RUN, landed=LANDED_ROWS, **options) -> None:
    watchlist_df = watchlist(warehouse.spark, "CHIP", "BTC-X", "QUIET", WIDE="Wide_ETF")
    load.run_load(
        warehouse,
        watchlist_df,
        make_df(warehouse.spark, RAW_BARS_SCHEMA, landed),
        run_at,
        **options,
    )


def snapshot_warehouse(warehouse: Warehouse) -> list[list[tuple]]:
    tables = (
        warehouse.tickers,
        warehouse.bars,
        warehouse.load_rejects,
        warehouse.load_outcomes,
    )
    return [sorted(collect_rows(table.read()), key=repr) for table in tables]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    """Return a shared warehouse after one successful load. Tests must not change its contents."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("loaded"))
    run(warehouse)
    return warehouse


def test_initial_load_summarises_each_symbol(loaded):
    assert_same_rows(
        loaded.tickers.read().drop("name", "sector"),
        [
            ("CHIP", "Equity", day("2023-12-29"), day("2024-01-02"), 150, FIRST_RUN),
            ("WIDE", "Wide_ETF", day("2024-01-02"), day("2024-01-02"), 0, FIRST_RUN),
            ("BTC-X", "Crypto", day("2023-12-31"), day("2023-12-31"), 10, FIRST_RUN),
        ],
    )
    assert collect_rows(
        loaded.bars.read().select("adj_close", "volatility").distinct()
    ) == [(102, Decimal("0.0490"))]


def test_report_accounts_for_every_row_in_load_window(loaded):
    assert_same_rows(
        load.build_load_report(loaded, FIRST_RUN).drop("first_date", "last_date"),
        [
            ("CHIP", "loaded", 0, 0, 2, 2),
            ("WIDE", "loaded", 1, 0, 1, 1),
            ("BTC-X", "loaded", 0, 2, 1, 1),
            ("QUIET", "no_new_rows", 0, 0, 0, 0),
        ],
    )


def test_load_is_idempotent(loaded):
    before = snapshot_warehouse(loaded)
    run(loaded)
    assert snapshot_warehouse(loaded) == before


def test_incremental_loads_store_same_bars_as_full_load(spark, warehouse, tmp_path):
    full_load_warehouse = Warehouse(spark, tmp_path / "at_once")
    run(full_load_warehouse, SECOND_RUN)
    for run_at in (FIRST_RUN, SECOND_RUN):
        run(warehouse, run_at)
    assert_same_rows(warehouse.bars.read(), full_load_warehouse.bars.read())


def test_rerun_adds_late_arriving_rows_to_report(warehouse, loaded):
    run(warehouse, landed=[row for row in LANDED_ROWS if row["symbol"] != "WIDE"])
    run(warehouse)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)


def test_incremental_load_preserves_manually_maintained_columns_and_existing_files(
    spark, warehouse
):
    existing_ticker = ticker(
        "CHIP", sector="Tech", first_date=day("2001-01-01"), avg_volume=5
    )
    warehouse.import_tables(
        make_df(spark, TICKERS_SCHEMA, [existing_ticker]),
        make_bars_df(spark, [bar("CHIP", "2024-01-02")]),
    )
    files_before = list_data_files(warehouse.bars.path)
    run(warehouse, SECOND_RUN)
    assert collect_rows(warehouse.tickers.read().filter("symbol = 'CHIP'")) == [
        (
            "CHIP",
            "CHIP Works",
            "Equity",
            "Tech",
            day("2001-01-01"),
            day("2024-01-03"),
            900,
            None,
        )
    ]
    assert files_before < list_data_files(warehouse.bars.path)


def test_incremental_load_does_not_read_existing_bars(warehouse):
    run(warehouse)
    with unreadable(warehouse.bars.path):
        run(warehouse, SECOND_RUN)
    assert_same_rows(
        warehouse.bars.read().filter("symbol = 'CHIP'").select("volume"),
        [(100,), (201,), (900,)],
    )


def test_concurrent_load_fails_without_writing(warehouse):
    files_before = list_data_files(warehouse.root)
    with warehouse.writing(), pytest.raises(Busy):
        run(warehouse)
    assert list_data_files(warehouse.root) == files_before


def test_strict_load_with_rejected_rows_fails_without_writing(warehouse):
    files_before = list_data_files(warehouse.root)
    with pytest.raises(load.RowsRejected, match="2 landed rows"):
        run(warehouse, at("2027-01-05 18:00"), strict=True)
    assert list_data_files(warehouse.root) == files_before


def test_load_in_new_year_extends_calendar(warehouse):
    max_volume_rows = [
        raw("CHIP", date, volume=2**63 - 1) for date in ("2027-01-04", "2027-01-05")
    ]
    run(warehouse, at("2027-01-05 18:00"), max_volume_rows, strict=True)
    assert warehouse.calendar.read().count() == 2557 + 365
    assert warehouse.tickers.read().first().avg_volume == 2**63 - 1


@pytest.mark.parametrize(
    "table",
    "load_rejects load_outcomes _staging/dim_tickers dim_tickers _staging/fact_ohlcv fact_ohlcv load_positions".split(),
)
def test_retry_after_interrupted_write_matches_successful_load(
    warehouse, loaded, table
):
    with stopped_in_write_to(f"{warehouse.root}/{table}"):
        run(warehouse)
    if table not in ("fact_ohlcv", "load_positions"):
        assert warehouse.bars.read().isEmpty()
    run(warehouse)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)


def test_constraint_boundary_values(spark):
    cases = [
        ({"open": 0.0, "volume": 0}, ""),
        ({"open": -0.000049}, ""),
        ({"high": 99.0, "low": 104.0, "close": -102.0}, ""),
        ({"open": 99999999.99994}, ""),
        ({"open": -0.00005, "volume": -1}, "NEGATIVE_OPEN,NEGATIVE_VOLUME"),
        ({"close": 0.00004}, "ZERO_CLOSE"),
        ({"close": 0.0005}, "VOLATILITY_OVERFLOW"),
        ({"open": 99999999.99995, "close": 0.0001}, "PRICE_OVERFLOW"),
        ({"open": -math.inf}, "NEGATIVE_OPEN,PRICE_OVERFLOW"),
    ]
    landed_df = make_df(
        spark,
        RAW_BARS_SCHEMA,
        [
            raw("A", f"2023-01-0{n}", **overrides)
            for n, (overrides, _) in enumerate(cases, 1)
        ],
    )
    windows_df = load.load_windows(
        watchlist(spark, "A"), make_bars_df(spark, []), FIRST_RUN.date()
    )
    validated_df = load.validate_batch(landed_df, windows_df, FIRST_RUN.date()).orderBy(
        "date"
    )
    assert [row.reasons for row in validated_df.collect()] == [
        reasons for _, reasons in cases
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rounds_half_away_from_zero(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    landed_df = make_df(
        spark,
        RAW_BARS_SCHEMA,
        [raw("A", "2023-01-01", open=0.00015, high=200.03, low=200.0, close=-200.0)],
    )
    windows_df = load.load_windows(
        watchlist(spark, "A"), make_bars_df(spark, []), FIRST_RUN.date()
    )
    accepted_bar = load.accepted_bars(
        load.validate_batch(landed_df, windows_df, FIRST_RUN.date())
    ).first()
    assert (accepted_bar.open_price, accepted_bar.volatility) == (
        Decimal("0.0002"),
        Decimal("-0.0002"),
    )


def test_schedule_skips_weekends():
    assert scheduled_run_times(day("2026-01-30"), day("2026-02-02")) == [
        at("2026-01-30 18:00"),
        at("2026-02-02 18:00"),
    ]


def test_failing_load_retries_twice_then_aborts_remaining_runs(spark, warehouse):
    attempts = []

    def always_fail(run_at, _):
        attempts.append(run_at)
        raise OSError("no storage")

    inputs = (
        watchlist(spark, "CHIP"),
        make_df(spark, RAW_BARS_SCHEMA, LANDED_ROWS),
        FIRST_RUN.date(),
        SECOND_RUN.date(),
    )
    with pytest.raises(OSError, match="no storage"):
        run_weekday_loads(
            warehouse, *inputs, retry_delay=timedelta(0), on_step=always_fail
        )
    assert attempts == [FIRST_RUN] * 3
