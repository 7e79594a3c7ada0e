"""Test the built-in queries against hand-calculated results on a small shared dataset."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from barlake.cli import discover_queries
from tests.builders import at, bar, day, raw, make_request, ticker
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import write_tables

# MON is the run date; WED to SAT fall in the previous week. OLD is both a Friday and a month end.
OLD = day("2025-10-31")
WED, THU, FRI, SAT, MON, TUE = map(
    day, [*(f"2026-01-{d}" for d in range(28, 32)), "2026-02-02", "2026-02-03"]
)

# Synthetic SQL statement for testing.
LATEST_CLOSE_SQL = "SELECT close_price FROM fact_ohlcv WHERE symbol = '{}' AND date < CURRENT_DATE ORDER BY date DESC LIMIT 1"


def make_lookup(lookup_id: int, term: str | None, lookup_date, **date_range) -> dict:
    return {
        "lookup_id": lookup_id,
        "term": term,
        "asked_at": at(f"{lookup_date} 00:00"),
        **date_range,
    }


def make_forecast(
    forecast_id: int, model_id: int, forecast_date, target_date, predicted_close: float
) -> dict:
    metadata = {
        "forecast_id": forecast_id,
        "model_id": model_id,
        "made_at": at(f"{forecast_date} 12:00"),
    }
    return metadata | {
        "symbol": "A",
        "target_date": target_date,
        "predicted_close": predicted_close,
    }


TABLES = {
    "watchlist": [
        {"symbol": symbol, "name": name}
        for symbol, name in (("A", "Twin"), ("B", "Beta"), ("NEW", "Nu"))
    ],
    "dim_tickers": [
        ticker("A", name="Twin", sector="Tech", first_date=WED, last_date=MON),
        ticker("B", name="Twin", sector="Tech", first_date=OLD),
        ticker("C", market="Crypto", first_date=THU, last_date=THU),
        ticker("BARE"),
    ],
    "fact_ohlcv": [
        bar("A", WED, 10, 100),
        bar("A", THU, 20, 300, open_price=15, low_price=15),
        bar("A", FRI, 10, 300),
        bar("A", MON, 20, 50),
        bar("B", OLD, 4, 10),
        bar("B", WED, 4, 20),
        bar("B", FRI, 5, 300),
        bar("C", THU, 0, 0, high_price=1),
    ],
    "raw_bars": [
        raw(
            "A",
            None,
            datetime=at("2026-02-02 09:00"),
            open=1.0,
            high=9.0,
            low=1.0,
            close=2.0,
            volume=1,
        ),
        raw(
            "A",
            None,
            datetime=at("2026-02-02 09:00"),
            open=1.5,
            high=3.0,
            low=1.0,
            close=2.0,
            volume=2,
        ),
        *[
            raw(
                "A",
                None,
                datetime=at("2026-02-02 23:59"),
                open=2.0,
                high=4.0,
                low=0.5,
                close=3.0,
                volume=5,
            )
        ]
        * 2,
        raw("A", None, datetime=at("2026-02-02 12:00"), close=math.nan),
        raw("A", "2026-02-02"),
    ],
    "price_lookups": [
        *[make_lookup(1, " twin ", FRI)] * 2,
        make_lookup(2, "a", WED),
        make_lookup(3, None, FRI),
        make_lookup(4, "A", MON, from_date=THU),
        make_lookup(5, "bare", MON, from_date=WED, to_date=FRI),
    ],
    "model_versions": [
        {
            "model_id": 1,
            "model_name": "m",
            "version_no": 1,
            "deployed_at": at("2026-01-01"),
        },
        {
            "model_id": 2,
            "model_name": "m",
            "version_no": 2,
            "deployed_at": at("2026-01-29 12:00"),
        },
    ],
    "forecasts": [
        make_forecast(1, 1, WED, THU, 99.0),
        *[make_forecast(2, 1, WED, THU, 16.0)] * 2,
        make_forecast(3, 1, THU, FRI, 13.0),
        make_forecast(4, 2, WED, FRI, 11.0),
        make_forecast(5, 2, FRI, FRI, 10.0),
        make_forecast(6, 9, THU, SAT, 1.0),
    ],
    "agent_requests": [
        *[
            make_request(
                1, LATEST_CLOSE_SQL.format("A"), asked_at=at("2026-01-30 23:59")
            )
        ]
        * 2,
        make_request(2, LATEST_CLOSE_SQL.format("a"), user_id=2),
        make_request(3, "SELECT 1 FROM fact_ohlcv, secret", user_id=None),
    ],
}

# Query name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "load_windows": (
        "true",
        "symbol last_loaded start_date is_due fetch_from fetch_until day_count",
        [
            ("A", MON, TUE, False, None, None, 0),
            ("B", FRI, SAT, True, "2026-01-31", "2026-02-03", 3),
            (
                "NEW",
                None,
                day("2020-01-01"),
                True,
                "2020-01-01",
                "2026-02-03",
                6 * 365 + 2 + 33,
            ),
        ],
    ),
    "latest_bars": (
        "true",
        "symbol date close_price age_days",
        [("A", FRI, 10, 3), ("B", FRI, 5, 3), ("C", THU, 0, 4)],
    ),
    "price_by_name": (
        "true",
        "lookup_id symbol date close_price status",
        [
            (1, "A", THU, 20, "found"),
            (1, "B", WED, 4, "found"),
            (2, "A", None, None, "no_bar"),
            (3, None, None, None, "unknown"),
            (4, "A", FRI, 10, "found"),
            (5, "BARE", None, None, "no_bar"),
        ],
    ),
    "history_lookups": (
        "true",
        "lookup_id bar_count first_close last_close high_price low_price total_volume",
        [(4, 2, 20, 10, 20, 10, 600), (5, 0, None, None, None, None, None)],
    ),
    "cross_section": (
        "true",
        "symbol date close_price sector",
        [("A", FRI, 10, "Tech"), ("B", FRI, 5, "Tech")],
    ),
    "top_bars": (
        "position <= 3",
        "metric position symbol date",
        [
            *[
                ("volume", 1, "A", THU),
                ("volume", 2, "A", FRI),
                ("volume", 3, "B", FRI),
            ],
            *[("close", 1, "A", THU), ("close", 2, "A", MON), ("close", 3, "A", WED)],
        ],
    ),
    "star_rollup": (
        "depth IN (0, 4)",
        "depth year quarter market sector bar_count symbol_count traded_value mean_volatility",
        [
            (0, None, None, None, None, 8, 3, 12_620, 0.25 / 7),
            (4, 2025, 4, "Equity", "Tech", 1, 1, 40, 0.0),
            (4, 2026, 1, "Equity", "Tech", 6, 2, 12_580, 0.25 / 6),
            (4, 2026, 1, "Crypto", None, 1, 1, 0, None),
        ],
    ),
    "weekday_profile": (
        "day_of_week >= 2 AND market = 'Equity'",
        "day_of_week is_month_end bar_count median_volume up_share",
        [
            (2, False, 2, 60.0, 0.0),
            (3, False, 1, 300.0, 1.0),
            (4, False, 2, 300.0, 0.0),
            (4, True, 1, 10.0, 0.0),
        ],
    ),
    "period_bars": (
        "symbol = 'A' AND period IN ('week', 'year')",
        "period period_start last_date open_price high_price close_price volume",
        [
            ("week", day("2026-01-26"), FRI, 10, 20, 10, 700),
            ("week", MON, MON, 20, 20, 20, 50),
            ("year", day("2026-01-01"), MON, 10, 20, 20, 750),
        ],
    ),
    "intraday_to_daily": (
        "true",
        "date open high low close volume bar_count",
        [(MON, 1.5, 4.0, 0.5, 3.0, 7, 2)],
    ),
    "calendar_fill": (
        "symbol = 'A' AND date > '2026-01-30'",
        "date bar_date close_price volume is_filled is_month_end",
        [
            (SAT, FRI, 10, 0, True, True),
            (day("2026-02-01"), FRI, 10, 0, True, False),
            (MON, MON, 20, 50, False, False),
        ],
    ),
    "daily_movers": (
        "true",
        "date side symbol daily_return",
        [
            (THU, "gain", "A", 1.0),
            (FRI, "gain", "B", 0.25),
            (FRI, "loss", "A", -0.5),
            (MON, "gain", "A", 1.0),
        ],
    ),
    "market_breadth": (
        "true",
        "date advancers decliners unchanged up_volume advance_decline_line",
        [
            (WED, 0, 0, 1, 0, 0),
            (THU, 1, 0, 0, 300, 1),
            (FRI, 1, 1, 0, 300, 1),
            (MON, 1, 0, 0, 50, 2),
        ],
    ),
    "sector_index": (
        "true",
        "date member_count index_level",
        [(WED, 1, 100.0), (THU, 1, 200.0), (FRI, 2, 175.0), (MON, 1, 350.0)],
    ),
    "momentum_ranks": (
        "true",
        "symbol momentum position decile next_return",
        [("B", 0.25, 1, 1, None)],
    ),
    "trading_gaps": (
        "true",
        "symbol previous_date next_date missing_days first_missing",
        [("B", WED, FRI, 1, THU)],
    ),
    "ticker_reconciliation": (
        "true",
        "symbol issue stored_value expected_value",
        [
            ("B", "NAME", "Twin", "Beta"),
            ("B", "LAST_DATE", None, "2026-01-30"),
            ("C", "NOT_WATCHED", None, None),
            ("BARE", "NOT_WATCHED", None, None),
            ("BARE", "NO_BARS", None, None),
            ("NEW", "NEVER_LOADED", None, None),
        ],
    ),
    "implausible_bars": (
        "true",
        "symbol issue",
        [("C", "PRICE_NOT_POSITIVE"), ("C", "MOVE_WITHOUT_VOLUME")],
    ),
    "daily_returns": (
        "symbol <> 'B'",
        "date gap_days daily_return overnight_return",
        [
            (WED, None, None, None),
            (THU, 1, 1.0, 0.5),
            (FRI, 1, -0.5, -0.5),
            (MON, 3, 1.0, 1.0),
        ],
    ),
    "drawdowns": (
        "true",
        "symbol max_drawdown peak_date trough_date recovery_date",
        [("A", 0.5, THU, FRI, MON), ("B", 0.0, None, None, None)],
    ),
    "forecast_accuracy": (
        "true",
        "model_id forecast_count mae rmse mape",
        [(1, 2, 3.5, math.sqrt(12.5), 0.25), (2, 1, 1.0, 1.0, 0.1)],
    ),
    "forecast_error_alerts": (
        "true",
        "model_id target_date model_mape naive_mape",
        [(1, THU, 0.2, 0.5), (1, FRI, 0.25, 0.75), (2, FRI, 0.1, 0.0)],
    ),
    "model_comparison": (
        "true",
        "model_id shared_count mape previous_mape win_count",
        [(2, 1, 0.1, 0.3, 1)],
    ),
    "served_forecasts": (
        "true",
        "forecast_id live_model_id role",
        [
            (1, 1, "live"),
            (2, 1, "live"),
            (3, 2, "retired"),
            (4, 1, "trial"),
            (5, 2, "live"),
            (6, None, "unknown"),
        ],
    ),
    "latest_price_answers": (
        "true",
        "request_id symbol date price",
        [(1, "A", THU, 20), (2, "a", None, None)],
    ),
    "statement_table_usage": (
        "true",
        "table_name is_allowed statement_count refused_count user_count",
        [("fact_ohlcv", True, 3, 1, 2), ("secret", False, 1, 1, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since a single query leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    queries = discover_queries()

    def run_query(name: str) -> list[tuple]:
        condition, columns, _ = EXPECTED[name]
        return collect_rows(
            queries[name](spark, data_dir).filter(condition).select(columns.split())
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][-1])
