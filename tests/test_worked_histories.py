"""Test queries that need long histories or many rows against hand-calculated results, using one dataset per query."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from typing import NamedTuple

import pytest

from barlake.cli import discover_queries
from tests.builders import at, bar, make_daily_bars, day, raw, make_request, ticker
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import write_tables

LN_2 = math.log(2)


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    condition: str = "true"


def make_alternating_closes(length: int, peak: int = 2) -> list[int]:
    """Return closing prices that alternate between 1 and `peak`."""
    return ([1, peak] * length)[:length]


def make_feedback(
    feedback_id: int,
    rating: int,
    given_at: str = "2026-01-26",
    user_id: int | None = None,
) -> dict:
    return {
        "feedback_id": feedback_id,
        "forecast_id": 1,
        "user_id": user_id,
        "given_at": at(given_at),
        "rating": rating,
    }


CASES = {
    "provider_reconciliation": Case(
        {
            "fact_ohlcv": [
                bar(
                    "A",
                    bar_date,
                    102,
                    100,
                    open_price=100,
                    high_price=104,
                    low_price=99,
                )
                for bar_date in ("2026-01-26", "2026-01-28")
            ],
            "raw_bars": [
                raw("A", "2026-01-26", close=102.00004),
                raw("A", "2026-01-27"),
                raw("A", "2026-01-28", close=102.00005),
                raw("A", "2026-01-28", volume=999, landed_at=at("2026-01-28 17:00")),
                raw("A", "2026-01-29"),
                raw("B", "2026-01-27"),
            ],
        },
        "date finding close_price volume stored_close",
        [
            (day("2026-01-27"), "missing", 102, 100, None),
            (day("2026-01-28"), "restated", Decimal("102.0001"), 100, 102),
        ],
    ),
    "stale_price_runs": Case(
        {
            "fact_ohlcv": [
                *make_daily_bars("A", [5] * 4 + [6] * 5 + [7] * 4),
                bar("A", "2025-03-01", 7),
            ]
        },
        "first_date last_date bar_count close_price total_volume is_ongoing",
        [
            (day("2025-01-05"), day("2025-01-09"), 5, 6, 5000, False),
            (day("2025-01-10"), day("2025-03-01"), 5, 7, 5000, True),
        ],
    ),
    # A has 14 halvings, 15 doublings and one jump, so its median log return and median absolute deviation are ln 2.
    "return_outliers": Case(
        {
            "fact_ohlcv": make_daily_bars("A", [*make_alternating_closes(30), 8192])
            + make_daily_bars("SHORT", [*make_alternating_closes(29), 8192])
            + make_daily_bars("FLAT", [1] * 30 + [8192])
        },
        "symbol date previous_close log_return score",
        [("A", day("2025-01-31"), 2, 12 * LN_2, 11.0)],
    ),
    "rolling_metrics": Case(
        {
            "fact_ohlcv": [
                bar("A", "2024-12-31", -1),
                *make_daily_bars("A", make_alternating_closes(50)),
            ]
        },
        "date sma_20 sma_50 mean_volume_20 return_std_20",
        [
            (day("2025-01-19"), None, None, None, None),
            (day("2025-01-20"), 1.5, None, 1000.0, None),
            (day("2025-01-21"), 1.5, None, 1000.0, LN_2 * math.sqrt(20 / 19)),
            (day("2025-02-19"), 1.5, 1.5, 1000.0, LN_2 * math.sqrt(20 / 19)),
        ],
        "string(date) IN ('2024-12-31', '2025-01-19', '2025-01-20', '2025-01-21', '2025-02-19')",
    ),
    "market_beta": Case(
        {
            "fact_ohlcv": make_daily_bars("A", make_alternating_closes(31))
            + make_daily_bars("SQUARED", make_alternating_closes(32, peak=4))
        },
        "symbol day_count beta alpha correlation",
        [("A", 30, 0.5, 0.0, 1.0), ("SQUARED", 30, 2.0, 0.0, 1.0)],
    ),
    # Prices reverse daily through April, then trend in May. April has only 88 training examples.
    "walk_forward_backtest": Case(
        {"fact_ohlcv": make_daily_bars("A", [*make_alternating_closes(120), 4, 8, 16])},
        "month_start train_count test_count slope intercept model_rmse naive_rmse",
        [(day("2025-05-01"), 118, 3, -1.0, 0.0, 0.2, 0.1)],
    ),
    "landing_quality_metrics": Case(
        {
            "watchlist": [{"symbol": "A", "name": "Alpha"}],
            "raw_bars": [
                *[raw("A", "2026-02-02"), raw("A", None)] * 2,
                raw("a", "2026-02-03", close=math.nan),
                raw("A", "2026-02-02", landed_at=at("2026-02-03")),
            ],
        },
        "landing_date row_count symbol_count undated_rows incomplete_rows unwatched_rows late_rows future_rows "
        "repeated_rows",
        [
            (day("2026-02-02"), 5, 2, 2, 1, 1, 0, 1, 1),
            (day("2026-02-03"), 1, 1, 0, 0, 0, 1, 0, 1),
        ],
    ),
    # The baseline has one value per bin. All current values equal the first bin edge: proportions of 0.55 and 9 x 0.05.
    "volatility_drift": Case(
        {
            "dim_tickers": [ticker("A", sector="Tech")],
            "fact_ohlcv": [
                *[
                    bar("A", f"2025-09-{20 + step}", high_price=100 + step)
                    for step in range(1, 11)
                ],
                bar("A", "2025-10-01", high_price=150),
                *[bar("A", f"2025-11-0{step}", high_price=101) for step in range(1, 6)],
            ],
        },
        "sector baseline_count current_count psi has_drifted",
        [("Tech", 10, 5, 0.45 * math.log(11), True)],
    ),
    "return_drift": Case(
        {
            "fact_ohlcv": make_daily_bars(
                "SAME", make_alternating_closes(61), "2025-10-01"
            )
            + make_daily_bars(
                "CALMED", make_alternating_closes(31) + [1] * 30, "2025-10-01"
            )
            + make_daily_bars("SHORT", make_alternating_closes(60), "2025-10-01")
        },
        "symbol baseline_count current_count ks_statistic has_drifted",
        [("SAME", 30, 30, 0.0, False), ("CALMED", 30, 30, 0.5, True)],
    ),
    "retraining_triggers": Case(
        {
            "forecasts": [
                {"forecast_id": 1, "model_id": 1, "made_at": at("2026-01-26")}
            ]
            * 2,
            "forecast_feedback": [
                *[
                    make_feedback(feedback_id, rating)
                    for feedback_id, rating in enumerate([1, 2] + [5] * 7)
                ]
                * 2,
                make_feedback(10, 5, "2026-02-01 23:59", user_id=7),
                make_feedback(11, 2, "2026-02-01 23:59", user_id=7),
                make_feedback(12, 6),
                make_feedback(13, 1, "2026-01-25 23:59"),
                make_feedback(14, 1, "2026-02-02"),
            ],
        },
        "week_start vote_count negative_count mean_rating needs_retraining",
        [(day("2026-01-26"), 10, 3, 4.0, True), (day("2026-02-02"), 1, 1, 1.0, False)],
    ),
    # Synthetic SQL statements for testing.
    "policy_change_impact": Case(
        {
            "agent_requests": [
                *[make_request(1, "SELECT date FROM fact_ohlcv")] * 2,
                make_request(2, "SELECT date FROM dim_time", user_id=None),
                make_request(3, "SELECT date FROM dimtime LIMIT 51"),
                make_request(4, "SELECT date FROM dimtime LIMIT 50"),
                make_request(5, "SELECT * FROM fact_ohlcv"),
            ]
        },
        "old_reason new_reason request_count user_count",
        [
            ("LIMIT_REQUIRED", "OK", 1, 1),
            ("TABLE_NOT_ALLOWED", "OK", 1, 0),
            ("OK", "LIMIT_TOO_LARGE", 1, 1),
            ("OK", "OK", 1, 1),
            ("LIMIT_REQUIRED", "STAR_ON_FACT", 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since a single query leaves most cores idle."""
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **case.tables)
        for name, case in CASES.items()
    }
    queries = discover_queries()

    def run_query(name: str, case: Case) -> list[tuple]:
        return collect_rows(
            queries[name](spark, data_dirs[name])
            .filter(case.condition)
            .select(case.columns.split())
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name, case) for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)
