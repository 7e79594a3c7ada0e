"""Streaming jobs converge to the batch result despite out-of-order rows, failures and restarts."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from barlake.defaults import RUN_AT
from barlake.plans import expected_sql as batch_sql
from barlake.plans.load import run_load
from barlake.schemas import TICKERS_SCHEMA
from barlake.sources.inputs import INPUT_SCHEMAS, read_bars, read_table
from barlake.sources.warehouse import copy_to_temp_warehouse
from barlake.streaming import expected_sql, prices, requests
from barlake.streaming.corrections import follow_corrections
from barlake.streaming.deliveries import read_landing_stream
from barlake.streaming.feedback import follow_feedback
from barlake.streaming.ingest import ingest
from tests.builders import (
    make_arrow_table,
    at,
    bar,
    make_bars_df,
    make_df,
    raw,
    make_request,
    ticker,
    watchlist,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import list_data_files, stopped_in_write_to, unreadable
from tests.odd_tables import write_edge_case_tables


class LandingFolder:
    """A landing folder for one input table."""

    def __init__(self, spark, base_dir: Path, name: str) -> None:
        self.name = name
        self.folder = base_dir / "landing" / name
        self.folder.mkdir(parents=True)
        self.stream = read_landing_stream(
            spark, str(self.folder), INPUT_SCHEMAS[name], max_files=1
        )

    def land(self, rows: list[dict]) -> None:
        """Write a Parquet file with an mtime a year before the previous file's, as if moved in from an archive."""
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        mtime = datetime(2026 - file_index, 1, 1).timestamp()
        pq.write_table(make_arrow_table(INPUT_SCHEMAS[self.name], rows), path)
        os.utime(path, (mtime, mtime))


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def landing(spark, tmp_path) -> Callable[[str], LandingFolder]:
    return lambda name: LandingFolder(spark, tmp_path, name)


@pytest.fixture
def state(tmp_path) -> str:
    return f"{tmp_path}/state"


def run_with_failure_and_restart(
    job: Callable[[], DataFrame],
    failure_path: str,
    data_dir: str,
    *sources: LandingFolder,
) -> DataFrame:
    """Run on half the shuffled rows, fail mid-write on the rest and restart, then check that a rerun is a no-op."""

    def land_half(offset: int) -> None:
        for source in sources:
            source.land(
                pq.read_table(f"{data_dir}/{source.name}.parquet").to_pylist()[
                    offset::2
                ]
            )

    land_half(0)
    job()
    land_half(1)
    with stopped_in_write_to(failure_path):
        job()
    job()
    files_after_restart = list_data_files(failure_path)
    result = job()
    assert list_data_files(failure_path) == files_after_restart
    return result


def test_ingest(spark, odd_dir, landing, state):
    source = landing("raw_bars")
    watchlist_df = read_table(spark, odd_dir, "watchlist")
    stream_warehouse = copy_to_temp_warehouse(spark, odd_dir)
    batch_warehouse = copy_to_temp_warehouse(spark, odd_dir)
    job = partial(ingest, source.stream, stream_warehouse, watchlist_df, RUN_AT, state)
    inserted_df = run_with_failure_and_restart(
        job, stream_warehouse.bars.path, odd_dir, source
    )
    assert_matches_sql(inserted_df, expected_sql.STREAM_INGEST, odd_dir)
    assert_matches_sql(stream_warehouse.bars.read(), batch_sql.DAILY_LOAD, odd_dir)
    assert_matches_sql(
        stream_warehouse.tickers.read(), batch_sql.DAILY_LOAD_TICKERS, odd_dir
    )

    run_load(
        batch_warehouse, watchlist_df, read_table(spark, odd_dir, "raw_bars"), RUN_AT
    )
    rejects_df = stream_warehouse.load_rejects.read()
    assert_same_rows(
        rejects_df.filter("bar_date <= run_day"), batch_warehouse.load_rejects.read()
    )
    assert collect_rows(
        rejects_df.filter("bar_date > run_day").select("reasons").distinct()
    ) == [("AFTER_RUN_DAY",)]


def test_ingest_retracts_bars_and_tickers_on_late_duplicate(
    spark, warehouse, landing, state
):
    tickers_df = make_df(spark, TICKERS_SCHEMA, [ticker("OLD", avg_volume=5)])
    warehouse.import_tables(tickers_df, make_bars_df(spark, [bar("OLD", "2025-01-02")]))
    rows_before = collect_rows(warehouse.tickers.read()), collect_rows(
        warehouse.bars.read()
    )
    source = landing("raw_bars")
    for expected_count in (2, 0):
        source.land([raw("OLD", "2026-01-30"), raw("NEW", "2026-01-30")])
        assert (
            ingest(
                source.stream, warehouse, watchlist(spark, "OLD", "NEW"), RUN_AT, state
            ).count()
            == expected_count
        )
    assert (
        collect_rows(warehouse.tickers.read()),
        collect_rows(warehouse.bars.read()),
    ) == rows_before
    assert warehouse.load_rejects.read().count() == 4


def test_ingest_defers_future_bar_until_its_date_and_prunes_old_partitions(
    spark, warehouse, landing, state
):
    source = landing("raw_bars")
    watchlist_df = watchlist(spark, "NEW")
    source.land(
        [raw("NEW", "2021-05-03", volume=10), raw("NEW", "2026-02-03", volume=20)]
    )
    assert ingest(source.stream, warehouse, watchlist_df, RUN_AT, state).count() == 1
    source.land([raw("NEW", "2026-02-02", volume=60)])
    with unreadable(f"{warehouse.bars.path}/year=2021"), unreadable(
        f"{state}/rows/delivery=0/year=2021"
    ):
        ingest(
            source.stream, warehouse, watchlist_df, RUN_AT + timedelta(days=1), state
        )
    assert_same_rows(warehouse.bars.read().select("volume"), [(10,), (20,), (60,)])
    stored = warehouse.tickers.read().first()
    assert (str(stored.first_date), str(stored.last_date), stored.avg_volume) == (
        "2021-05-03",
        "2026-02-03",
        30,
    )


@pytest.mark.parametrize(
    "job",
    [requests.follow_verdicts, requests.follow_sessions, prices.follow_hourly_candles],
)
def test_single_day_batch_does_not_rewrite_other_partitions(landing, state, job):
    is_price_job = job is prices.follow_hourly_candles
    source = landing("raw_bars" if is_price_job else "agent_requests")
    timestamps = [
        at("2026-01-05 10:00"),
        at("2026-01-08 10:00"),
        at("2026-01-08 10:10"),
    ]
    rows = [
        raw("A", None, datetime=ts) if is_price_job else make_request(i, asked_at=ts)
        for i, ts in enumerate(timestamps)
    ]
    other_partition_files = []
    for batch in (rows[:2], rows[2:]):
        source.land(batch)
        assert job(source.stream, state).count() == 2
        other_partition_files.append(
            {
                path
                for path in list_data_files(state)
                if "day=20260108" not in path.parts
            }
        )
    assert other_partition_files[0] == other_partition_files[1] != set()


def test_corrections(spark, odd_dir, landing, state):
    source = landing("bar_corrections")
    warehouse = copy_to_temp_warehouse(spark, odd_dir)
    job = partial(follow_corrections, source.stream, warehouse, state)
    corrected_df = run_with_failure_and_restart(
        job, warehouse.bars.path, odd_dir, source
    )
    assert_matches_sql(corrected_df, expected_sql.STREAM_CORRECTIONS, odd_dir)
    full_table_sql = f"SELECT * EXCLUDE (outcome) FROM ({batch_sql.CORRECTIONS_UPSERT})"
    assert_matches_sql(warehouse.bars.read(), full_table_sql, odd_dir)
    rejects_df = warehouse.correction_rejects.read()
    assert (
        rejects_df.count() == rejects_df.select("correction_id").distinct().count() > 0
    )


def test_latest_quotes(odd_dir, landing, state):
    source = landing("raw_bars")
    job = partial(prices.follow_latest_quotes, source.stream, state)
    quotes_df = run_with_failure_and_restart(
        job, f"{state}/latest_quotes", odd_dir, source
    )
    assert_matches_sql(quotes_df, expected_sql.STREAM_LATEST_QUOTE, odd_dir)


@pytest.mark.parametrize("table", ["hourly_candles", "short_bars"])
def test_hourly_candles(odd_dir, landing, state, table):
    source = landing("raw_bars")
    job = partial(prices.follow_hourly_candles, source.stream, state)
    candles_df = run_with_failure_and_restart(job, f"{state}/{table}", odd_dir, source)
    assert_matches_sql(candles_df, expected_sql.STREAM_HOURLY_CANDLES, odd_dir)


def test_price_alerts_reuse_initial_closes_after_restart(
    spark, odd_dir, landing, state
):
    source = landing("raw_bars")
    initial_bars = iter([read_bars(spark, odd_dir)])

    def run_job() -> DataFrame:
        bars_df = next(initial_bars, make_bars_df(spark, [bar("NEW", "2020-01-01")]))
        return prices.update_price_alerts(source.stream, bars_df, state)

    alerts_df = run_with_failure_and_restart(
        run_job, f"{state}/price_alerts", odd_dir, source
    )
    assert_matches_sql(alerts_df, expected_sql.STREAM_PRICE_ALERTS, odd_dir)


@pytest.mark.parametrize("table", ["verdicts", "hourly_verdicts"])
def test_verdicts(spark, odd_dir, landing, state, table):
    source = landing("agent_requests")
    hourly_df = run_with_failure_and_restart(
        lambda: requests.follow_verdicts(source.stream, state),
        f"{state}/{table}",
        odd_dir,
        source,
    )
    assert_matches_sql(hourly_df, expected_sql.STREAM_STATEMENT_AUDIT, odd_dir)
    rejects_df = spark.read.parquet(f"{state}/refused_requests").select(
        "request_id", "reason"
    )
    rejects_sql = f"{expected_sql.AUDIT_CTES} SELECT request_id, reason FROM audited WHERE reason <> 'OK'"
    assert_matches_sql(rejects_df, rejects_sql, odd_dir)


@pytest.mark.parametrize("table", ["requests", "sessions"])
def test_sessions(odd_dir, landing, state, table):
    source = landing("agent_requests")
    sessions_df = run_with_failure_and_restart(
        lambda: requests.follow_sessions(source.stream, state),
        f"{state}/{table}",
        odd_dir,
        source,
    )
    assert_matches_sql(sessions_df, expected_sql.STREAM_AGENT_SESSIONS, odd_dir)


def test_late_request_merges_sessions_across_month_boundary(landing, state):
    source = landing("agent_requests")
    timestamps = [
        at("2026-01-31 23:40"),
        at("2026-02-01 00:40"),
        at("2026-02-01 00:10"),
    ]
    for i, expected_count in enumerate([1, 2, 1]):
        source.land([make_request(i, asked_at=timestamps[i])])
        sessions = collect_rows(requests.follow_sessions(source.stream, state))
        assert len(sessions) == expected_count
    assert sessions == [(1, timestamps[0], timestamps[1], 3)]


@pytest.mark.parametrize("table", ["matches", "forecasts"])
def test_feedback_matches(odd_dir, landing, state, table):
    feedback = landing("forecast_feedback")
    forecasts = landing("forecasts")
    job = partial(follow_feedback, feedback.stream, forecasts.stream, state)
    matches_df = run_with_failure_and_restart(
        job, f"{state}/{table}", odd_dir, feedback, forecasts
    )
    assert_matches_sql(matches_df, expected_sql.STREAM_FEEDBACK_MATCH, odd_dir)


def test_feedback_matches_late_forecast_within_inclusive_one_week_window(
    landing, state
):
    feedback = landing("forecast_feedback")
    forecasts = landing("forecasts")
    timestamps = [
        at("2026-02-04 19:00"),
        at("2026-02-04 19:00:00.000001"),
        datetime.max,
    ]
    feedback.land(
        [
            {"feedback_id": i, "forecast_id": 1, "given_at": ts}
            for i, ts in enumerate(timestamps)
        ]
    )
    assert follow_feedback(feedback.stream, forecasts.stream, state).isEmpty()
    forecasts.land(
        [
            {"forecast_id": 1, "made_at": at("2026-01-28 19:00")},
            {"forecast_id": 2, "made_at": datetime.max},
        ]
    )
    assert collect_rows(
        follow_feedback(feedback.stream, forecasts.stream, state).select("feedback_id")
    ) == [(0,)]
