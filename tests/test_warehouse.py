"""Tests for star schema setup, rebuilds, compaction and integrity checks."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barlake import schemas
from barlake.operators.calendar import build_calendar
from barlake.quality.integrity import build_integrity_report
from barlake.quality.queries import warehouse_integrity
from barlake.sources.lease import Busy, LeaseLost
from barlake.sources.warehouse import Warehouse
from tests.builders import bar, make_bars_df, day, make_df, ticker
from tests.compare import assert_same_rows, collect_rows
from tests.faults import list_data_files, stopped_in_write_to, unreadable

EMPTY_WAREHOUSE_ROW_COUNTS = {"dim_tickers": 0, "dimtime": 2557, "fact_ohlcv": 0}


@pytest.fixture
def filled(spark, warehouse) -> Warehouse:
    bars_df = make_bars_df(
        spark, [bar("A", "2021-03-01"), bar("A", "2025-03-01"), bar("A", "2025-03-02")]
    )
    warehouse.import_tables(
        make_df(spark, schemas.TICKERS_SCHEMA, [ticker("A")]), bars_df
    )
    return warehouse


def test_calendar_numbers_weekdays_from_monday(spark):
    assert collect_rows(
        build_calendar(spark, day("2020-02-28"), day("2020-03-02"))
    ) == [
        (day("2020-02-28"), 2020, 2, 28, 1, 4, False, False),
        (day("2020-02-29"), 2020, 2, 29, 1, 5, True, True),
        (day("2020-03-01"), 2020, 3, 1, 1, 6, True, False),
        (day("2020-03-02"), 2020, 3, 2, 1, 0, False, False),
    ]


def test_extend_calendar_rejects_reversed_date_range(warehouse):
    with pytest.raises(ValueError, match="before it starts"):
        warehouse.extend_calendar(day("2027-01-02"), day("2027-01-01"))


def test_repeated_setup_leaves_files_unchanged(filled):
    files_before = list_data_files(filled.root)
    filled.set_up()
    assert list_data_files(filled.root) == files_before


@pytest.mark.parametrize("table", EMPTY_WAREHOUSE_ROW_COUNTS)
def test_interrupted_setup_completes_on_retry(spark, tmp_path, table):
    warehouse = Warehouse(spark, tmp_path)
    with stopped_in_write_to(f"{tmp_path}/{table}"):
        warehouse.set_up()
    warehouse.set_up()
    assert dict(warehouse.row_counts().collect()) == EMPTY_WAREHOUSE_ROW_COUNTS


def test_rebuild_requires_explicit_confirmation(filled):
    with pytest.raises(ValueError, match="discard_all_rows"):
        filled.rebuild(discard_all_rows=False)
    assert filled.bars.read().count() == 3


def test_interrupted_rebuild_completes_on_retry(spark, filled):
    filled.extend_calendar(day("2027-01-01"), day("2027-12-31"))
    with stopped_in_write_to(filled.tickers.path):
        filled.rebuild(discard_all_rows=True)
    filled.rebuild(discard_all_rows=True)
    assert dict(filled.row_counts().collect()) == EMPTY_WAREHOUSE_ROW_COUNTS
    assert (
        spark.read.parquet(filled.bars.path).drop("year", "bucket").schema
        == schemas.BARS_SCHEMA
    )
    assert spark.read.parquet(filled.tickers.path).schema == schemas.TICKERS_SCHEMA


def assert_files_sorted(warehouse: Warehouse) -> None:
    for path in list_data_files(warehouse.bars.path):
        keys = [
            tuple(row.values())
            for row in pq.ParquetFile(path).read(schemas.BAR_KEY).to_pylist()
        ]
        assert keys == sorted(keys)


def test_compaction_merges_fragmented_partitions_once_and_recovers_from_failure(
    spark, filled
):
    filled.add_bars(make_bars_df(spark, [bar("A", "2025-02-28")]))
    rows_before = collect_rows(filled.bars.read())
    other_year_files = list_data_files(f"{filled.bars.path}/year=2021")
    assert len(list_data_files(f"{filled.bars.path}/year=2025")) > 1
    with stopped_in_write_to(filled.bars.path):
        filled.compact()
    filled.compact()
    assert len(list_data_files(f"{filled.bars.path}/year=2025")) == 1
    assert list_data_files(f"{filled.bars.path}/year=2021") == other_year_files
    assert_same_rows(filled.bars.read(), rows_before)
    assert_files_sorted(filled)
    compacted_files = list_data_files(filled.bars.path)
    filled.compact()
    assert list_data_files(filled.bars.path) == compacted_files


def test_upsert_rewrites_one_bucket_and_keeps_files_sorted(spark, tmp_path):
    bars = [
        bar(f"S{i}", f"2025-01-{day_of_month:02}")
        for day_of_month in range(9, 0, -1)
        for i in range(40)
    ]
    Warehouse(spark, tmp_path, buckets=5).add_bars(
        make_bars_df(spark, bars).repartition(16)
    )
    reopened = Warehouse(spark, tmp_path)
    assert_files_sorted(reopened)
    files_before = list_data_files(reopened.bars.path)
    reopened.upsert_bars(
        make_bars_df(spark, [bar("S7", "2025-01-04", 5), bar("S7", "2025-01-20")])
    )
    assert (
        len(files_before),
        len(files_before & list_data_files(reopened.bars.path)),
        reopened.bars.read().count(),
    ) == (5, 4, 361)
    assert_files_sorted(reopened)
    with unreadable(reopened.bars.path):
        assert dict(reopened.positions().collect())["S7"] == day("2025-01-20")


def test_positions_reflect_direct_writes_to_bars_table(spark, filled):
    latest_bar_df = make_bars_df(spark, [bar("A", "2025-04-01")])
    filled.add_bars(latest_bar_df)
    filled.bars.replace(latest_bar_df.select(schemas.BAR_KEY), latest_bar_df.limit(0))
    assert collect_rows(filled.positions()) == [("A", day("2025-03-02"))]


def test_second_writer_is_rejected_until_lease_is_released_or_expires(spark, filled):
    with filled.writing():
        with pytest.raises(Busy):
            Warehouse(spark, filled.root).compact()
        (heartbeat_file,) = Path(filled.root).glob("_writers/*/alive")
        os.utime(heartbeat_file, (0, 0))
        filled.compact()
    filled.compact()


def test_stalled_writer_cannot_write_after_losing_lease(spark, filled):
    new_bar_df = make_bars_df(spark, [bar("A", "2025-03-03")])
    other_writer = Warehouse(spark, filled.root)
    with filled.writing():
        (heartbeat_file,) = Path(filled.root).glob("_writers/*/alive")
        os.utime(heartbeat_file, (0, 0))
        with other_writer.writing():
            other_writer.add_bars(new_bar_df)
        with pytest.raises(LeaseLost):
            filled.add_bars(new_bar_df)
        with pytest.raises(LeaseLost):
            filled.tickers.upsert(make_df(spark, schemas.TICKERS_SCHEMA, [ticker("B")]))
    with filled.writing():
        assert (filled.bars.read().count(), filled.tickers.read().count()) == (4, 1)


def test_integrity_query_checks_the_stored_calendar(spark, filled):
    filled.extend_calendar(day("2027-01-04"), day("2027-01-04"))
    filled.calendar.append(build_calendar(spark, day("2025-03-01"), day("2025-03-01")))
    filled.add_bars(make_bars_df(spark, [bar("A", "2027-01-04")]))
    report_df = warehouse_integrity(spark, filled.root)
    assert collect_rows(report_df.filter("broken_rows > 0")) == [
        ("dimtime", "DUPLICATE_KEY", 2559, 2)
    ]


def test_integrity_report_counts_violations_per_rule(spark):
    tickers = [
        ticker("A", sector="s" * 51),
        ticker("B", name=None),
        ticker("B", market="m" * 21),
    ]
    bars = [
        *[bar("A", "2025-01-01")] * 2,
        bar("A", "2027-01-04", 0, volume=-1),
        bar("C", "2025-01-01", "0.0001", high_price=2, open_price=-1),
        bar("B", "2025-01-02") | {"date": None},
    ]
    report_df = build_integrity_report(
        make_df(spark, schemas.TICKERS_SCHEMA, tickers),
        build_calendar(spark),
        make_bars_df(spark, bars),
    )
    rules_violated_once = "MISSING_VALUE NEGATIVE_OPEN NEGATIVE_VOLUME ZERO_CLOSE VOLATILITY_OVERFLOW UNKNOWN_SYMBOL OUTSIDE_CALENDAR"
    assert_same_rows(
        report_df.filter("broken_rows > 0"),
        [
            ("dim_tickers", "DUPLICATE_KEY", 3, 2),
            *[
                ("dim_tickers", rule, 3, 1)
                for rule in ("MISSING_VALUE", "SECTOR_TOO_LONG", "MARKET_TOO_LONG")
            ],
            ("fact_ohlcv", "DUPLICATE_KEY", 5, 2),
            *[("fact_ohlcv", rule, 5, 1) for rule in rules_violated_once.split()],
        ],
    )
