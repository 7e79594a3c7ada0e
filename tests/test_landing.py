"""Tests for provider file ingestion and landing data validation."""

from __future__ import annotations

from decimal import Decimal

import pytest

from barlake import schemas
from barlake.operators.calendar import build_calendar
from barlake.plans.landing_check import split_landed
from barlake.sources.provider_files import import_files
from tests.builders import day, make_df, raw, watchlist
from tests.compare import assert_same_rows

HEADER = "Date,Open,High,Low,Close,Volume\n"

# Synthetic test data, including the malformed lines and the error page.
DOWNLOADS = {
    "A/1.csv": (
        f"{HEADER}2024-01-02,1,2,1,1.00005,7\n\n2024-02-30,1,2,1,1,7\n2024-01-03,1,2,1,n/a,7\n2024-01-04,1,2,1,1,"
    ),
    "A/2.csv": HEADER + "2024-01-02,1,2,1,1.00005,7\n",
    "^A B+=X/1.csv": "Volume,Close,Low,High,Open,Datetime\r\n8,3,1,2,1,2024-01-02 23:30:00-05:00\r\n",
    "BARE/1.csv": HEADER,
    "NOTHING/1.csv": "",
    "DOWN/1.csv": "<html>Try again later</html>\n<p>,,,,,</p>",
}


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    download_dir = tmp_path_factory.mktemp("downloads")
    for name, content in DOWNLOADS.items():
        (download_dir / name).parent.mkdir(exist_ok=True)
        (download_dir / name).write_bytes(content.encode())
    return import_files(
        spark, str(download_dir), str(tmp_path_factory.mktemp("staging"))
    )


def test_resolves_columns_by_name_and_parses_dates_without_timezone_conversion(
    imported,
):
    assert_same_rows(
        imported.bars.select("symbol", "line_no", "date", "close_price", "volume"),
        [
            *[("A", 2, day("2024-01-02"), Decimal("1.0001"), 7)] * 2,
            ("^A B+=X", 2, day("2024-01-02"), 3, 8),
        ],
    )


def test_malformed_lines_are_quarantined_with_file_and_line_number(imported):
    quarantined_df = imported.unreadable_lines.join(
        imported.files.filter("path LIKE '%/A/1.csv'"), "file_id"
    )
    assert_same_rows(
        quarantined_df.select("line_no", "problem"),
        [(3, "FIELD_COUNT"), (4, "BAD_DAY"), (5, "BAD_PRICE"), (6, "BAD_VOLUME")],
    )


def test_status_distinguishes_failed_and_empty_files(imported):
    assert_same_rows(
        imported.files.select("symbol", "status", "readable_lines", "unreadable_lines"),
        [
            ("A", "read", 1, 4),
            ("A", "read", 1, 0),
            ("^A B+=X", "read", 1, 0),
            ("BARE", "empty", 0, 0),
            ("NOTHING", "empty", 0, 0),
            ("DOWN", "failed", 0, 0),
        ],
    )


def test_overlapping_downloads_are_deduplicated(imported):
    landed_df = imported.landed_rows()
    assert landed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.RAW_BARS_SCHEMA
    ]
    assert_same_rows(
        landed_df.select("symbol", "close"), [("A", 1.0001), ("^A B+=X", 3.0)]
    )


def test_valid_and_invalid_rows_reconcile_with_input(spark, tmp_path):
    rows = [
        raw("A", "2024-01-02"),
        *[raw("A", "2024-01-03")] * 2,
        *[raw("A", None)] * 2,
        raw("a", "2027-01-01"),
    ]
    landed_df = make_df(spark, schemas.RAW_BARS_SCHEMA, rows)
    valid_df, invalid_df = split_landed(
        landed_df, watchlist(spark, "A"), build_calendar(spark), str(tmp_path)
    )
    assert_same_rows(
        valid_df,
        [("A", day("2024-01-02"), 100, 104, 99, 102, 100, 102, Decimal("0.049"))],
    )
    assert_same_rows(
        invalid_df.drop("rules"), make_df(spark, schemas.RAW_BARS_SCHEMA, rows[1:])
    )
    assert dict(invalid_df.groupBy("rules").count().collect()) == {
        "DUPLICATE_KEY": 2,
        "MISSING_VALUE": 2,
        "UNKNOWN_SYMBOL,OUTSIDE_CALENDAR": 1,
    }
