"""End-to-end CLI tests covering the warehouse lifecycle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlake.cli import main
from barlake.sources.warehouse import Warehouse
from tests.builders import at, bar, make_correction, day, raw, ticker
from tests.odd_tables import write_tables


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    (tmp_path / "watchlist.csv").write_text("symbol,name\nA,A Works\n")
    (tmp_path / "downloads" / "A").mkdir(parents=True)
    (tmp_path / "downloads" / "A" / "1.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n2026-01-28,1,2,1,2,7\n"
    )
    raw_bars = [
        raw("A", bar_date, landed_at=at(bar_date))
        for bar_date in ("2026-01-27", "2026-01-29", "2026-01-30")
    ]
    return write_tables(
        tmp_path,
        dim_tickers=[ticker("A")],
        fact_ohlcv=[bar("A", "2026-01-26")],
        raw_bars=[*raw_bars, raw("A", "2026-02-02", volume=-1)],
        bar_corrections=[make_correction(1, "A", "2026-01-26")],
    )


def test_warehouse_lifecycle_end_to_end(spark, data_dir, capsys):
    root = f"{data_dir}/warehouse"
    raw_bars_path = f"{data_dir}/raw_bars.parquet"
    watchlist_arg = f"--watchlist={data_dir}/watchlist.csv"
    streaming_args = f"--landing={raw_bars_path}*", f"--state={data_dir}/state"
    steps = [
        (["init", f"--import-from={data_dir}"], [100]),
        (
            [
                "load",
                watchlist_arg,
                f"--downloads={data_dir}/downloads",
                "--run-day=2026-01-28",
            ],
            [100, 2],
        ),
        (
            [
                "catch-up",
                watchlist_arg,
                f"--landed={raw_bars_path}",
                "--first=2026-01-29",
                "--last=2026-01-29",
            ],
            [100, 2, 102],
        ),
        (
            ["ingest", watchlist_arg, *streaming_args, "--run-day=2026-01-30"],
            [100, 2, 102, 102],
        ),
        (
            ["correct", f"--corrections={data_dir}/bar_corrections.parquet"],
            [50, 2, 102, 102],
        ),
        (["repair", f"--landed={raw_bars_path}"], [50, 102, 2, 102, 102]),
        (["compact"], [50, 102, 2, 102, 102]),
        (["check"], [50, 102, 2, 102, 102]),
        (
            ["sql", "SELECT sum(close_price) FROM fact_ohlcv LIMIT 1"],
            [50, 102, 2, 102, 102],
        ),
        (["rebuild", "--discard-all-rows"], []),
    ]
    for (command, *options), expected_closes in steps:
        assert main([command, root, *options]) == 0
        stored_bars = Warehouse(spark, root).bars.read().orderBy("date").collect()
        assert [row.close_price for row in stored_bars] == expected_closes, command
    assert "358.0000" in capsys.readouterr().out


def test_load_normalises_provider_column_names(spark, data_dir):
    row = {
        "Volume": 7,
        "Close": 2.0,
        "Adj Close": 9.0,
        "Low": 1.0,
        "High": 3.0,
        "Open": 1.5,
        "symbol": "A",
    }
    pq.write_table(
        pa.Table.from_pylist([row | {"Datetime": at("2026-01-30 23:30")}]),
        f"{data_dir}/sent.parquet",
    )
    root = f"{data_dir}/warehouse"
    load_args = [f"--watchlist={data_dir}/watchlist.csv", "--run-day=2026-01-30"]
    main(["init", root])
    main(["load", root, f"--landed={data_dir}/sent.parquet", *load_args])
    assert Warehouse(spark, root).bars.read().collect() == [
        ("A", day("2026-01-30"), 1.5, 3, 1, 2, 7, 2, 1)
    ]


def test_failed_commands_exit_nonzero_with_error_message(data_dir, capsys):
    root = f"{data_dir}/warehouse"
    load_args = (
        f"--watchlist={data_dir}/watchlist.csv",
        f"--landed={data_dir}/raw_bars.parquet",
    )
    assert main(["check", root]) == 1
    assert "there is no warehouse" in capsys.readouterr().err
    main(["init", root])
    assert main(["sql", root, "DROP TABLE dimtime"]) == 1
    assert main(["load", root, *load_args, "--run-day=2026-02-02", "--strict"]) == 1
    assert (
        capsys.readouterr().err
        == "statement refused: NOT_SELECT\n1 landed rows break the warehouse's rules\n"
    )
    with pytest.raises(SystemExit):
        main(["rebuild", root])


def test_query_accepts_data_directory_or_warehouse(spark, data_dir):
    main(["init", f"{data_dir}/warehouse", f"--import-from={data_dir}"])
    for source in (data_dir, f"{data_dir}/warehouse"):
        assert main(["query", "coverage_report", source, f"--out={source}/report"]) == 0
        assert spark.read.parquet(f"{source}/report").select(
            "symbol", "bar_count"
        ).collect() == [("A", 1)]
