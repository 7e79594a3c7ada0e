"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.analytics.lookups import price_by_name
from barlake.cli import discover_queries
from barlake.defaults import RUN_DAY
from barlake.operators.joins import join_bar_as_of
from barlake.operators.validation import flag_duplicates
from barlake.plans.load import validate_batch, load_windows
from barlake.schemas import RAW_BARS_SCHEMA, RAW_PRICE_COLUMNS, TICKERS_SCHEMA
from barlake.sources.inputs import read_table
from barlake.sources.scratch import pin
from tests.builders import (
    make_bars_df,
    make_daily_bars,
    day,
    make_df,
    ticker,
    watchlist,
)

QUERIES = discover_queries()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def hot_rows(spark, settings) -> DataFrame:
    """Return a skewed DataFrame where half the rows share one key, with auto-broadcast joins and AQE disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    symbol = F.when(F.col("id") % 2 == 0, "HOT").otherwise(
        (F.col("id") % 200).cast("string")
    )
    return spark.range(0, 40000, numPartitions=8).withColumns(
        {"symbol": symbol, "on": F.lit(day("2025-01-02"))}
    )


def assert_skewed_rows_are_distributed(df: DataFrame) -> None:
    pdf = (
        df.select("symbol", F.spark_partition_id().alias("task")).toArrow().to_pandas()
    )
    rows_per_partition = pdf.query("symbol == 'HOT'")["task"].value_counts()
    assert rows_per_partition.sum() == 20000 and rows_per_partition.max() <= 10000


def test_flag_duplicates_distributes_skewed_key(hot_rows):
    flagged_df = flag_duplicates(hot_rows, ["symbol", "on"])
    assert all(row.is_repeated for row in flagged_df.collect())
    assert_skewed_rows_are_distributed(flagged_df.where("is_repeated"))


def test_as_of_join_distributes_skewed_key(spark, hot_rows):
    joined_df = join_bar_as_of(
        hot_rows, make_bars_df(spark, make_daily_bars("HOT", [1, 2, 3])), "on"
    )
    assert_skewed_rows_are_distributed(joined_df.where("close_price = 2"))


def test_price_by_name_distributes_skewed_key(spark, hot_rows):
    lookups_df = hot_rows.selectExpr(
        "id AS lookup_id", "symbol AS term", "CAST(on AS TIMESTAMP_NTZ) AS asked_at"
    )
    result_df = price_by_name(
        lookups_df,
        make_df(spark, TICKERS_SCHEMA, [ticker("HOT")]),
        make_bars_df(spark, make_daily_bars("HOT", [1])),
    )
    assert_skewed_rows_are_distributed(result_df.where("status = 'found'"))


def test_validate_batch_distributes_duplicate_rows(spark, hot_rows):
    columns = {name: F.lit(1.0) for name in RAW_PRICE_COLUMNS} | {
        "date": F.col("on").cast("timestamp_ntz"),
        "volume": F.lit(1),
    }
    windows_df = load_windows(watchlist(spark, "HOT"), make_bars_df(spark, []), RUN_DAY)
    validated_df = validate_batch(
        hot_rows.withColumns(columns).to(RAW_BARS_SCHEMA), windows_df, RUN_DAY, pin
    )
    assert_skewed_rows_are_distributed(validated_df.where("reasons = 'DUPLICATE_KEY'"))


def test_load_scans_raw_bars_once_with_date_predicate_pushdown(
    spark, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plans = []

    def record_plan_and_pin(df: DataFrame) -> DataFrame:
        plans.append(get_query_plan(df))
        return pin(df)

    windows_df = pin(
        load_windows(
            watchlist(spark, "A"),
            make_bars_df(spark, make_daily_bars("A", [1])),
            RUN_DAY,
        )
    )
    record_plan_and_pin(
        validate_batch(
            read_table(spark, sample_dir, "raw_bars"),
            windows_df,
            RUN_DAY,
            record_plan_and_pin,
        )
    )
    assert "".join(plans).count("raw_bars.parquet") == 1
    assert all(
        f"GreaterThanOrEqual({column},2025-01-02" in plans[0]
        for column in ("date", "datetime")
    )


@pytest.mark.parametrize(
    "name",
    [
        "price_by_name",
        "history_lookups",
        "star_rollup",
        "sector_index",
        "momentum_ranks",
        "return_correlations",
        "approx_correlated_peers",
        "trading_gaps",
        "provider_reconciliation",
        "market_beta",
        "forecast_explanations",
        "model_comparison",
        "served_forecasts",
        "statement_audit",
    ],
)
def test_queries_use_equi_joins_without_forced_broadcast(
    spark, sample_dir, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name",
    [
        "latest_bars",
        "period_bars",
        "calendar_fill",
        "daily_returns",
        "year_range",
        "drawdowns",
        "exponential_indicators",
        "stale_price_runs",
        "return_outliers",
        "symbol_autoregression",
    ],
)
def test_per_symbol_queries_shuffle_once(spark, sample_dir, name):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", get_query_plan(QUERIES[name](spark, sample_dir))
            )
        )
        == 1
    )


def test_filters_and_projections_are_pushed_down(spark, sample_dir):
    history_plan, drawdowns_plan = (
        get_query_plan(QUERIES[name](spark, sample_dir))
        for name in ("symbol_history", "drawdowns")
    )
    assert (
        "EqualTo(symbol,ZUBTCA-USD)" in history_plan
        and "GreaterThanOrEqual(date," in history_plan
    )
    assert "struct<symbol:string,date:date,close_price:decimal(12,4)>" in drawdowns_plan


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        QUERIES["top_bars"](spark, sample_dir)
    )
    assert "row_number(), 10, Partial" in get_query_plan(
        QUERIES["daily_movers"](spark, sample_dir)
    )


def test_date_range_read_prunes_year_partitions(warehouse):
    plan = get_query_plan(warehouse.bars.read(day("2024-07-01"), day("2025-06-30")))
    assert re.search(r"PartitionFilters: .*year#\d+ >= 2024.*year#\d+ <= 2025", plan)
    assert "GreaterThanOrEqual(date,2024-07-01)" in plan


@pytest.mark.parametrize(
    ("name", "first", "last"),
    [("symbol_history", 2024, 2025), ("cross_section", 2026, 2026)],
)
def test_warehouse_lookups_prune_year_partitions(spark, warehouse, name, first, last):
    plan = get_query_plan(QUERIES[name](spark, warehouse.root))
    assert re.search(
        rf"PartitionFilters: .*year#\d+ >= {first}.*year#\d+ <= {last}", plan
    )
