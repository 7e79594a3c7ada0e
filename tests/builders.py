"""Test data builders. Rows are valid by default, so a test overrides only the fields it exercises."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.functions.prices import volatility

day = date.fromisoformat
at = datetime.fromisoformat


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from `rows`, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def bar(
    symbol: str,
    on: date | str,
    close: float | str = 100,
    volume: int = 1000,
    **prices: float | str,
) -> dict:
    values = dict.fromkeys([*schemas.BAR_PRICE_COLUMNS, "adj_close"], close) | prices
    decimal_prices = {
        name: round(Decimal(str(value)), 4) for name, value in values.items()
    }
    return {"symbol": symbol, "date": day(str(on)), "volume": volume, **decimal_prices}


def make_daily_bars(
    symbol: str, closes: Sequence[float], start: str = "2025-01-01"
) -> list[dict]:
    return [
        bar(symbol, day(start) + timedelta(days=offset), close)
        for offset, close in enumerate(closes)
    ]


def make_bars_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.EXPORTED_BARS_SCHEMA, rows).withColumn(
        "volatility", volatility()
    )


def raw(symbol: str, on: str | None, **changes) -> dict:
    defaults = {
        "open": 100.0,
        "high": 104.0,
        "low": 99.0,
        "close": 102.0,
        "adj_close": 101.0,
        "volume": 100,
    }
    return {
        "symbol": symbol,
        "date": on and at(on),
        "landed_at": at("2026-02-02 17:00"),
        **defaults,
        **changes,
    }


def ticker(symbol: str, **changes) -> dict:
    return {"symbol": symbol, "name": f"{symbol} Works", "market": "Equity", **changes}


def watchlist(spark: SparkSession, *symbols: str, **names: str) -> DataFrame:
    names_by_symbol = {symbol: f"{symbol} Works" for symbol in symbols} | names
    return make_df(
        spark,
        schemas.WATCHLIST_SCHEMA,
        [{"symbol": symbol, "name": name} for symbol, name in names_by_symbol.items()],
    )


def make_correction(
    seq_num: int, symbol: str | None, on: str | None, close: float = 50.0, **changes
) -> dict:
    defaults = {
        "open_price": 50.0,
        "high_price": 55.0,
        "low_price": 45.0,
        "close_price": close,
        "volume": 7,
    }
    key_fields = {"correction_id": seq_num, "symbol": symbol, "date": on and day(on)}
    return {
        **key_fields,
        "issued_at": at("2026-01-01") + timedelta(hours=seq_num),
        **defaults,
        **changes,
    }


def make_request(seq_num: int, completion: str | None = "SELECT 1", **changes) -> dict:
    return {
        "request_id": seq_num,
        "user_id": 1,
        "asked_at": at("2026-01-05 10:00"),
        "completion": completion,
        **changes,
    }
