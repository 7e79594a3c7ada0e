"""Schemas and column limits for the warehouse tables and their inputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()
PRICE = DecimalType(12, 4)
RATIO = DecimalType(8, 4)
VECTOR = ArrayType(DOUBLE)

# Maximum length, in characters, of each string column in the ticker dimension.
TICKER_MAX_LENGTHS = {"symbol": 20, "name": 100, "market": 20, "sector": 50}

# Date range used to seed a new calendar. Symbols with no stored bars are loaded from FIRST_DAY.
FIRST_DAY = date(2020, 1, 1)
LAST_SEEDED_DAY = date(2026, 12, 31)


def make_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_KEY = ["symbol", "date"]
RAW_PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]

TICKERS_SCHEMA = make_schema(
    symbol=STRING,
    name=STRING,
    market=STRING,
    sector=STRING,
    first_date=DATE,
    last_date=DATE,
    avg_volume=LONG,
    created_at=TIME,
)

CALENDAR_SCHEMA = make_schema(
    date=DATE,
    year=INT,
    month=INT,
    day=INT,
    quarter=INT,
    day_of_week=INT,
    is_weekend=BOOLEAN,
    is_month_end=BOOLEAN,
)

EXPORTED_BARS_SCHEMA = make_schema(
    symbol=STRING,
    date=DATE,
    open_price=PRICE,
    high_price=PRICE,
    low_price=PRICE,
    close_price=PRICE,
    volume=LONG,
    adj_close=PRICE,
)

BARS_SCHEMA = make_schema(EXPORTED_BARS_SCHEMA, volatility=RATIO)

WATCHLIST_SCHEMA = make_schema(symbol=STRING, name=STRING)

RAW_BARS_SCHEMA = make_schema(
    symbol=STRING,
    date=TIME,
    datetime=TIME,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    adj_close=DOUBLE,
    volume=LONG,
    landed_at=TIME,
)

PROVIDER_FILES_SCHEMA = make_schema(
    file_id=LONG, symbol=STRING, landed_at=TIME, body=STRING
)

CORRECTIONS_SCHEMA = make_schema(
    correction_id=LONG,
    symbol=STRING,
    date=DATE,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    volume=LONG,
    adj_close=DOUBLE,
    issued_at=TIME,
)

AGENT_REQUESTS_SCHEMA = make_schema(
    request_id=LONG, user_id=LONG, asked_at=TIME, question=STRING, completion=STRING
)

PRICE_LOOKUPS_SCHEMA = make_schema(
    lookup_id=LONG,
    user_id=LONG,
    asked_at=TIME,
    term=STRING,
    from_date=DATE,
    to_date=DATE,
)

MODEL_VERSIONS_SCHEMA = make_schema(
    model_id=LONG,
    model_name=STRING,
    version_no=INT,
    deployed_at=TIME,
    lookback=INT,
    units=INT,
    weights=make_schema(
        input_w=VECTOR, hidden_w=VECTOR, gate_bias=VECTOR, output_w=VECTOR
    ),
)

FORECASTS_SCHEMA = make_schema(
    forecast_id=LONG,
    model_id=LONG,
    symbol=STRING,
    made_at=TIME,
    target_date=DATE,
    predicted_close=DOUBLE,
)

FEEDBACK_SCHEMA = make_schema(
    feedback_id=LONG,
    forecast_id=LONG,
    user_id=LONG,
    given_at=TIME,
    rating=INT,
    remark=STRING,
)
