"""Streaming jobs over the provider's raw bars: latest quotes, hourly candles and price alerts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import bar_day, bar_time, hour_start
from barlake.functions.prices import is_finite
from barlake.operators.candles import aggregate_candles, short_bars
from barlake.operators.coverage import get_latest_bars
from barlake.operators.dedupe import deduplicate_by_max
from barlake.operators.joins import join_salted
from barlake.operators.returns import filter_positive_close
from barlake.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    PRICE,
    RAW_PRICE_COLUMNS,
    STRING,
    TIME,
    make_schema,
)
from barlake.sources.scratch import workspace
from barlake.sources.table import Table, partition_by_day, partition_by_month
from barlake.streaming.deliveries import process_available_batches

ALERT_THRESHOLD = Decimal("0.1")

_OHLCV_SCHEMA = make_schema(**dict.fromkeys(RAW_PRICE_COLUMNS, DOUBLE), volume=LONG)
QUOTES_SCHEMA = make_schema(symbol=STRING, bar_time=TIME, close=DOUBLE, landed_at=TIME)
INTRADAY_BARS_SCHEMA = make_schema(
    make_schema(symbol=STRING, hour_start=TIME, datetime=TIME),
    _OHLCV_SCHEMA,
    landed_at=TIME,
)
CANDLES_SCHEMA = make_schema(
    make_schema(symbol=STRING, hour_start=TIME), _OHLCV_SCHEMA, bar_count=LONG
)
BASE_CLOSES_SCHEMA = make_schema(symbol=STRING, base_date=DATE, base_close=PRICE)
ALERTS_SCHEMA = make_schema(
    symbol=STRING,
    date=DATE,
    base_close=PRICE,
    first_landed_at=TIME,
    min_close=DOUBLE,
    max_close=DOUBLE,
)


def follow_latest_quotes(raw: DataFrame, folder: str) -> DataFrame:
    """Maintain the latest close per symbol, ignoring rows whose event time is after their arrival time.

    The state is only one row per symbol, so this job uses Spark's state store.
    """
    spark = raw.sparkSession
    quotes_table = Table(spark, f"{folder}/latest_quotes", QUOTES_SCHEMA, ["symbol"])
    quotes_table.recover()
    quotes = raw.select(
        "symbol", bar_time().alias("bar_time"), "close", "landed_at"
    ).filter(
        is_finite("close")
        & (F.col("close") > 0)
        & (F.col("bar_time") <= F.col("landed_at"))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with workspace(spark) as materialize:
            quotes_table.upsert(materialize(batch_df))

    process_available_batches(
        deduplicate_by_max(quotes, ["symbol"], ["bar_time", "landed_at", "close"]),
        folder,
        process_batch,
        mode="update",
    )
    return quotes_table.read()


def follow_hourly_candles(raw: DataFrame, folder: str) -> DataFrame:
    """Maintain one candle per symbol and clock hour.

    A restated bar can lower an hour's high, so each affected hour is reaggregated from all of its bars.
    """
    spark = raw.sparkSession
    candle_key = ["symbol", "hour_start"]
    intraday_table = Table(
        spark,
        f"{folder}/short_bars",
        INTRADAY_BARS_SCHEMA,
        period=partition_by_day("hour_start"),
    )
    candles_table = Table(
        spark,
        f"{folder}/hourly_candles",
        CANDLES_SCHEMA,
        candle_key,
        partition_by_day("hour_start"),
    )
    candles_table.recover()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with workspace(spark) as materialize:
            new_bars = materialize(batch_df)
            previous_bars = join_salted(
                intraday_table.read_alongside(new_bars),
                new_bars.select(candle_key).distinct(),
                candle_key,
                "left_semi",
            )
            candles_table.upsert(
                materialize(
                    aggregate_candles(
                        new_bars.unionByName(previous_bars), F.col("hour_start")
                    )
                )
            )
            # A replay appends these rows again, which is safe because the aggregation deduplicates bars.
            intraday_table.append(new_bars)

    process_available_batches(
        short_bars(raw).withColumn("hour_start", hour_start("datetime")),
        folder,
        process_batch,
    )
    return candles_table.read()


def update_price_alerts(raw: DataFrame, bars: DataFrame, folder: str) -> DataFrame:
    """Maintain one alert per symbol and day on which a close deviates more than 10% from the last stored close.

    Base closes are snapshotted from `bars` when the stream first starts, so alerts don't depend on processing time.
    """
    spark = raw.sparkSession
    base_closes_table = Table(
        spark, f"{folder}/base_closes", BASE_CLOSES_SCHEMA, ["symbol"]
    )
    alerts_table = Table(
        spark,
        f"{folder}/price_alerts",
        ALERTS_SCHEMA,
        BAR_KEY,
        partition_by_month("date"),
    )
    base_closes_table.recover()
    alerts_table.recover()
    if not base_closes_table.exists():
        base_closes_table.append_whole(
            get_latest_bars(
                filter_positive_close(bars).select("symbol", "date", "close_price")
            ).toDF(*BASE_CLOSES_SCHEMA.names)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with workspace(spark) as materialize:
            new_alerts = materialize(
                _merge_alerts(
                    _find_threshold_breaches(batch_df, base_closes_table.read())
                )
            )
            alerts_table.upsert(
                _merge_alerts(
                    new_alerts.union(
                        alerts_table.read_alongside(new_alerts).join(
                            new_alerts, BAR_KEY, "left_semi"
                        )
                    )
                )
            )

    process_available_batches(
        raw.select("symbol", bar_day().alias("date"), "close", "landed_at").filter(
            is_finite("close")
        ),
        folder,
        process_batch,
    )
    return alerts_table.read()


def _find_threshold_breaches(closes: DataFrame, base_closes: DataFrame) -> DataFrame:
    """Return an alert for each row that breaches the threshold. A close that overflows the decimal cast always does."""
    deviation = F.abs(F.col("close").try_cast("decimal(16,4)") - F.col("base_close"))
    exceeds_threshold = F.coalesce(
        deviation > F.col("base_close") * ALERT_THRESHOLD, F.lit(True)
    )
    breaches = join_salted(closes, base_closes, ["symbol"]).filter(
        (F.col("date") > F.col("base_date")) & exceeds_threshold
    )
    return breaches.select(
        "symbol", "date", "base_close", "landed_at", "close", "close"
    ).toDF(*ALERTS_SCHEMA.names)


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("symbol", "date", "base_close").agg(
        F.min("first_landed_at").alias("first_landed_at"),
        F.min("min_close").alias("min_close"),
        F.max("max_close").alias("max_close"),
    )
