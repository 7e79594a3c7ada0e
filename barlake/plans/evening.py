"""The evening run: load the day's bars, predict with the live models, and prepare each user's notification.

Each step overwrites the output of any earlier attempt for the same run day, so an interrupted run is safe to retry.
Notifications are written to an outbox table and delivered by a separate system.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barlake.analytics.lookups import build_ticker_search_terms
from barlake.functions.dates import timestamp_ntz_literal
from barlake.functions.tickers import normalise_search_term
from barlake.models import lstm
from barlake.models.versions import live_versions
from barlake.operators.joins import join_salted
from barlake.operators.returns import filter_positive_close
from barlake.plans.load import run_load_under_lease
from barlake.schemas import DATE, DOUBLE, LONG, PRICE, STRING, make_schema
from barlake.sources.scratch import workspace
from barlake.sources.table import Table, partition_by_day
from barlake.sources.warehouse import Warehouse

DIGEST_LINE_SCHEMA = make_schema(
    symbol=STRING,
    model_id=LONG,
    name=STRING,
    last_date=DATE,
    close_price=PRICE,
    previous_close=PRICE,
    predicted_close=DOUBLE,
)
NOTIFICATIONS_SCHEMA = make_schema(
    run_day=DATE, user_id=LONG, lines=ArrayType(DIGEST_LINE_SCHEMA)
)


def outbox_table(warehouse: Warehouse) -> Table:
    """Return the outbox table, which holds one notification per run day and user."""
    return Table(
        warehouse.spark,
        f"{warehouse.root}/outbox",
        NOTIFICATIONS_SCHEMA,
        ["run_day", "user_id"],
        partition_by_day("run_day"),
    )


def run_evening(
    warehouse: Warehouse,
    watchlist: DataFrame,
    raw_bars: DataFrame,
    model_versions: DataFrame,
    lookups: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Run all steps with exclusive write access to the warehouse, and return the day's notification lines.

    A user follows every ticker they have looked up as of `run_at`. Each followed ticker gets one line per live model
    with a prediction for it, or a single line with no model if there is none. Predictions are stored for all symbols,
    followed or not.
    """
    run_day = run_at.date()
    predictions = lstm.prediction_table(warehouse.spark, warehouse.root)
    notifications = outbox_table(warehouse)
    with warehouse.writing(), workspace(warehouse.spark) as pin:
        run_load_under_lease(warehouse, watchlist, raw_bars, run_at)
        bars = warehouse.bars.read(last=run_day)

        scores = lstm.score(
            bars, live_versions(model_versions, run_at), run_day + timedelta(days=1)
        )
        predictions.recover()
        predictions.replace_slice(
            scores.join(model_versions.drop("weights"), "model_id"), run_day=run_day
        )

        predicted_closes = predictions.read(run_day, run_day).select(
            "symbol", "model_id", "predicted_close"
        )
        symbol_summaries = pin(
            _get_last_two_closes(bars).join(predicted_closes, "symbol", "left")
        )
        followed_symbols = pin(
            _get_followed_symbols(lookups, warehouse.tickers.read(), run_at)
        )
        lines = join_salted(
            followed_symbols,
            symbol_summaries,
            ["symbol"],
            "left",
            spread_by=["user_id"],
        )
        digests = lines.groupBy("user_id").agg(
            F.sort_array(F.collect_list(F.struct(DIGEST_LINE_SCHEMA.names))).alias(
                "lines"
            )
        )
        notifications.recover()
        notifications.replace_slice(digests, run_day=run_day)
    return notifications.read(run_day, run_day).select("user_id", F.inline("lines"))


def _get_followed_symbols(
    lookups: DataFrame, tickers: DataFrame, run_at: datetime
) -> DataFrame:
    user_lookups = lookups.filter(
        F.isnotnull("user_id") & (F.col("asked_at") <= timestamp_ntz_literal(run_at))
    )
    terms = user_lookups.select("user_id", normalise_search_term("term").alias("term"))
    return (
        join_salted(
            terms, build_ticker_search_terms(tickers), ["term"], spread_by=["user_id"]
        )
        .drop("term")
        .distinct()
    )


def _get_last_two_closes(bars: DataFrame) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("date"))
    )
    latest_bars = (
        filter_positive_close(bars)
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= 2)
    )
    return latest_bars.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        F.max(F.when(F.col("age") == 2, F.col("close_price"))).alias("previous_close"),
        F.max_by("close_price", "date").alias("close_price"),
    )
