"""SQL templates for the assistant's standard questions, each with a function that evaluates its statements in batch.

Running one Spark query per statement would scan the warehouse once per question. Instead, each template joins a
DataFrame of all requested parameters (`symbol`, `day`, `year`, `count` and `fields`) to the star schema.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.analytics.lookups import summarise_ranges
from barlake.assistant.read_only import StarTables
from barlake.operators.joins import join_bar_as_of
from barlake.operators.returns import symbol_window
from barlake.schemas import BAR_KEY, BAR_PRICE_COLUMNS

TEMPLATE_PARAMS = ["symbol", "day", "year", "count", "fields"]
FIELDS = (*BAR_PRICE_COLUMNS, "volume")


@dataclass(frozen=True)
class QueryTemplate:
    """A SQL template with placeholders from `TEMPLATE_PARAMS`, and the function that evaluates it in batch.

    `answer` returns one record per result row: the statement's `key`, the row's `position` and the `row` as JSON.
    `shows` lists the bar fields that the statement can report.
    """

    sql: str
    answer: Callable[[DataFrame, StarTables], DataFrame]
    shows: Sequence[str] = ()

    @property
    def slots(self) -> list[str]:
        """The names of the parameters that the template requires."""
        return [name for name in TEMPLATE_PARAMS if f"{{{name}}}" in self.sql]

    def statement(self) -> Column:
        """Render the template for each row. Single quotes are escaped so a symbol cannot break out of its literal."""
        template = self.sql.format(
            **{name: f"%{index}$s" for index, name in enumerate(self.slots, 1)}
        )
        escaped_values = [
            F.replace(F.col(name).cast("string"), F.lit("'"), F.lit("''"))
            for name in self.slots
        ]
        return F.format_string(template, *escaped_values)


def _to_result_rows(results: DataFrame, position: Column, *columns: str) -> DataFrame:
    row_json = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return results.select(
        "key", position.cast("int").alias("position"), row_json.alias("row")
    )


def _project_selected_fields(results: DataFrame, position: Column) -> DataFrame:
    """Serialise rows like `_to_result_rows`, keeping each bar's date and the fields that the statement selects."""
    selected_fields = [
        F.when(F.col("fields").contains(name), F.col(name)).alias(name)
        for name in FIELDS
    ]
    row_json = F.to_json(
        F.struct("date", *selected_fields), {"ignoreNullFields": "true"}
    )
    return results.select(
        "key", position.cast("int").alias("position"), row_json.alias("row")
    )


def _query_last_bars(asked: DataFrame, star: StarTables) -> DataFrame:
    """Return the last `count` bars before `today`. Joining on row number avoids matching any other bars."""
    bars = star["fact_ohlcv"].select(
        *BAR_KEY, *FIELDS, F.row_number().over(symbol_window()).alias("bar_no")
    )
    asked = asked.select(
        "key", "symbol", "count", "fields", F.date_sub("today", 1).alias("eve")
    )
    lookup_keys = (
        join_bar_as_of(asked, bars.drop(*FIELDS), "eve")
        .withColumn("position", F.explode(F.sequence(F.lit(1), "count")))
        .withColumn("bar_no", F.col("bar_no") + 1 - F.col("position"))
    )
    return _project_selected_fields(
        lookup_keys.drop("date").join(bars, ["symbol", "bar_no"]), F.col("position")
    )


def _query_bar_of_day(asked: DataFrame, star: StarTables) -> DataFrame:
    return _project_selected_fields(
        asked.withColumnRenamed("day", "date").join(star["fact_ohlcv"], BAR_KEY),
        F.lit(1),
    )


def _query_range_since(asked: DataFrame, star: StarTables) -> DataFrame:
    ranges = asked.select(
        "key",
        "symbol",
        F.col("day").alias("from_date"),
        F.lit(date.max).alias("to_date"),
    )
    summaries = summarise_ranges(ranges, star["fact_ohlcv"])
    results = (
        asked.select("key").join(summaries, "key", "left").fillna(0, ["bar_count"])
    )
    return _to_result_rows(results, F.lit(1), *summaries.columns[len(ranges.columns) :])


def _query_monthly_ranges(asked: DataFrame, star: StarTables) -> DataFrame:
    monthly_ranges = (
        star["fact_ohlcv"]
        .withColumn("year", F.year("date"))
        .join(asked, ["symbol", "year"])
        .groupBy("key", F.month("date").alias("month"))
        .agg(F.min("low_price").alias("low"), F.max("high_price").alias("high"))
    )
    return _to_result_rows(monthly_ranges, F.col("month"), "month", "low", "high")


def _query_ticker_details(asked: DataFrame, star: StarTables) -> DataFrame:
    return _to_result_rows(
        asked.join(star["dim_tickers"], "symbol"),
        F.lit(1),
        "symbol",
        "name",
        "market",
        "sector",
    )


def _query_top_traded(
    asked: DataFrame, star: StarTables, period_column: str, period_expr: Column
) -> DataFrame:
    """Return the top symbols by traded value for each requested period, ranking once for all statements."""
    rank_window = Window.partitionBy(period_column).orderBy(F.desc("traded"), "symbol")
    (max_count,) = asked.agg(F.max("count")).first()
    top_symbols = (
        star["fact_ohlcv"]
        .withColumn(period_column, period_expr)
        .join(asked, period_column, "left_semi")
        .groupBy(period_column, "symbol")
        .agg(F.sum(F.col("close_price") * F.col("volume")).alias("traded"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= (max_count or 0))
    )
    results = (
        asked.drop("symbol")
        .join(top_symbols, period_column)
        .filter(F.col("position") <= F.col("count"))
    )
    return _to_result_rows(results, F.col("position"), "symbol", "traded")


def _query_month_ends(asked: DataFrame, star: StarTables) -> DataFrame:
    return _to_result_rows(
        asked.join(star["dimtime"].filter("is_month_end"), "year"),
        F.col("month"),
        "date",
    )


_TOP_TRADED_SQL = (
    "SELECT symbol, SUM(close_price * volume) AS traded FROM fact_ohlcv WHERE %s "
    "GROUP BY symbol ORDER BY traded DESC, symbol LIMIT {count}"
)

LAST_BARS = QueryTemplate(
    "SELECT date, {fields} FROM fact_ohlcv WHERE symbol = '{symbol}' AND date < CURRENT_DATE "
    "ORDER BY date DESC LIMIT {count}",
    _query_last_bars,
    FIELDS,
)
BAR_OF_DAY = QueryTemplate(
    "SELECT date, {fields} FROM fact_ohlcv WHERE symbol = '{symbol}' AND date = '{day}' LIMIT 1",
    _query_bar_of_day,
    FIELDS,
)
RANGE_SINCE = QueryTemplate(
    "SELECT COUNT(*) AS bar_count, MIN_BY(close_price, date) AS first_close, MAX_BY(close_price, date) AS last_close, "
    "MAX(high_price) AS high_price, MIN(low_price) AS low_price, SUM(volume) AS total_volume "
    "FROM fact_ohlcv WHERE symbol = '{symbol}' AND date >= '{day}' LIMIT 1",
    _query_range_since,
    ("high_price", "low_price", "close_price", "volume"),
)
MONTHLY_RANGES = QueryTemplate(
    "SELECT EXTRACT(MONTH FROM date) AS month, MIN(low_price) AS low, MAX(high_price) AS high FROM fact_ohlcv "
    "WHERE symbol = '{symbol}' AND EXTRACT(YEAR FROM date) = {year} GROUP BY 1 ORDER BY 1 LIMIT 12",
    _query_monthly_ranges,
    ("high_price", "low_price"),
)
TICKER_DETAILS = QueryTemplate(
    "SELECT symbol, name, market, sector FROM dim_tickers WHERE symbol = '{symbol}' LIMIT 1",
    _query_ticker_details,
)
TOP_TRADED_BY_DAY = QueryTemplate(
    _TOP_TRADED_SQL % "date = '{day}'",
    lambda asked, star: _query_top_traded(asked, star, "day", F.col("date")),
)
TOP_TRADED_BY_YEAR = QueryTemplate(
    _TOP_TRADED_SQL % "EXTRACT(YEAR FROM date) = {year}",
    lambda asked, star: _query_top_traded(asked, star, "year", F.year("date")),
)
MONTH_ENDS = QueryTemplate(
    "SELECT date FROM dimtime WHERE is_month_end AND year = {year} ORDER BY date LIMIT 12",
    _query_month_ends,
)
