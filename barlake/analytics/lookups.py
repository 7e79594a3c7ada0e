"""Bar lookups by symbol, date, rank or search term."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import to_calendar_date, month_index
from barlake.functions.tickers import normalise_search_term
from barlake.operators.coverage import symbol_coverage, get_latest_bars
from barlake.operators.joins import join_bar_as_of, join_salted
from barlake.sources.scratch import pin

MAX_TOP_ROWS = 500


def latest_bars(bars: DataFrame, today: date) -> DataFrame:
    """Return each symbol's latest bar strictly before `today`, regardless of age.

    Requests for 'yesterday' and 'latest' both resolve to this bar.
    """
    return get_latest_bars(bars.filter(F.col("date") < today)).withColumn(
        "age_days", F.datediff(F.lit(today), "date")
    )


def symbol_history(
    bars: DataFrame, symbol: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one symbol's bars from `start_date` to `end_date`, inclusive."""
    return bars.filter(
        (F.col("symbol") == symbol) & F.col("date").between(start_date, end_date)
    )


def cross_section(bars: DataFrame, tickers: DataFrame, day: date) -> DataFrame:
    """Return all bars for a single day, enriched with ticker details."""
    return bars.filter(F.col("date") == day).join(
        tickers.select("symbol", "name", "market", "sector"), "symbol", "left"
    )


def top_bars(bars: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` bars by volume and the `top_n` bars by close price."""
    if not 1 <= top_n <= MAX_TOP_ROWS:
        raise ValueError(f"a ranking has 1 to {MAX_TOP_ROWS} rows, not {top_n}")
    sort_keys = [F.desc("value"), "symbol", "date"]

    def select_top_by(metric: str, column: str) -> DataFrame:
        top_rows = bars.orderBy(F.desc(column), "symbol", "date").limit(top_n)
        return top_rows.withColumns({"metric": F.lit(metric), "value": F.col(column)})

    position = F.row_number().over(Window.partitionBy("metric").orderBy(*sort_keys))
    return (
        select_top_by("volume", "volume")
        .union(select_top_by("close", "close_price"))
        .select(
            "metric",
            position.alias("position"),
            "symbol",
            "date",
            "close_price",
            "volume",
        )
    )


def build_ticker_search_terms(tickers: DataFrame) -> DataFrame:
    """Return one row per ticker and search `term` (symbol or name). A name can match several share classes."""
    terms = F.array_distinct(
        F.array(normalise_search_term("symbol"), normalise_search_term("name"))
    )
    return tickers.select(F.explode(terms).alias("term"), "symbol", "name").filter(
        F.isnotnull("term")
    )


def price_by_name(lookups: DataFrame, tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest close before the request date for each lookup and matching ticker."""
    requests = lookups.select(
        "lookup_id",
        normalise_search_term("term").alias("term"),
        F.date_sub(to_calendar_date("asked_at"), 1).alias("day_before"),
    )
    matched = join_salted(
        pin(requests.distinct()),
        build_ticker_search_terms(tickers),
        ["term"],
        "left",
        spread_by=["lookup_id"],
    )
    status = (
        F.when(F.isnull("symbol"), "unknown")
        .when(F.isnull("date"), "no_bar")
        .otherwise("found")
    )
    return join_bar_as_of(
        matched, bars.select("symbol", "date", "close_price"), "day_before"
    ).select(
        "lookup_id", "symbol", "name", "date", "close_price", status.alias("status")
    )


def history_lookups(
    lookups: DataFrame, tickers: DataFrame, bars: DataFrame
) -> DataFrame:
    """Summarise the bars in the requested range for each date-range lookup and matching ticker."""
    requests = lookups.filter(F.isnotnull("from_date")).select(
        "lookup_id",
        normalise_search_term("term").alias("term"),
        "from_date",
        F.coalesce("to_date", F.date_sub(to_calendar_date("asked_at"), 1)).alias(
            "to_date"
        ),
    )
    matched = pin(
        join_salted(
            requests,
            build_ticker_search_terms(tickers).drop("name"),
            ["term"],
            spread_by=["lookup_id"],
        ).distinct()
    )
    join_keys = ["symbol", "from_date", "to_date"]
    summaries = summarise_ranges(matched.select(join_keys).distinct(), bars)
    return (
        join_salted(matched, summaries, join_keys, "left", spread_by=["lookup_id"])
        .fillna(0, ["bar_count"])
        .select("lookup_id", "symbol", *summaries.columns[len(join_keys) :])
    )


def summarise_ranges(ranges: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate bars for each distinct (`symbol`, `from_date`, `to_date`) range, omitting ranges with no bars.

    A range joins to daily bars only in its first and last month. The months between are pre-aggregated once for all
    ranges, so they cost one row per month instead of one per day.
    """
    daily_stats = bars.select(
        "symbol",
        month_index("date").alias("month"),
        "date",
        F.lit(1).alias("bar_count"),
        F.col("close_price").alias("first_close"),
        F.col("close_price").alias("last_close"),
        "high_price",
        "low_price",
        F.col("volume").alias("total_volume"),
    )
    agg_exprs = [
        F.sum("bar_count").alias("bar_count"),
        F.min_by("first_close", "date").alias("first_close"),
        F.max_by("last_close", "date").alias("last_close"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("total_volume").alias("total_volume"),
    ]
    monthly_stats = daily_stats.groupBy("symbol", "month").agg(
        F.min("date").alias("date"), *agg_exprs
    )
    partial_aggs = daily_stats.withColumn("is_edge", F.lit(True)).unionByName(
        monthly_stats.withColumn("is_edge", F.lit(False))
    )

    # Clip to the stored history so that a very wide range (e.g. from year 1) does not explode into empty months.
    start = F.greatest("from_date", "first_date")
    end = F.least("to_date", "last_date")
    range_months = (
        join_salted(
            ranges,
            symbol_coverage(bars),
            ["symbol"],
            spread_by=["from_date", "to_date"],
        )
        .filter(start <= end)
        .select(
            *ranges.columns,
            F.explode(F.sequence(month_index(start), month_index(end))).alias("month"),
        )
        .withColumn(
            "is_edge",
            F.col("month").isin(month_index("from_date"), month_index("to_date")),
        )
    )
    return (
        join_salted(
            range_months,
            partial_aggs,
            ["symbol", "month", "is_edge"],
            spread_by=["from_date", "to_date"],
        )
        .filter(F.col("date").between(F.col("from_date"), F.col("to_date")))
        .groupBy(ranges.columns)
        .agg(*agg_exprs)
    )
