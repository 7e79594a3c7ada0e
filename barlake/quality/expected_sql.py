"""DuckDB reference queries used to test the quality checks with their default parameters."""

from __future__ import annotations

from barlake.operators.expected_sql import (
    BARS_CTE,
    MARKET_EXPR,
    RETURNS_CTE,
    calendar_cte,
    round_sql,
)

_SPANS_CTE = "spans AS (SELECT symbol, min(date) AS first_day, max(date) AS last_day FROM fact_ohlcv GROUP BY symbol)"

_CONSTRAINTS = {
    "dim_tickers": {
        "MISSING_VALUE": "symbol || name || market IS NULL",
        "DUPLICATE_KEY": "copies > 1",
        "SYMBOL_TOO_LONG": "length(symbol) > 20",
        "NAME_TOO_LONG": "length(name) > 100",
        "MARKET_TOO_LONG": "length(market) > 20",
        "SECTOR_TOO_LONG": "length(sector) > 50",
    },
    "dimtime": {"MISSING_VALUE": "date IS NULL", "DUPLICATE_KEY": "copies > 1"},
    "fact_ohlcv": {
        "MISSING_VALUE": "symbol || date IS NULL OR open_price + high_price + low_price + close_price + volume IS NULL",
        "DUPLICATE_KEY": "copies > 1",
        "NEGATIVE_OPEN": "open_price < 0",
        "NEGATIVE_VOLUME": "volume < 0",
        "ZERO_CLOSE": "close_price = 0",
        "VOLATILITY_OVERFLOW": "close_price <> 0 AND high_price + low_price IS NOT NULL AND volatility IS NULL",
        "UNKNOWN_SYMBOL": "symbol NOT IN (SELECT symbol FROM dim_tickers)",
        "OUTSIDE_CALENDAR": "year(date) NOT BETWEEN 2020 AND 2026",
    },
}

WAREHOUSE_INTEGRITY = f"""
WITH {BARS_CTE}, {calendar_cte()},
counted_dim_tickers AS (SELECT *, count(symbol) OVER (PARTITION BY symbol) AS copies FROM dim_tickers),
counted_dimtime AS (SELECT *, count(date) OVER (PARTITION BY date) AS copies FROM calendar),
counted_fact_ohlcv AS (SELECT *, count(symbol || date) OVER (PARTITION BY symbol, date) AS copies FROM bars)
""" + "UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS row_count, "
    f"count(*) FILTER ({is_violated}) AS broken_rows FROM counted_{table}\n"
    for table, rules in _CONSTRAINTS.items()
    for rule, is_violated in rules.items()
)

TRADING_GAPS = f"""
WITH {_SPANS_CTE}, dates AS (
    SELECT date AS day, count(*) AS bar_count FROM fact_ohlcv GROUP BY date
), trading_days AS (
    SELECT day FROM dates WHERE 2 * bar_count > (SELECT count(*) FROM spans WHERE day BETWEEN first_day AND last_day)
), steps AS (
    SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS previous_date, date AS next_date
    FROM fact_ohlcv
)
SELECT symbol, previous_date, next_date, count(*)::INT AS missing_days, min(day) AS first_missing,
       max(day) AS last_missing
FROM steps JOIN trading_days ON day > previous_date AND day < next_date
GROUP BY ALL
"""

TICKER_RECONCILIATION = f"""
WITH {_SPANS_CTE}
SELECT symbol, 'NEVER_LOADED' AS issue, NULL::VARCHAR AS stored_value, NULL::VARCHAR AS expected_value
FROM watchlist ANTI JOIN dim_tickers USING (symbol) ANTI JOIN spans USING (symbol)
UNION ALL SELECT symbol, 'NOT_WATCHED', NULL, NULL FROM dim_tickers ANTI JOIN watchlist USING (symbol)
UNION ALL SELECT symbol, 'NO_BARS', NULL, NULL FROM dim_tickers ANTI JOIN spans USING (symbol)
UNION ALL SELECT symbol, 'NO_TICKER', NULL, NULL FROM spans ANTI JOIN dim_tickers USING (symbol)
UNION ALL SELECT symbol, 'NAME', t.name, w.name FROM dim_tickers t JOIN watchlist w USING (symbol)
WHERE t.name <> w.name
UNION ALL SELECT symbol, 'MARKET', market, {MARKET_EXPR} FROM dim_tickers t JOIN watchlist w USING (symbol)
WHERE market <> {MARKET_EXPR}
UNION ALL SELECT symbol, 'FIRST_DATE', first_date::VARCHAR, first_day::VARCHAR
FROM dim_tickers JOIN spans USING (symbol) WHERE first_date IS DISTINCT FROM first_day
UNION ALL SELECT symbol, 'LAST_DATE', last_date::VARCHAR, last_day::VARCHAR
FROM dim_tickers JOIN spans USING (symbol) WHERE last_date IS DISTINCT FROM last_day
"""

PROVIDER_RECONCILIATION = f"""
WITH {_SPANS_CTE}, typed AS (
    SELECT symbol, date::DATE AS date, volume, landed_at,
           TRY_CAST({round_sql("open")} AS DECIMAL(12, 4)) AS o, TRY_CAST({round_sql("high")} AS DECIMAL(12, 4)) AS h,
           TRY_CAST({round_sql("low")} AS DECIMAL(12, 4)) AS l, TRY_CAST({round_sql("close")} AS DECIMAL(12, 4)) AS c
    FROM raw_bars
), sent AS (
    SELECT typed.* FROM typed JOIN spans USING (symbol)
    WHERE date BETWEEN DATE '2020-01-01' AND last_day AND o + h + l + c + volume IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY landed_at DESC, volume DESC, c DESC, h DESC, l DESC, o DESC
    ) = 1
)
SELECT symbol, date, CASE WHEN f.volume IS NULL THEN 'missing' ELSE 'restated' END AS finding,
       o AS open_price, h AS high_price, l AS low_price, c AS close_price, sent.volume, landed_at,
       f.close_price AS stored_close, f.volume AS stored_volume
FROM sent LEFT JOIN fact_ohlcv f USING (symbol, date)
WHERE f.volume IS NULL OR f.volume <> sent.volume
   OR f.open_price <> o OR f.high_price <> h OR f.low_price <> l OR f.close_price <> c
"""

IMPLAUSIBLE_BARS = """
SELECT * FROM (
    SELECT symbol, date, unnest([
        CASE WHEN high_price < low_price THEN 'HIGH_BELOW_LOW' END,
        CASE WHEN high_price >= low_price AND (open_price < low_price OR open_price > high_price)
             THEN 'OPEN_OUTSIDE_RANGE' END,
        CASE WHEN high_price >= low_price AND (close_price < low_price OR close_price > high_price)
             THEN 'CLOSE_OUTSIDE_RANGE' END,
        CASE WHEN least(open_price, high_price, low_price, close_price) <= 0 THEN 'PRICE_NOT_POSITIVE' END,
        CASE WHEN volume = 0 AND high_price <> low_price THEN 'MOVE_WITHOUT_VOLUME' END
    ]) AS issue, close_price, volume
    FROM fact_ohlcv
)
WHERE issue IS NOT NULL
"""

STALE_PRICE_RUNS = """
WITH numbered AS (
    SELECT *, max(date) OVER (PARTITION BY symbol) AS latest,
           row_number() OVER (PARTITION BY symbol ORDER BY date)
           - row_number() OVER (PARTITION BY symbol, close_price ORDER BY date) AS island
    FROM fact_ohlcv
)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bar_count, close_price,
       sum(volume)::BIGINT AS total_volume, max(date) = latest AS is_ongoing
FROM numbered
GROUP BY symbol, close_price, island, latest
HAVING count(*) >= 5
"""

RETURN_OUTLIERS = f"""
WITH {RETURNS_CTE}, centres AS (
    SELECT symbol, median(log_return) AS centre FROM moves GROUP BY symbol HAVING count(log_return) >= 30
), habits AS (
    SELECT symbol, centre, median(abs(log_return - centre)) AS deviation
    FROM moves JOIN centres USING (symbol) GROUP BY ALL HAVING deviation >= 1e-9
)
SELECT symbol, date, previous_close, close_price, log_return, (log_return - centre) / deviation AS score
FROM moves JOIN habits USING (symbol)
WHERE abs(score) > 10
"""
