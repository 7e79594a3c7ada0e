"""Reference DuckDB SQL for testing the analytical queries with their default parameters."""

from __future__ import annotations

from barlake.operators.expected_sql import (
    BARS_CTE,
    RETURNS_CTE,
    calendar_cte,
    candles_sql,
)

_TICKER_MATCH_CONDITION = "trim(term, ' ') <> '' AND lower(trim(term, ' ')) IN (lower(trim(t.symbol, ' ')), lower(trim(t.name, ' ')))"

_STAR_CTES = f"""{BARS_CTE}, {calendar_cte()},
star AS (SELECT * FROM bars JOIN dim_tickers USING (symbol) JOIN calendar USING (date))"""

_PAIRS_CTES = f"""{RETURNS_CTE}, series AS (
    SELECT symbol, sector, date, daily_return FROM moves JOIN dim_tickers USING (symbol)
    WHERE year(date) = 2025 AND daily_return IS NOT NULL
), pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, sector, count(*) AS shared_days,
           corr(a.daily_return, b.daily_return) AS correlation
    FROM series a JOIN series b USING (sector, date)
    WHERE a.symbol < b.symbol
    GROUP BY ALL
    HAVING shared_days >= 60 AND isfinite(correlation) AND correlation >= 0.7
)"""

COVERAGE_REPORT = """
SELECT symbol, count(*) AS bar_count, min(date) AS first_date, max(date) AS last_date,
       row_number() OVER (ORDER BY symbol) AS position
FROM fact_ohlcv
GROUP BY symbol
"""

LATEST_BARS = f"""
WITH {BARS_CTE}
SELECT *, (DATE '2026-02-02' - date)::INT AS age_days
FROM bars
WHERE date < DATE '2026-02-02'
QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

PRICE_BY_NAME = f"""
WITH matched AS (
    SELECT DISTINCT lookup_id, asked_at::DATE AS today, t.symbol, t.name
    FROM price_lookups LEFT JOIN dim_tickers t ON {_TICKER_MATCH_CONDITION}
)
SELECT lookup_id, m.symbol, name, date, close_price,
       CASE WHEN m.symbol IS NULL THEN 'unknown' WHEN date IS NULL THEN 'no_bar' ELSE 'found' END AS status
FROM matched m ASOF LEFT JOIN fact_ohlcv f ON f.symbol = m.symbol AND today > date
"""

HISTORY_LOOKUPS = f"""
WITH matched AS (
    SELECT DISTINCT lookup_id, t.symbol, from_date, coalesce(to_date, asked_at::DATE - 1) AS last_day
    FROM price_lookups JOIN dim_tickers t ON {_TICKER_MATCH_CONDITION}
    WHERE from_date IS NOT NULL
)
SELECT lookup_id, m.symbol, count(date) AS bar_count, arg_min(close_price, date) AS first_close,
       arg_max(close_price, date) AS last_close, max(high_price) AS high_price, min(low_price) AS low_price,
       sum(volume)::BIGINT AS total_volume
FROM matched m LEFT JOIN fact_ohlcv f ON f.symbol = m.symbol AND date BETWEEN from_date AND last_day
GROUP BY ALL
"""

SYMBOL_HISTORY = f"""
WITH {BARS_CTE} SELECT * FROM bars WHERE symbol = 'ZUBTCA-USD' AND date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
"""

CROSS_SECTION = f"""
WITH {BARS_CTE}
SELECT bars.*, name, market, sector FROM bars LEFT JOIN dim_tickers USING (symbol) WHERE date = DATE '2026-01-30'
"""

TOP_BARS = """
SELECT 'volume' AS metric, (row_number() OVER (ORDER BY volume DESC, symbol, date))::INT AS position,
       symbol, date, close_price, volume
FROM fact_ohlcv QUALIFY position <= 50
UNION ALL
SELECT 'close', (row_number() OVER (ORDER BY close_price DESC, symbol, date))::INT AS position,
       symbol, date, close_price, volume
FROM fact_ohlcv QUALIFY position <= 50
"""

STAR_ROLLUP = f"""
WITH {_STAR_CTES}
SELECT (4 - grouping(year) - grouping(quarter) - grouping(market) - grouping(sector))::INT AS depth,
       year, quarter, market, sector, count(*) AS bar_count, count(DISTINCT symbol) AS symbol_count,
       count(*) FILTER (is_weekend) AS weekend_bars, sum(volume)::BIGINT AS total_volume,
       sum(close_price * volume) AS traded_value, avg(volatility) AS mean_volatility
FROM star
GROUP BY ROLLUP (year, quarter, market, sector)
HAVING count(*) > 0
"""

WEEKDAY_PROFILE = f"""
WITH {_STAR_CTES}
SELECT market, day_of_week, is_month_end, count(*) AS bar_count, avg(volume) AS mean_volume,
       median(volume::DOUBLE) AS median_volume, avg((close_price > open_price)::INT) AS up_share,
       avg(volatility) AS mean_volatility
FROM star
GROUP BY ALL
"""

PERIOD_BARS = """
SELECT symbol, period, date_trunc(period, date)::DATE AS period_start, max(date) AS last_date,
       arg_min(open_price, date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, date) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS period FROM fact_ohlcv)
GROUP BY ALL
"""

INTRADAY_TO_DAILY = candles_sql("datetime::DATE AS date")

CALENDAR_FILL = f"""
WITH {calendar_cte()}, days AS (
    SELECT symbol, date, is_month_end
    FROM (SELECT symbol, min(date) AS first_day, max(date) AS last_day FROM fact_ohlcv GROUP BY symbol)
    JOIN calendar ON date BETWEEN first_day AND last_day
)
SELECT d.symbol, d.date, f.date AS bar_date, close_price, CASE WHEN f.date = d.date THEN volume ELSE 0 END AS volume,
       f.date < d.date AS is_filled, is_month_end
FROM days d ASOF JOIN fact_ohlcv f ON f.symbol = d.symbol AND d.date >= f.date
"""

DAILY_MOVERS = f"""
WITH {RETURNS_CTE}
SELECT date, CASE WHEN daily_return > 0 THEN 'gain' ELSE 'loss' END AS side,
       row_number() OVER (PARTITION BY date, side ORDER BY abs(round(daily_return, 10)) DESC, symbol)::INT AS position,
       symbol, close_price, daily_return
FROM moves
WHERE daily_return <> 0
QUALIFY position <= 10
"""

MARKET_BREADTH = f"""
WITH {RETURNS_CTE}, days AS (
    SELECT date, count(*) FILTER (daily_return > 0) AS advancers, count(*) FILTER (daily_return < 0) AS decliners,
           count(*) FILTER (daily_return = 0) AS unchanged,
           coalesce(sum(volume) FILTER (daily_return > 0), 0)::BIGINT AS up_volume,
           coalesce(sum(volume) FILTER (daily_return < 0), 0)::BIGINT AS down_volume
    FROM moves WHERE bar_no > 1 GROUP BY date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line FROM days
"""

SECTOR_INDEX = f"""
WITH {RETURNS_CTE}, days AS (
    SELECT sector, date, count(*) AS member_count, 1 + avg(daily_return) AS growth
    FROM moves JOIN dim_tickers USING (symbol) WHERE bar_no > 1 AND sector IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY sector ORDER BY date) AS index_level FROM days
"""

MOMENTUM_RANKS = """
WITH closes AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start, arg_max(close_price, date)::DOUBLE AS close
    FROM fact_ohlcv WHERE close_price > 0 GROUP BY ALL
), ranked AS (
    SELECT m.symbol, m.month_start, m.close / past.close - 1 AS momentum, later.close / m.close - 1 AS next_return,
           row_number() OVER (PARTITION BY m.month_start ORDER BY round(momentum, 10) DESC, m.symbol) AS position,
           count(*) OVER (PARTITION BY m.month_start) AS symbols
    FROM closes m
    JOIN closes past ON past.symbol = m.symbol AND past.month_start = m.month_start - INTERVAL 3 MONTH
    LEFT JOIN closes later ON later.symbol = m.symbol AND later.month_start = m.month_start + INTERVAL 1 MONTH
)
SELECT symbol, month_start, momentum, position, (1 + 10 * (position - 1) // symbols)::INT AS decile, next_return
FROM ranked
"""

RETURN_CORRELATIONS = f"WITH {_PAIRS_CTES} SELECT * FROM pairs"

CORRELATION_GROUPS = f"""
WITH RECURSIVE {_PAIRS_CTES}, links AS MATERIALIZED (
    SELECT symbol_a AS one, symbol_b AS other FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs
), reached(symbol, member) AS (
    SELECT symbol, symbol FROM dim_tickers
    UNION SELECT symbol, other FROM reached JOIN links ON one = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
"""
