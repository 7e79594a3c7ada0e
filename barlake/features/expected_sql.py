"""DuckDB reference queries used to test the feature jobs with their default parameters."""

from __future__ import annotations

from barlake.operators.expected_sql import RETURNS_CTE, returns_cte
from barlake.plans.expected_sql import CORRECTED_CTES

_FEATURES_CTE = """features AS (
    SELECT symbol, date,
           CASE WHEN bar_no >= 20 THEN avg(close_price) OVER last_20 END AS sma_20,
           CASE WHEN bar_no >= 50 THEN avg(close_price) OVER last_50 END AS sma_50,
           CASE WHEN bar_no >= 20 THEN avg(volume) OVER last_20 END AS mean_volume_20,
           CASE WHEN bar_no >= 21 THEN stddev_samp(log_return) OVER last_20 END AS return_std_20
    FROM moves
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
           last_50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
)"""

DAILY_RETURNS = f"""
WITH {RETURNS_CTE}
SELECT symbol, date, close_price, (date - lag(date) OVER (PARTITION BY symbol ORDER BY date))::INT AS gap_days,
       daily_return, log_return,
       CASE WHEN open_price > 0 THEN open_price::DOUBLE / previous_close::DOUBLE - 1 END AS overnight_return
FROM moves
"""

ROLLING_METRICS = f"WITH {RETURNS_CTE}, {_FEATURES_CTE} SELECT * FROM features"

FEATURE_REFRESH = f"""
WITH {CORRECTED_CTES}, {returns_cte("corrected")}, {_FEATURES_CTE}
SELECT * EXCLUDE (window_start)
FROM (
    SELECT *, lag(date, 49, DATE '0001-01-01') OVER (PARTITION BY symbol ORDER BY date) AS window_start FROM features
) f
WHERE EXISTS (SELECT 1 FROM winners w WHERE w.symbol = f.symbol AND w.date BETWEEN window_start AND f.date)
"""

YEAR_RANGE = """
SELECT symbol, date, close_price, count(*) OVER weeks AS window_bars,
       max(close_price) OVER weeks AS high_52w, min(close_price) OVER weeks AS low_52w,
       coalesce(close_price > max(close_price) OVER earlier, false) AS is_new_high,
       coalesce(close_price < min(close_price) OVER earlier, false) AS is_new_low
FROM fact_ohlcv
WHERE close_price > 0
WINDOW weeks AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 363 DAYS PRECEDING),
       earlier AS (
           PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       )
"""

DRAWDOWNS = """
WITH falls AS (
    SELECT symbol, date, close_price, max(close_price) OVER (PARTITION BY symbol ORDER BY date) AS peak,
           1 - close_price::DOUBLE / peak::DOUBLE AS drawdown
    FROM fact_ohlcv WHERE close_price > 0
), troughs AS (
    SELECT symbol, peak, max(drawdown) OVER (PARTITION BY symbol) AS max_drawdown,
           CASE WHEN drawdown > 0 THEN date END AS trough_date
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(drawdown, 10) DESC, date) = 1
)
SELECT symbol, max_drawdown, min(date) FILTER (close_price = t.peak AND date <= trough_date) AS peak_date, trough_date,
       min(date) FILTER (close_price >= t.peak AND date > trough_date) AS recovery_date
FROM troughs t JOIN falls USING (symbol)
GROUP BY symbol, max_drawdown, trough_date
"""

MARKET_BETA = f"""
WITH {RETURNS_CTE}, days AS (
    SELECT symbol, log_return AS own, avg(log_return) OVER (
        PARTITION BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS market
    FROM moves WHERE bar_no > 1
)
SELECT symbol, count(*) AS day_count,
       CASE WHEN stddev_pop(market) > 1e-14 THEN regr_slope(own, market) END AS beta,
       CASE WHEN stddev_pop(market) > 1e-14 THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN stddev_pop(market) > 1e-14 AND stddev_pop(own) > 1e-14 THEN corr(own, market) END AS correlation
FROM days
WHERE market IS NOT NULL
GROUP BY symbol
HAVING count(*) >= 30
"""

SEQUENCE_WINDOWS = f"""
WITH {RETURNS_CTE}
SELECT symbol, date, list(log_return) OVER (history ROWS 19 PRECEDING) AS inputs,
       lead(log_return) OVER history AS target, lead(date) OVER history AS target_date,
       CASE WHEN target_date < DATE '2025-10-01' THEN 'train' ELSE 'test' END AS split
FROM moves
WINDOW history AS (PARTITION BY symbol ORDER BY date)
QUALIFY bar_no > 20 AND target IS NOT NULL
"""
