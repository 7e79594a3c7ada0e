"""DuckDB reference queries for tests: the expected output of each streaming job after all input is processed."""

from __future__ import annotations

from barlake.assistant.expected_sql import AUDIT_CTES
from barlake.operators.expected_sql import candles_sql, round_sql
from barlake.plans.expected_sql import CORRECTED_CTES, LOAD_CTES

STREAM_INGEST = f"{LOAD_CTES} SELECT * FROM accepted"

STREAM_CORRECTIONS = f"WITH {CORRECTED_CTES} SELECT * FROM winners"

STREAM_HOURLY_CANDLES = candles_sql("date_trunc('hour', datetime) AS hour_start")

STREAM_LATEST_QUOTE = """
SELECT symbol, coalesce(date, datetime) AS bar_time, close, landed_at
FROM raw_bars
WHERE isfinite(close) AND close > 0 AND bar_time <= landed_at
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, landed_at DESC, close DESC) = 1
"""

STREAM_PRICE_ALERTS = f"""
WITH bases AS (
    SELECT symbol, max(date) AS base_date, arg_max(close_price, date) AS base_close
    FROM fact_ohlcv WHERE close_price > 0 GROUP BY symbol
)
SELECT symbol, coalesce(date, datetime)::DATE AS date, base_close, min(landed_at) AS first_landed_at,
       min(close) AS min_close, max(close) AS max_close
FROM raw_bars JOIN bases USING (symbol)
WHERE coalesce(date, datetime)::DATE > base_date AND isfinite(close)
  AND 10 * abs({round_sql("close")} - base_close) > base_close
GROUP BY 1, 2, 3
"""

STREAM_STATEMENT_AUDIT = f"""{AUDIT_CTES}
SELECT date_trunc('hour', asked_at) AS hour_start, reason, count(*) AS request_count,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM audited
GROUP BY hour_start, reason
"""

STREAM_AGENT_SESSIONS = """
WITH marked AS (
    SELECT *, asked_at > lag(asked_at) OVER (PARTITION BY user_id ORDER BY asked_at) + INTERVAL 30 MINUTE AS is_start
    FROM (SELECT DISTINCT request_id, user_id, asked_at FROM agent_requests WHERE user_id IS NOT NULL)
)
SELECT user_id, min(asked_at) AS session_start, max(asked_at) AS session_end, count(*) AS request_count
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY asked_at) AS session_no FROM marked)
GROUP BY user_id, session_no
"""

STREAM_FEEDBACK_MATCH = """
SELECT DISTINCT feedback_id, forecast_id, model_id, symbol, made_at, given_at, rating
FROM forecast_feedback JOIN forecasts USING (forecast_id)
WHERE given_at BETWEEN made_at AND made_at + INTERVAL 168 HOUR
"""
