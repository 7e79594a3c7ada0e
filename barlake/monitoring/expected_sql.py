"""DuckDB reference queries for testing the exact (non-approximate) monitors with their default parameters."""

from __future__ import annotations

from barlake.operators.expected_sql import BARS_CTE, RETURNS_CTE

_SCORED_CTES = """final AS (
    SELECT * FROM forecasts
    WHERE isfinite(predicted_close) AND made_at::DATE < target_date
    QUALIFY row_number() OVER (PARTITION BY model_id, symbol, target_date ORDER BY made_at DESC, forecast_id DESC) = 1
), scored AS (
    SELECT p.*, close_price::DOUBLE AS close, abs(predicted_close - close_price::DOUBLE) AS error
    FROM final p JOIN fact_ohlcv f ON f.symbol = p.symbol AND f.date = target_date AND close_price > 0
)"""

LANDING_QUALITY_METRICS = """
WITH landed AS (
    SELECT *, landed_at::DATE AS landing_date, coalesce(date, datetime) AS bar_time,
           row_number() OVER (PARTITION BY symbol, coalesce(date, datetime) ORDER BY landed_at) AS copy_no
    FROM raw_bars
)
SELECT landing_date, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       count(*) FILTER (bar_time IS NULL) AS undated_rows,
       count(*) FILTER (
           volume IS NULL OR coalesce(isnan(open) OR isnan(high) OR isnan(low) OR isnan(close), true)
       ) AS incomplete_rows,
       count(*) FILTER (name IS NULL) AS unwatched_rows,
       count(*) FILTER (bar_time::DATE < landing_date) AS late_rows,
       count(*) FILTER (bar_time::DATE > landing_date) AS future_rows,
       count(bar_time) FILTER (copy_no > 1) AS repeated_rows
FROM landed LEFT JOIN watchlist USING (symbol)
GROUP BY landing_date
"""

VOLATILITY_DRIFT = f"""
WITH {BARS_CTE}, samples AS (
    SELECT sector, volatility, date < DATE '2025-10-01' AS is_baseline
    FROM bars JOIN dim_tickers USING (symbol)
    WHERE sector IS NOT NULL AND volatility IS NOT NULL
      AND (date BETWEEN DATE '2025-01-01' AND DATE '2025-09-30' OR date BETWEEN DATE '2025-11-01' AND DATE '2026-01-31')
), sectors AS (
    SELECT sector, count(*) FILTER (is_baseline) AS baseline_count, count(*) FILTER (NOT is_baseline) AS current_count,
           list(volatility ORDER BY volatility) FILTER (is_baseline) AS ascending
    FROM samples GROUP BY sector HAVING baseline_count > 0 AND current_count > 0
), bins AS (
    SELECT sector, baseline_count, current_count, bin,
           CASE WHEN bin > 0 THEN ascending[(bin * baseline_count + 9) // 10] ELSE -10000 END AS above,
           CASE WHEN bin < 9 THEN ascending[((bin + 1) * baseline_count + 9) // 10] ELSE 10000 END AS through
    FROM (SELECT *, unnest(range(10)) AS bin FROM sectors)
), shares AS (
    SELECT bins.sector, baseline_count, current_count,
           (count(*) FILTER (is_baseline) + 0.5) / (baseline_count + 5) AS b,
           (count(*) FILTER (NOT is_baseline) + 0.5) / (current_count + 5) AS c
    FROM bins LEFT JOIN samples s ON s.sector = bins.sector AND volatility > above AND volatility <= through
    GROUP BY bins.sector, baseline_count, current_count, bin
)
SELECT sector, baseline_count, current_count, sum((c - b) * ln(c / b)) AS psi, psi > 0.2 AS has_drifted
FROM shares
GROUP BY sector, baseline_count, current_count
"""

RETURN_DRIFT = f"""
WITH {RETURNS_CTE}, samples AS (
    SELECT symbol, list(round(daily_return, 10)) FILTER (date < DATE '2025-11-01') AS earlier,
           list(round(daily_return, 10)) FILTER (date >= DATE '2025-11-01') AS later
    FROM moves WHERE bar_no > 1 GROUP BY symbol
)
SELECT symbol, len(earlier) AS baseline_count, len(later) AS current_count,
       list_max([
           abs(len([e FOR e IN earlier IF e <= v]) / len(earlier) - len([l FOR l IN later IF l <= v]) / len(later))
           FOR v IN earlier || later
       ]) AS ks_statistic,
       ks_statistic > 1.358 * sqrt((len(earlier) + len(later)) / (len(earlier) * len(later))) AS has_drifted
FROM samples
WHERE len(earlier) >= 30 AND len(later) >= 30
"""

FORECAST_ACCURACY = f"""
WITH {_SCORED_CTES}
SELECT model_id, symbol, count(*) AS forecast_count, avg(error) AS mae, sqrt(avg(error * error)) AS rmse,
       avg(error / close) AS mape
FROM scored
GROUP BY ALL
"""

FORECAST_ERROR_ALERTS = f"""
WITH {_SCORED_CTES}, guessed AS (
    SELECT s.*, abs(f.close_price::DOUBLE - close) AS naive_error
    FROM scored s ASOF JOIN (FROM fact_ohlcv WHERE close_price > 0) f ON f.symbol = s.symbol AND made_at::DATE >= f.date
)
SELECT model_id, days.target_date, count(*) AS forecast_count, avg(error / close) AS model_mape,
       avg(naive_error / close) AS naive_mape, forecast_count >= 20 AND model_mape > 1.2 * naive_mape AS is_alert
FROM (SELECT DISTINCT model_id, target_date FROM guessed) days JOIN guessed g USING (model_id)
WHERE g.target_date BETWEEN days.target_date - 6 AND days.target_date
GROUP BY model_id, days.target_date
"""

MODEL_COMPARISON = f"""
WITH {_SCORED_CTES}, lineage AS (
    SELECT v.model_id, arg_max(p.model_id, p.version_no) AS previous_model_id, model_name
    FROM model_versions v JOIN model_versions p USING (model_name) WHERE p.version_no < v.version_no GROUP BY ALL
)
SELECT lineage.*, count(*) AS shared_count, avg(s.error / s.close) AS mape, avg(p.error / p.close) AS previous_mape,
       count(*) FILTER (s.error < p.error - 1e-9) AS win_count
FROM lineage
JOIN scored s ON s.model_id = lineage.model_id
JOIN scored p ON p.model_id = previous_model_id AND p.symbol = s.symbol AND p.target_date = s.target_date
GROUP BY ALL
"""

SERVED_FORECASTS = """
WITH traced AS (
    SELECT f.*, v.model_name, v.version_no, v.deployed_at, (
        SELECT l.model_id FROM model_versions l WHERE l.model_name = v.model_name AND l.deployed_at <= made_at
        ORDER BY l.deployed_at DESC, l.version_no DESC LIMIT 1
    ) AS live_model_id
    FROM (SELECT DISTINCT forecast_id, model_id, made_at FROM forecasts) f LEFT JOIN model_versions v USING (model_id)
)
SELECT forecast_id, model_id, model_name, version_no, live_model_id,
       CASE WHEN model_name IS NULL THEN 'unknown' WHEN model_id = live_model_id THEN 'live'
            WHEN deployed_at <= made_at THEN 'retired' ELSE 'trial' END AS role
FROM traced
"""

RETRAINING_TRIGGERS = """
WITH votes AS (
    SELECT DISTINCT feedback_id, forecast_id, user_id, given_at, rating, model_id
    FROM forecast_feedback JOIN forecasts USING (forecast_id)
    WHERE rating BETWEEN 1 AND 5 AND given_at >= made_at
), kept AS (
    SELECT * FROM votes
    QUALIFY user_id IS NULL
         OR row_number() OVER (PARTITION BY forecast_id, user_id ORDER BY given_at DESC, feedback_id DESC) = 1
)
SELECT model_id, date_trunc('week', given_at)::DATE AS week_start, count(*) AS vote_count,
       count(*) FILTER (rating <= 2) AS negative_count, avg(rating) AS mean_rating,
       vote_count >= 10 AND 10 * negative_count >= 3 * vote_count AS needs_retraining
FROM kept
GROUP BY model_id, week_start
"""
