"""Reference DuckDB SQL for testing the backtest's output with its default parameters."""

from __future__ import annotations

from barlake.operators.expected_sql import RETURNS_CTE

WALK_FORWARD_BACKTEST = f"""
WITH {RETURNS_CTE}, examples AS (
    SELECT date_trunc('month', date)::DATE AS month, clipped AS y,
           lag(clipped) OVER (PARTITION BY symbol ORDER BY date) AS x
    FROM moves QUALIFY x IS NOT NULL
), fits AS (
    SELECT month_start, count(*) AS train_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM (SELECT DISTINCT month AS month_start FROM examples) JOIN examples ON month < month_start
    GROUP BY month_start
    HAVING count(*) >= 100 AND min(x) < max(x)
)
SELECT month_start, train_count, count(*) AS test_count, slope, intercept,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS model_rmse, sqrt(avg(y * y)) AS naive_rmse
FROM fits JOIN examples ON month = month_start
GROUP BY month_start, train_count, slope, intercept
"""
