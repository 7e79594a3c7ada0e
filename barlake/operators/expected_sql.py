"""Pieces of DuckDB SQL that the `expected_sql` modules of the other packages share.

Those modules state each query's result in the plainest SQL, with no regard for cost. Tests compare the two.
"""

from __future__ import annotations

BAR_COLUMNS = "symbol, date, open_price, high_price, low_price, close_price, volume, adj_close, volatility"


def round_sql(value: str) -> str:
    """A double to four places by way of its shortest decimal form. Huge values become 1e20 and NaN becomes null."""
    held = (
        f"CASE WHEN NOT isnan({value}) THEN greatest(least({value}, 1e20), -1e20) END"
    )
    return f"CAST(CAST({held} AS VARCHAR) AS DECIMAL(30, 4))"


def unbounded_volatility_sql(
    high: str = "high_price", low: str = "low_price", close: str = "close_price"
) -> str:
    """The range over the close to four places, in integers, since DuckDB divides decimals as doubles."""
    span = f"CAST(({high} - {low}) * 10000 AS HUGEINT)"
    base = f"nullif(CAST({close} * 10000 AS HUGEINT), 0)"
    ticks = f"sign({span}) * sign({base}) * ((20000 * abs({span}) + abs({base})) // (2 * abs({base})))"
    return f"(CAST({ticks} AS DECIMAL(32, 0)) * 0.0001)"


def calendar_cte(last: str = "2026-12-31") -> str:
    """A table expression named `calendar`."""
    return f"""calendar AS (
    SELECT d::DATE AS date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
           quarter(d)::INT AS quarter, (isodow(d) - 1)::INT AS day_of_week, isodow(d) > 5 AS is_weekend,
           d::DATE = last_day(d) AS is_month_end
    FROM generate_series(DATE '2020-01-01', DATE '{last}', INTERVAL 1 DAY) AS days(d)
)"""


BARS_CTE = f"bars AS (SELECT *, TRY_CAST({unbounded_volatility_sql()} AS DECIMAL(8, 4)) AS volatility FROM fact_ohlcv)"


def returns_cte(table: str) -> str:
    """A table expression named `moves`: the priced bars, numbered per symbol, with their returns."""
    return f"""moves AS (
    SELECT *, row_number() OVER history AS bar_no, lag(close_price) OVER history AS previous_close,
           close_price::DOUBLE / previous_close::DOUBLE - 1 AS daily_return,
           ln(close_price::DOUBLE / previous_close::DOUBLE) AS log_return,
           CASE WHEN log_return IS NOT NULL THEN greatest(least(log_return, 0.1), -0.1) END AS clipped
    FROM {table}
    WHERE close_price > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
)"""


RETURNS_CTE = returns_cte("fact_ohlcv")


def candles_sql(period: str) -> str:
    """The short bars folded by the aliased expression `period`."""
    return f"""
WITH kept AS (
    SELECT * EXCLUDE (date) FROM raw_bars
    WHERE date IS NULL AND datetime IS NOT NULL AND volume >= 0
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, datetime ORDER BY landed_at DESC, volume DESC, close DESC, high DESC, low DESC, open DESC
    ) = 1
)
SELECT symbol, {period}, arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, datetime) AS close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM kept
GROUP BY 1, 2
"""


MARKET_EXPR = "CASE WHEN contains(w.name, 'ETF') THEN w.name WHEN contains(w.symbol, 'BTC') THEN 'Crypto' ELSE 'Equity' END"
