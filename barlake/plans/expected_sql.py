"""DuckDB reference queries for tests, giving the expected output of the warehouse jobs with default parameters."""

from __future__ import annotations

from barlake.operators.expected_sql import (
    BAR_COLUMNS,
    BARS_CTE,
    MARKET_EXPR,
    calendar_cte,
    round_sql,
    unbounded_volatility_sql,
)
from barlake.quality.expected_sql import PROVIDER_RECONCILIATION

_TYPED_RAW_CTE = f"""typed AS (
    SELECT symbol, coalesce(date, datetime)::DATE AS date, volume, landed_at,
           {round_sql("open")} AS o, {round_sql("high")} AS h, {round_sql("low")} AS l, {round_sql("close")} AS c
    FROM raw_bars
), landed AS (
    SELECT *, {unbounded_volatility_sql("h", "l", "c")} AS v, o + h + l + c + volume IS NOT NULL AS is_complete,
           coalesce(greatest(abs(o), abs(h), abs(l), abs(c)) >= 1e8, false) AS overflows
    FROM typed
)"""

_BAR_PROJECTION = """symbol, date, o::DECIMAL(12, 4) AS open_price, h::DECIMAL(12, 4) AS high_price,
    l::DECIMAL(12, 4) AS low_price, c::DECIMAL(12, 4) AS close_price, volume"""


def _load_ctes(
    run_day: str, bars_table: str, suffix: str = "", landed_by: str = "9999-12-31"
) -> str:
    """Build the `windows`, `batch`, `accepted` and `after` CTEs for one load, appending `suffix` to each name."""
    return f"""windows{suffix} AS MATERIALIZED (
    SELECT w.*, {MARKET_EXPR} AS market, (SELECT max(date) FROM {bars_table} s WHERE s.symbol = w.symbol) AS last_loaded
    FROM watchlist w
), batch{suffix} AS (
    SELECT r.*, concat_ws(',',
        CASE WHEN count(*) FILTER (is_complete) OVER (PARTITION BY symbol, date) > 1 THEN 'DUPLICATE_KEY' END,
        CASE WHEN o < 0 THEN 'NEGATIVE_OPEN' END,
        CASE WHEN volume < 0 THEN 'NEGATIVE_VOLUME' END,
        CASE WHEN c = 0 THEN 'ZERO_CLOSE' END,
        CASE WHEN overflows THEN 'PRICE_OVERFLOW' END,
        CASE WHEN NOT overflows AND abs(v) >= 1e4 THEN 'VOLATILITY_OVERFLOW' END,
        CASE WHEN length(symbol) > 20 OR length(name) > 100 OR length(market) > 20 THEN 'TICKER_TOO_LONG' END
    ) AS reasons
    FROM landed r JOIN windows{suffix} USING (symbol)
    WHERE date BETWEEN coalesce(last_loaded + 1, DATE '2020-01-01') AND DATE '{run_day}'
      AND landed_at <= TIMESTAMP '{landed_by}'
), accepted{suffix} AS MATERIALIZED (
    SELECT {_BAR_PROJECTION}, c::DECIMAL(12, 4) AS adj_close, v::DECIMAL(8, 4) AS volatility
    FROM batch{suffix} WHERE is_complete AND reasons = ''
), after{suffix} AS (
    FROM {bars_table} UNION ALL FROM accepted{suffix}
)"""


LOAD_CTES = f"WITH {BARS_CTE}, {_TYPED_RAW_CTE}, {_load_ctes('2026-02-02', 'bars')}"

CORRECTED_CTES = f"""{BARS_CTE}, typed AS (
    SELECT correction_id, issued_at, symbol, date, volume, {round_sql("open_price")} AS o, {round_sql("high_price")} AS h,
           {round_sql("low_price")} AS l, {round_sql("close_price")} AS c, {round_sql("adj_close")} AS a
    FROM bar_corrections
), winners AS (
    SELECT {_BAR_PROJECTION}, TRY_CAST(a AS DECIMAL(12, 4)) AS adj_close, v::DECIMAL(8, 4) AS volatility, correction_id
    FROM (SELECT *, {unbounded_volatility_sql("h", "l", "c")} AS v FROM typed)
    WHERE symbol IN (SELECT symbol FROM dim_tickers) AND year(date) BETWEEN 2020 AND 2026
      AND o >= 0 AND volume >= 0 AND o < 1e8 AND abs(h) < 1e8 AND abs(l) < 1e8 AND abs(c) < 1e8 AND abs(v) < 1e4
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY issued_at DESC, correction_id DESC) = 1
), corrected AS (
    SELECT *, 'kept' AS outcome FROM bars ANTI JOIN winners USING (symbol, date)
    UNION ALL SELECT {BAR_COLUMNS}, 'updated' FROM winners SEMI JOIN bars USING (symbol, date)
    UNION ALL SELECT {BAR_COLUMNS}, 'inserted' FROM winners ANTI JOIN bars USING (symbol, date)
)"""

WAREHOUSE_INIT = f"""
WITH {calendar_cte()}
SELECT *, (SELECT count(*) FROM fact_ohlcv f WHERE f.date = calendar.date) AS stored_bars FROM calendar
"""

WAREHOUSE_REBUILD = """
SELECT 'dim_tickers' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM dim_tickers
UNION ALL SELECT 'fact_ohlcv', count(*), 0 FROM fact_ohlcv
UNION ALL SELECT 'dimtime', DATE '2028-01-01' - DATE '2020-01-01', DATE '2027-01-01' - DATE '2020-01-01'
"""

CALENDAR_EXTEND = f"""
WITH {calendar_cte("2027-12-31")}
SELECT *, year > 2026 AS is_added,
       (SELECT count(*) FROM raw_bars r WHERE coalesce(r.date, r.datetime)::DATE = calendar.date) AS raw_rows
FROM calendar
"""

LOAD_WINDOWS = """
SELECT symbol, max(date) AS last_loaded, coalesce(last_loaded + 1, DATE '2020-01-01') AS start_date,
       start_date <= DATE '2026-02-02' AS is_due,
       CASE WHEN is_due THEN strftime(start_date, '%Y-%m-%d') END AS fetch_from,
       CASE WHEN is_due THEN '2026-02-03' END AS fetch_until,
       greatest(DATE '2026-02-03' - start_date, 0)::INT AS day_count
FROM watchlist LEFT JOIN fact_ohlcv USING (symbol)
GROUP BY symbol
"""

DAILY_LOAD = f"{LOAD_CTES} SELECT * FROM after"

DAILY_LOAD_REJECTS = f"""{LOAD_CTES}
SELECT symbol, date, volume, landed_at, reasons FROM batch WHERE is_complete AND reasons <> ''
"""

DAILY_LOAD_TICKERS = f"""{LOAD_CTES}, spans AS (
    SELECT symbol, min(date) AS first_day, max(date) AS last_day, (sum(volume) // count(*))::BIGINT AS mean_volume
    FROM accepted GROUP BY symbol
)
SELECT * FROM dim_tickers ANTI JOIN spans USING (symbol)
UNION ALL
SELECT symbol, w.name, w.market, t.sector, CASE WHEN last_loaded IS NULL THEN first_day ELSE t.first_date END,
       last_day, mean_volume, CASE WHEN t.name IS NULL THEN TIMESTAMP '2026-02-02 18:00:00' ELSE t.created_at END
FROM spans JOIN windows w USING (symbol) LEFT JOIN dim_tickers t USING (symbol)
"""

DAILY_LOAD_REPORT = f"""{LOAD_CTES}, counts AS (
    SELECT symbol, any_value(last_loaded) AS last_loaded, count(*) FILTER (NOT is_complete) AS rows_dropped,
           count(*) FILTER (is_complete AND reasons <> '') AS rows_rejected,
           count(*) FILTER (is_complete AND reasons = '') AS rows_loaded
    FROM windows LEFT JOIN batch USING (symbol) GROUP BY symbol
)
SELECT symbol,
       CASE WHEN last_loaded >= DATE '2026-02-02' THEN 'up_to_date' WHEN rows_loaded > 0 THEN 'loaded'
            ELSE 'no_new_rows' END AS status,
       rows_dropped, rows_rejected, rows_loaded,
       count(date) AS bar_count, min(date) AS first_date, max(date) AS last_date
FROM counts LEFT JOIN after USING (symbol)
GROUP BY ALL
"""

HISTORY_BACKFILL = f"""
WITH {BARS_CTE}, nothing_stored AS (FROM bars LIMIT 0), {_TYPED_RAW_CTE}, {_load_ctes("2026-02-02", "nothing_stored")},
volumes AS (SELECT symbol, (sum(volume) // count(*))::BIGINT AS avg_volume FROM accepted GROUP BY symbol)
SELECT symbol, year(date)::INT AS year, count(*) AS bar_count, min(date) AS first_date, max(date) AS last_date,
       sum(volume)::BIGINT AS total_volume, arg_max(close_price, date) AS last_close, market, avg_volume
FROM accepted JOIN windows USING (symbol) JOIN volumes USING (symbol)
GROUP BY ALL
"""

_WEEK = {day: f"2026-02-0{day}" for day in range(2, 7)}

SCHEDULED_LOADS = f"""
WITH {BARS_CTE}, {_TYPED_RAW_CTE}, after1 AS (FROM bars),
{", ".join(_load_ctes(run_day, f"after{day - 1}", str(day), f"{run_day} 18:00:00") for day, run_day in _WEEK.items())}
{" UNION ALL ".join(f"SELECT *, DATE '{run_day}' AS loaded_on FROM accepted{day}" for day, run_day in _WEEK.items())}
"""

CORRECTIONS_UPSERT = f"WITH {CORRECTED_CTES} SELECT * FROM corrected"

BARS_VALIDATE = f"""
WITH {_TYPED_RAW_CTE}, checked AS (
    SELECT symbol, date, [
        CASE WHEN date IS NULL OR NOT is_complete THEN 'MISSING_VALUE' END,
        CASE WHEN o < 0 THEN 'NEGATIVE_OPEN' END,
        CASE WHEN volume < 0 THEN 'NEGATIVE_VOLUME' END,
        CASE WHEN c = 0 THEN 'ZERO_CLOSE' END,
        CASE WHEN overflows THEN 'PRICE_OVERFLOW' END,
        CASE WHEN NOT overflows AND abs(v) >= 1e4 THEN 'VOLATILITY_OVERFLOW' END,
        CASE WHEN length(symbol) > 20 THEN 'SYMBOL_TOO_LONG' END,
        CASE WHEN symbol NOT IN (SELECT symbol FROM dim_tickers UNION SELECT symbol FROM watchlist)
             THEN 'UNKNOWN_SYMBOL' END,
        CASE WHEN year(date) NOT BETWEEN 2020 AND 2026 THEN 'OUTSIDE_CALENDAR' END,
        CASE WHEN count(date) OVER (PARTITION BY symbol, date) > 1 THEN 'DUPLICATE_KEY' END
    ] AS rules
    FROM landed
)
SELECT symbol, date, rule, count(*) AS row_count
FROM (SELECT symbol, date, unnest(rules) AS rule FROM checked)
WHERE rule IS NOT NULL
GROUP BY ALL
"""


def _price_field_sql(name: str) -> str:
    field = f"fields[list_position(header, '{name}')]"
    return rf"TRY_CAST(CASE WHEN regexp_full_match({field}, '-?\d+(\.\d+)?') THEN {field} END AS DECIMAL(12, 4))"


PROVIDER_FILES_IMPORT = rf"""
WITH files AS (
    SELECT file_id, symbol, regexp_split_to_array(body, '\r?\n') AS lines FROM provider_files
), split AS (
    SELECT file_id, symbol, string_split(lines[1], ',') AS header, generate_subscripts(lines, 1)::INT AS line_no,
           string_split(unnest(lines), ',') AS fields
    FROM files
), typed AS (
    SELECT file_id, line_no, symbol,
           TRY_CAST(regexp_extract(fields[coalesce(list_position(header, 'Date'), list_position(header, 'Datetime'))],
                                   '^\d\d\d\d-\d\d-\d\d') AS DATE) AS date,
           {_price_field_sql("Open")} AS open_price, {_price_field_sql("High")} AS high_price,
           {_price_field_sql("Low")} AS low_price, {_price_field_sql("Close")} AS close_price,
           TRY_CAST(regexp_extract(fields[list_position(header, 'Volume')], '^-?\d+$') AS BIGINT) AS volume
    FROM split
    WHERE line_no > 1 AND len(fields) = len(header)
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
"""

PROVIDER_FILES_LOAD = f"""
WITH raw_bars AS (
    SELECT DISTINCT symbol, date, date AS datetime, open_price::DOUBLE AS open, high_price::DOUBLE AS high,
           low_price::DOUBLE AS low, close_price::DOUBLE AS close, volume, date AS landed_at
    FROM ({PROVIDER_FILES_IMPORT})
)
SELECT * FROM ({LOAD_CTES} SELECT * FROM accepted)
"""

PROVIDER_REPAIRS = f"""
WITH {BARS_CTE}, repairs AS (
    SELECT *, close_price AS adj_close, TRY_CAST({unbounded_volatility_sql()} AS DECIMAL(8, 4)) AS volatility
    FROM ({PROVIDER_RECONCILIATION}) SEMI JOIN dim_tickers USING (symbol)
    WHERE open_price >= 0 AND volume >= 0 AND volatility IS NOT NULL
)
SELECT {BAR_COLUMNS}, finding FROM repairs
UNION ALL SELECT *, NULL FROM bars ANTI JOIN repairs USING (symbol, date)
"""
