"""DuckDB reference queries giving the expected output of each assistant job with default parameters, for use in tests.

The audit here uses a different algorithm from the library's: it recursively extracts the innermost parentheses and
inspects each flattened scope. It covers typical model-generated statements, not every edge case the library handles.
"""

from __future__ import annotations

_WHITESPACE = "concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))"
_FENCE_PATTERN = r"'(?im)^```(sql)?[\s\v]*|```$'"

_STATEMENTS_CTE = f"""statements AS (
    SELECT DISTINCT request_id, user_id, asked_at,
           trim(regexp_replace(trim(completion, {_WHITESPACE}), {_FENCE_PATTERN}, '', 'g'), {_WHITESPACE}) AS statement,
           coalesce(regexp_matches(trim(completion, {_WHITESPACE}), {_FENCE_PATTERN}), false) AS had_fence
    FROM agent_requests
)"""


def _build_reason_sql(
    allowed_tables: str = "'dim_tickers', 'dimtime', 'fact_ohlcv'",
    max_limit: int = 500,
    require_limit: bool = True,
) -> str:
    return rf"""CASE
        WHEN coalesce(statement, '') = '' OR regexp_matches(code, '[''"]') OR regexp_matches(rest, '[()]')
            THEN 'MALFORMED'
        WHEN regexp_matches(code, ';\s*\S') OR NOT regexp_matches(outermost, '^\s*(select\b|with\b.*§\s*select\b)')
            THEN 'NOT_SELECT'
        WHEN NOT list_has_all([{allowed_tables}], tables) THEN 'TABLE_NOT_ALLOWED'
        WHEN regexp_matches(statement, '(?i);--|/\*|\*/|union|pg_sleep|drop|alter|truncate|insert|update|delete')
            THEN 'DANGEROUS_PATTERN'
        WHEN row_limit < 1 THEN 'LIMIT_NOT_POSITIVE'
        WHEN row_limit > {max_limit} THEN 'LIMIT_TOO_LARGE'
        WHEN 'fact_ohlcv' IN tables AND row_limit IS NULL AND {require_limit} THEN 'LIMIT_REQUIRED'
        WHEN 'fact_ohlcv' IN tables AND regexp_matches(code, '(\bselect|\bdistinct|[,.])\s*\*') THEN 'STAR_ON_FACT'
        ELSE 'OK'
    END"""


AUDIT_CTES = rf"""WITH RECURSIVE {_STATEMENTS_CTE}, masked AS MATERIALIZED (
    SELECT *, regexp_replace(
        lower(regexp_replace(statement, $$'(?:[^']|'')*'|"([^"]*)"|--[^\n]*|/\*.*?\*/$$, ' \1 ', 'gs')), '\s+', ' ', 'g'
    ) AS code
    FROM statements
), peeled(request_id, rest, pieces) AS (
    SELECT request_id, code, []::VARCHAR[] FROM masked
    UNION ALL
    SELECT request_id, regexp_replace(rest, '\([^()]*\)', ' § ', 'g'),
           regexp_extract_all(rest, '\(([^()]*)\)', 1) || pieces
    FROM peeled WHERE regexp_matches(rest, '\([^()]*\)')
), flat AS (
    SELECT masked.*, rest, [piece FOR piece IN [rest] || pieces IF NOT regexp_full_match(piece, '[ §;]*')] AS scopes
    FROM masked JOIN peeled USING (request_id) WHERE rest IS NULL OR NOT regexp_matches(rest, '\([^()]*\)')
), listed AS (
    SELECT *, coalesce(scopes[1], '') AS outermost, flatten([
        regexp_extract_all(
            regexp_replace(scope, 'distinct from', '', 'g'),
            '(\bfrom .*?)(?:\b(?:where|group|having|order|limit|union|except|intersect)\b|$)', 1
        ) FOR scope IN scopes IF regexp_matches(scope, '\bselect\b')
    ]) AS from_lists, regexp_extract_all(code, '(\w+) as \(', 1) AS own_names
    FROM flat
), described AS (
    SELECT *, list_distinct([
        name FOR name IN flatten([regexp_extract_all(list, '(?:^from|\bjoin|,) ?([\w.]+)', 1) FOR list IN from_lists])
        IF name NOT IN own_names
    ]) AS tables, TRY_CAST(regexp_extract(outermost, '\blimit ([+-]?\d+)( offset .*|[ ;]*)$', 1) AS DOUBLE) AS row_limit
    FROM listed
), audited AS (
    SELECT *, {_build_reason_sql()} AS reason FROM described
)"""

COMPLETION_CLEANUP = (
    f"WITH {_STATEMENTS_CTE} SELECT request_id, statement, had_fence FROM statements"
)

STATEMENT_AUDIT = f"""{AUDIT_CTES}
SELECT request_id, reason = 'OK' AS is_valid, reason, CASE WHEN reason = 'OK' THEN statement END AS validated_sql
FROM audited
"""

STATEMENT_TABLE_USAGE = f"""{AUDIT_CTES}
SELECT table_name, table_name IN ('dim_tickers', 'dimtime', 'fact_ohlcv') AS is_allowed, count(*) AS statement_count,
       count(*) FILTER (reason <> 'OK') AS refused_count, count(DISTINCT user_id) AS user_count,
       min(asked_at) AS first_asked_at, max(asked_at) AS last_asked_at
FROM (SELECT *, unnest(tables) AS table_name FROM audited WHERE reason NOT IN ('MALFORMED', 'NOT_SELECT'))
GROUP BY table_name
"""

POLICY_CHANGE_IMPACT = f"""{AUDIT_CTES}
SELECT reason AS old_reason, {_build_reason_sql("'dim_tickers', 'dimtime', 'dim_time', 'fact_ohlcv'", 50, False)} AS new_reason,
       count(*) AS request_count, count(DISTINCT user_id) AS user_count
FROM audited
GROUP BY ALL
"""

STATEMENT_SHAPES = rf"""{AUDIT_CTES}, valueless AS (
    SELECT request_id, user_id, regexp_replace(array_to_string([
        CASE WHEN part[1] = '''' THEN '?' WHEN part[:2] = '--' THEN ' ' ELSE part END
        FOR part IN regexp_extract_all(statement, $$'(?:[^']|'')*'|--[^\n]*|[^'-]+|-$$)
    ], ''), '\b\d+(\.\d+)?\b', '?', 'g') AS text
    FROM audited WHERE reason = 'OK'
)
SELECT regexp_replace(trim(regexp_replace(replace(lower(text), ';', ''), '\s+', ' ', 'g')), '\?( *, *\?)+', '?', 'g')
           AS shape,
       count(*) AS request_count, count(DISTINCT user_id) AS user_count, min(request_id) AS first_request_id
FROM valueless
GROUP BY shape
"""

LATEST_PRICE_ANSWERS = rf"""{AUDIT_CTES}, asked AS (
    SELECT request_id, asked_at::DATE AS today, unnest(regexp_extract(statement, replace(
        '(?i)^select (open_price|high_price|low_price|close_price) from fact_ohlcv where symbol = ''([^'']*)'' '
        || 'and date < current_date order by date desc limit 1\s*;?$', ' ', '\s+'
    ), ['field', 'symbol']))
    FROM audited WHERE reason = 'OK'
)
SELECT request_id, a.symbol, lower(field) AS field, date,
       CASE lower(field) WHEN 'open_price' THEN open_price WHEN 'high_price' THEN high_price
                         WHEN 'low_price' THEN low_price ELSE close_price END AS price
FROM (FROM asked WHERE field <> '') a ASOF LEFT JOIN fact_ohlcv f ON f.symbol = a.symbol AND today > date
"""

READ_ONLY_SQL = """
SELECT sector, year(date)::INT AS year, quarter(date)::INT AS quarter, sum(close_price * volume) AS traded_value,
       count(*) AS bar_count, count(DISTINCT symbol) AS symbol_count
FROM fact_ohlcv JOIN dim_tickers USING (symbol)
WHERE year(date) BETWEEN 2020 AND 2026
GROUP BY ALL
ORDER BY traded_value DESC, year, quarter, sector NULLS LAST
LIMIT 50
"""
