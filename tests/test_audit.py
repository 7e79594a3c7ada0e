"""Tests for each rule of the read-only SQL policy. All completions and statements are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from barlake.assistant.audit import Policy, audit_log, clean_completions
from barlake.assistant.usage import summarise_statement_shapes, summarise_table_usage
from barlake.schemas import AGENT_REQUESTS_SCHEMA
from tests.builders import make_df, make_request

VERDICTS = {
    "OK": [
        "SELECT close_price FROM fact_ohlcv WHERE symbol = 'A' AND date < CURRENT_DATE ORDER BY date DESC LIMIT 1",
        "select * from DIM_TICKERS; -- all of them",
        "SELECT close_price * volume, 2. * volume, (1) * 2, count(*), COUNT( f.* ) FROM fact_ohlcv f LIMIT +500",
        'SELECT "a (b", "it\'s; from x" FROM "Fact_OHLCV" LIMIT 5 OFFSET (1 + 2)',
        "SELECT EXTRACT(YEAR FROM date), substring('a' FROM 1 FOR 2), trim(both 'x' from 'y') FROM dimtime",
        "SELECT name FROM dim_tickers WHERE sector IS NOT DISTINCT FROM market ORDER BY name, symbol",
        "SELECT name FROM dim_tickers WHERE name = 'from secret; (it''s' OR name = 'back\\'",
        "-- isn't from secret (\nSELECT 1",
        "((SELECT date FROM fact_ohlcv LIMIT 5));",
        'WITH RECURSIVE a (x) AS NOT MATERIALIZED (SELECT 1), "B b" AS ((SELECT x FROM a)) SELECT x FROM "B b", a',
        "WITH a AS (SELECT 1) (SELECT 2 FROM a)",
        "SELECT t.name FROM (dim_tickers t JOIN dimtime d ON d.date = t.last_date), LATERAL (SELECT 1) x (a, b)",
        "SELECT a FROM (VALUES (1), (2)) v (a) JOIN dimtime ON day = ANY (ARRAY[a, year])",
        "SELECT t.limit, fromage FROM dim_tickers t WHERE symbol IN (SELECT symbol FROM dim_tickers LIMIT 0)",
    ],
    "MALFORMED": [
        None,
        "",
        "```sql\n```",
        "SELECT (1",
        "SELECT 1) + (2",
        "SELECT 'a''",
        'SELECT "a',
        "DELETE FROM t WHERE (",
    ],
    "NOT_SELECT": [
        "DELETE FROM fact_ohlcv",
        "-- SELECT 1",
        "Here it is:\n```sql\nSELECT 1\n```",
        "SELECTED rows follow",
        "SELECT 1; SELECT 2",
        "EXPLAIN SELECT 1",
        "WITH a AS (SELECT 1)",
        "WITH a AS (SELECT 1) INSERT INTO t (x) SELECT * FROM a",
    ],
    "TABLE_NOT_ALLOWED": [
        "SELECT date FROM dim_time",
        'SELECT name FROM "public" . dim_tickers',
        "SELECT name FROM dim_tickers, secret",
        "SELECT 1 FROM dim_tickers a JOIN dimtime b ON coalesce(a.last_date, b.date) = b.date, secret",
        "SELECT 1 FROM (SELECT 1) s, (secret)",
        "SELECT EXTRACT(YEAR FROM (SELECT max(day) FROM secret))",
        "SELECT name FROM dim_tickers WHERE symbol IN (TABLE secret)",
        "WITH a AS (SELECT s FROM/**/secret) SELECT s FROM a",
        "SELECT name FROM dim_tickers UNION SELECT s FROM secret",
        'SELECT 1 AS "with secret as (select" FROM secret',
        "SELECT 1 FROM secret WINDOW w AS (ORDER BY 1), secret AS (ORDER BY 1)",
        "SELECT id FROM range(5)",
    ],
    "DANGEROUS_PATTERN": [
        "SELECT name FROM dim_tickers union SELECT market FROM dim_tickers",
        "SELECT name /* it's from secret */ FROM dim_tickers",
        "SELECT open_price - close_price AS price_drop FROM fact_ohlcv",
        "SELECT 'Walter'",
        "SELECT 1;-- rest",
    ],
    "LIMIT_NOT_POSITIVE": [
        "SELECT date FROM dimtime LIMIT 0",
        "SELECT * FROM fact_ohlcv LIMIT -1 OFFSET 2;",
    ],
    "LIMIT_TOO_LARGE": [
        "(SELECT date FROM dimtime LIMIT 501)",
        "SELECT date FROM fact_ohlcv LIMIT " + "9" * 400,
    ],
    "LIMIT_REQUIRED": [
        "SELECT * FROM fact_ohlcv",
        "SELECT date FROM fact_ohlcv LIMIT ALL",
        "SELECT date FROM fact_ohlcv LIMIT 100 + 900",
        "SELECT date FROM fact_ohlcv LIMIT 1.5",
        "SELECT date FROM fact_ohlcv -- LIMIT 5",
        "SELECT date FROM (SELECT date FROM fact_ohlcv LIMIT 5)",
        "SELECT date FROM (SELECT date FROM fact_ohlcv LIMIT 5 OFFSET 1) t WHERE (true)",
        "(SELECT date FROM fact_ohlcv) EXCEPT (SELECT date FROM dimtime LIMIT 5)",
    ],
    "STAR_ON_FACT": [
        "SELECT*FROM fact_ohlcv LIMIT 5",
        'SELECT 1, "f" . * FROM fact_ohlcv f LIMIT 5',
        "SELECT DISTINCT ON (symbol) * FROM fact_ohlcv LIMIT 5",
        "SELECT date FROM fact_ohlcv WHERE EXISTS (SELECT * FROM dimtime) LIMIT 5",
    ],
}


def make_request_log(spark, completions):
    return make_df(
        spark,
        AGENT_REQUESTS_SCHEMA,
        [make_request(i, completion) for i, completion in enumerate(completions)],
    )


def reasons(spark, completions, policy: Policy = Policy()) -> list[str]:
    audit_df = audit_log(make_request_log(spark, completions), policy).select(
        "request_id", "reason"
    )
    return [row.reason for row in sorted(audit_df.collect())]


@pytest.mark.parametrize("reason", VERDICTS)
def test_reports_first_violated_rule(spark, reason):
    assert dict(
        zip(VERDICTS[reason], reasons(spark, VERDICTS[reason]))
    ) == dict.fromkeys(VERDICTS[reason], reason)


def test_policy_is_configurable(spark):
    policy = Policy(
        ("Secret", "fact_ohlcv"),
        max_limit=9,
        require_limit_on_fact=False,
        dangerous_patterns=(),
    )
    expected = {
        "SELECT price_drop FROM secret, fact_ohlcv": "OK",
        "SELECT 1 FROM dimtime": "TABLE_NOT_ALLOWED",
        "SELECT 1 LIMIT 10": "LIMIT_TOO_LARGE",
        "SELECT * FROM fact_ohlcv": "STAR_ON_FACT",
    }
    assert reasons(spark, expected, policy) == list(expected.values())


def test_long_and_deeply_nested_statements_are_fully_parsed(spark):
    expected = {
        "SELECT '" + "it''s " * 100_000 + "' FROM secret": "TABLE_NOT_ALLOWED",
        "SELECT 1 FROM dimtime WHERE day IN ("
        + "'a', 1, " * 30_000
        + "2) LIMIT 0": "LIMIT_NOT_POSITIVE",
        "SELECT "
        + "(" * 5000
        + "SELECT 1 FROM secret"
        + ")" * 5000: "TABLE_NOT_ALLOWED",
        "SELECT"
        + " " * 200_000
        + "a"
        + ".a" * 50_000
        + ", "
        + "$a" * 50_000
        + " * 2": "OK",
        "SELECT 1 " + "/* " * 50_000: "DANGEROUS_PATTERN",
        "\0\ud7ff'" * 1001: "MALFORMED",
    }
    assert reasons(spark, expected) == list(expected.values())


def test_each_fuzzed_statement_gets_one_audit_result(spark):
    tokens = [
        *"'\"()[],;*.\\\n😀",
        "```",
        "--",
        "/*",
        "$1",
        "1",
        "a",
        "select ",
        "from ",
        "with ",
        "as ",
        "limit ",
    ]
    rng = Random(0)
    completions = [
        "SELECT " + "".join(rng.choices(tokens, k=rng.randrange(12)))
        for _ in range(3000)
    ]
    actual = reasons(spark, completions)
    assert len(actual) == len(completions) and set(actual) <= set(VERDICTS)


def test_strips_code_fences_only_at_line_boundaries(spark):
    expected = {
        "```sql\nSELECT 1\n```": ("SELECT 1", True),
        " ```SQL\r\nSELECT 1```\x0b": ("SELECT 1", True),
        "Voici:\n```sql\n\nSELECT 1\n```": ("Voici:\nSELECT 1", True),
        "```postgresql\nSELECT 1\n```": ("postgresql\nSELECT 1", True),
        "SELECT 1````": ("SELECT 1`", True),
        "a ``` b```\r\nc\r```d ```e": ("a ``` b```\r\nc\r```d ```e", False),
        "\xa0SELECT 1\n": ("\xa0SELECT 1", False),
        None: (None, False),
    }
    cleaned_df = clean_completions(make_request_log(spark, expected)).orderBy(
        "request_id"
    )
    assert cleaned_df.select("statement", "had_fence").collect() == list(
        expected.values()
    )


def test_statement_shapes_normalise_literals_case_and_whitespace(spark):
    completions = [
        "SELECT É1, x_2, 3a FROM dimtime WHERE day IN (1.5,'a''--') -- it's\nLIMIT 5;",
        "select É1, X_2,\t3A from DIMTIME where day in (22) limit 7",
    ]
    shapes = summarise_statement_shapes(make_request_log(spark, completions)).collect()
    assert shapes == [
        ("select É?, x_2, 3a from dimtime where day in (?) limit ?", 2, 1, 0)
    ]


def test_cte_shadows_table_only_after_its_definition_and_within_its_scope(spark):
    expected = {
        "WITH fact_ohlcv AS (SELECT * FROM fact_ohlcv) SELECT * FROM fact_ohlcv": "LIMIT_REQUIRED",
        "SELECT * FROM fact_ohlcv WHERE 1 = (WITH fact_ohlcv AS (SELECT 1 AS x) SELECT x FROM fact_ohlcv)": (
            "LIMIT_REQUIRED"
        ),
        "WITH fact_ohlcv (d) AS (SELECT date FROM fact_ohlcv) SELECT * FROM fact_ohlcv LIMIT 5": "STAR_ON_FACT",
        "SELECT (WITH secret AS (SELECT 1) SELECT 1 FROM secret) FROM secret": "TABLE_NOT_ALLOWED",
        "WITH a AS (SELECT 1 FROM later), later AS (SELECT 1) SELECT 1 FROM a": "TABLE_NOT_ALLOWED",
        "SELECT name FROM 2024_secret": "TABLE_NOT_ALLOWED",
        "WITH fact_ohlcv AS (SELECT 1) SELECT * FROM fact_ohlcv": "OK",
        "WITH RECURSIVE a AS (SELECT 1), b AS (SELECT 1 FROM a, b) SELECT 1 FROM b": "OK",
        "WITH c AS (SELECT date FROM dimtime) (SELECT date FROM c LIMIT 5000)": "LIMIT_TOO_LARGE",
        "WITH c AS (SELECT date FROM fact_ohlcv) (SELECT date FROM c LIMIT 5)": "OK",
        "WITH c AS (SELECT date FROM fact_ohlcv LIMIT 5) (SELECT date FROM c)": "LIMIT_REQUIRED",
        "SELECT date FROM fact_ohlcv, (WITH c AS (SELECT 1) (SELECT 1 FROM c LIMIT 5))": "LIMIT_REQUIRED",
    }
    assert reasons(spark, expected) == list(expected.values())
    usage_df = summarise_table_usage(
        make_request_log(spark, list(expected)[:2])
    ).select("table_name", "statement_count")
    assert usage_df.collect() == [("fact_ohlcv", 2)]
