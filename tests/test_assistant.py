"""Tests for validated SQL execution and question answering. All statements and questions are synthetic."""

from __future__ import annotations

import json

import pytest

from barlake.assistant.questions import INTENTS, answer_questions
from barlake.assistant.read_only import StatementFailed, StatementRefused, run_statement
from barlake.schemas import AGENT_REQUESTS_SCHEMA, TICKERS_SCHEMA
from barlake.sources.warehouse import Warehouse
from tests.builders import (
    at,
    bar,
    make_bars_df,
    make_daily_bars,
    day,
    make_df,
    make_request,
    ticker,
)
from tests.compare import assert_same_rows
from tests.faults import list_data_files

TODAY = day("2025-03-01")

QUESTIONS = {
    "Prix CHIP hier ?": [("latest_price", "CHIP")],
    "Dernier cours d'élan 2000 ?": [("latest_price", "EL"), ("latest_price", "EL'B")],
    "latest figure on NEW": [("latest_price", "NEW")],
    "How has Top 3 Chips moved since 2024-12-25?": [("history_since", "CHIP")],
    "Closes of EL from 2025-01-02 on": [("history_since", "EL")],
    "Some history of CHIP 📈": [("recent_history", "CHIP")],
    "Résume l'évolution de CHIP en 2025.": [("year_summary", "CHIP")],
    "details on ON": [("ticker_details", "ON")],
    "Which listings led on 2025-01-02?": [("day_leaders", None)],
    "Classe les 2 premières valeurs de 2025": [("year_leaders", None)],
    "calendar check, 2024": [("month_ends", None)],
    "latest price of CHIP and Onward": [
        ("latest_price", "CHIP"),
        ("latest_price", "ON"),
    ],
    "What was the opening price of CHIP yesterday?": [("latest_price", "CHIP")],
    "high and volume of CHIP on 2025-01-04": [("day_price", "CHIP")],
    "top 200 of 2024": [("year_leaders", None)],
}
UNANSWERED = {
    "latest price of DROP": "DANGEROUS_PATTERN",
    "latest price of NOBODY": "not_understood",
    "Tidy up CHIP": "not_understood",
    "Which listings led on 2025-02-30?": "not_understood",
    "top 1000 of 2025": "LIMIT_TOO_LARGE",
    "biggest volume of 2025": "not_understood",
    "opening prices of CHIP since 2025-01-02": "not_understood",
    "price of CHIP from 2025-01-02 to 2025-01-09": "not_understood",
    "price of CHIP in 2024": "not_understood",
    "Was CHIP among the top 5 of 2025?": "not_understood",
    "": "not_understood",
    None: "not_understood",
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("star"))
    warehouse.set_up()
    names = {
        "CHIP": "Top 3 Chips",
        "EL": "Élan 2000",
        "EL'B": "Élan 2000",
        "ON": "Onward",
        "NEW": "Nu",
        "DROP": "Dew",
    }
    bars = (
        make_daily_bars("CHIP", range(1, 221))
        + make_daily_bars("EL", [7, 8, 9])
        + make_daily_bars("EL'B", [7, 8, 9])
    )
    bars += [bar(f"S{i}", "2024-06-03") for i in range(210)]
    tickers = [ticker(symbol, name=name) for symbol, name in names.items()]
    warehouse.import_tables(
        make_df(spark, TICKERS_SCHEMA, tickers), make_bars_df(spark, bars)
    )
    return warehouse


@pytest.fixture(scope="module")
def answers(spark, stored):
    questions = [*QUESTIONS, *UNANSWERED]
    requests = [
        make_request(i, question=question, asked_at=at(f"{TODAY} 23:59"))
        for i, question in enumerate(questions)
    ]
    answer_rows = answer_questions(
        make_df(spark, AGENT_REQUESTS_SCHEMA, requests * 2), stored.star()
    ).collect()
    return [(questions[row.request_id], row) for row in answer_rows]


def run(warehouse: Warehouse, statement: str | None) -> list:
    return run_statement(
        warehouse.spark, warehouse.star(), statement, today=TODAY
    ).collect()


def test_fenced_statement_returns_ordered_rows_without_side_effects(spark, stored):
    files_before = list_data_files(stored.root)
    tables_before = spark.catalog.listTables()
    statement = "```sql\nWITH c AS (SELECT date, close_price FROM fact_ohlcv WHERE symbol = 'CHIP') -- it's daily\n"
    statement += "SELECT close_price FROM c WHERE date < CURRENT_DATE ORDER BY date DESC LIMIT 3;\n```"
    assert run(stored, statement) == [(59,), (58,), (57,)]
    assert (list_data_files(stored.root), spark.catalog.listTables()) == (
        files_before,
        tables_before,
    )


def test_quoting_follows_ansi_sql(stored):
    statement = r"""SELECT "symbol", symbol, 'a\', '{"x"}; current_date' FROM "dim_tickers" WHERE symbol = 'EL''B'"""
    assert run(stored, statement) == [("EL'B", "EL'B", "a\\", '{"x"}; current_date')]


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (None, "MALFORMED"),
        ("SELECT 1; CACHE TABLE dimtime", "NOT_SELECT"),
        ("SELECT date FROM fact_ohlcv", "LIMIT_REQUIRED"),
        (
            "WITH fact_ohlcv AS (SELECT * FROM fact_ohlcv) SELECT * FROM fact_ohlcv",
            "LIMIT_REQUIRED",
        ),
        (
            "SELECT * FROM fact_ohlcv WHERE 1 = (WITH fact_ohlcv AS (SELECT 1) SELECT 1)",
            "LIMIT_REQUIRED",
        ),
        ("SELECT * FROM text.`/no/such/file`", "TABLE_NOT_ALLOWED"),
        ("SELECT * FROM IDENTIFIER('secret')", "TABLE_NOT_ALLOWED"),
        ("WITH text AS (SELECT 1) SELECT * FROM text.`/no/such/file`", "OUTSIDE_CODE"),
        ("SELECT reflect('java.lang.Math', 'random')", "OUTSIDE_CODE"),
        ("SELECT \"Java_Method\" ('java.lang.Math', 'random')", "OUTSIDE_CODE"),
        ("SELECT TRANSFORM (name) USING 'cat' AS x FROM dim_tickers", "OUTSIDE_CODE"),
        ("SELECT '${spark.app.name}'", "OUTSIDE_CODE"),
    ],
)
def test_rejected_statement_reports_reason(stored, text, reason):
    with pytest.raises(StatementRefused) as exc_info:
        run(stored, text)
    assert exc_info.value.reason == reason


def test_rejects_udf_calls(spark, stored):
    spark.udf.register("shout", str.upper)
    with pytest.raises(StatementRefused, match="OUTSIDE_CODE"):
        run(stored, "SELECT shout(name) FROM dim_tickers")
    spark.sql("DROP TEMPORARY FUNCTION shout")


@pytest.mark.parametrize(
    "text",
    [
        "WITH secret AS (SELECT id FROM secret) SELECT id FROM secret",
        "WITH secret AS (SELECT id FROM secret) SELECT (SELECT max(id) FROM secret)",
        "SELECT id FROM dimtime window, default.secret",
        "SELECT (FROM secret_view SELECT max(id))",
        'SELECT (FROM parquet."{path}" SELECT max(symbol))',
    ],
)
def test_rejects_disallowed_tables_hidden_by_ctes_or_spark_syntax(spark, stored, text):
    spark.range(1).write.saveAsTable("secret", mode="ignore")
    spark.range(1).createOrReplaceTempView("secret_view")
    with pytest.raises(StatementRefused, match="TABLE_NOT_ALLOWED"):
        run(stored, text.format(path=stored.tickers.path))


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("SELECT colour FROM dim_tickers", "UNRESOLVED_COLUMN"),
        ("SELECT day FROM dimtime ORDER BY", "PARSE_SYNTAX_ERROR"),
        ("SELECT CAST(name AS INT) FROM dim_tickers", "CAST_INVALID_INPUT"),
    ],
)
def test_execution_errors_are_raised_eagerly(stored, text, error):
    with pytest.raises(StatementFailed, match=error):
        run_statement(stored.spark, stored.star(), text)


def test_questions_resolve_to_intents_and_tickers(answers):
    actual = [
        (question, row.intent, row.symbol)
        for question, row in answers
        if row.status == "answered"
    ]
    assert_same_rows(
        actual,
        [
            (question, *match)
            for question, matches in QUESTIONS.items()
            for match in matches
        ],
    )
    assert {intent for _, intent, _ in actual} == set(INTENTS)


def test_unanswered_questions_have_status_and_no_rows(answers):
    actual = [
        (question, row.status, row.rows)
        for question, row in answers
        if row.status != "answered"
    ]
    assert_same_rows(
        actual, [(question, status, None) for question, status in UNANSWERED.items()]
    )


def test_answers_include_all_requested_rows_and_columns(answers):
    rows_by_question = {
        question: json.loads(row.rows)
        for question, row in answers
        if row.status == "answered"
    }
    (summary,) = rows_by_question["How has Top 3 Chips moved since 2024-12-25?"]
    assert (summary["bar_count"], summary["first_close"], summary["last_close"]) == (
        220,
        1,
        220,
    )
    assert len(rows_by_question["top 200 of 2024"]) == 200
    assert rows_by_question["What was the opening price of CHIP yesterday?"] == [
        {"date": "2025-02-28", "open_price": 59}
    ]
    assert rows_by_question["high and volume of CHIP on 2025-01-04"] == [
        {"date": "2025-01-04", "high_price": 4, "volume": 1000}
    ]


def test_batch_answers_match_individual_statement_results(
    spark, stored, answers, settings
):
    settings({"spark.sql.jsonGenerator.ignoreNullFields": "false"})
    for _, answer in answers:
        if answer.status == "answered":
            rows = (
                run_statement(spark, stored.star(), answer.statement, today=TODAY)
                .toJSON()
                .collect()
            )
            assert json.loads(answer.rows) == [
                json.loads(row) for row in rows
            ], answer.statement
            assert answer.row_count == len(rows)
