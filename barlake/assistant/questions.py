"""Rule-based text-to-SQL: generate a statement for each logged question, validate it against the policy and run it.

No language model is called. Standard questions, in English or French, are classified by their keywords and by the
tickers, fields, dates and numbers they mention. Unrecognised questions, and those whose statement would ignore any
of these entities, get the status 'not_understood'; they are the ones worth sending to a model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.assistant import forms
from barlake.assistant.audit import OK, Policy, describe_statements
from barlake.assistant.read_only import StarTables
from barlake.functions.dates import to_calendar_date
from barlake.functions.logic import all_of
from barlake.operators.columns import with_columns_evaluated_once
from barlake.operators.joins import join_salted
from barlake.sources.scratch import pin


@dataclass(frozen=True)
class Intent:
    """A question type: the keyword prefixes that identify it, its query template and its default row count."""

    cues: str
    form: forms.QueryTemplate
    count: int = 1

    def fits(self) -> Column:
        """Return whether the question has a keyword, every required parameter and nothing the template would ignore."""
        param_names = self.form.slots
        param_checks = [
            F.isnotnull(name) == (name in param_names)
            for name in ("symbol", "day", "year")
        ]
        supports_count = F.isnull("count") | F.lit("count" in param_names)
        supports_fields = F.forall(
            "named_fields", lambda name: name.isin(*self.form.shows)
        )
        range_matches = (F.isnotnull("day") & _has_keyword(_SINCE_KEYWORDS)) == (
            self.form is forms.RANGE_SINCE
        )
        return all_of(
            [
                *param_checks,
                supports_count,
                supports_fields,
                range_matches,
                _has_keyword(self.cues),
            ]
        )


FIELD_KEYWORDS = {
    "open_price": "open|ouvert",
    "high_price": "high|plus haut",
    "low_price": "low|plus bas",
    "close_price": "clos|clôtur",
    "volume": "volume",
}
_SINCE_KEYWORDS = "since |from |after |depuis |partir "
_PRICE_KEYWORDS = "price|prix |cours "
_RANKING_KEYWORDS = "led |lead|top |biggest|largest|most |rank|classe|premi|plus "

# Order matters: the first matching intent is used.
INTENTS = {
    "history_since": Intent(_SINCE_KEYWORDS, forms.RANGE_SINCE),
    "day_price": Intent(
        "|".join([_PRICE_KEYWORDS, *FIELD_KEYWORDS.values()]), forms.BAR_OF_DAY
    ),
    "year_summary": Intent(
        "summar|histor|move|perform|résum|évolu", forms.MONTHLY_RANGES
    ),
    "recent_history": Intent("histor|recent|récent|évolu", forms.LAST_BARS, count=50),
    "latest_price": Intent(
        f"yesterday|last |latest |hier |derni|{_PRICE_KEYWORDS}", forms.LAST_BARS
    ),
    "ticker_details": Intent(
        "detail|about |kind |sector|market |détail|sait |secteur|marché",
        forms.TICKER_DETAILS,
    ),
    "day_leaders": Intent(_RANKING_KEYWORDS, forms.TOP_TRADED_BY_DAY, count=10),
    "year_leaders": Intent(_RANKING_KEYWORDS, forms.TOP_TRADED_BY_YEAR, count=10),
    "month_ends": Intent("calend|days |dates |jours ", forms.MONTH_ENDS),
}

_WORD = r"[\p{L}\p{M}\p{N}_^]++(?:[-.=][\p{L}\p{M}\p{N}_]++)*+"


def answer_questions(
    requests: DataFrame, star: StarTables, policy: Policy = Policy()
) -> DataFrame:
    """Return one row per request and mentioned ticker, with the statement, its `status` and its rows as a JSON array.

    Results are as of the request date. `status` is 'answered', 'not_understood' or the policy's rejection reason.
    """
    dated_requests = requests.select(
        "request_id", "question", to_calendar_date("asked_at").alias("today")
    ).distinct()
    questions = requests.groupBy("question").agg(
        F.min("request_id").alias("question_id")
    )
    statements = pin(generate_statements(questions, star["dim_tickers"]))
    audited = describe_statements(statements).select(
        *statements.columns, policy.reason().alias("reason")
    )
    # Only statements that use CURRENT_DATE depend on the request date, so the rest share a key across dates.
    result_key = F.concat_ws(
        " @",
        "statement",
        F.when(F.col("statement").contains("CURRENT_DATE"), F.col("today")),
    )
    dated_requests = pin(
        join_salted(dated_requests, audited, ["question"], "left").withColumn(
            "key", result_key
        )
    )

    is_approved = F.col("reason") == OK
    return join_salted(
        dated_requests,
        _execute_batch(dated_requests.filter(is_approved), star),
        ["key"],
        "left",
    ).select(
        "request_id",
        "intent",
        "symbol",
        "statement",
        F.when(is_approved, "answered")
        .otherwise(F.coalesce("reason", F.lit("not_understood")))
        .alias("status"),
        F.when(is_approved, F.coalesce("row_count", F.lit(0))).alias("row_count"),
        F.when(is_approved, F.coalesce("rows", F.lit("[]"))).alias("rows"),
    )


def generate_statements(questions: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the `intent`, template parameters and `statement` for each distinct question that is recognised."""

    def extract_numbers(pattern: str) -> Column:
        return F.regexp_extract_all("wording", F.lit(f" ({pattern})(?= )"))

    def select_by_intent(get_value: Callable[[Intent], Column | int]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("intent") == name, get_value(intent))
                for name, intent in INTENTS.items()
            ]
        )

    # Remove ticker mentions from the text, since a name such as "Top 500 Fund" contains keywords and numbers.
    with_mentions = questions.join(
        _match_ticker_mentions(questions, tickers), "question_id", "left"
    )
    ticker_positions = F.coalesce("places", F.array())
    non_ticker_words = F.filter(
        _words("question"),
        lambda _, position: ~F.array_contains(ticker_positions, position),
    )
    with_mentions = with_columns_evaluated_once(
        with_mentions,
        wording=F.concat(
            F.lit(" "), F.lower(F.array_join(non_ticker_words, " ")), F.lit(" ")
        ),
    )

    # Use the last year-like number as the year, and the first remaining integer as the count.
    year = F.try_element_at(extract_numbers(r"(?:19|20)\d\d"), F.lit(-1))
    fields = [
        F.when(_has_keyword(keywords), name)
        for name, keywords in FIELD_KEYWORDS.items()
    ]
    with_params = with_columns_evaluated_once(
        with_mentions.withColumn("symbol", F.explode_outer("symbols")),
        day=F.get(extract_numbers(r"\d{4}-\d\d-\d\d"), 0).try_cast("date"),
        year=year.cast("int"),
        count=F.get(
            F.array_except(extract_numbers(r"\d++"), F.array(year)), 0
        ).try_cast("bigint"),
        named_fields=F.array_compact(F.array(*fields)),
        n_numbers=F.size(extract_numbers(r"\d[\d.-]*+")),
    )
    n_parsed = sum(F.isnotnull(name).cast("int") for name in ("day", "year", "count"))
    defaults = {
        "count": F.coalesce("count", select_by_intent(lambda intent: intent.count)),
        "fields": F.when(
            F.size("named_fields") > 0, F.array_join("named_fields", ", ")
        ).otherwise("close_price"),
    }
    statement = select_by_intent(lambda intent: intent.form.statement())
    return (
        with_columns_evaluated_once(
            with_params,
            intent=F.coalesce(
                *[F.when(intent.fits(), name) for name, intent in INTENTS.items()]
            ),
        )
        .filter(F.isnotnull("intent") & (n_parsed == F.col("n_numbers")))
        .withColumns(defaults)
        .select(
            "question", "intent", *forms.TEMPLATE_PARAMS, statement.alias("statement")
        )
    )


def _has_keyword(keywords: str) -> Column:
    return F.col("wording").rlike(f" (?:{keywords})")


def _words(text_column: str) -> Column:
    return F.regexp_extract_all(text_column, F.lit(_WORD), 0)


def _match_ticker_mentions(questions: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the `symbols` mentioned in each question and the word positions (`places`) of those mentions.

    Every word n-gram in a question is looked up with an equi-join, and matches contained in a longer one are dropped.
    Names match case-insensitively. Symbols are case-sensitive, since otherwise "on" and "it" would match tickers.
    """
    terms = tickers.selectExpr(
        "symbol", "stack(2, symbol, true, name, false) AS (text, is_exact)"
    ).select("symbol", "is_exact", F.array_join(_words("text"), " ").alias("spelling"))
    (max_term_words,) = terms.agg(F.max(F.size(F.split("spelling", " ")))).first()
    ngram_lengths = F.sequence(
        F.lit(1), F.least(F.lit(max_term_words or 1), F.size("words") - F.col("start"))
    )
    ngrams = (
        questions.withColumn("words", _words("question"))
        .select("question_id", "words", F.posexplode("words").alias("start", "word"))
        .withColumn("length", F.explode(ngram_lengths))
        .withColumn(
            "run",
            F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " "),
        )
        .selectExpr(
            "question_id",
            "start",
            "start + length - 1 AS last",
            "run",
            "lower(run) AS term",
        )
    )
    matches = (
        join_salted(
            ngrams,
            terms.withColumn("term", F.lower("spelling")),
            ["term"],
            spread_by=["question_id"],
        )
        .filter(~F.col("is_exact") | (F.col("run") == F.col("spelling")))
        .groupBy("question_id")
        .agg(F.collect_set(F.struct("start", "last", "symbol")).alias("matches"))
    )

    def is_strict_subspan(span: Column, other: Column) -> Column:
        is_shorter = span["last"] - span["start"] < other["last"] - other["start"]
        return (
            is_shorter
            & (span["start"] >= other["start"])
            & (span["last"] <= other["last"])
        )

    longest_matches = F.filter(
        "matches",
        lambda span: ~F.exists("matches", lambda other: is_strict_subspan(span, other)),
    )
    positions = F.flatten(
        F.transform("widest", lambda match: F.sequence(match["start"], match["last"]))
    )
    return matches.withColumn("widest", longest_matches).select(
        "question_id",
        F.array_distinct("widest.symbol").alias("symbols"),
        positions.alias("places"),
    )


def _execute_batch(approved_requests: DataFrame, star: StarTables) -> DataFrame:
    """Return `row_count` and `rows` for each distinct `key` with results. Each LIMIT bounds the collected list."""
    statements = pin(
        approved_requests.select(
            "key", "intent", "today", *forms.TEMPLATE_PARAMS
        ).dropDuplicates(["key"])
    )

    def execute_template(template: forms.QueryTemplate) -> DataFrame:
        intents = [name for name, intent in INTENTS.items() if intent.form is template]
        return template.answer(statements.filter(F.col("intent").isin(intents)), star)

    distinct_templates = dict.fromkeys(intent.form for intent in INTENTS.values())
    sorted_rows = F.sort_array(F.collect_list(F.struct("position", "row")))["row"]
    rows_json = F.concat(F.lit("["), F.array_join(sorted_rows, ","), F.lit("]"))
    results = reduce(DataFrame.union, map(execute_template, distinct_templates))
    return results.groupBy("key").agg(
        F.count("*").alias("row_count"), rows_json.alias("rows")
    )
