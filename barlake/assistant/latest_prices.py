"""Answer all latest-price requests, the assistant's most common statement, with a single as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.assistant.audit import OK, Policy, audit_log
from barlake.assistant.sql_text import strip_fences
from barlake.functions.dates import to_calendar_date
from barlake.operators.joins import join_bar_as_of
from barlake.schemas import BAR_PRICE_COLUMNS
from barlake.sources.scratch import pin

# The statement that the assistant is prompted to generate for "yesterday", "last" and "latest".
LATEST_PRICE_TEMPLATE = "SELECT {field} FROM fact_ohlcv WHERE symbol = '{symbol}' AND date < CURRENT_DATE ORDER BY date DESC LIMIT 1"

_TEMPLATE_PATTERN = LATEST_PRICE_TEMPLATE.replace(" ", r"\s++").format(
    field=f"({'|'.join(BAR_PRICE_COLUMNS)})", symbol="([^']*+)"
)
_STATEMENT_PATTERN = rf"(?i)\A{_TEMPLATE_PATTERN}\s*+;?\z"


def latest_price_answers(
    requests: DataFrame, bars: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Return the date and price for each approved latest-price statement, as of its request date."""
    price_requests = audit_log(
        requests.filter(strip_fences("completion").rlike(_STATEMENT_PATTERN)), policy
    ).filter(F.col("reason") == OK)
    price_requests = price_requests.select(
        "request_id",
        F.regexp_extract("statement", _STATEMENT_PATTERN, 2).alias("symbol"),
        F.lower(F.regexp_extract("statement", _STATEMENT_PATTERN, 1)).alias("field"),
        F.date_sub(to_calendar_date("asked_at"), 1).alias("day_before"),
    )
    price = F.coalesce(
        *[F.when(F.col("field") == field, F.col(field)) for field in BAR_PRICE_COLUMNS]
    )
    requests_with_bars = join_bar_as_of(
        pin(price_requests),
        bars.select("symbol", "date", *BAR_PRICE_COLUMNS),
        "day_before",
    )
    return requests_with_bars.select(
        "request_id", "symbol", "field", "date", price.alias("price")
    )
