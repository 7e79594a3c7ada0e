"""Column expressions for a ticker's `symbol` and `name`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.schemas import TICKER_MAX_LENGTHS


def market() -> Column:
    """Classify a ticker's market. An ETF uses its own name as its market. Matching is case-sensitive."""
    return (
        F.when(F.col("name").contains("ETF"), F.col("name"))
        .when(F.col("symbol").contains("BTC"), "Crypto")
        .otherwise("Equity")
    )


def is_too_long() -> Column:
    """Check whether the symbol, name or market exceeds its maximum length in the ticker dimension."""
    return (
        (F.length("symbol") > TICKER_MAX_LENGTHS["symbol"])
        | (F.length("name") > TICKER_MAX_LENGTHS["name"])
        | (F.length(market()) > TICKER_MAX_LENGTHS["market"])
    )


def normalise_search_term(text: Column | str) -> Column:
    """Trim and lowercase a search term for matching against symbols and names. Returns null if blank."""
    return F.when(F.trim(text) != "", F.lower(F.trim(text)))
