"""Column expressions for user feedback ratings and multilingual free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTERS = r"\p{L}\p{M}\p{N}"

# Scripts that are written without spaces; each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"

_WORD = rf"[{_UNSPACED_SCRIPTS}]|[{_LETTERS}&&[^{_UNSPACED_SCRIPTS}]]++|\p{{So}}"

_CLAUSE_DELIMITERS = r".,;:!?()\r\n。、，；：！？"
_CLAUSE = rf"[{_LETTERS}\p{{So}}](?: *+[^ {_CLAUSE_DELIMITERS}]++)*+"


def rating_label() -> Column:
    """Map ratings 1-2 to 'negative', 4-5 to 'positive', and anything else to null."""
    return F.when(F.col("rating").isin(1, 2), "negative").when(
        F.col("rating").isin(4, 5), "positive"
    )


def words(text_col: str) -> Column:
    """Tokenise text into lowercase words and emoji, preserving order."""
    return F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), 0)


def phrases(text_col: str) -> Column:
    """Split text on punctuation into distinct lowercase clauses."""
    normalised_text = F.regexp_replace(F.lower(text_col), r"[ \t]++", " ")
    return F.array_distinct(F.regexp_extract_all(normalised_text, F.lit(_CLAUSE), 0))
