"""Column expressions that clean SQL text by stripping code fences and masking literals and comments.

The input is arbitrary language model output, so the patterns use possessive quantifiers (`*+`, `++`) to avoid
stack overflows regardless of input length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

LITERAL = r"'(?:[^']++|'')*+'"
QUOTED_NAME = r'"(?:[^"]++|"")*+"'
LINE_COMMENT = r"--[^\n]*+"
COMMENT = rf"{LINE_COMMENT}|/\*(?:[^*]++|\*(?!/))*+(?:\*/)?"

# Lets the regex engine skip most characters without trying each of the patterns above.
_QUOTE_OR_COMMENT_LOOKAHEAD = r"""(?=['"/-])"""

# Three backticks at the start of a line (with any language tag and trailing whitespace) or at the end of a line.
_FENCE = r"(?md)```(?:(?<=^```)(?i:sql)?\s*+|$)"

# An integer or decimal literal that isn't part of an identifier.
_NUMBER = r"\d(?<!\w\d)\d*+(?:\.\d++)?(?!\w)"


def strip_fences(completion: str) -> Column:
    """Remove Markdown code fences and surrounding whitespace from a completion. Any prose is preserved."""
    return _strip_whitespace(
        F.regexp_replace(_strip_whitespace(completion), _FENCE, "")
    )


def has_fence(completion: str) -> Column:
    """Return whether `strip_fences` would remove a code fence, or false for null input."""
    return _strip_whitespace(completion).rlike(_FENCE).eqNullSafe(True)


def has_closed_quotes(statement: str) -> Column:
    """Return whether every quote outside comments is closed."""
    return F.col(statement).rlike(
        rf"""\A(?:[^'"/-]++|{LITERAL}|{QUOTED_NAME}|{COMMENT}|[/-])*+\z"""
    )


def mask_statement(statement: str) -> Column:
    """Lowercase the statement, blank out comments and reduce each string literal to one quote character."""
    pattern = (
        rf"{_QUOTE_OR_COMMENT_LOOKAHEAD}(?:(?=(')){LITERAL}|({QUOTED_NAME})|{COMMENT})"
    )
    return F.lower(F.regexp_replace(statement, pattern, "$1$2 "))


def normalise_statement(statement: str) -> Column:
    """Replace each literal or list of literals with ?, strip line comments, and normalise case and whitespace."""
    text = F.regexp_replace(
        statement, rf"{_QUOTE_OR_COMMENT_LOOKAHEAD}(?:({LITERAL})|{LINE_COMMENT})", "$1"
    )
    text = F.regexp_replace(F.regexp_replace(text, LITERAL, "?"), _NUMBER, "?")
    text = F.translate(text, string.ascii_uppercase + ";", string.ascii_lowercase)
    return F.regexp_replace(
        F.trim(F.regexp_replace(text, r"\s++", " ")), r"\?(?: ?, ?\?)++", "?"
    )


def _strip_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(string.whitespace))
