"""Extraction of candidate PII spans. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from barlake.functions.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "birth_date", "address", "name")

EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
BASE_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Additional PII formats, all of which contain a digit.
EXTENDED_PII_PATTERN = re.compile(
    r"""(?<![\w.+-])(?:
        (?P<ssn> \d{3}-\d{2}-\d{4} )
      | (?P<birth_date> \d{4}-\d{2}-\d{2} | \d{1,2}[./]\d{1,2}[./]\d{4} )
      | (?P<phone> \(?\d{3}\)?[ .-]\d{3}[ .-]\d{4} | 0\d(?:[ .-]\d{2}){4} )
      | (?P<iban> [A-Z]{2}\d{2}(?:[ ]?[A-Z\d]{4}){2,7}(?:[ ]?[A-Z\d]{1,3})? )
      | (?P<address> \d{1,5}(?:[ ][A-Z][a-z]++){2,4} )
      | (?P<secret> (?=[\w-]{20})[A-Za-z_-]*+\d[\w-]*+ )
    )(?![\w-])""",
    re.VERBOSE | re.ASCII,
)
# Digits separated only by short gaps or phone punctuation. Patterns are searched within `SEARCH_WINDOW_CHARS` of these.
DIGIT_CLUSTER = re.compile(
    r"[0-9](?:[ ().-]*+[0-9]|[^0-9\n]{0,128}+[0-9])*+[A-Za-z_-]*+"
)
SEARCH_WINDOW_CHARS = 64
CAPITALISED_RUN = re.compile(r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]++(?: [A-ZÀ-Þ][a-zß-ÿ]++)++")


class Candidate(NamedTuple):
    """A span in code points, end exclusive. A base span counts as PII from its pattern and validation alone."""

    kind: str
    start: int
    end: int
    is_base: bool


def candidates(text: str) -> list[Candidate]:
    """Return the base spans (leftmost, non-overlapping per kind) and all other candidates that don't overlap them."""
    spans = {*_find_emails(text), *_find_numbers(text), *_find_names(text)}
    base_mask = bytearray(len(text))
    for span in spans:
        if span.is_base:
            base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(
        span
        for span in spans
        if span.is_base or base_mask.find(1, span.start, span.end) < 0
    )


def extract_digits(value: str) -> str:
    """Strip all non-digit characters from the value."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def is_valid_number(kind: str, value: str) -> bool:
    """Return whether an ip, card or phone pattern match passes validation for its kind."""
    if kind == "ip":
        return all(
            len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
            for padded in value.split(".")
        )
    digits = extract_digits(value)
    return (
        14 <= len(digits) <= 19 and passes_luhn(digits)
        if kind == "card"
        else 10 <= len(digits) <= 15
    )


def _find_emails(text: str) -> Iterator[Candidate]:
    min_start = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield Candidate("email", start, domain.end(), True)
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _find_numbers(text: str) -> Iterator[Candidate]:
    for cluster in DIGIT_CLUSTER.finditer(text):
        for kind, pattern in BASE_NUMBER_PATTERNS.items():
            for match in pattern.finditer(
                text, max(0, cluster.start() - 1), cluster.end()
            ):
                is_base = is_valid_number(kind, match[0])
                if (
                    is_base
                    or kind != "card"
                    or 13 <= len(extract_digits(match[0])) <= 19
                ):
                    yield Candidate(kind, *match.span(), is_base)
        for match in EXTENDED_PII_PATTERN.finditer(
            text,
            max(0, cluster.start() - SEARCH_WINDOW_CHARS),
            cluster.end() + SEARCH_WINDOW_CHARS,
        ):
            if match.start() < cluster.end() and match.end() > cluster.start():
                yield Candidate(match.lastgroup, *match.span(), False)


def _find_names(text: str) -> Iterator[Candidate]:
    for run in CAPITALISED_RUN.finditer(text):
        start = run.start()
        for first, second in pairwise(run[0].split(" ")):
            yield Candidate("name", start, start + len(first) + 1 + len(second), False)
            start += len(first) + 1
