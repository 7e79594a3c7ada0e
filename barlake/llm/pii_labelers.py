"""Weak labelers for candidate spans. Each votes 1 (PII), -1 (not PII) or 0 (abstain), and may be wrong."""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.pii_candidates import (
    Candidate,
    extract_digits,
    is_valid_number,
    passes_luhn,
)

register_pickle_by_value(__name__)

N_FEATURES = 1 << 14
CONTEXT_CHARACTERS, CONTEXT_WORDS = 48, 4

# Common English, French, German and Spanish given and family names.
GIVEN_NAMES = frozenset("""
    alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elizabeth emily emma
    françois hans isabel james jane javier jean jennifer jessica john joseph josé juan julia karen klaus laura linda
    lucía luis manuel maria marie mary maría michael michel nathalie nicolas patricia paul peter philippe pierre richard
    robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""".split())
FAMILY_NAMES = frozenset("""
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález hoffmann
    jackson johnson jones lefebvre leroy lópez martin martínez meyer miller moore moreau müller pérez rodríguez schmidt
    schneider smith sánchez taylor thompson wagner weber williams wilson
""".split())
# Words indicating that a capitalised phrase is a street, or a place, organisation or document.
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)
NON_PERSON_WORDS = STREET_WORDS | frozenset("""
    bank city college commons company county foundation general inc institute lake licence license ltd new north public
    river saint san school software south states united university version
""".split())
# Known prefixes by kind: card issuers, calling codes, country codes and access keys.
KNOWN_PREFIXES = {
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "phone": ("+1", "+33", "+34", "+44", "+49"),
    "iban": ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IE", "IT", "NL", "PT"),
    "secret": ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-"),
}
# Substrings of placeholder values used in documentation.
PLACEHOLDERS = (
    "example",
    "xxxx",
    "your",
    "0000 0000",
    "127.0.0.1",
    "0.0.0.0",
    "123-45-6789",
    "123-456-7890",
)
# Keywords that precede each kind of PII, and keywords that precede non-PII identifiers.
CONTEXT_KEYWORDS = {
    "email": frozenset("contact correo courriel email mail write".split()),
    "ip": frozenset("address client host ip login".split()),
    "card": frozenset(
        "amex card carte credit debit karte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
    ),
    "ssn": frozenset("security social ssn".split()),
    "iban": frozenset("account compte cuenta iban konto transfer".split()),
    "secret": frozenset("apikey bearer key passwd password secret token".split()),
    "birth_date": frozenset(
        "birth birthday born dob geboren nacida nacido né née".split()
    ),
    "address": frozenset("address deliver home lives resides ship".split()),
    "name": frozenset(
        "dear dr frau herr madame mme monsieur mr mrs ms name señor señora signed".split()
    ),
}
NON_PII_KEYWORDS = frozenset(
    "build checksum commit digest invoice isbn order part serial sha sku version".split()
)


class Mention(NamedTuple):
    """Labeler input: a candidate's text, and the lower-cased words before and after it."""

    kind: str
    value: str
    before: list[str]
    after: list[str]


def build_mention(text: str, span: Candidate) -> Mention:
    """Build a mention from a candidate span and its surrounding words."""
    before = _words(text[max(0, span.start - CONTEXT_CHARACTERS) : span.start])
    after = _words(text[span.end : span.end + CONTEXT_CHARACTERS])
    return Mention(
        span.kind,
        text[span.start : span.end],
        before[-CONTEXT_WORDS:],
        after[:CONTEXT_WORDS],
    )


def check_digits(mention: Mention) -> int:
    """Pattern: validate the check digits of card numbers (Luhn) and IBANs (mod 97)."""
    if mention.kind == "card":
        return _vote(passes_luhn(extract_digits(mention.value)))
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return _vote(
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    return 0


def well_formed(mention: Mention) -> int:
    """Pattern: validate the value's format for its kind."""
    kind, value = mention.kind, mention.value
    if kind in ("ip", "phone"):
        return _vote(is_valid_number(kind, value))
    if kind == "email":
        return _vote(value.rpartition(".")[2].isalpha())
    if kind == "ssn":
        return _vote(not re.match(r"000|666|9|...-00|.*0000$", value))
    if kind == "secret":
        return _vote(len(re.findall("[0-9][A-Za-z]", value)) >= 2)
    return 0


def known_prefix(mention: Mention) -> int:
    """Gazetteer: vote for values with a known prefix. Only the card list is complete enough to vote against a miss."""
    return (
        1
        if mention.value.startswith(KNOWN_PREFIXES.get(mention.kind, ()))
        else -(mention.kind == "card")
    )


def given_name(mention: Mention) -> int:
    """Gazetteer: vote for names that start with a known given name."""
    return int(mention.kind == "name" and _words(mention.value)[0] in GIVEN_NAMES)


def last_word(mention: Mention) -> int:
    """Gazetteer: check names for a final family name and no non-person words, and addresses for a street suffix."""
    words = _words(mention.value)
    if mention.kind == "name":
        return (
            -1
            if NON_PERSON_WORDS.intersection(words)
            else int(words[-1] in FAMILY_NAMES)
        )
    return _vote(words[-1] in STREET_WORDS) if mention.kind == "address" else 0


def placeholder(mention: Mention) -> int:
    """Gazetteer: vote against placeholder values used in documentation."""
    return -any(substring in mention.value.lower() for substring in PLACEHOLDERS)


def announced(mention: Mention) -> int:
    """Context: vote for values preceded by a keyword for their kind."""
    return int(not CONTEXT_KEYWORDS[mention.kind].isdisjoint(mention.before))


def unannounced(mention: Mention) -> int:
    """Context: without a keyword, vote against dates, checksum failures and unknown names, as most are not PII."""
    if mention.kind == "name":
        return -(
            not announced(mention)
            and not given_name(mention)
            and last_word(mention) < 1
        )
    needs_keyword = mention.kind == "birth_date" or check_digits(mention) < 0
    return -(needs_keyword and not announced(mention))


def impersonal(mention: Mention) -> int:
    """Context: vote against values with a non-PII keyword in the two preceding words."""
    return -(not NON_PII_KEYWORDS.isdisjoint(mention.before[-2:]))


LABELERS = (
    check_digits,
    well_formed,
    known_prefix,
    given_name,
    last_word,
    placeholder,
    announced,
    unannounced,
    impersonal,
)


def features(mention: Mention) -> list[int]:
    """Return hashed classifier features, separate from the labeler votes: shape, length, words and context words."""
    shape = re.sub(
        "[0-9]+", "9", re.sub("[a-zß-ÿ]+", "a", re.sub("[A-ZÀ-Þ]+", "A", mention.value))
    )
    raw_features = [
        f"shape {shape}",
        f"length {len(mention.value) // 4}",
        *(f"word {word}" for word in _words(mention.value)),
        *(f"before {word}" for word in mention.before),
        *(f"after {word}" for word in mention.after),
    ]
    return sorted(
        {
            zlib.crc32(f"{mention.kind} {feature}".encode()) % N_FEATURES
            for feature in raw_features
        }
    )


def _vote(is_pii: bool) -> int:
    return 1 if is_pii else -1


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower()) or [""]
