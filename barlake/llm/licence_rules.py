"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Patterns are Java regular expressions matched against a normalised sentence: lowercased, "licence" spelt "license", and
all punctuation replaced by single spaces, so "Version 2.0" becomes "version 2 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Prefilter: every known sentence contains one of these, so texts and sentences without any can be skipped.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "warrant",
    "permission",
    "redistribut",
    "reserved",
    "domain",
    "under",
    "governed",
    "software",
    "later",
)
# An unrecognised sentence that matches this pattern counts as legal text, so it breaks a rule's sequence.
LEGAL_TEXT_PATTERN = "licens|copyright|warrant(?:y|ies)|redistribut|(?:the|this) software (?:shall|must|may)"

_LICENSED_UNDER = "(?<!not )(?:licensed|released|distributed|available|published|provided|modify it) under (?:the terms of )?"
_GRANT = f"(?:{_LICENSED_UNDER}|governed by |spdx license identifier |^license )(?:the |an? )?"
_VERSION = "(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_GNU = "(?:gnu )?"
_CREATIVE_COMMONS = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w+)"

# Licences that a single sentence can grant by name, as (SPDX identifier, category, name pattern).
_NAMED_LICENCES = [
    ("AGPL-3.0", "copyleft", f"{_GNU}(?:affero general public|agpl){_VERSION}3"),
    ("LGPL-2.1", "weak_copyleft", f"{_GNU}(?:lesser general public|lgpl){_VERSION}2 1"),
    ("LGPL-3.0", "weak_copyleft", f"{_GNU}(?:lesser general public|lgpl){_VERSION}3"),
    ("GPL-2.0", "copyleft", f"{_GNU}(?:general public|gpl){_VERSION}2"),
    ("GPL-3.0", "copyleft", f"{_GNU}(?:general public|gpl){_VERSION}3"),
    ("MPL-2.0", "weak_copyleft", f"(?:mozilla public|mpl){_VERSION}2"),
    ("EPL-2.0", "weak_copyleft", f"(?:eclipse public|epl){_VERSION}2"),
    ("Apache-2.0", "permissive", f"apache(?: software)?{_VERSION}2"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("CC-BY-NC-ND-4.0", "noncommercial", f"{_CREATIVE_COMMONS} {_NC} {_ND}{_VERSION}4"),
    ("CC-BY-NC-SA-4.0", "noncommercial", f"{_CREATIVE_COMMONS} {_NC} {_SA}{_VERSION}4"),
    ("CC-BY-NC-4.0", "noncommercial", f"{_CREATIVE_COMMONS} {_NC}{_VERSION}4"),
    ("CC-BY-ND-4.0", "no_derivatives", f"{_CREATIVE_COMMONS} {_ND}{_VERSION}4"),
    ("CC-BY-SA-3.0", "copyleft", f"{_CREATIVE_COMMONS} {_SA}{_VERSION}3"),
    ("CC-BY-SA-4.0", "copyleft", f"{_CREATIVE_COMMONS} {_SA}{_VERSION}4"),
    ("CC-BY-3.0", "permissive", f"{_CREATIVE_COMMONS}{_VERSION}3"),
    ("CC-BY-4.0", "permissive", f"{_CREATIVE_COMMONS}{_VERSION}4"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
]

# Maps each sentence identifier to a pattern for its wording in the public licence texts.
SENTENCE_PATTERNS = {
    f"grant:{name}": _GRANT + pattern for name, _, pattern in _NAMED_LICENCES
} | {
    "or_later": "(?:any later version|[0-9] or later)",
    "mpl_subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "apache_contributed": "licenses this file to you under the apache license version 2 0",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_as_is": "distributed on an as is basis without warranties",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "as_is": "software is provided (?:by .{1,120} )?as is",
    "no_warranty": "is distributed in the hope that it will be useful but without any warranty",
    "see_licence": "(?:(?:received|obtain) a copy of|see) the (?:[a-z]+ ){0,4}license",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:dedicated to|placed in|this work is in) the public domain",
    "copyright": "copyright (?:c )?[0-9]{4}",
    "reserved": "all rights reserved",
}
UNKNOWN_SENTENCE = "unknown"
# Sentences that appear in licence notices but do not identify a specific licence.
NEUTRAL_SENTENCES = ("copyright", "see_licence", "as_is", "no_warranty", "or_later")


class LicenceRule(NamedTuple):
    """A sequence of consecutive sentences that identifies a licence. A trailing "?" marks a sentence as optional."""

    licence: str
    category: str
    sentences: tuple[str, ...]


_BSD_CLAUSES = ("bsd_permission", "bsd_source", "bsd_binary")
_COPYRIGHT_NOTICE = ("copyright?", "reserved?")

# Rules are applied in order. A match consumes its sentences, so longer rules must precede the rules they contain.
RULES = [
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        (
            *_COPYRIGHT_NOTICE,
            *_BSD_CLAUSES,
            "bsd_advertising",
            "bsd_endorsement",
            "as_is?",
        ),
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        (*_COPYRIGHT_NOTICE, *_BSD_CLAUSES, "bsd_endorsement", "as_is?"),
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", (*_COPYRIGHT_NOTICE, *_BSD_CLAUSES, "as_is")
    ),
    LicenceRule(
        "MIT",
        "permissive",
        (*_COPYRIGHT_NOTICE, "mit_permission", "mit_notice", "as_is?"),
    ),
    LicenceRule("ISC", "permissive", (*_COPYRIGHT_NOTICE, "isc_permission", "as_is?")),
    LicenceRule("Apache-2.0", "permissive", (*_COPYRIGHT_NOTICE, "apache_contributed")),
    LicenceRule("MPL-2.0", "weak_copyleft", (*_COPYRIGHT_NOTICE, "mpl_subject")),
    *[
        LicenceRule(
            f"{name}-or-later",
            category,
            (*_COPYRIGHT_NOTICE, f"grant:{name}", "or_later"),
        )
        for name, category, _ in _NAMED_LICENCES
        if "GPL" in name
    ],
    *[
        LicenceRule(
            f"{name}-only" if "GPL" in name else name,
            category,
            (*_COPYRIGHT_NOTICE, f"grant:{name}"),
        )
        for name, category, _ in _NAMED_LICENCES
    ],
    LicenceRule("Unlicense", "public_domain", ("unencumbered",)),
    LicenceRule("LicenseRef-Public-Domain", "public_domain", ("dedication",)),
    LicenceRule(
        "LicenseRef-All-Rights-Reserved", "proprietary", ("copyright?", "reserved")
    ),
]

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)
