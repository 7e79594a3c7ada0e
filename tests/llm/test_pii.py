"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pyarrow.parquet as pq

from barlake.llm import queries
from barlake.llm.pii import estimate_reliabilities, find_personal_data, redact_spans
from barlake.llm.pii_candidates import candidates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_base_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "card":
            weighted = [
                digit * (1 + position % 2) for position, digit in enumerate(digits)
            ]
            return (
                14 <= len(digits) <= 19
                and sum(term // 10 + term % 10 for term in weighted) % 10 == 0
            )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def test_base_spans_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"@.+-_ ()\n1a😀",
        "b.c",
        "255.",
        "256",
        "007.",
        "1.2.3.4",
        "4111111111111111",
        "+1 555 ",
        "0100",
    ]
    fragments += ["x" * 70, " " * 140]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        assert {span[:3] for span in candidates(text) if span.is_base} == set(
            find_reference_base_spans(text)
        ), text


def test_adversarial_inputs_take_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "a@", "+1(", "Ab ", "a1-"):
        candidates(fragment * 50_000 + ".1.1.1")
    assert time.process_time() - start_time < 20


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(0)
    expected = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        labels
        * np.where(rng.random((50_000, 5)) < expected, 1, -1)
        * (rng.random((50_000, 5)) < 0.6)
    )
    assert np.allclose(
        estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True)),
        expected,
        atol=0.02,
    )


def test_redacts_pii_without_false_positives(spark):
    redactions = {
        "😀 write to ann@mail.test or 10.1.2.3": "😀 write to [EMAIL] or [IP]",
        "Dear Maria Schmidt, call 415-555-0134.": "Dear [NAME], call [PHONE].",
        "paid by 4111 1111 1111 1111 or card 4111111111111112": "paid by [CARD] or card [CARD]",
        'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'token = "[SECRET]"',
        "born 1990-04-01, lives at 12 Elm Street": "born [BIRTH_DATE], lives at [ADDRESS]",
        "ssn 078-05-1120, iban GB82 WEST 1234 5698 7654 32": "ssn [SSN], iban [IBAN]",
        "we met John Smith today": "we met [NAME] today",
    }
    hard_negatives = [
        "order 1234567890123456",
        "released 2020-01-01",
        "the Apache License in New York",
        "at 300.1.2.3",
    ]
    texts = [*redactions, *hard_negatives, *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    detections = find_personal_data(
        add_conflicting_columns(
            docs.union(documents(spark, ["a@b.cd"] * 2, [None] * 2))
        )
    )
    assert [row.spans for row in detections.filter("doc_id IS NULL").collect()] == [
        [("email", 0, 6, True)]
    ] * 2
    rows = (
        docs.join(detections, "doc_id")
        .select("doc_id", redact_spans("text", "spans"))
        .collect()
    )
    assert [text for _, text in sorted(rows)] == [
        redactions.get(text, text or "") for text in texts
    ]


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_keeps_base_spans_and_finds_no_pii_in_plain_prose(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        base_spans = [
            ":".join(map(str, span)) for span in find_reference_base_spans(text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", text) or not row.spans
        assert "secret" in row.spans or not re.search(r'token = "[0-9a-f]{40}"', text)
