"""Tests for quality metrics, the metrics table, policies and ablations. Low-quality text and insults are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

import pytest

from barlake.llm import quality, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    words,
)

EXPECTED_FAILURES = {
    prose(0): [],
    prose(1, 50): [],
    prose(2, 49): ["too_short"],
    f"{prose(3)} {prose(3)}": ["repetitive"],
    prose(4).replace(" ", "# "): ["symbol_heavy"],
    prose(5).upper(): ["shouting"],
    prose(6) + "".join(f" {number}" for number in range(1000, 1100)): ["few_letters"],
    prose(7) + " Idiot, moron!": ["abusive"],
    "- " + prose(8).replace(". ", "\n- "): ["bullet_list"],
    "- " + prose(9).replace(". ", "...\n- "): ["bullet_list", "teasers"],
    prose(10) + "\nagain" * 3: ["duplicate_lines"],
    None: ["too_short", "no_stop_words"],
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return quality.write_quality_metrics(
        documents(spark, list(EXPECTED_FAILURES)),
        str(tmp_path_factory.mktemp("quality") / "ledger"),
    )


def compute_reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_metrics_match_brute_force(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a b", "c a b", "c a b", "<a|b> #1 \n \n \nx\nx\nx \nx"]
    ids = [None, 1, 1, *range(3, len(texts))]
    metrics = quality.write_quality_metrics(
        add_conflicting_columns(documents(spark, texts, ids)), str(tmp_path / "ledger")
    )
    actual = metrics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *compute_reference_metrics(text))
            for doc_id, text in zip(ids, texts)
        ],
    )


def test_all_policies_apply_to_the_same_metrics_table(spark, ledger):
    ids_by_version = {}
    for policy in quality.POLICIES:
        rows = sorted(quality.apply_policy(ledger, policy).collect())
        assert [row.failed_rules for row in rows] == list(EXPECTED_FAILURES.values())
        ids_by_version[policy.version] = [row.doc_id for row in rows if row.kept]
    assert ids_by_version == {
        1: [0, 1, 4, 5, 6, 7, 8, 9, 10],
        2: [0, 1, 7, 8, 10],
        3: [0, 1, 8, 10],
    }
    filtered = quality.drop_low_quality(
        add_conflicting_columns(documents(spark, list(EXPECTED_FAILURES)))
    )
    assert_same_rows(
        filtered.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in ids_by_version[3]],
    )


def test_ablations_match_disabling_a_rule(ledger):
    policy = quality.CURRENT_POLICY
    report = {
        row.rule: row
        for row in quality.compute_rule_ablations(ledger, [policy]).collect()
    }
    assert [
        report[rule].failing_docs
        for rule in ("too_short", "bullet_list", "odd_word_length")
    ] == [2, 2, 0]
    assert report["teasers"].always_with == quality.rule_bitmask(
        ["teasers", "bullet_list"]
    )
    for rule in ("too_short", "teasers", "duplicate_lines"):
        ablated_policy = replace(
            policy,
            fatal=set(policy.fatal) - {rule},
            warnings=set(policy.warnings) - {rule},
        )
        assert (
            report[rule].regained_docs
            == quality.apply_policy(ledger, ablated_policy).where("kept").count() - 4
        )


def test_empty_input(spark, tmp_path):
    assert (
        quality.compute_rule_ablations(
            quality.write_quality_metrics(
                documents(spark, []), str(tmp_path / "ledger")
            )
        ).collect()
        == []
    )


def test_query_agrees_with_labels(spark, sample_dir):
    labels, docs = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("labels", "documents")
    )
    rows = (
        queries.quality_verdicts(spark, sample_dir)
        .join(labels, "doc_id")
        .join(docs, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert not rows.query("base_failed")["kept"].any()
    assert (
        rows.query("quality == 1 and toxic == 0 and not base_failed")["kept"].mean()
        > 0.99
    )
    assert rows.query("quality == 0")["kept"].mean() < 0.02
    # Check English only: this sample has too few toxic documents in other languages to learn their abusive words.
    assert rows.query("toxic == 1 and lang == 'en'")["kept"].mean() == 0
