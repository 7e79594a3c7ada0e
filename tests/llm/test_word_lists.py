"""Tests for learning abusive words from labels. The insults in the small corpora are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barlake.llm import quality
from barlake.llm.inputs import read_corpus_table
from barlake.llm.word_lists import learn_abusive_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_DOCS = {
    doc_id: prose(doc_id) + " Grumbok, GRUMBOK! ?!" + " snarfle" * (doc_id < 5)
    for doc_id in range(6)
}
CLEAN_DOCS = dict(enumerate([*EDGE_CASE_TEXTS, *map(prose, range(100, 130))], start=10))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        *TOXIC_DOCS.items(),
        *CLEAN_DOCS.items(),
        *[(6, "copied")] * 9,
        *[(None, "nameless")] * 9,
        (7, "unlabelled"),
    ]
    return add_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        *((doc_id, 1) for doc_id in [*TOXIC_DOCS, 6, 6, None]),
        *((doc_id, 0) for doc_id in [*CLEAN_DOCS, 0]),
        (7, None),
    ]
    return add_conflicting_columns(spark.createDataFrame(rows, LABELS_SCHEMA))


def test_learns_only_words_in_multiple_toxic_documents(docs, labels):
    abusive_words = learn_abusive_words(docs, labels)
    assert abusive_words == ["grumbok", "snarfle"]
    before, after = (
        quality.drop_low_quality(docs, abusive_words=words).select("doc_id")
        for words in ([], abusive_words)
    )
    assert {row.doc_id for row in before.subtract(after).collect()} == set(TOXIC_DOCS)


def test_respects_word_and_example_limits(docs, labels):
    assert learn_abusive_words(docs, labels, max_words=1) == ["grumbok"]
    assert learn_abusive_words(docs, labels, examples_per_label=4) == []


@pytest.mark.parametrize("condition", ["toxic = 1", "toxic = 0", "false"])
def test_learns_no_words_without_both_classes(docs, labels, condition):
    assert learn_abusive_words(docs, labels.where(condition)) == []


def test_generalises_to_held_out_documents_in_all_languages(
    spark, sample_dir, tmp_path
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    metrics = quality.write_quality_metrics(
        docs,
        str(tmp_path / "ledger"),
        learn_abusive_words(docs, labels.where(~is_held_out)),
    )
    policy_results = quality.apply_policy(
        metrics.where(quality.PROSE_POLICY.keeps(F.col("failure_bits")))
    )
    rows = (
        policy_results.join(labels.where(is_held_out), "doc_id")
        .join(docs, "doc_id")
        .select("lang", "toxic", "kept")
    )
    rows = rows.toArrow().to_pandas()
    assert rows.query("toxic == 0")["kept"].mean() > 0.995
    assert rows.query("toxic == 1")["kept"].mean() < 0.1
    assert rows.query("toxic == 1 and lang != 'en'")["kept"].mean() < 0.3
