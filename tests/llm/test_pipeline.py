"""Tests for the pipeline stages from raw documents to token files, using a synthetic corpus."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, prose, add_conflicting_columns

BENCHMARK_ITEM = prose(999, 30)
CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(16)}
REJECTED_DOCS = {
    20: None,
    21: "",
    22: prose(22).upper(),
    23: CLEAN_DOCS[0],
    24: f"{prose(24, 20_000)} {BENCHMARK_ITEM}",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rows = [*CLEAN_DOCS.items(), *REJECTED_DOCS.items(), (1, CLEAN_DOCS[1])]
    sources = ["first" if doc_id < 2 else None for doc_id, _ in rows]
    docs = add_conflicting_columns(
        documents(
            spark,
            [text for _, text in rows],
            [doc_id for doc_id, _ in rows],
            source=sources,
        )
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )

    assert ids_by_stage[:3] == [
        sorted([*CLEAN_DOCS, 1, 23, 24]),
        [*CLEAN_DOCS, 24],
        [*CLEAN_DOCS],
    ]
    assert (
        ids_by_stage[3] == ids_by_stage[4]
        and list(Counter(ids_by_stage[3]).values()) == [3, 3] + [1] * 10
    )
    output_rows = docs.orderBy("start").collect()
    assert [row.doc_id for row in output_rows] == ids_by_stage[4]
    assert [row.start for row in output_rows] == [
        0,
        *accumulate(row.n_tokens for row in output_rows[:-1]),
    ]


def test_end_to_end_with_empty_input(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert (result.columns, result.collect()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )


def test_quality_stage_learns_abusive_words_from_labels(spark, data_dir):
    docs = documents(
        spark,
        [prose(doc_id) + " grumbok, grumbok!" * (doc_id < 6) for doc_id in range(40)],
    )
    labels = [(doc_id, int(doc_id < 6)) for doc_id in range(1, 40)]
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    filtered = corpus_pipeline.filter_by_quality(spark, docs, data_dir)
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(6, 40))
