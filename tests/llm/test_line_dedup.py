"""Tests for line deduplication and its minimal perfect hash index."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from barlake.llm import expected_sql, queries
from barlake.llm.line_dedup import build_line_index, drop_repeated_lines
from barlake.llm.perfect_hash import PerfectHash
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    add_conflicting_columns,
)

BROADCAST_AND_SHARDED = pytest.mark.parametrize(
    "limit", [1 << 20, -1], ids=["broadcast", "sharded"]
)


def deduplicate_lines_brute_force(ids, texts, min_docs=2):
    def key(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_lines = [(text or "").split("\n") for text in texts]
    ids_by_key = defaultdict(set)
    for doc_id, lines in zip(ids, doc_lines):
        for line in lines:
            if len(key(line)) >= 10 and doc_id is not None:
                ids_by_key[key(line)].add(doc_id)
    for doc_id, lines in zip(ids, doc_lines):
        retained = [
            line
            for line in lines
            if len(ids_by_key[key(line)]) < min_docs
            or min(ids_by_key[key(line)]) == doc_id
        ]
        yield doc_id, "\n".join(retained), len(lines), len(lines) - len(
            retained
        ), "mine"


@pytest.mark.parametrize("n_keys", [1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(
        PerfectHash(perfect_hash.level_bits, perfect_hash.bits).slots(keys)
    ) == list(range(n_keys))
    assert PerfectHash.build(keys[::-1]).bits == perfect_hash.bits
    assert 8 * len(perfect_hash.bits) <= 4 * n_keys + 256


@BROADCAST_AND_SHARDED
def test_edge_cases_and_hot_key_match_brute_force(spark, limit):
    skewed_texts = [
        f"the line that all share\nline number {i // 3}\nonly in {i} of them"
        for i in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *skewed_texts,
        "twice under one id",
        "twice under one id",
        skewed_texts[0],
        "a text without id",
    ]
    ids = [*range(-3, len(texts) - 7), 900, 900, None, None]
    docs = add_conflicting_columns(documents(spark, texts, ids))
    index = build_line_index(docs, keys_per_shard=8)
    assert index.n_shards > 5
    for min_docs in (2, 4):
        deduplicated = drop_repeated_lines(
            docs, index, min_docs, max_broadcast_bytes=limit, probes_per_group=40
        )
        actual = deduplicated.select(
            "doc_id", "text", "n_lines", "n_dropped", "row_key"
        )
        assert_same_rows(actual, deduplicate_lines_brute_force(ids, texts, min_docs))


@BROADCAST_AND_SHARDED
def test_empty_input(spark, limit):
    assert (
        drop_repeated_lines(documents(spark, []), max_broadcast_bytes=limit).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.line_dedup(spark, sample_dir), expected_sql.LINE_DEDUP, sample_dir
    )
