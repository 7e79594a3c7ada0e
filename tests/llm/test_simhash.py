"""Tests for SimHash fingerprints and near-duplicate grouping."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from barlake.llm import queries
from barlake.llm.simhash import drop_near_duplicates, fingerprint_links, simhash
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    add_conflicting_columns,
    words,
)


def compute_reference_fingerprint(text, width=3):
    tokens = words(ascii_lower(text or ""))
    shingles = [
        " ".join(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("width", [1, 3, 5])
def test_edge_case_fingerprints_match_reference(spark, width):
    actual = documents(spark, EDGE_CASE_TEXTS).select(simhash("text", width)).collect()
    assert [value % 2**64 for (value,) in actual] == [
        compute_reference_fingerprint(text, width) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_connected_components_match_all_pairs_comparison(spark, radius):
    rng, fingerprints = random.Random(radius), [0, 2**63]
    for _ in range(120):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))})
        )
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    edges = fingerprint_links(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), radius
    ).collect()
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, similar_pairs
    )


def test_keeps_one_document_per_group(spark):
    texts = [
        prose(1),
        prose(1).upper(),
        prose(2),
        prose(2),
        None,
        " ",
        prose(3),
        *[prose(4)] * 100,
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, [7, 3, 5, 5, 9, 8, None, *range(100, 200)])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "copy"),
        [(doc_id, "mine") for doc_id in (3, 5, 8, None, 100)],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    hashes = {row["doc_id"]: compute_reference_fingerprint(row["text"]) for row in rows}
    edges = [
        (src, dst)
        for src, dst in combinations(hashes, 2)
        if hamming_distance(hashes[src], hashes[dst]) <= 2
    ]
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", group_id)
        for doc_id, group_id in find_connected_components(hashes, edges).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    docs = documents(spark, [prose(1), prose(2), prose(1)]).select("text", "doc_id")
    deduplicated = drop_near_duplicates(docs)
    assert sorted(deduplicated.collect(), key=lambda row: row.doc_id) == [
        (prose(1), 0),
        (prose(2), 1),
    ]
    assert (
        "hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
