"""Tests for containment-based benchmark decontamination. The benchmark items are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from barlake.llm import queries
from barlake.llm.decontamination import drop_contaminated, find_leaks, sketch_items
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def find_contamination_brute_force(docs, items):
    def shingles(tokens, width):
        return {
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        }

    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    widths = {
        (item_id, text): min(5, len(tokenize(text)))
        for item_id, text in items
        if tokenize(text)
    }
    shingled_items = [
        (item_id, width, shingles(tokenize(text), width))
        for (item_id, text), width in widths.items()
    ]
    for doc_id, text in set(docs):
        doc_shingles = {
            width: shingles(tokenize(text), width) for width in set(widths.values())
        }
        for item_id, width, item_shingles in shingled_items:
            if 5 * len(item_shingles & doc_shingles[width]) >= 4 * len(item_shingles):
                yield doc_id, item_id, len(item_shingles & doc_shingles[width]) / len(
                    item_shingles
                )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("limit", [10_000, 0], ids=["broadcast", "shuffled"])
def test_partial_and_fragmented_leaks_match_brute_force(spark, limit):
    rng = random.Random(0)
    items = [
        (size, prose(100 + size, size))
        for size in (3, 5, 6, 9, 14, 20, 21, 37, 68, 300)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _, item_text in items * 8:
        tokens = item_text.split()
        tokens = tokens[: round(len(tokens) * rng.choice([1, 1, 0.9, 0.86, 0.8]))]
        tokens.insert(rng.randrange(len(tokens)), rng.choice(["", "", prose(7, 500)]))
        texts.append(f"{prose(len(texts))} {' , '.join(tokens).upper()} {prose(5)}")
    texts += [
        prose(2, 30_000) + " " + items[4][1],
        items[5][1],
        items[5][1],
        items[6][1],
        "clean under a leaking id",
    ]
    ids = [*range(len(texts) - 4), 900, 900, None, 900]
    items += [(1, None), (2, "?!"), items[3], (None, items[7][1])]

    docs = add_conflicting_columns(documents(spark, texts, ids))
    leaks = find_leaks(
        docs,
        add_conflicting_columns(benchmark(spark, items)),
        max_broadcast_hashes=limit,
    )
    expected = list(find_contamination_brute_force(zip(ids, texts), items))
    assert {0.8, 1.0} < {containment for _, _, containment in expected}
    assert_same_rows(leaks.select("doc_id", "item_id", "containment"), expected)
    clean_ids = (set(ids) - {doc_id for doc_id, _, _ in expected}) | {900}
    assert_same_rows(
        drop_contaminated(docs, leaks).select("doc_id", "doc"),
        [(doc_id, "mine") for doc_id in clean_ids],
    )


INSTRUCTION = prose(3, 20)
TEMPLATED_ITEMS = [
    (item_id, f"{INSTRUCTION} {prose(1000 + item_id, 20)}") for item_id in range(60)
]
DUPLICATE_ITEMS = [
    (item_id, TEMPLATED_ITEMS[0][1].upper()) for item_id in range(100, 130)
]


def test_duplicates_and_shared_instruction_do_not_create_hot_sketch_keys(spark):
    sketches = [
        row.sketch
        for row in sketch_items(
            benchmark(spark, TEMPLATED_ITEMS + DUPLICATE_ITEMS)
        ).collect()
    ]
    values = [value for sketch in sketches for value in sketch]
    assert len(sketches) == len(TEMPLATED_ITEMS) and len(set(values)) == len(values)


def test_finds_all_templated_items_in_one_document(spark):
    items = [
        *TEMPLATED_ITEMS,
        *DUPLICATE_ITEMS,
        (200, INSTRUCTION),
        (201, f"{INSTRUCTION} why"),
    ]
    texts = [
        " ".join(text for _, text in TEMPLATED_ITEMS),
        f"{prose(1)} {INSTRUCTION}",
        TEMPLATED_ITEMS[0][1],
        prose(2),
    ]
    leaks = find_leaks(
        documents(spark, texts), benchmark(spark, items), shingles_per_check=100
    )
    expected = list(find_contamination_brute_force(enumerate(texts), items))
    assert sum(doc_id == 0 for doc_id, _, _ in expected) == len(items)
    assert_same_rows(leaks.select("doc_id", "item_id", "containment"), expected)


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, prose(1))]), ([prose(1)], [])],
    ids=["documents", "items"],
)
def test_empty_input(spark, texts, items):
    assert find_leaks(documents(spark, texts), benchmark(spark, items)).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    docs, items = (
        list(
            zip(
                *pq.read_table(f"{sample_dir}/{name}.parquet", columns=[key, "text"])
                .to_pydict()
                .values()
            )
        )
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    report = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(report) == len(docs) and all(
        row.contaminated == bool(row.item_ids) for row in report
    )
    actual = {(row.doc_id, item_id) for row in report for item_id in row.item_ids}
    assert actual and actual == {
        leak[:2] for leak in find_contamination_brute_force(docs, items)
    }
