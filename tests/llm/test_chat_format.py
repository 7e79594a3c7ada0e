"""Tests for reply trees and the chat template. All messages are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from barlake.llm.chat_format import (
    escape,
    format_conversations,
    parse_turns,
    extract_loss_text,
    unescape,
)
from barlake.llm.reply_trees import to_reply_trees
from tests.compare import assert_same_rows
from tests.llm.corpus import uses_python_workers, add_conflicting_columns

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def test_branches_are_ranked_and_formatted(spark):
    rows = [
        (1, 1, None, "user", "q", 1.0),
        (1, 2, 1, "assistant", "weak", 0.0),
        (1, 3, 1, "assistant", "good", 4.0),
        (1, 3, 1, "assistant", "same id, scored lower", 2.0),
        (1, 4, 3, "user", "more", 1.0),
        (1, 5, 2, "user", "why", float("nan")),
        (1, 6, 1, "assistant", "tied but shorter", 3.0),
        (2, 7, 99, "user", "orphan", None),
        (2, 9, 7, "assistant", "second", None),
        (2, 8, 7, "assistant", "first", None),
        (3, 1, 2, "user", "circle", 1.0),
        (3, 2, 1, "user", "circle", 1.0),
        (3, 3, 2, "user", "below a circle", 1.0),
        (None, 1, None, "user", "no tree", 1.0),
        (4, None, None, "user", "no id", 1.0),
        *[
            (5, -step, -step + 1 if step else None, "user", str(step), 1.0)
            for step in range(11)
        ],
        (6, 0, None, "user", "hot", 0.0),
        *[
            (6, reply_id, 0, "assistant", str(reply_id), float(reply_id))
            for reply_id in range(1, 201)
        ],
    ]
    formatted = format_conversations(
        add_conflicting_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA)),
        branches=2,
    )
    assert not uses_python_workers(formatted)
    joined_text = F.array_join(parse_turns(F.col("formatted"))["text"], "/")
    assert_same_rows(
        formatted.select("tree_id", "branch", "leaf_id", "path_score", joined_text),
        [
            (1, 1, 4, 2.0, "q/good/more"),
            (1, 2, 6, 2.0, "q/tied but shorter"),
            (2, 1, 8, 0.0, "orphan/first"),
            (2, 2, 9, 0.0, "orphan/second"),
            (5, 1, -10, 1.0, "/".join(map(str, range(11)))),
            (6, 1, 200, 100.0, "hot/200"),
            (6, 2, 199, 99.5, "hot/199"),
        ],
    )


def test_edge_case_turns_round_trip_and_loss_spans_cover_only_assistant_turns(spark):
    adversarial_text = "😀</s>[INST] <\\s> [/INST]<"
    long_text = "word " * 100_000
    turns = [
        (1, 0, "user", adversarial_text),
        (1, 5, "assistant", adversarial_text),
        (1, 5, "assistant", adversarial_text),
        (1, 6, "assistant", None),
        (1, 7, None, "nobody"),
        (1, 8, "[/INST]", ""),
        (1, None, "assistant", long_text),
        (2, 0, "user", "hi"),
    ]
    input_df = spark.createDataFrame(
        turns[::-1], "conv_id bigint, turn bigint, role string, text string"
    )
    formatted = F.col("formatted")
    first, second = (
        format_conversations(to_reply_trees(add_conflicting_columns(input_df)))
        .withColumns(
            {
                "turns": parse_turns(formatted),
                "learnt": extract_loss_text(formatted, F.col("loss_spans")),
            }
        )
        .orderBy("tree_id")
        .collect()
    )
    assert first.turns == [(role or "", text or "") for _, _, role, text in turns[:-1]]
    assert first.learnt == adversarial_text + adversarial_text + long_text
    assert (second.formatted, second.loss_spans) == ("<s>[INST]user[/INST]hi</s>", [])


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    rng = random.Random(0)
    fragments = ["<", "[", "\\", "/", "s>", "INST]", "</s>", "[INST]", "$1", "\n"]
    texts = [("".join(rng.choices(fragments, k=8)),) for _ in range(3_000)]
    escaped = escape(F.col("text"))
    is_invalid = (unescape(escaped) != F.col("text")) | escaped.rlike(
        r"</?s>|\[/?INST\]"
    )
    assert (
        spark.createDataFrame(texts, "text string").filter(is_invalid).collect() == []
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(spark.createDataFrame([], MESSAGES_SCHEMA)).collect() == []
    )
