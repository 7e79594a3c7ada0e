"""Format reply-tree conversations with a reversible chat template.

A turn is `<s>[INST]role[/INST]text</s>`. Any of these four control tokens inside a role or text is escaped with a
backslash after its first character. Already escaped tokens get an additional backslash. All other text is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.reply_trees import select_best_paths

TURN_START = "<s>[INST]"
TEXT_START = "[/INST]"
TURN_END = "</s>"
# Matches the first character of a control token that has been escaped zero or more times.
CONTROL_TOKEN_START = r"(<(?=\\*+/?s>)|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    """Escape all control tokens in `text`."""
    return F.regexp_replace(text, CONTROL_TOKEN_START, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return F.regexp_replace(text, CONTROL_TOKEN_START + r"\\", "$1")


def format_conversations(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format each path from `select_best_paths` as one row. See that function for how malformed messages are handled.

    The output has `tree_id`, `branch`, `leaf_id`, `path_score`, the `formatted` text and its loss mask, `loss_spans`.
    Each span holds the `start` and exclusive `end` offsets, in code points, of a message text whose role is in
    `loss_roles`. Null roles and texts are treated as empty strings. Empty input produces no rows.
    """
    role, text = (escape(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    formatted_turn = F.concat(
        F.lit(TURN_START), role, F.lit(TEXT_START), text, F.lit(TURN_END)
    )
    turns = select_best_paths(messages, branches).withColumns(
        {"written": formatted_turn, "text_length": F.length(text)}
    )
    path_window = Window.partitionBy("tree_id", "branch").orderBy("position")
    end = F.sum(F.length("written")).over(path_window) - len(TURN_END)
    span = F.struct((end - F.col("text_length")).alias("start"), end.alias("end"))
    path_cols = ["tree_id", "branch", "leaf_id", "path_score"]
    return (
        turns.withColumn("span", F.when(F.col("role").isin(*loss_roles), span))
        .groupBy(*path_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "written", "span"))).alias(
                "turns"
            )
        )
        .select(
            *path_cols,
            F.array_join("turns.written", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text in each loss span, and concatenate the parts without a separator."""
    parts = F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        ),
    )
    return F.array_join(parts, "")
