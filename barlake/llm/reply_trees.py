"""Select conversations from reply trees using pointer jumping (self-joins that double the path length each iteration).

A tree of depth d takes about log2(d) iterations. Iterations carry only ids and sums, so branches are ranked before any
path is expanded, and a full path is never stored in a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.dedupe import deduplicate_by_max
from barlake.operators.joins import join_salted
from barlake.sources.scratch import Materializer, pin, workspace

MESSAGE_KEY = ["tree_id", "message_id"]


def to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, `turn`, `role`, `text`) to trees where each row replies to the previous.

    Every row becomes a message, including duplicates. Ties on turn are ordered by role and text; null turns sort last.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    row_number = F.row_number().over(turn_window).cast("bigint")
    return turns.select(
        F.col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        F.when(row_number > 1, row_number - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top `branches` root-to-leaf paths of each tree.

    `messages` has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. The result has `tree_id`, `branch`
    (1 is best), `leaf_id`, `path_score`, `position` (0 is the root), `role` and `text`.

    Paths are ranked by mean score, with ties broken by longer path, then smaller leaf id. Null and NaN scores count as
    0. A message whose parent is null or missing is a root. Duplicate ids keep the highest-scoring row. Messages with a
    null tree or message id, or with a cycle in their parent chain, are excluded.
    """
    score = F.coalesce(
        F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
    ).alias("score")
    valid_messages = messages.select(
        *MESSAGE_KEY, "parent_id", "role", "text", score
    ).dropna(subset=MESSAGE_KEY)
    messages = pin(deduplicate_by_max(valid_messages, MESSAGE_KEY, ["score"]))

    with workspace(messages.sparkSession) as materialize:
        resolved, jump_tables = _compute_path_scores(messages, materialize)
        parents = messages.select(
            "tree_id", F.col("parent_id").alias("message_id")
        ).distinct()
        path_score = F.col("score_sum") / F.col("length")
        rank_window = Window.partitionBy("tree_id").orderBy(
            path_score.desc(), F.desc("length"), "message_id"
        )
        leaves = resolved.join(parents, MESSAGE_KEY, "left_anti").select(
            *MESSAGE_KEY,
            F.row_number().over(rank_window).alias("branch"),
            F.col("message_id").alias("leaf_id"),
            path_score.alias("path_score"),
            (F.col("length") - 1).alias("position"),
        )
        path_nodes = leaves.filter(F.col("branch") <= branches)
        for jump_table in reversed(jump_tables):
            path_nodes = _expand_ancestors(path_nodes, jump_table)
        path_nodes = pin(path_nodes)
    return path_nodes.join(
        messages.select(*MESSAGE_KEY, "role", "text"), MESSAGE_KEY
    ).drop("message_id")


def _compute_path_scores(
    messages: DataFrame, materialize: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the `length` and `score_sum` of each root-to-message path, and one jump table per iteration.

    Jump table k holds the unresolved paths of 2 ** k messages, where `above` is the next ancestor towards the root.
    """
    paths = messages.select(
        *MESSAGE_KEY,
        F.col("parent_id").alias("above"),
        F.lit(1).cast("bigint").alias("length"),
        F.col("score").alias("score_sum"),
    )
    resolved = paths.filter(F.isnull("above"))
    unresolved = paths.filter(F.isnotnull("above"))
    jump_tables, prev_n_unresolved = [], None
    # If an iteration resolves no paths, only cycles remain.
    while (n_unresolved := unresolved.count()) not in (0, prev_n_unresolved):
        jump_tables.append(unresolved)
        ancestor_paths = resolved.union(unresolved).toDF(
            "tree_id", "above", "next_above", "upper_length", "upper_sum"
        )
        paths = materialize(
            join_salted(
                unresolved,
                ancestor_paths,
                ["tree_id", "above"],
                "left",
                spread_by=["message_id"],
            ).select(
                *MESSAGE_KEY,
                F.col("next_above").alias("above"),
                (F.col("length") + F.zeroifnull("upper_length")).alias("length"),
                (F.col("score_sum") + F.zeroifnull("upper_sum")).alias("score_sum"),
            )
        )
        resolved = resolved.union(paths.filter(F.isnull("above")))
        unresolved = paths.filter(F.isnotnull("above"))
        prev_n_unresolved = n_unresolved
    return resolved, jump_tables


def _expand_ancestors(path_nodes: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Return the current path nodes plus each node's ancestor one jump closer to the root, if it has one."""
    current = F.struct("message_id", "position")
    ancestor = F.struct(
        F.col("above").alias("message_id"),
        (F.col("position") - F.col("length")).alias("position"),
    )
    expanded = F.when(
        F.col("position") >= F.col("length"), F.array(current, ancestor)
    ).otherwise(F.array(current))
    return path_nodes.join(jump_table, MESSAGE_KEY, "left").select(
        "tree_id", "branch", "leaf_id", "path_score", F.inline(expanded)
    )
