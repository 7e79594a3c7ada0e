"""Helpers for adding expensive computed columns and naming temporary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even when downstream filters reference them.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference. Wrapping them in a
    generator prevents this.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline_outer(F.array(values)))


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to `candidate` until it doesn't collide with any column in `dfs`, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
