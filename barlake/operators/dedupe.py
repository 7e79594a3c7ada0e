"""Deduplication by key. Partial aggregation before the shuffle limits skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_max(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_cols` values for each key, compared lexicographically.

    The remaining columns break ties, so the result is deterministic. Also supports streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name not in {*key_cols, *order_cols}]
    max_rows = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("greatest")
    )
    return max_rows.select(*key_cols, "greatest.*").select(df.columns)
