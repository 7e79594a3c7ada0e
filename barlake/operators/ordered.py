"""Running totals, ranks and exact medians over groups too large for one task.

A window function puts each group, or the whole table, into one task. These operators range-partition the rows instead,
sum each partition independently, and combine only one subtotal per partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.logic import all_of
from barlake.sources.scratch import pin


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add `running_total`, the sum of `amount` over the group up to and including the current row, and `group_total`.

    `order_by` must order the rows of each group without ties.
    """
    # Range boundaries are sampled, so materialize the partitions to keep them stable across multiple reads.
    repartitioned = df.withColumn("amount", amount).repartitionByRange(
        *group_cols, *order_by
    )
    sliced = pin(repartitioned.withColumn("slice", F.spark_partition_id()))
    slice_key = [*group_cols, "slice"]

    group_window = Window.partitionBy(*group_cols)
    subtotals = sliced.groupBy(*slice_key).agg(F.sum("amount").alias("slice_total"))
    offsets = subtotals.select(
        F.struct(*slice_key).alias("piece"),
        (
            F.sum("slice_total").over(group_window.orderBy("slice"))
            - F.col("slice_total")
        ).alias("offset"),
        F.sum("slice_total").over(group_window).alias("group_total"),
    )

    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumn("running_total", F.sum("amount").over(slice_window))
        .join(
            offsets,
            all_of(F.col(name).eqNullSafe(F.col("piece")[name]) for name in slice_key),
        )
        .select(
            *df.columns,
            (F.col("running_total") + F.col("offset")).alias("running_total"),
            "group_total",
        )
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`."""
    running_counts = with_running_total(df, group_cols, order_by, F.lit(1))
    return running_counts.withColumnsRenamed(
        {"running_total": "position", "group_total": "group_size"}
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group with the `median` of its non-null values, averaging the middle two for an even count."""
    value_counts = (
        df.filter(F.isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    )
    cumulative = with_running_total(
        value_counts, group_cols, [value_col], F.col("count")
    )
    running_count = F.col("running_total")
    total = F.col("group_total")
    is_middle = ((running_count - F.col("count")) * 2 <= total) & (
        running_count * 2 >= total
    )
    return (
        cumulative.filter(is_middle)
        .groupBy(*group_cols)
        .agg(F.avg(F.col(value_col).cast("double")).alias("median"))
    )
