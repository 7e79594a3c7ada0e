"""The calendar dimension, covering both trading and non-trading days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.functions.dates import is_month_end
from barlake.schemas import FIRST_DAY, LAST_SEEDED_DAY

SATURDAY = 5


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_SEEDED_DAY
) -> DataFrame:
    """Build one row per day in the inclusive date range. `day_of_week` runs from 0 (Monday) to 6 (Sunday)."""
    if end_date < start_date:
        raise ValueError(
            f"the range of days ends on {end_date}, before it starts on {start_date}"
        )
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    ).select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"),
        F.weekday("date").alias("day_of_week"),
        (F.weekday("date") >= SATURDAY).alias("is_weekend"),
        is_month_end("date").alias("is_month_end"),
    )


def cumulative_calendar_window(
    date_col: Column | str, include_current: bool = True
) -> WindowSpec:
    """Return a cumulative window ordered by `date_col`, for data already aggregated to one row per day.

    The window is unpartitioned and runs in a single task. The daily grain limits it to a few thousand rows,
    regardless of the number of underlying bars.
    """
    return Window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1
    )
