"""Approximate data profiling using mergeable sketches whose size is independent of the row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import month_start
from barlake.functions.tickers import normalise_search_term

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def monthly_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of volatility and volume across all symbols."""
    metrics = ["volatility", "volume"]
    agg_exprs = [
        F.struct(
            F.count(metric).alias("value_count"),
            F.percentile_approx(
                F.col(metric).cast("double"),
                list(QUANTILES.values()),
                QUANTILE_ACCURACY,
            ).alias("at"),
        ).alias(metric)
        for metric in metrics
    ]
    return (
        bars.groupBy(month_start("date").alias("month_start"))
        .agg(*agg_exprs)
        .unpivot("month_start", metrics, "metric", "summary")
        .filter(F.col("summary.value_count") > 0)
        .select(
            "month_start",
            "metric",
            "summary.value_count",
            *[
                F.col("summary.at")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def popular_terms(lookups: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all search terms with at least `min_share` of lookups, and none with less than half that share.

    The frequent-items sketch is sized for an error below `min_share / 8`. The cutoff is midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    terms = (
        lookups.select("lookup_id", normalise_search_term("term").alias("term"))
        .dropna()
        .distinct()
    )
    top_terms = F.call_function(
        "approx_top_k", F.col("term"), F.lit(top_k), F.lit(16 * top_k)
    )
    return (
        terms.agg(top_terms.alias("leaders"), F.count("*").alias("total_lookups"))
        .select(F.inline("leaders").alias("term", "lookup_estimate"), "total_lookups")
        .filter(F.col("lookup_estimate") >= 0.75 * min_share * F.col("total_lookups"))
    )
