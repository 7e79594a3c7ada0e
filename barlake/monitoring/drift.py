"""Distribution drift detection between recent data and the models' training data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.prices import round_ratio
from barlake.operators.ordered import with_running_total
from barlake.operators.returns import compute_returns

BINS = 10

# Additive smoothing for every bin count, to avoid log(0) on empty bins.
BIN_PSEUDOCOUNT = 0.5

PSI_THRESHOLD = 0.2

# The critical value of the two-sample Kolmogorov-Smirnov test at the 5% level.
KS_CRITICAL = 1.358

DayRange = tuple[date, date]


def volatility_drift(
    bars: DataFrame, tickers: DataFrame, baseline: DayRange, current: DayRange
) -> DataFrame:
    """Compute the population stability index (PSI) of volatility per sector, using baseline deciles as bins.

    Bars are pre-aggregated to counts per distinct value. Each value's decile is derived from the cumulative baseline
    count of smaller values.
    """
    in_baseline = F.col("date").between(*baseline)
    in_current = F.col("date").between(*current)
    value_counts = (
        bars.filter(in_baseline | in_current)
        .join(tickers.select("symbol", "sector").dropna(), "symbol")
        .groupBy("sector", "volatility")
        .agg(
            F.count_if(in_baseline).alias("baseline"),
            F.count_if(in_current).alias("current"),
        )
        .filter(F.isnotnull("volatility"))
    )
    decile = F.least(
        F.expr(f"({BINS} * (running_total - baseline)) div group_total"),
        F.lit(BINS - 1),
    )
    window = Window.partitionBy("sector")

    def psi_term(current_bin_count: Column, baseline_bin_count: Column) -> Column:
        current_share = (current_bin_count + BIN_PSEUDOCOUNT) / (
            F.col("current_count") + BINS * BIN_PSEUDOCOUNT
        )
        baseline_share = (baseline_bin_count + BIN_PSEUDOCOUNT) / (
            F.col("baseline_count") + BINS * BIN_PSEUDOCOUNT
        )
        return (current_share - baseline_share) * F.log(current_share / baseline_share)

    empty_bins_psi = (BINS - F.count("*")) * psi_term(F.lit(0), F.lit(0))
    return (
        with_running_total(value_counts, ["sector"], ["volatility"], F.col("baseline"))
        .filter(F.col("group_total") > 0)
        .groupBy("sector", decile.alias("bin"))
        .agg(F.sum("baseline").alias("baseline"), F.sum("current").alias("current"))
        .withColumns(
            {
                "baseline_count": F.sum("baseline").over(window),
                "current_count": F.sum("current").over(window),
            }
        )
        .filter(F.col("current_count") > 0)
        .groupBy("sector", "baseline_count", "current_count")
        .agg(
            (
                F.sum(psi_term(F.col("current"), F.col("baseline"))) + empty_bins_psi
            ).alias("psi")
        )
        .withColumn("has_drifted", F.col("psi") > PSI_THRESHOLD)
    )


def return_drift(bars: DataFrame, split_date: date, min_returns: int = 30) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per symbol on returns before versus on or after `split_date`."""
    cumulative_window = Window.partitionBy("symbol").orderBy("move")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_current = F.col("date") >= split_date
    n1 = F.col("baseline_count")
    n2 = F.col("current_count")
    ecdf_distance = F.abs(
        F.col("baseline_at_or_below") / n1 - F.col("current_at_or_below") / n2
    )
    return (
        compute_returns(bars)
        .withColumn("move", round_ratio("daily_return"))
        .select(
            "symbol",
            F.count_if(~is_current)
            .over(cumulative_window)
            .alias("baseline_at_or_below"),
            F.count_if(is_current).over(cumulative_window).alias("current_at_or_below"),
            F.count_if(~is_current).over(full_window).alias("baseline_count"),
            F.count_if(is_current).over(full_window).alias("current_count"),
        )
        .filter(F.least(n1, n2) >= min_returns)
        .groupBy("symbol", "baseline_count", "current_count")
        .agg(F.max(ecdf_distance).alias("ks_statistic"))
        .withColumn(
            "has_drifted",
            F.col("ks_statistic") > KS_CRITICAL * F.sqrt((n1 + n2) / (n1 * n2)),
        )
    )
