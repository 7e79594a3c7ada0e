"""Return-based features: per-bar returns, fixed-length sequences and market beta."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.prices import price_ratio
from barlake.operators.returns import symbol_window, compute_returns, with_returns
from barlake.sources.scratch import pin

# Leave-one-out sums introduce floating-point error, so a range within this tolerance counts as zero variance.
_EPSILON = 1e-12


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute simple, log and overnight returns between consecutive bars with a positive close, across any date gap."""
    overnight_return = price_ratio(F.col("open_price"), F.col("previous_close")) - 1
    return with_returns(bars).select(
        "symbol",
        "date",
        "close_price",
        F.datediff("date", F.lag("date").over(symbol_window())).alias("gap_days"),
        "daily_return",
        "log_return",
        F.when(F.col("open_price") > 0, overnight_return).alias("overnight_return"),
    )


def build_sequence_windows(
    bars: DataFrame, cutoff: date, length: int = 20
) -> DataFrame:
    """Build sequence-model examples from the last `length` log returns (oldest first), with the next as the target.

    The train/test split uses the target date, so data on or after `cutoff` cannot leak into training.
    """
    inputs = F.array(
        *[
            F.lag("log_return", offset).over(symbol_window())
            for offset in reversed(range(length))
        ]
    )
    return (
        with_returns(bars)
        .select(
            "symbol",
            "date",
            inputs.alias("inputs"),
            F.lead("log_return").over(symbol_window()).alias("target"),
            F.lead("date").over(symbol_window()).alias("target_date"),
        )
        .filter(F.col("inputs")[0].isNotNull() & F.isnotnull("target"))
        .withColumn(
            "split", F.when(F.col("target_date") < cutoff, "train").otherwise("test")
        )
    )


def write_splits(examples: DataFrame, path: str) -> DataFrame:
    """Write examples to the new directory `path`, partitioned by train/test split, and read them back."""
    examples.write.partitionBy("split").parquet(path)
    return examples.sparkSession.read.schema(examples.schema).parquet(path)


def market_beta(bars: DataFrame, min_days: int = 30) -> DataFrame:
    """Regress each symbol's log returns on the same-day mean log return of all other symbols.

    The leave-one-out mean is derived from the daily total minus the symbol's own return, avoiding a pairwise self-join.
    """
    log_returns = compute_returns(bars).select(
        "symbol", "date", F.col("log_return").alias("own")
    )
    daily_totals = pin(
        log_returns.groupBy("date").agg(
            F.sum("own").alias("total"), F.count("*").alias("symbols")
        )
    )
    market_varies = F.max("market") - F.min("market") > _EPSILON
    symbol_varies = F.max("own") - F.min("own") > _EPSILON
    covariance = F.covar_pop("own", "market")
    beta = F.when(market_varies, F.try_divide(covariance, F.var_pop("market")))
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop("own") * F.var_pop("market"))
    )
    return (
        log_returns.join(daily_totals.filter(F.col("symbols") > 1), "date")
        .withColumn("market", (F.col("total") - F.col("own")) / (F.col("symbols") - 1))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("day_count"),
            beta.alias("beta"),
            (F.avg("own") - beta * F.avg("market")).alias("alpha"),
            F.when(market_varies & symbol_varies, correlation).alias("correlation"),
        )
        .filter(F.col("day_count") >= min_days)
    )
