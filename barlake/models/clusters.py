"""K-means clustering of symbols by volatility, volume and price level."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.prices import price_ratio
from barlake.operators.returns import filter_positive_close
from barlake.sources.scratch import pin

FEATURES = ["median_range", "log_volume", "log_price"]

MAX_ITERATIONS = 200

# Convergence threshold: stop once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def build_trading_profiles(bars: DataFrame, min_bars: int = 30) -> DataFrame:
    """Compute each symbol's median daily range and the logarithms of its mean volume and mean close."""
    daily_range = price_ratio(
        F.col("high_price") - F.col("low_price"), F.col("close_price")
    )
    return (
        filter_positive_close(bars)
        .filter(F.col("volume") >= 0)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bar_count"),
            F.median(daily_range).alias("median_range"),
            F.log1p(F.avg("volume")).alias("log_volume"),
            F.log(F.sum("close_price") / F.count("*")).alias("log_price"),
        )
        .filter(F.col("bar_count") >= min_bars)
        .drop("bar_count")
    )


def cluster_symbols(bars: DataFrame, n_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return each symbol's trading profile with its k-means `cluster`, fitted on standardized features."""
    profiles = pin(build_trading_profiles(bars))
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="profile").transform(
        profiles
    )
    scaled = (
        StandardScaler(inputCol="profile", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(
        k=n_clusters,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=seed,
        predictionCol="cluster",
    ).fit(scaled)
    return model.transform(scaled).select(*profiles.columns, "cluster")
