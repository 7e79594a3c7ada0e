"""Skew-tolerant many-to-one joins: lookup, salted and as-of."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.columns import unique_column_name
from barlake.operators.coverage import bars_in_effect, get_date_range
from barlake.sources.scratch import pin

HOT_KEY_FRACTION = 0.01
# Salts are hashed to partitions, so several salts per partition are needed to distribute a key evenly.
SALTS_PER_PARTITION = 4


def join_lookup(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `lookup` with one row per key.

    Adaptive query execution won't split a skewed join partition if the join shares its stage with an upstream or
    downstream aggregation on the same key. Adding the key's hash to the join key forces the join into its own stage.
    """
    df, lookup = (
        side.withColumn("key_hash", F.xxhash64(*key_cols)) for side in (df, lookup)
    )
    return df.join(lookup, [*key_cols, "key_hash"], how).drop("key_hash")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `df` to a `lookup` with few rows per key, salting hot keys. `how` must not keep unmatched lookup rows.

    Salting is skipped if the lookup is within Spark's broadcast threshold, since no shuffle is needed. Otherwise, one
    pass over the key columns with a fixed-size sketch finds every key with over `HOT_KEY_FRACTION` of the rows, so
    `df` should be cheap to read twice. A hot key's rows are distributed across all shuffle partitions by input
    partition ID and the `spread_by` columns, and its lookup rows are replicated for each salt. Salts are deterministic
    across task retries.
    """
    if _will_be_broadcast(lookup):
        return df.join(lookup, list(key_cols), how)
    key_hash = F.xxhash64(*key_cols)
    hot_hashes = (
        df.select(key_hash.alias("hash"))
        .freqItems(["hash"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    num_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_offset = F.pmod(F.hash(*key_cols, *spread_by), F.lit(num_salts))
    row_salt = F.when(
        is_hot, (F.spark_partition_id() + salt_offset) % num_salts
    ).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salt = unique_column_name("salt", df, lookup)
    return (
        df.withColumn(salt, row_salt)
        .join(lookup.withColumn(salt, lookup_salts), [*key_cols, salt], how)
        .drop(salt)
    )


def join_bar_as_of(df: DataFrame, bars: DataFrame, as_of_col: str) -> DataFrame:
    """Left join each row to its symbol's latest bar on or before `as_of_col`, with nulls if there is none.

    Each distinct (symbol, date) pair is resolved once, by sorting it with the symbol's bars and forward-filling. The
    sort holds at most two rows per calendar day, however often the symbol appears in `df`. `df` is read at least
    twice, so materialize it with `pin` if it is expensive to compute.
    """
    bar_cols = [name for name in bars.columns if name != "symbol"]
    lookup_keys = pin(df.select("symbol", as_of_col).dropna().distinct())
    date_range = get_date_range(lookup_keys, as_of_col)
    bars = bars_in_effect(bars, *date_range) if date_range else bars.limit(0)
    bar_structs = bars.select(
        "symbol", F.col("date").alias(as_of_col), F.struct(*bar_cols).alias("bar")
    )
    timeline = bar_structs.unionByName(
        lookup_keys, allowMissingColumns=True
    ).withColumn("is_asked", F.isnull("bar"))
    fill_window = (
        Window.partitionBy("symbol")
        .orderBy(as_of_col, "is_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_bars = timeline.withColumn(
        "bar", F.last("bar", ignorenulls=True).over(fill_window)
    ).filter("is_asked")
    return join_salted(
        df,
        as_of_bars.select("symbol", as_of_col, "bar.*"),
        ["symbol", as_of_col],
        "left",
    )


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )
