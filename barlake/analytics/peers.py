"""Approximate nearest-neighbour search across all symbols, by cosine similarity of daily returns.

Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002). Short hashes put similar series in the same
bucket, and a longer bit signature estimates the angle between two series. Only symbols and signatures are replicated
across buckets. The full series are joined back to the deduplicated candidate pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value
from barlake.functions.prices import clip, round_ratio
from barlake.operators.joins import join_salted
from barlake.operators.returns import RETURN_CLIP_LIMIT, compute_returns_for_year
from barlake.operators.tiles import (
    BLOCK_SIZE,
    DAYS_IN_YEAR,
    Tile,
    to_matrix,
    compare_in_tiles,
    collect_year_series,
)
from barlake.sources.scratch import pin, workspace

register_pickle_by_value(__name__)

MIN_RETURNS = 60

# Probability that a pair exactly at the similarity threshold shares a bucket. Recall is higher for more similar pairs.
TARGET_RECALL = 0.97

SIGNATURE_BITS = 1024
# Three standard deviations of the Hamming distance between the signatures of two series at an angle of 45 degrees.
DISTANCE_MARGIN = 42


def find_correlated_peers(
    bars: DataFrame,
    year: int,
    top_n: int = 5,
    min_similarity: float = 0.7,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return up to `top_n` most similar peers per symbol. LSH may miss a peer, but reported similarities are exact."""
    series = collect_year_series(
        compute_returns_for_year(bars, year),
        clip(F.col("log_return"), RETURN_CLIP_LIMIT),
        MIN_RETURNS,
    )
    max_distance = SIGNATURE_BITS * math.acos(min_similarity) / math.pi
    with workspace(bars.sparkSession) as materialize:
        series = materialize(
            series.filter((F.array_min("values") < 0) | (F.array_max("values") > 0))
        )
        signatures = materialize(
            _compute_lsh_signatures(
                series,
                *choose_lsh_params(series.count(), min_similarity, block_size),
                seed,
            )
        )
        candidates = compare_in_tiles(
            signatures.select(
                "symbol", "signature", F.posexplode("buckets").alias("table", "bucket")
            ),
            ["table", "bucket"],
            lambda tile: _find_candidate_neighbours(tile, top_n, max_distance),
            "symbol string, peer string",
            block_size,
            lambda rows: np.frombuffer(
                b"".join(rows["signature"].to_pylist()), np.uint64
            ).reshape(len(rows), -1),
        )
        pairs = join_salted(
            materialize(candidates.distinct()),
            series.toDF("peer", "peer_days", "peer_values"),
            ["peer"],
        )
        similarity = F.arrow_udf(_cosine_similarities, "double")(
            "days", "values", "peer_days", "peer_values"
        )
        rank_window = Window.partitionBy("symbol").orderBy(
            round_ratio("similarity").desc(), "peer"
        )
        return pin(
            pairs.join(series, "symbol")
            .select("symbol", "peer", similarity.alias("similarity"))
            .withColumn("position", F.row_number().over(rank_window))
            .filter(
                (F.col("position") <= top_n) & (F.col("similarity") >= min_similarity)
            )
            .drop("position")
        )


def choose_lsh_params(
    num_symbols: int, min_similarity: float, block_size: int
) -> tuple[int, int]:
    """Return the bits per hash that keep buckets smaller than a block, and the hash table count for `TARGET_RECALL`."""
    bits_per_hash = math.ceil(math.log2(max(1, num_symbols / block_size))) + 1
    collision_prob = (
        1 - math.acos(min(min_similarity, 0.99)) / math.pi
    ) ** bits_per_hash
    return bits_per_hash, math.ceil(
        math.log(1 - TARGET_RECALL) / math.log(1 - collision_prob)
    )


def _compute_lsh_signatures(
    series: DataFrame, bits_per_hash: int, num_tables: int, seed: int
) -> DataFrame:
    """Compute each symbol's `signature` and `buckets`, which holds one random-hyperplane hash per hash table."""

    @F.arrow_udf("signature binary, buckets array<bigint>")
    def hash_series(days: pa.Array, values: pa.Array) -> pa.Array:
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (DAYS_IN_YEAR, SIGNATURE_BITS + num_tables * bits_per_hash)
        )
        signatures, bucket_bits = np.split(
            to_matrix(days, values, 0.0) @ hyperplanes > 0, [SIGNATURE_BITS], axis=1
        )
        bucket_ids = bucket_bits.reshape(-1, bits_per_hash) @ (
            1 << np.arange(bits_per_hash)
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(0, len(bucket_ids) + 1, num_tables, dtype=np.int32), bucket_ids
        )
        packed_signatures = pa.array(
            [row.tobytes() for row in np.packbits(signatures, axis=1)]
        )
        return pa.StructArray.from_arrays(
            [packed_signatures, buckets], ["signature", "buckets"]
        )

    return series.select("symbol", hash_series("days", "values").alias("sides")).select(
        "symbol", "sides.*"
    )


def _find_candidate_neighbours(tile: Tile, top_n: int, max_distance: float) -> pa.Table:
    """Find each symbol's candidate peers by the Hamming distance between signatures.

    The cutoff is the distance to the farthest of its `top_n` nearest neighbours, capped at `max_distance`, plus
    `DISTANCE_MARGIN`.
    """
    candidates = []
    for query_idx, peer_idx in [(tile.left, tile.right), (tile.right, tile.left)][
        : 2 - tile.is_diagonal
    ]:
        # Break ties between identical signatures by keeping only the first `top_n + 1` symbols.
        _, signature_ids = np.unique(tile.series[peer_idx], axis=0, return_inverse=True)
        peer_idx = peer_idx[
            np.tril(signature_ids[:, None] == signature_ids).sum(axis=1) <= top_n + 1
        ]
        distance = np.where(query_idx[:, None] == peer_idx, np.inf, 0.0)
        for word in tile.series.T:
            distance += np.bitwise_count(word[query_idx, None] ^ word[peer_idx])
        nth_distance = np.sort(distance, axis=1)[:, :top_n].max(
            axis=1, initial=0, keepdims=True
        )
        rows, columns = np.nonzero(
            distance <= np.minimum(nth_distance, max_distance) + DISTANCE_MARGIN
        )
        candidates.append(
            pa.table(
                {
                    "symbol": tile.symbols.take(query_idx[rows]),
                    "peer": tile.symbols.take(peer_idx[columns]),
                }
            )
        )
    return pa.concat_tables(candidates)


def _cosine_similarities(
    days: pa.Array, values: pa.Array, peer_days: pa.Array, peer_values: pa.Array
) -> pa.Array:
    vectors = to_matrix(days, values, 0.0)
    peer_vectors = to_matrix(peer_days, peer_values, 0.0)
    norm_products = np.linalg.norm(vectors, axis=1) * np.linalg.norm(
        peer_vectors, axis=1
    )
    return pa.array(((vectors * peer_vectors).sum(axis=1) / norm_products).clip(-1, 1))
