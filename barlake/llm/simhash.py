"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle search.

Any two fingerprints within Hamming distance d have a midpoint. Each distinct fingerprint therefore emits all variants
within half that radius, and a single shuffle on the variant co-locates every close pair. Skew is bounded: a variant
matches at most as many fingerprints as a fingerprint has variants (65 for d = 2), however many duplicates there are.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.text import (
    as_numpy,
    lengths_to_offsets,
    segment_sums,
    make_text_udf,
    split_words,
)
from barlake.operators.columns import unique_column_name
from barlake.operators.components import connected_components
from barlake.operators.joins import join_salted
from barlake.sources.scratch import pin

register_pickle_by_value(__name__)

HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lower-cased, including duplicates. A text with fewer than
    `shingle_words` words is a single shingle. A null text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        shingles, offsets = _build_shingles(pc.ascii_lower(texts), shingle_words)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        ).view(np.int64)
        bit_counts = np.column_stack(
            [segment_sums((hashes >> bit) & 1, offsets) for bit in range(64)]
        )
        majority = 2 * bit_counts > np.diff(offsets)[:, None]
        return pa.array(np.packbits(majority, bitorder="little").view("<i8"))

    return make_text_udf(compute_fingerprints, "bigint")(text)


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return edges (`fingerprint`, `neighbour`) that connect all distinct fingerprints within `max_distance` bits.

    Among fingerprints sharing a variant, the smallest one within `max_distance // 2` bits of it is close to all the
    others. Linking each to this hub gives the same connected components as emitting every pair.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(outer_radius + 1)
        for bits in combinations(range(64), size)
    ]
    # The fingerprints are small in bytes, so Spark would use only a few partitions although each explodes to many rows.
    # Repartition by a hash because Spark would skip a second shuffle on the same key.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, F.xxhash64("fingerprint"))
    )
    variants = variants.withColumn(
        "flip", F.explode(F.lit(np.array(masks, np.uint64).view(np.int64)))
    )
    # Shuffle the flip mask instead of the fingerprint, since the masks compress to almost nothing.
    variants = variants.select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "flip"
    )
    fingerprint = F.col("variant").bitwiseXOR(F.col("flip"))
    hub = F.min(F.when(F.bit_count("flip") <= inner_radius, fingerprint)).over(
        Window.partitionBy("variant")
    )
    pairs = variants.select(fingerprint.alias("fingerprint"), hub.alias("neighbour"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("neighbour")))
    return pairs.filter(distance.between(1, max_distance)).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest doc_id in its connected component).

    Texts without words are matched like any other, and duplicate rows are preserved. A row with a null doc_id can
    connect other rows but never supplies the component_id; a group of only such rows has a null component_id.
    """
    fingerprints = pin(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    roots = connected_components(
        fingerprint_links(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = join_salted(
        fingerprints, roots, ["fingerprint"], "left", spread_by=["doc_id"]
    )
    with_roots = pin(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("n_rows")
    )
    labelled = join_salted(
        with_roots,
        components.filter(F.col("n_rows") > 1),
        ["root"],
        "left",
        spread_by=["doc_id"],
    )
    return labelled.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each near-duplicate group.

    Rows sharing a doc_id count as one document, keeping the row whose text sorts first. Null doc_ids are always kept.
    Texts are joined only to the ids that have rows to drop, so they aren't shuffled if Spark can broadcast those ids.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    id_col = unique_column_name("doc", docs)
    row_number_col = unique_column_name("copy", docs)
    ids = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_first"),
        F.count("*").alias("n_rows"),
    )
    affected_ids = pin(
        ids.filter(~F.col("is_first") | (F.col("n_rows") > 1)).select(
            F.col("doc_id").alias(id_col), "is_first"
        )
    )
    join_condition = F.col("doc_id") == F.col(id_col)
    unaffected_docs = docs.join(
        affected_ids.select(id_col), join_condition, "left_anti"
    )
    duplicate_ids = affected_ids.filter("is_first").select(id_col)
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicates = docs.join(duplicate_ids, join_condition, "left_semi")
    duplicates = duplicates.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
    )
    return unaffected_docs.union(
        duplicates.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )


def _build_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingles as bytes, and the per-text offsets into it."""
    words, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    offsets = lengths_to_offsets(n_shingles)
    starts = np.arange(offsets[-1]) + np.repeat(
        word_offsets[:-1] - offsets[:-1], n_shingles
    )
    text_ends = np.repeat(word_offsets[1:], n_shingles)
    parts = [
        words.take(pa.array(starts + shift, mask=starts + shift >= text_ends))
        for shift in range(shingle_words)
    ]
    joined = pc.binary_join_element_wise(
        *parts, pa.scalar(" ", words.type), null_handling="skip"
    )
    return as_numpy(joined.cast(pa.large_binary())), offsets
