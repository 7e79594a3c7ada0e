"""Deduplicate lines across documents using a sharded minimal perfect hash.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are counted as 128-bit hashes; the lines
themselves are never shuffled or joined. Distinct hashes that occur in multiple documents are sharded, and each shard
gets a perfect hash function whose slots index three arrays: fingerprint, document count and minimum doc_id. This takes
about 20 bytes per key. A line whose fingerprint does not match its slot is not duplicated across documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.perfect_hash import PerfectHash
from barlake.llm.text import (
    as_numpy,
    split_lines,
    lengths_to_offsets,
    iter_chunks,
    segment_ids,
    segment_sums,
    make_text_udf,
)
from barlake.operators.columns import unique_column_name
from barlake.operators.joins import join_salted
from barlake.sources.scratch import pin, workspace

register_pickle_by_value(__name__)

SHARD_SCHEMA = "shard bigint, level_bits array<bigint>, bits binary, fingerprints binary, counts binary, owners binary"
CLEANED_SCHEMA = "text string, n_lines bigint, n_dropped bigint"
BYTES_PER_KEY = 21
CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class LineIndex:
    """An index of duplicate lines: one row per serialised shard, plus the metadata needed for lookups."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_length: int


def build_line_index(
    docs: DataFrame, min_length: int = 10, keys_per_shard: int = 50_000
) -> LineIndex:
    """Index every key of at least `min_length` code points that occurs under two or more distinct `doc_id` values."""
    counts = (
        _hash_lines(docs.select("text", "doc_id"), min_length)
        .groupBy("high", "low")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("owner"))
    )
    with workspace(docs.sparkSession) as materialize:
        duplicates = materialize(counts.filter(F.col("n_docs") > 1))
        n_keys = duplicates.count()
        n_shards = max(1, math.ceil(n_keys / keys_per_shard))
        shards = (
            duplicates.withColumn("shard", _shard_id(n_shards))
            .groupBy("shard")
            .applyInArrow(_build_shard, SHARD_SCHEMA)
        )
        return LineIndex(pin(shards), n_shards, n_keys, min_length)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_docs: int = 2,
    max_broadcast_bytes: int = 32 << 20,
    probes_per_group: int = 1_000_000,
) -> DataFrame:
    """Drop lines from `text` whose key occurs in at least `min_docs` documents, except in the smallest `doc_id`.

    Every row is returned, with `n_lines` (before dropping) and `n_dropped`. Null or empty text is one empty line.
    Rows with the same doc_id count as one document. Rows with a null doc_id are not counted and never keep such lines.

    `index` is built from `docs` by default. It is broadcast if it fits in `max_broadcast_bytes`. Otherwise, the line
    hashes are shuffled to its shards in groups of about `probes_per_group`. Both strategies give the same result.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    index = index or build_line_index(docs)
    if index.n_keys * BYTES_PER_KEY <= max_broadcast_bytes:
        return _with_cleaned_columns(docs, _clean_with_broadcast(index, min_docs))

    key_col = unique_column_name("row_key", docs)
    dropped_col = unique_column_name("dropped", docs)
    keyed_docs = docs.withColumn(
        key_col, F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    )
    probes = _hash_lines(
        keyed_docs.select("text", F.col(key_col).alias("row_key")), index.min_length
    )
    lines_to_drop = _probe_distributed_index(
        probes, index, min_docs, probes_per_group
    ).toDF(key_col, dropped_col)
    cleaned = make_text_udf(_drop_numbered_lines, CLEANED_SCHEMA)("text", dropped_col)
    return _with_cleaned_columns(
        keyed_docs.join(lines_to_drop, key_col, "left"), cleaned
    ).drop(key_col, dropped_col)


class _Shard:
    """A deserialised index shard, ready for lookups."""

    def __init__(self, shard_row: Mapping) -> None:
        self.function = PerfectHash(shard_row["level_bits"], shard_row["bits"])
        self.fingerprints = np.frombuffer(shard_row["fingerprints"], "<u8")
        self.counts = np.frombuffer(shard_row["counts"], "<u4")
        self.owners = np.frombuffer(shard_row["owners"], "<i8")

    def must_drop(
        self, hashes: np.ndarray, doc_ids: pa.Array, min_docs: int
    ) -> np.ndarray:
        """Return a mask of the lines that occur in at least `min_docs` documents and are owned by another doc_id."""
        slots = self.function.slots(hashes)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        has_other_owner = as_numpy(
            pc.not_equal(doc_ids, self.owners[slots]).fill_null(True)
        )
        return is_indexed & has_other_owner & (self.counts[slots] >= min_docs)


def _build_shard(keys: pa.Table) -> pa.Table:
    hashes = _extract_hashes(keys)
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    shard_row = {
        "shard": keys["shard"][0].as_py(),
        "level_bits": perfect_hash.level_bits,
        "bits": perfect_hash.bits,
        "fingerprints": hashes[slot_order, 1].astype("<u8").tobytes(),
        "counts": np.minimum(as_numpy(keys["n_docs"])[slot_order], 2**32 - 1)
        .astype("<u4")
        .tobytes(),
        "owners": as_numpy(keys["owner"])[slot_order].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([shard_row])


def _clean_with_broadcast(index: LineIndex, min_docs: int) -> Column:
    broadcast_shards = index.shards.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_length = index.min_length

    def deduplicate_lines(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        lines, offsets = split_lines(texts)
        line_indices, hashes = _hash_keys(lines, min_length)
        line_doc_ids = doc_ids.take(segment_ids(offsets)[line_indices])
        shard_ids = hashes[:, 0].view(np.int64) % n_shards
        is_dropped = np.zeros(len(lines), bool)
        for shard in broadcast_shards.value:
            indices = np.flatnonzero(shard_ids == shard["shard"])
            is_dropped[line_indices[indices]] = _Shard(shard).must_drop(
                hashes[indices], line_doc_ids.take(indices), min_docs
            )
        return _drop_masked_lines(lines, offsets, is_dropped)

    return make_text_udf(deduplicate_lines, CLEANED_SCHEMA, CHUNK_BYTES)(
        "text", "doc_id"
    )


def _probe_distributed_index(
    probes: DataFrame, index: LineIndex, min_docs: int, probes_per_group: int
) -> DataFrame:
    """Return the line numbers to drop for each `row_key`. Each shard is replicated once per group of its probes."""

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        if not (probe_table.num_rows and shard_table.num_rows):
            return probe_table.select(["row_key", "line_no"]).slice(0, 0)
        doc_ids = pc.struct_field(probe_table["row_key"], "doc_id")
        is_dropped = _Shard(shard_table.to_pylist()[0]).must_drop(
            _extract_hashes(probe_table), doc_ids, min_docs
        )
        return probe_table.select(["row_key", "line_no"]).filter(is_dropped)

    with workspace(probes.sparkSession) as materialize:
        probes = materialize(probes.withColumn("shard", _shard_id(index.n_shards)))
        replica_counts = materialize(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / probes_per_group).alias("n_copies")
            )
        )
        salted_probes = join_salted(
            probes, replica_counts, ["shard"], spread_by=["row_key"]
        )
        salted_probes = salted_probes.withColumn(
            "copy", F.pmod(F.xxhash64("row_key", "line_no"), "n_copies")
        )
        replicas = index.shards.join(replica_counts, "shard")
        replicas = replicas.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
        ).drop("n_copies")
        groups = (
            salted_probes.drop("n_copies")
            .groupBy("shard", "copy")
            .cogroup(replicas.groupBy("shard", "copy"))
        )
        lines_to_drop = groups.applyInArrow(
            probe_shard, probes.select("row_key", "line_no").schema
        )
        return pin(
            lines_to_drop.groupBy("row_key").agg(
                F.collect_set("line_no").alias("dropped")
            )
        )


def _hash_lines(df: DataFrame, min_length: int) -> DataFrame:
    """Expand (text, id) rows into the id, `line_no` and key hash (`high`, `low`) of each line meeting `min_length`."""
    id_field = df.schema[1]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, ids in iter_chunks(*batch.columns, piece_bytes=CHUNK_BYTES):
                lines, offsets = split_lines(texts)
                line_indices, hashes = _hash_keys(lines, min_length)
                row_indices = segment_ids(offsets)[line_indices]
                columns = [
                    ids.take(row_indices),
                    line_indices - offsets[row_indices],
                    *hashes.view(np.int64).T,
                ]
                yield pa.record_batch(
                    columns, [id_field.name, "line_no", "high", "low"]
                )

    return df.mapInArrow(
        hash_batches,
        f"struct<{id_field.simpleString()},line_no:bigint,high:bigint,low:bigint>",
    )


def _hash_keys(lines: pa.Array, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and key hashes of the lines whose key has at least `min_length` code points."""
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest, as_numpy(keys.cast(pa.large_binary()))[line_indices]
        )
    )
    return line_indices, np.frombuffer(digests, "<u8").reshape(-1, 2)


def _extract_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack([as_numpy(table["high"]), as_numpy(table["low"])]).view(
        np.uint64
    )


def _shard_id(n_shards: int) -> Column:
    return F.pmod("high", F.lit(n_shards))


def _drop_numbered_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
    lines, offsets = split_lines(texts)
    doc_offsets = np.repeat(
        offsets[:-1], line_numbers.value_lengths().fill_null(0).to_numpy()
    )
    is_dropped = np.zeros(len(lines), bool)
    is_dropped[doc_offsets + line_numbers.flatten().to_numpy()] = True
    return _drop_masked_lines(lines, offsets, is_dropped)


def _drop_masked_lines(
    lines: pa.Array, offsets: np.ndarray, is_dropped: np.ndarray
) -> pa.Array:
    n_lines = np.diff(offsets)
    n_dropped = segment_sums(is_dropped, offsets)
    retained_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_lines - n_dropped), lines.filter(~is_dropped)
    )
    texts = pc.binary_join(retained_lines, pa.scalar("\n", lines.type))
    return pa.StructArray.from_arrays(
        [texts, n_lines, n_dropped], ["text", "n_lines", "n_dropped"]
    )


def _with_cleaned_columns(docs: DataFrame, cleaned: Column) -> DataFrame:
    return docs.withColumns(
        {name: cleaned[name] for name in ("text", "n_lines", "n_dropped")}
    )
