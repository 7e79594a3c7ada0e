"""Read and write token ids as range-coded blocks, in ascending order of `doc_id`.

Each task writes one shard: a file of blocks that each contain whole documents and can be decoded independently (see
`range_coder`). The files are uncompressed Parquet with one row per block, so that Spark commits them atomically on any
storage, and the index columns can be read without the blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.range_coder import (
    CorruptBlockError,
    checksum,
    decode_block,
    encode_block,
)
from barlake.llm.text import lengths_to_offsets, iter_chunks
from barlake.llm.tokenizing import TextEncoder

register_pickle_by_value(__name__)

# `offset` is the token count of the shard's preceding blocks; `lengths` has the token count of each of `doc_ids`.
BLOCK_SCHEMA = "offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
CHUNK_BYTES = 4 << 20

# A batch of documents, as (doc_ids, token count per document, flattened token ids).
TokenBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 21,
    n_shards: int | None = None,
) -> None:
    """Tokenize each row's full `text`, append `end_id`, and write the token ids to the new directory `path`.

    A block ends with the document that brings it to at least `block_ids` tokens. A null or empty text yields only
    `end_id`. Rows with the same doc_id are all written, ordered by text, and null doc_ids sort first. Empty input
    produces no blocks. `tokenizer_path` is read on the driver and broadcast to the executors. If `n_shards` is not set,
    Spark chooses the number of files as for any shuffle.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        offset = 0
        for doc_ids, lengths, ids in _group_into_blocks(
            _tokenize_batches(batches, broadcast.value["encoder"], end_id), block_ids
        ):
            row = [
                [offset],
                [len(ids)],
                _to_single_list_array(doc_ids),
                _to_single_list_array(pa.array(lengths)),
                [encode_block(ids)],
            ]
            yield pa.record_batch(
                row, ["offset", "n_ids", "doc_ids", "lengths", "block"]
            )
            offset += len(ids)

    rows = docs.select("text", F.col("doc_id").cast("bigint"))
    partitioned = (
        rows.repartitionByRange(n_shards, "doc_id")
        if n_shards
        else rows.repartitionByRange("doc_id")
    )
    blocks = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_shard, BLOCK_SCHEMA
    )
    # Small row groups let a reader load a few blocks at a time, and let Spark split a large file across tasks.
    write_options = {
        "parquet.enable.dictionary": False,
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    blocks.withColumn("shard", F.spark_partition_id()).write.options(
        **write_options
    ).parquet(path, compression="none")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify all blocks into per-document `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the document's global token offset. A corrupt block fails the job with `CorruptBlockError`.
    """
    blocks = spark.read.schema(f"{BLOCK_SCHEMA}, shard int").parquet(path)
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    # One row per written file, so the number of write tasks bounds both the window and the broadcast.
    with_offsets = blocks.join(
        F.broadcast(shard_sizes.select("shard", shard_start.alias("shard_start"))),
        "shard",
    )
    with_offsets = with_offsets.select(
        (F.col("shard_start") + F.col("offset")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns):
                ids, offsets = decode_block(block.as_py()), lengths_to_offsets(
                    lengths.values.to_numpy()
                )
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "the documents' lengths don't add up to the block's"
                    )
                columns = {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids_crc32": [
                        checksum(doc_tokens)
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        offsets, pa.array(ids, pa.int32())
                    )
                yield pa.record_batch(columns)

    summary_schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return with_offsets.mapInArrow(
        decode, f"{summary_schema}, ids array<int>" if with_ids else summary_schema
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[TokenBatch]:
    for batch in batches:
        for texts, doc_ids in iter_chunks(*batch.columns, piece_bytes=CHUNK_BYTES):
            ids, lengths = encoder.encode(texts)
            yield doc_ids, lengths + 1, np.insert(ids, np.cumsum(lengths), end_id)


def _group_into_blocks(
    batches: Iterable[TokenBatch], block_ids: int
) -> Iterator[TokenBatch]:
    """Rebatch whole documents into the smallest blocks of at least `block_ids` tokens. The last may be shorter."""
    doc_ids = pa.array([], pa.int64())
    lengths = np.empty(0, np.int64)
    ids = np.empty(0, np.uint32)
    for batch_doc_ids, batch_lengths, batch_token_ids in batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        lengths = np.concatenate([lengths, batch_lengths])
        ids = np.concatenate([ids, batch_token_ids])
        while len(ids) >= block_ids:
            offsets = lengths_to_offsets(lengths)
            n_docs = int(np.searchsorted(offsets, block_ids))
            yield doc_ids[:n_docs], lengths[:n_docs], ids[: offsets[n_docs]]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[offsets[n_docs] :]
    if len(ids):
        yield doc_ids, lengths, ids


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
