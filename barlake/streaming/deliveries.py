"""Helpers for reading and processing a stream in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Split a backlog into micro-batches of about this size, so that a failure loses at most one batch of work.
MAX_BATCH_BYTES = 256 * 2**30

# By default Spark ignores files over a week older than the newest, which could skip files restored from an archive.
MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in `landing_dir`, limiting each micro-batch by size or file count."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=MAX_FILE_AGE, **rate_limit)
        .parquet(str(landing_dir))
    )


def process_available_batches(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `process_batch` with each unprocessed micro-batch and its batch ID, checkpointing under `job_dir`."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{job_dir}/_progress"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
