"""Scratch space in the folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results written there outlive any executor, and later stages are planned with their true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.folders import Folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize `rows` to a scratch table and return it, for results that must stay readable by the caller."""
    return _write_and_read(
        rows,
        new_scratch_path(rows.sparkSession, "pinned"),
        rows.sparkSession,
        compression,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Use instead of `pin` when Parquet would not preserve row order, column names or types."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_scratch_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames like `pin`, and delete its tables on exit."""
    scratch_dir = get_scratch_dir(spark).rstrip("/")
    with Folders(spark, scratch_dir).temporary(scratch_dir, "work") as temp_dir:
        yield lambda rows: _write_and_read(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", spark
        )


def _write_and_read(
    rows: DataFrame, path: str, spark: SparkSession, compression: str = "snappy"
) -> DataFrame:
    # Dictionary encoding takes a third of the write time, which isn't worth it for a table read only a few times.
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=compression
    )
    return spark.read.schema(rows.schema).parquet(path)
