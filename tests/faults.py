"""Fault injection helpers that simulate a cluster failure during a chosen write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from barlake.sources.folders import Folders


@contextmanager
def stopped_in_write_to(folder: str) -> Iterator[None]:
    """Fail the block's first write to a path containing `folder`, leaving a partial write, and assert that it raises.

    The write's first output file is deleted. For an overwrite, the files it replaced are also lost.
    When staged files are moved into place, only the first is moved.
    """
    original_write = DataFrameWriter.parquet
    original_move = Folders.move

    def faulty_move(fs: Folders, source: str, target: str) -> None:
        original_move(fs, source, target)
        if folder in target:
            raise OSError("stopped by the test")

    def faulty_write(writer: DataFrameWriter, path: str, **options) -> None:
        if folder not in path:
            return original_write(writer, path, **options)
        existing_files = list_data_files(path)
        original_write(writer, path, **options)
        for new_file in sorted(list_data_files(path) - existing_files)[:1]:
            new_file.unlink()
        raise OSError("stopped by the test")

    with (
        patch.object(DataFrameWriter, "parquet", faulty_write),
        patch.object(Folders, "move", faulty_move),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def list_data_files(folder: str) -> set[Path]:
    """Return the data files under `folder`. Spark's file names are unique, so equal sets mean nothing was rewritten."""
    return set(Path(folder).rglob("part-*"))


@contextmanager
def unreadable(folder: str) -> Iterator[None]:
    """Temporarily corrupt the data files under `folder`, so any job that reads one within the block fails."""
    original_contents = {path: path.read_bytes() for path in list_data_files(folder)}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"made-up damage, so that this is no Parquet file")
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
