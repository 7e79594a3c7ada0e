"""Tests for keyed Parquet writes and scratch storage."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from barlake.schemas import DATE, LONG, STRING, make_schema
from barlake.sources.scratch import CHECKPOINT_DIR_KEY, pin, get_scratch_dir, workspace
from barlake.sources.table import Table, UnfinishedWrite, by_year
from tests.builders import day, make_df
from tests.compare import assert_same_rows
from tests.faults import list_data_files, stopped_in_write_to

SCHEMA = make_schema(name=STRING, date=DATE, value=LONG)
OLD = day("2023-12-31")
NEW = day("2024-01-01")
LATER = day("2025-06-01")
STORED_ROWS = [("a", OLD, 1), ("a", NEW, 2), ("b", NEW, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, SCHEMA, [dict(zip(SCHEMA.names, row)) for row in values]
    )


@pytest.fixture(params=[by_year("date"), None], ids=["by_year", "whole"])
def table(request, spark, tmp_path, rows) -> Table:
    populated_table = Table(
        spark, f"{tmp_path}/table", SCHEMA, ["name", "date"], request.param
    )
    populated_table.append(rows(*STORED_ROWS))
    return populated_table


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    missing_table = Table(
        spark, f"{tmp_path}/table", SCHEMA, ["name", "date"], by_year("date")
    )
    assert not missing_table.exists()
    assert missing_table.read(OLD, NEW).schema == SCHEMA
    assert missing_table.read().isEmpty()


def test_upsert_overwrites_with_null_and_preserves_other_rows(table, rows):
    for _ in range(2):
        table.upsert(rows(("a", NEW, None), ("c", LATER, 4)))
        assert_same_rows(
            table.read(),
            [("a", OLD, 1), ("a", NEW, None), ("b", NEW, 3), ("c", LATER, 4)],
        )


def test_upsert_of_new_keys_does_not_rewrite_files(table, rows):
    files_before = list_data_files(table.path)
    table.upsert(rows(("c", NEW, 4)))
    assert files_before < list_data_files(table.path)


def test_insert_missing_skips_existing_keys(table, rows):
    table.insert_missing(rows(("a", NEW, 9), ("c", NEW, 4)))
    assert_same_rows(table.read(), [*STORED_ROWS, ("c", NEW, 4)])


def test_insert_missing_without_key_keeps_duplicates_and_is_idempotent(
    spark, tmp_path, rows
):
    log_table = Table(spark, f"{tmp_path}/log", SCHEMA, period=by_year("date"))
    log_table.insert_missing(rows((None, NEW, 1)))
    for _ in range(2):
        log_table.insert_missing(rows(*[(None, NEW, 1)] * 3))
    assert log_table.read().count() == 3


def test_replace_can_delete_last_row_in_partition(table, rows):
    table.replace(rows(STORED_ROWS[0]).drop("value"), rows())
    assert_same_rows(table.read(), STORED_ROWS[1:])


def test_interrupted_rewrite_blocks_reads_and_writes_until_recovered(table, rows):
    with stopped_in_write_to(table.path):
        table.upsert(rows(("a", NEW, 9)))
    for operation in (table.read, lambda: table.insert_missing(rows(("c", LATER, 4)))):
        with pytest.raises(UnfinishedWrite):
            operation()
    table.recover()
    assert_same_rows(table.read(), [("a", OLD, 1), ("a", NEW, 9), ("b", NEW, 3)])


def test_recovered_write_is_not_replayed_over_later_writes(table, rows):
    with stopped_in_write_to(table.path):
        table.upsert(rows(("a", NEW, 9)))
    table.recover()
    table.upsert(rows(*STORED_ROWS))
    table.recover()
    assert_same_rows(table.read(), STORED_ROWS)


def test_interrupted_staging_leaves_table_unchanged(table, rows):
    with stopped_in_write_to("_staging"):
        table.upsert(rows(("a", NEW, 9)))
    table.recover()
    assert_same_rows(table.read(), STORED_ROWS)


def test_interrupted_append_recovers_without_duplicates(table, rows):
    new_rows = [("c", OLD, 4), ("c", LATER, 5)]
    with stopped_in_write_to(table.path):
        table.append_whole(rows(*new_rows))
    table.recover()
    assert_same_rows(table.read(), STORED_ROWS + new_rows)


def test_clear_empties_all_partitions_in_dynamic_overwrite_mode(table, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.clear()
    assert table.read().isEmpty()


def test_pin_materializes_rows_in_checkpoint_dir(spark, rows):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path
        for path in pin(rows(*STORED_ROWS)).inputFiles()
    )


def test_workspace_removes_only_its_own_tables(spark, rows):
    pin(rows(*STORED_ROWS))
    paths_before = set(Path(get_scratch_dir(spark)).iterdir())
    with workspace(spark) as materialize:
        assert_same_rows(materialize(rows(*STORED_ROWS)), STORED_ROWS)
    assert set(Path(get_scratch_dir(spark)).iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(session)
