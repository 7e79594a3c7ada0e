"""Keyed writes to a plain Parquet directory, built on Spark's append and dynamic partition overwrite.

Parquet has no transactions, so an all-or-nothing write is first completed in a staging directory next to the
table. Staged appends are committed by moving their files; staged replacements by overwriting only the affected
partitions. If a commit is interrupted, reads fail until `recover` completes it.
Only one writer at a time is supported.

Data files are sorted by key so that Parquet page statistics can be used for data skipping.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.functions.dates import date_literal
from barlake.schemas import FIRST_DAY, INT, make_schema
from barlake.sources.folders import Folders
from barlake.sources.parallel import Step, run_in_parallel

_READY, _PUBLISHED = "_READY", "_PUBLISHED"

# The partition values of one leaf directory: its period and bucket, where the table defines them.
Partition = tuple[int, ...]


class UnfinishedWrite(RuntimeError):
    """A write to the table is in progress, or was interrupted and has not been recovered."""


@dataclass(frozen=True)
class DatePartitioning:
    """Partitions a table by calendar period of the date or timestamp column `source`.

    The partition value is yyyyMMdd floor-divided by `divisor`: 2026, 202602 or 20260202.
    """

    column: str
    source: str
    divisor: int

    def of_rows(self) -> Column:
        """Return the expression that computes each row's partition value."""
        date_key = (
            F.year(self.source).cast("long") * 10000
            + F.month(self.source) * 100
            + F.dayofmonth(self.source)
        )
        return F.floor(date_key / self.divisor).cast("int").alias(self.column)

    def of_day(self, day: date) -> int:
        """Return the partition value for a date."""
        return (day.year * 10000 + day.month * 100 + day.day) // self.divisor

    def spans(self, first: date, last: date) -> Column:
        """Return an inclusive date range filter. It also bounds the partition column, which Spark needs for pruning."""
        partition_filter = F.col(self.column).between(
            self.of_day(first), self.of_day(last)
        )
        return partition_filter & F.col(self.source).cast("date").between(
            date_literal(first), date_literal(last)
        )


@dataclass(frozen=True)
class Buckets:
    """Partitions each period into `count` buckets by a stable hash of `source`, so that updates rewrite fewer rows."""

    source: str
    count: int
    column: str = "bucket"

    def of_rows(self) -> Column:
        """Return the expression that computes each row's bucket number."""
        return (
            F.pmod(F.xxhash64(self.source), F.lit(self.count))
            .cast("int")
            .alias(self.column)
        )


def by_year(source_column: str) -> DatePartitioning:
    """Partition by calendar year of `source_column`."""
    return DatePartitioning("year", source_column, 10000)


def partition_by_month(source_column: str) -> DatePartitioning:
    """Partition by calendar month of `source_column`."""
    return DatePartitioning("month", source_column, 100)


def partition_by_day(source_column: str) -> DatePartitioning:
    """Partition by calendar day of `source_column`."""
    return DatePartitioning("day", source_column, 1)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that needs no Python worker."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema.

    `key` uniquely identifies a row and must determine its partition; a table without a key keeps duplicate rows.
    `before_change` is a hook called before every data change, and can abort the change by raising.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    period: DatePartitioning | None = None
    buckets: Buckets | None = None
    before_change: Callable[[], None] = lambda: None

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return bool(self._data_names(self.path) or self._unfinished())

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read the table, optionally only the dates from `first` through `last`. A missing table reads as empty."""
        df = self._stored()
        if first or last:
            df = df.filter(self.period.spans(first or date.min, last or date.max))
        return df.select(self.schema.names)

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` belong to."""
        return (
            self._read_partitions(self._partitions_of(df))
            if self.exists()
            else self.read()
        )

    def create(self) -> None:
        """Create the table if it does not exist. A zero-row file exposes the schema to any Parquet reader."""
        if not self.exists():
            partition_dir = self._folder(
                self.path, (self.period.of_day(FIRST_DAY), 0) if self.period else (0,)
            )
            create_empty_df(self.spark, self.schema).write.parquet(
                partition_dir, mode="append"
            )

    def clear(self) -> None:
        """Truncate the table and abandon any incomplete write."""
        for staging_dir in self._unfinished():
            self._folders.touch(f"{staging_dir}/{_PUBLISHED}")
        if self.exists():
            self.before_change()
            writer = create_empty_df(self.spark, self._stored_schema).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(
                self.path, mode="overwrite", partitionBy=self._partition_columns
            )

    def append(self, df: DataFrame) -> None:
        """Append `df` without deduplicating. An interruption may leave a partial write."""
        self.before_change()
        self._write(self._arranged(df), self.path)

    def append_whole(self, df: DataFrame, after: Sequence[Step] = ()) -> None:
        """Append rows with new keys atomically: after recovery, an interrupted write leaves all of them or none.

        The steps in `after` run concurrently with staging, and the append is committed only if they all succeed.
        """
        self._stage_and_publish(self._arranged(df), "append", after=after)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows not already in the table, leaving existing rows unchanged. Safe to retry after a failure."""
        if self.exists() and self._holds_any(partitions := self._partitions_of(df)):
            df = self._absent(df, self._read_partitions(partitions))
        self.append(df)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing any existing rows with the same key."""
        self.replace(df.select(*self.key), df)

    def replace_slice(self, df: DataFrame, **labels: date) -> None:
        """Add `labels` to `df` as literal columns, and replace all existing rows that match those values with it."""
        label_columns = {name: F.lit(value) for name, value in labels.items()}
        self.replace(
            self.spark.range(1).withColumns(label_columns).drop("id"),
            df.withColumns(label_columns),
        )

    def replace(self, delete_keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match `delete_keys_df` on all of its columns, and insert `df`.

        Every row of `df` must also match `delete_keys_df`, since only its partitions are read. They are rewritten
        only if there are rows to delete. `delete_keys_df` is evaluated repeatedly, so materialize it if expensive.
        """
        if self.exists() and self._holds_any(
            partitions := self._partitions_of(delete_keys_df)
        ):
            existing_df = self._read_partitions(partitions)
            if not existing_df.join(
                delete_keys_df, delete_keys_df.columns, "left_semi"
            ).isEmpty():
                retained_df = existing_df.join(
                    delete_keys_df, delete_keys_df.columns, "left_anti"
                )
                merged_df = self._conformed(
                    retained_df.unionByName(df.select(self.schema.names))
                )
                self._stage_and_publish(merged_df, "overwrite", partitions)
                return
        self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which may be derived from the table itself."""
        self._stage_and_publish(self._conformed(df), "overwrite")

    def compact(self) -> None:
        """Compact partitions that have multiple files, leaving the others untouched."""
        files_df = (
            self._stored()
            .select(*self._partition_columns, "_metadata.file_path")
            .distinct()
        )
        fragmented_partitions = (
            files_df.groupBy(*self._partition_columns)
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
            .collect()
        )
        if fragmented_partitions:
            self.overwrite(
                self._read_partitions([tuple(row) for row in fragmented_partitions])
            )

    def recover(self) -> None:
        """Complete any write that was fully staged but interrupted during its commit."""
        for staging_dir in self._unfinished():
            self.before_change()
            self._publish(staging_dir)

    @cached_property
    def _folders(self) -> Folders:
        return Folders(self.spark, self.path)

    @property
    def _staging(self) -> str:
        parent, _, table_name = self.path.rpartition("/")
        return f"{parent}/_staging/{table_name}"

    @property
    def _splits(self) -> list[DatePartitioning | Buckets]:
        return [spec for spec in (self.period, self.buckets) if spec]

    @property
    def _partition_columns(self) -> list[str]:
        return [spec.column for spec in self._splits]

    @property
    def _stored_schema(self) -> StructType:
        return make_schema(self.schema, **dict.fromkeys(self._partition_columns, INT))

    def _data_names(self, directory: str) -> list[str]:
        return [
            name
            for name in self._folders.names(directory)
            if not name.startswith(("_", "."))
        ]

    def _unfinished(self) -> list[str]:
        staging_dirs = [
            f"{self._staging}/{name}" for name in self._folders.names(self._staging)
        ]
        return [
            staging_dir
            for staging_dir in staging_dirs
            if self._is_unfinished(staging_dir)
        ]

    def _is_unfinished(self, staging_dir: str) -> bool:
        return self._folders.exists(
            f"{staging_dir}/{_READY}"
        ) and not self._folders.exists(f"{staging_dir}/{_PUBLISHED}")

    def _scan(self, path: str) -> DataFrame:
        if not self._folders.exists(path):
            return create_empty_df(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(path)

    def _stored(self) -> DataFrame:
        if self._unfinished():
            raise UnfinishedWrite(
                f"a write to {self.path} has not finished; rerun its job or call recover()"
            )
        return self._scan(self.path)

    def _folder(self, root: str, partition: Partition) -> str:
        return "/".join(
            [
                root,
                *(
                    f"{column}={value}"
                    for column, value in zip(self._partition_columns, partition)
                ),
            ]
        )

    def _partition_folders(self, root: str) -> list[str]:
        """Return the leaf partition directories as path suffixes to append to `root`."""
        suffixes = [""]
        for _ in self._splits:
            suffixes = [
                f"{parent}/{name}"
                for parent in suffixes
                for name in self._data_names(root + parent)
            ]
        return suffixes

    def _partitions_of(self, df: DataFrame) -> list[Partition]:
        partition_exprs = [spec.of_rows() for spec in self._splits]
        return (
            [tuple(row) for row in df.select(partition_exprs).distinct().collect()]
            if partition_exprs
            else [()]
        )

    def _holds_any(self, partitions: list[Partition]) -> bool:
        partition_dirs = (
            self._folder(self.path, partition) for partition in partitions
        )
        return bool(self._unfinished()) or any(
            map(self._folders.exists, partition_dirs)
        )

    def _read_partitions(self, partitions: list[Partition]) -> DataFrame:
        partition_keys = ["/".join(map(str, partition)) for partition in partitions]
        return (
            self._stored()
            .filter(F.concat_ws("/", *self._partition_columns).isin(partition_keys))
            .select(self.schema.names)
        )

    def _absent(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        df = df.select(self.schema.names)
        return (
            df.join(existing_df, list(self.key), "left_anti")
            if self.key
            else df.exceptAll(existing_df)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return (
            df.select(self.schema.names)
            .to(self.schema)
            .select("*", *[spec.of_rows() for spec in self._splits])
        )

    def _arranged(self, df: DataFrame, one_file_per_bucket: bool = False) -> DataFrame:
        """Cluster rows by partition and sort by key. By default, Spark may split a large partition across tasks."""
        df = self._conformed(df)
        if self.buckets and one_file_per_bucket:
            df = df.repartition(*self._partition_columns)
        elif self._splits:
            df = df.hint("rebalance", *self._partition_columns)
        return (
            df.sortWithinPartitions(*self._partition_columns, *self.key)
            if self.key
            else df
        )

    def _write(self, df: DataFrame, path: str, mode: str = "append") -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path, mode=mode, partitionBy=self._partition_columns)

    def _stage_and_publish(
        self,
        df: DataFrame,
        mode: str,
        partitions: Iterable[Partition] = (),
        after: Sequence[Step] = (),
    ) -> None:
        with self._folders.temporary(
            self._staging, mode, keep_if=self._is_unfinished
        ) as staging_dir:
            run_in_parallel(self.spark, lambda: self._write(df, staging_dir), *after)
            for partition in partitions:
                self._folders.make(self._folder(staging_dir, partition))
            self.before_change()
            self._folders.touch(f"{staging_dir}/{_READY}")
            self._publish(staging_dir)

    def _publish(self, staging_dir: str) -> None:
        files_by_partition = {
            subdir: self._data_names(staging_dir + subdir)
            for subdir in self._partition_folders(staging_dir)
        }
        if staging_dir.rpartition("/")[2].startswith("append"):
            for subdir, filenames in files_by_partition.items():
                self._folders.make(self.path + subdir)
                for filename in filenames:
                    if not self._folders.exists(
                        target := f"{self.path}{subdir}/{filename}"
                    ):
                        self._folders.move(f"{staging_dir}{subdir}/{filename}", target)
        else:
            self._write(
                self._arranged(self._scan(staging_dir), one_file_per_bucket=True),
                self.path,
                "overwrite",
            )
            # Dynamic overwrite skips partitions with no remaining rows, so clear them explicitly.
            for subdir in (
                subdir
                for subdir, filenames in files_by_partition.items()
                if not filenames
            ):
                create_empty_df(self.spark, self.schema).write.parquet(
                    self.path + subdir, mode="overwrite"
                )
        self._folders.touch(f"{staging_dir}/{_PUBLISHED}")
