"""Ingestion of the provider's CSV downloads: one unquoted file per symbol and request.

Column order varies between files and failed requests return error pages, so Spark's CSV reader, which maps columns
by position, is unsuitable. Each file's header is resolved once, then its lines are parsed independently.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.logic import all_of, any_of
from barlake.operators.columns import with_columns_evaluated_once
from barlake.schemas import (
    BAR_PRICE_COLUMNS,
    DATE,
    LONG,
    PRICE,
    RAW_BARS_SCHEMA,
    RAW_PRICE_COLUMNS,
    TIME,
)
from barlake.sources.folders import Folders
from barlake.sources.scratch import workspace

# The provider's header names for each target column, in order of preference.
HEADER_ALIASES = {
    "date": ["Date", "Datetime"],
    "open_price": ["Open"],
    "high_price": ["High"],
    "low_price": ["Low"],
    "close_price": ["Close"],
    "volume": ["Volume"],
}

_LINE_END = r"\r?\n"
_LEADING_DAY = r"\A(?!0000)\d{4}-\d\d-\d\d"
_PLAIN_DECIMAL = r"\A-?\d++(?:\.\d++)?\z"
_INTEGER = r"\A-?\d++\z"


class ImportedFiles(NamedTuple):
    """Output tables of a file import."""

    bars: DataFrame
    unreadable_lines: DataFrame
    files: DataFrame

    def landed_rows(self) -> DataFrame:
        """Return the staged bars in the raw bars schema for loading, deduplicated because downloads overlap."""
        joined_df = self.bars.join(self.files.select("file_id", "landed_at"), "file_id")
        deduplicated_df = joined_df.groupBy("symbol", *HEADER_ALIASES).agg(
            F.min("landed_at").alias("landed_at")
        )
        return deduplicated_df.withColumnsRenamed(
            dict(zip(BAR_PRICE_COLUMNS, RAW_PRICE_COLUMNS))
        ).to(RAW_BARS_SCHEMA)


def import_files(
    spark: SparkSession, files: DataFrame | str, output_dir: str
) -> ImportedFiles:
    """Stage parsed bars, quarantine malformed lines and write a file report, in new directories under `output_dir`.

    `files` is a DataFrame with one row per file, or a directory with one subdirectory of files per symbol.
    """
    if not isinstance(files, DataFrame):
        files = read_folder(spark, str(files))

    def write_and_read(df: DataFrame, table_name: str) -> DataFrame:
        df.write.parquet(f"{output_dir}/{table_name}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{table_name}")

    with workspace(spark) as materialize:
        lines_df = materialize(parse_lines(files))
        return ImportedFiles(
            write_and_read(
                lines_df.filter(F.isnull("problem")).drop("problem", "line"), "bars"
            ),
            write_and_read(
                lines_df.filter(F.isnotnull("problem")).drop(*HEADER_ALIASES),
                "unreadable_lines",
            ),
            write_and_read(build_file_report(files, lines_df), "files"),
        )


def read_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file at `input_dir`/<symbol>/<any name> into one row, keyed by a hash of its path."""
    text_df = spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
    contents_df = text_df.select(
        _uri_to_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_modification_time").cast(TIME).alias("landed_at"),
        F.col("value").alias("body"),
    )
    # The scan returns no row for a zero-byte file, so start from a file listing.
    return (
        _list_file_paths(spark, input_dir)
        .join(contents_df, "path", "left")
        .select(
            F.xxhash64("path").alias("file_id"),
            F.element_at(F.split("path", "/"), -2).alias("symbol"),
            "landed_at",
            F.coalesce("body", F.lit("")).alias("body"),
            "path",
        )
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each line after a valid header into a bar. Malformed lines get a `problem` code and keep their raw text."""
    lines = F.split(F.regexp_replace("body", _LINE_END + r"\z", ""), _LINE_END)
    lines_df = (
        _with_header_layout(files_df)
        .filter("has_columns")
        .select(
            "file_id",
            "symbol",
            "width",
            "places",
            F.posexplode(lines).alias("index", "line"),
        )
        .filter(F.col("index") > 0)
        # File sizes vary by orders of magnitude, so rebalance to avoid skew in the expensive parsing step.
        .hint("rebalance")
        .withColumn("fields", F.split("line", ","))
    )

    def extract_field(column: str, pattern: str) -> Column:
        return F.regexp_extract(F.get("fields", F.col("places")[column]), pattern, 0)

    parsed_columns = {
        "date": extract_field("date", _LEADING_DAY).try_cast(DATE),
        **{
            column: extract_field(column, _PLAIN_DECIMAL).try_cast(PRICE)
            for column in BAR_PRICE_COLUMNS
        },
        "volume": extract_field("volume", _INTEGER).try_cast(LONG),
    }
    error_code = (
        F.when(F.size("fields") != F.col("width"), "FIELD_COUNT")
        .when(F.isnull("date"), "BAD_DAY")
        .when(any_of(F.isnull(column) for column in BAR_PRICE_COLUMNS), "BAD_PRICE")
        .when(F.isnull("volume"), "BAD_VOLUME")
    )
    return lines_df.withColumns(parsed_columns).select(
        "file_id",
        (F.col("index") + 1).alias("line_no"),
        "symbol",
        *parsed_columns,
        error_code.alias("problem"),
        F.when(error_code.isNotNull(), F.col("line")).alias("line"),
    )


def build_file_report(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each file's line counts and `status`: 'read', 'empty' (no data lines) or 'failed' (retry the download)."""
    counts_df = lines_df.groupBy("file_id").agg(
        F.count_if(F.isnull("problem")).alias("readable_lines"),
        F.count("problem").alias("unreadable_lines"),
    )
    has_failed = F.isnull("body") | ((F.col("body") != "") & ~F.col("has_columns"))
    status = (
        F.when(F.col("has_failed"), "failed")
        .when(F.isnull("readable_lines"), "empty")
        .otherwise("read")
    )
    return (
        _with_header_layout(files_df)
        .select(
            *[column for column in files_df.columns if column != "body"],
            has_failed.alias("has_failed"),
        )
        .join(counts_df, "file_id", "left")
        .withColumn("status", status)
        .fillna(0, ["readable_lines", "unreadable_lines"])
        .drop("has_failed")
    )


def _list_file_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the decoded `path` of every file Spark would read under `input_dir`. Listing is distributed by symbol."""
    uri = Folders(spark, input_dir).uri(input_dir)

    def list_visible_entries(
        filesystem: fs.FileSystem, parent: str, recursive: bool
    ) -> Iterator[fs.FileInfo]:
        entries = filesystem.get_file_info(fs.FileSelector(parent, recursive=recursive))
        return (
            entry
            for entry in entries
            if not re.search("/[_.]", entry.path.removeprefix(parent))
        )

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = list_visible_entries(*fs.FileSystem.from_uri(uri), recursive=False)
        yield from pa.Table.from_pylist(
            [{"path": entry.path, "is_file": entry.is_file} for entry in entries]
        ).to_batches()

    def list_leaf_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for top_entry in (row for batch in batches for row in batch.to_pylist()):
            descendants = (
                []
                if top_entry["is_file"]
                else list_visible_entries(filesystem, top_entry["path"], True)
            )
            paths = [top_entry["path"]] * top_entry["is_file"] + [
                entry.path for entry in descendants if entry.is_file
            ]
            yield pa.record_batch(
                {
                    "below": pa.array(
                        [path.removeprefix(root) for path in paths], pa.string()
                    )
                }
            )

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, "path string, is_file boolean"
    )
    files_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(list_leaf_files, "below string")
    return files_df.select(F.concat(_uri_to_path(F.lit(uri)), "below").alias("path"))


def _with_header_layout(files_df: DataFrame) -> DataFrame:
    """Add the header's field count (`width`), required column indexes (`places`) and validity flag (`has_columns`)."""

    def find_column_index(aliases: list[str]) -> Column:
        return (
            F.coalesce(
                *[
                    F.nullif(F.array_position("header", alias), F.lit(0))
                    for alias in aliases
                ]
            ).cast("int")
            - 1
        )

    first_line = F.split("body", _LINE_END, 2)[0]
    return (
        with_columns_evaluated_once(files_df, header=F.split(first_line, ","))
        .withColumn("width", F.size("header"))
        .withColumn(
            "places",
            F.struct(
                *[
                    find_column_index(aliases).alias(column)
                    for column, aliases in HEADER_ALIASES.items()
                ]
            ),
        )
        .withColumn(
            "has_columns",
            all_of(F.col("places")[column].isNotNull() for column in HEADER_ALIASES),
        )
    )


def _uri_to_path(uri: Column) -> Column:
    """Strip the scheme from a file URI and percent-decode it. Plus signs are preserved, not decoded as spaces."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"\A[\w+.-]+:/+", "/"), F.lit("+"), F.lit("%2B")
        )
    )
