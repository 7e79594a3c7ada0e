"""The warehouse: a star schema of tickers, calendar and daily bars, plus job audit tables, in one directory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.calendar import build_calendar
from barlake.schemas import (
    BAR_KEY,
    DATE,
    FIRST_DAY,
    LAST_SEEDED_DAY,
    LONG,
    STRING,
    TIME,
    make_schema,
)
from barlake.sources.folders import Folders
from barlake.sources.inputs import read_bars, read_tickers, table_path
from barlake.sources.lease import Lease, sole_writer
from barlake.sources.parallel import Step, run_in_parallel
from barlake.sources.scratch import new_scratch_path, workspace
from barlake.sources.table import (
    Buckets,
    Table,
    partition_by_day,
    partition_by_month,
    by_year,
)

LOAD_REJECTS_SCHEMA = make_schema(
    schemas.RAW_BARS_SCHEMA, bar_date=DATE, reasons=STRING, run_day=DATE
)

LOAD_OUTCOMES_SCHEMA = make_schema(
    run_at=TIME,
    symbol=STRING,
    status=STRING,
    rows_dropped=LONG,
    rows_rejected=LONG,
    rows_loaded=LONG,
    loaded_from=DATE,
    loaded_through=DATE,
)

APPLIED_CORRECTIONS_SCHEMA = make_schema(
    symbol=STRING, date=DATE, issued_at=TIME, correction_id=LONG, outcome=STRING
)

CORRECTION_REJECTS_SCHEMA = make_schema(schemas.CORRECTIONS_SCHEMA, reasons=STRING)

HIGH_WATERMARKS_SCHEMA = make_schema(symbol=STRING, date=DATE)

MIN_BUCKETS = 4
BYTES_PER_BUCKET = 1 << 30
_BUCKETS_MARKER = "_buckets-"


class Warehouse:
    """The warehouse tables under `root`, on any file system that Spark can write to.

    Each year of bars is hash-partitioned by symbol into `buckets`; aim for one bucket per gigabyte of the fact table.
    The bucket count is fixed by the first write and read from the warehouse afterwards.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = MIN_BUCKETS
    ) -> None:
        self.spark = spark
        self.root = root = str(root).rstrip("/")
        self._folders = Folders(spark, root)
        bucket_markers = [
            name
            for name in self._folders.names(root)
            if name.startswith(_BUCKETS_MARKER)
        ]
        symbol_buckets = Buckets(
            "symbol",
            (
                int(bucket_markers[0].removeprefix(_BUCKETS_MARKER))
                if bucket_markers
                else buckets
            ),
        )
        self._lease: Lease | None = None
        make_table = partial(Table, spark, before_change=self._confirm_lease)
        self._positions = make_table(f"{root}/load_positions", HIGH_WATERMARKS_SCHEMA)
        self.tickers = make_table(
            f"{root}/dim_tickers", schemas.TICKERS_SCHEMA, ["symbol"]
        )
        self.calendar = make_table(f"{root}/dimtime", schemas.CALENDAR_SCHEMA, ["date"])
        self.bars = Table(
            spark,
            f"{root}/fact_ohlcv",
            schemas.BARS_SCHEMA,
            BAR_KEY,
            by_year("date"),
            symbol_buckets,
            self._before_bars_change,
        )
        self.load_rejects = make_table(
            f"{root}/load_rejects",
            LOAD_REJECTS_SCHEMA,
            period=partition_by_day("run_day"),
        )
        self.load_outcomes = make_table(
            f"{root}/load_outcomes",
            LOAD_OUTCOMES_SCHEMA,
            ["run_at", "symbol"],
            partition_by_day("run_at"),
        )
        self.applied_corrections = make_table(
            f"{root}/applied_corrections",
            APPLIED_CORRECTIONS_SCHEMA,
            BAR_KEY,
            by_year("date"),
        )
        self.correction_rejects = make_table(
            f"{root}/correction_rejects",
            CORRECTION_REJECTS_SCHEMA,
            ["correction_id"],
            partition_by_month("issued_at"),
        )

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Acquire the write lease and recover interrupted writes. Raise `Busy` if another job holds it.

        If this job stalls until its lease expires, its next write raises `LeaseLost`.
        """
        with self._leased():
            audit_tables = (
                self.applied_corrections,
                self.load_outcomes,
                self.load_rejects,
            )
            for table in (self.tickers, *audit_tables, self.bars):
                table.recover()
            yield

    def set_up(self) -> None:
        """Create missing tables and calendar dates. Idempotent: existing rows are left unchanged."""
        with self.writing():
            self._create_star()

    def rebuild(self, *, discard_all_rows: bool) -> None:
        """Truncate the star schema tables and reseed the calendar. Rerun to complete an interrupted rebuild.

        Load outcomes and applied corrections are cleared along with the bars they describe; quarantined rows are kept.
        """
        if not discard_all_rows:
            raise ValueError(
                "a rebuild discards every ticker and bar; pass discard_all_rows=True to ask for it"
            )
        with self._leased():
            # Truncate the fact table first so that a failure never leaves bars without their dimension rows.
            for table in (
                self.bars,
                self.applied_corrections,
                self.load_outcomes,
                self.tickers,
                self.calendar,
            ):
                table.clear()
            self._create_star()

    def extend_calendar(self, first: date, last: date) -> None:
        """Insert any missing calendar dates from `first` through `last`."""
        dates_df = build_calendar(self.spark, first, last)
        if not dates_df.join(self.calendar.read(), "date", "left_anti").isEmpty():
            self.calendar.insert_missing(dates_df)

    def import_tables(self, tickers_df: DataFrame, bars_df: DataFrame) -> None:
        """Import exported tickers and bars as is, skipping rows whose key already exists."""
        with self.writing():
            steps = partial(self.tickers.insert_missing, tickers_df), partial(
                self.bars.insert_missing, bars_df
            )
            run_in_parallel(self.spark, *steps)

    def compact(self) -> None:
        """Compact the fact table so that a symbol's bars for a year are in one file. Skip single-file buckets."""
        with self.writing():
            self.bars.compact()

    def positions(self) -> DataFrame:
        """Return the high watermark for each `symbol`: the `date` of its latest bar.

        Watermarks have their own table so that loads need not scan the bars. Any change to the bars invalidates it;
        `add_bars` and `upsert_bars` refresh it. After other changes or a failure, one scan of the bars is needed.
        """
        return (
            self._positions.read()
            if self._has_positions()
            else _get_latest_dates(self.bars.read())
        )

    def add_bars(self, bars_df: DataFrame, after: Sequence[Step] = ()) -> None:
        """Atomically append bars with new keys, committing once the `after` steps, run during staging, succeed."""
        had_watermarks = self._has_positions()
        self.bars.append_whole(bars_df, after)
        if had_watermarks:
            self._advance_positions(bars_df)
        else:
            self._record_positions(_get_latest_dates(self.bars.read()))

    def upsert_bars(self, bars_df: DataFrame) -> None:
        """Insert bars, replacing any existing bars with the same key."""
        had_watermarks = self._has_positions()
        self.bars.upsert(bars_df)
        if had_watermarks:
            self._advance_positions(bars_df)

    def star(self) -> dict[str, DataFrame]:
        """Return the three star schema tables available to SQL queries, keyed by table name."""
        return {
            "dim_tickers": self.tickers.read(),
            "dimtime": self.calendar.read(),
            "fact_ohlcv": self.bars.read(),
        }

    def row_counts(self) -> DataFrame:
        """Return the `table_name` and `row_count` of each star schema table."""
        count_dfs = [
            df.agg(
                F.lit(table_name).alias("table_name"), F.count("*").alias("row_count")
            )
            for table_name, df in self.star().items()
        ]
        return reduce(DataFrame.union, count_dfs)

    @contextmanager
    def _leased(self) -> Iterator[None]:
        with sole_writer(self._folders, self.root) as lease:
            previous_lease, self._lease = self._lease, lease
            try:
                yield
            finally:
                self._lease = previous_lease

    def _confirm_lease(self) -> None:
        if self._lease:
            self._lease.confirm()

    def _create_star(self) -> None:
        seed_calendar = partial(self.extend_calendar, FIRST_DAY, LAST_SEEDED_DAY)
        run_in_parallel(
            self.spark,
            self.tickers.create,
            self.bars.create,
            seed_calendar,
            self._fix_buckets,
        )

    def _fix_buckets(self) -> None:
        self._folders.touch(f"{self.root}/{_BUCKETS_MARKER}{self.bars.buckets.count}")

    def _before_bars_change(self) -> None:
        self._confirm_lease()
        self._fix_buckets()
        if self._has_positions():
            self._folders.touch(f"{self._positions.path}/_OUTDATED")

    def _has_positions(self) -> bool:
        markers = self._folders.names(self._positions.path)
        return "_CURRENT" in markers and "_OUTDATED" not in markers

    def _advance_positions(self, bars_df: DataFrame) -> None:
        with workspace(self.spark) as materialize:
            self._record_positions(
                materialize(
                    _get_latest_dates(
                        self._positions.read().union(bars_df.select(BAR_KEY))
                    )
                )
            )

    def _record_positions(self, watermarks_df: DataFrame) -> None:
        """Overwrite the high watermarks. The marker is written last so that a partial write is never used."""
        self._confirm_lease()
        watermarks_df.write.parquet(self._positions.path, mode="overwrite")
        self._folders.touch(f"{self._positions.path}/_CURRENT")


def _get_latest_dates(bars_df: DataFrame) -> DataFrame:
    return bars_df.groupBy("symbol").agg(F.max("date").alias("date"))


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return an uninitialized warehouse in scratch storage, with a bucket count sized for the bars in `data_dir`."""
    size_bytes = Folders(spark, str(data_dir)).size(
        table_path(spark, data_dir, "fact_ohlcv")
    )
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        max(MIN_BUCKETS, size_bytes // BYTES_PER_BUCKET),
    )


def copy_to_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in scratch storage and load it with the tickers and bars from `data_dir`."""
    warehouse = create_temp_warehouse(spark, data_dir)
    run_in_parallel(
        spark,
        lambda: warehouse.import_tables(
            read_tickers(spark, data_dir), read_bars(spark, data_dir)
        ),
        lambda: warehouse.extend_calendar(FIRST_DAY, LAST_SEEDED_DAY),
    )
    return warehouse
