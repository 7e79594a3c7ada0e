"""Apply late-arriving and restated provider bars that the incremental load skips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.prices import volatility
from barlake.quality.reconciliation import reconcile_provider
from barlake.schemas import BAR_KEY, BARS_SCHEMA
from barlake.sources.scratch import pin
from barlake.sources.warehouse import Warehouse


def repair_from_provider(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Backfill gaps and replace restated bars; return the upserted bars, each with its `finding`.

    Bars that violate a constraint are skipped, and manual corrections are never overwritten.
    """
    is_valid = (
        (F.col("open_price") >= 0) & (F.col("volume") >= 0) & F.isnotnull("volatility")
    )
    with warehouse.writing():
        repairs = pin(
            reconcile_provider(landed, warehouse.bars.read())
            .withColumns(
                {"adj_close": F.col("close_price"), "volatility": volatility()}
            )
            .filter(is_valid)
            .join(warehouse.tickers.read(), "symbol", "left_semi")
            .join(warehouse.applied_corrections.read(), BAR_KEY, "left_anti")
            .select(*BARS_SCHEMA.names, "finding")
        )
        warehouse.upsert_bars(repairs)
    return repairs
