"""Streaming job that applies corrections to the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlake.plans.corrections import apply_corrections
from barlake.schemas import BAR_KEY
from barlake.sources.warehouse import Warehouse
from barlake.streaming.deliveries import process_available_batches


def follow_corrections(
    corrections: DataFrame, warehouse: Warehouse, folder: str
) -> DataFrame:
    """Upsert each micro-batch of corrections, then return every corrected bar as stored, with its `correction_id`."""
    process_available_batches(
        corrections, folder, lambda batch_df, _: apply_corrections(warehouse, batch_df)
    )
    return warehouse.bars.read().join(
        warehouse.applied_corrections.read().select(*BAR_KEY, "correction_id"), BAR_KEY
    )
