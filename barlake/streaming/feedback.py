"""Join the feedback stream to the forecast stream, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.coverage import get_date_range
from barlake.operators.joins import join_lookup
from barlake.schemas import INT, LONG, STRING, TIME, make_schema
from barlake.sources.parallel import run_in_parallel
from barlake.sources.scratch import workspace
from barlake.sources.table import Table, partition_by_month
from barlake.streaming.deliveries import process_available_batches

MATCH_WINDOW = timedelta(days=7)

FORECASTS_SCHEMA = make_schema(
    forecast_id=LONG, model_id=LONG, symbol=STRING, made_at=TIME
)
FEEDBACK_SCHEMA = make_schema(
    feedback_id=LONG, forecast_id=LONG, given_at=TIME, rating=INT
)
MATCHES_SCHEMA = make_schema(
    make_schema(feedback_id=LONG), FORECASTS_SCHEMA, given_at=TIME, rating=INT
)


def follow_feedback(
    feedback: DataFrame, forecasts: DataFrame, folder: str
) -> DataFrame:
    """Maintain a deduplicated table of feedback given within a week of its forecast, joined to that forecast."""
    spark = feedback.sparkSession
    forecasts_table = Table(
        spark,
        f"{folder}/forecasts",
        FORECASTS_SCHEMA,
        ["forecast_id"],
        partition_by_month("made_at"),
    )
    pending_table = Table(
        spark,
        f"{folder}/early_feedback",
        FEEDBACK_SCHEMA,
        ["feedback_id"],
        partition_by_month("given_at"),
    )
    matches_table = Table(
        spark,
        f"{folder}/matches",
        MATCHES_SCHEMA,
        ["feedback_id"],
        partition_by_month("given_at"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with workspace(spark) as materialize:
            new_rows = materialize(batch_df.distinct())
            known_forecasts = new_forecasts = new_rows.filter(
                F.isnull("feedback_id")
            ).select(FORECASTS_SCHEMA.names)
            unmatched = new_feedback = new_rows.filter(
                F.isnotnull("feedback_id")
            ).select(FEEDBACK_SCHEMA.names)
            if forecasts_table.exists() and (
                date_range := get_date_range(
                    new_feedback, "given_at", margin_days=MATCH_WINDOW.days
                )
            ):
                known_forecasts = known_forecasts.union(
                    forecasts_table.read(*date_range)
                ).distinct()
            if pending_table.exists() and (
                date_range := get_date_range(
                    new_forecasts, "made_at", margin_days=MATCH_WINDOW.days
                )
            ):
                unmatched = unmatched.union(pending_table.read(*date_range)).distinct()

            in_match_window = F.col("given_at").between(
                F.col("made_at"), F.col("made_at") + MATCH_WINDOW
            )
            matched = join_lookup(unmatched, known_forecasts, ["forecast_id"]).filter(
                in_match_window
            )
            early_feedback = join_lookup(
                new_feedback, known_forecasts, ["forecast_id"], "left_anti"
            )
            run_in_parallel(
                spark,
                lambda: matches_table.insert_missing(matched),
                lambda: pending_table.insert_missing(early_feedback),
                lambda: forecasts_table.insert_missing(new_forecasts),
            )

    valid_feedback = feedback.filter(F.isnotnull("forecast_id")).select(
        FEEDBACK_SCHEMA.names
    )
    process_available_batches(
        valid_feedback.unionByName(
            forecasts.select(FORECASTS_SCHEMA.names), allowMissingColumns=True
        ),
        folder,
        process_batch,
    )
    return matches_table.read()
