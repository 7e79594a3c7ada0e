"""Streaming jobs over the assistant's request log: hourly audit verdicts and user sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.assistant.audit import OK, Policy, audit_log
from barlake.functions.dates import hour_start
from barlake.operators.coverage import get_date_range
from barlake.operators.joins import join_salted
from barlake.schemas import LONG, STRING, TIME, make_schema
from barlake.sources.scratch import workspace
from barlake.sources.table import Table, partition_by_day
from barlake.streaming.deliveries import process_available_batches

SESSION_GAP_MINUTES = 30
SESSION_GAP = timedelta(minutes=SESSION_GAP_MINUTES)

REQUESTS_SCHEMA = make_schema(request_id=LONG, user_id=LONG, asked_at=TIME)
VERDICTS_SCHEMA = make_schema(request_id=LONG, hour_start=TIME, reason=STRING)
REJECTED_REQUESTS_SCHEMA = make_schema(REQUESTS_SCHEMA, statement=STRING, reason=STRING)
HOURLY_VERDICTS_SCHEMA = make_schema(hour_start=TIME, reason=STRING, request_count=LONG)
SESSIONS_SCHEMA = make_schema(
    user_id=LONG, session_start=TIME, session_end=TIME, request_count=LONG
)


def follow_verdicts(
    requests: DataFrame, folder: str, policy: Policy = Policy()
) -> DataFrame:
    """Audit each request once, store the rejected ones, and return the hourly count and `share` of each verdict."""
    spark = requests.sparkSession
    verdicts_table = Table(
        spark,
        f"{folder}/verdicts",
        VERDICTS_SCHEMA,
        ["request_id"],
        partition_by_day("hour_start"),
    )
    rejected_table = Table(
        spark,
        f"{folder}/refused_requests",
        REJECTED_REQUESTS_SCHEMA,
        ["request_id"],
        partition_by_day("asked_at"),
    )
    hourly_table = Table(
        spark,
        f"{folder}/hourly_verdicts",
        HOURLY_VERDICTS_SCHEMA,
        ["hour_start", "reason"],
        partition_by_day("hour_start"),
    )
    hourly_table.recover()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with workspace(spark) as materialize:
            audited = audit_log(batch_df, policy, materialize).select(
                REJECTED_REQUESTS_SCHEMA.names
            )
            audited = materialize(
                audited.withColumn("hour_start", hour_start("asked_at"))
            )
            rejected_table.insert_missing(audited.filter(F.col("reason") != OK))
            verdicts_table.insert_missing(audited)
            # Recompute the affected hours instead of incrementing them, so a replay cannot double-count.
            counts = (
                verdicts_table.read_alongside(audited)
                .groupBy(*hourly_table.key)
                .agg(F.count("*").alias("request_count"))
            )
            hourly_table.upsert(
                materialize(
                    counts.join(audited.select("hour_start").distinct(), "hour_start")
                )
            )

    process_available_batches(requests.drop("question"), folder, process_batch)
    hour_total = F.sum("request_count").over(Window.partitionBy("hour_start"))
    return hourly_table.read().withColumn("share", F.col("request_count") / hour_total)


def follow_sessions(requests: DataFrame, folder: str) -> DataFrame:
    """Maintain sessions for each non-null user. A late request may extend a session backwards or merge two sessions."""
    spark = requests.sparkSession
    requests_table = Table(
        spark,
        f"{folder}/requests",
        REQUESTS_SCHEMA,
        ["request_id"],
        partition_by_day("asked_at"),
    )
    # Partition by session end, so a micro-batch can prune sessions that ended before it, regardless of their length.
    sessions_table = Table(
        spark,
        f"{folder}/sessions",
        SESSIONS_SCHEMA,
        ["user_id", "session_end"],
        partition_by_day("session_end"),
    )
    sessions_table.recover()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with workspace(spark) as materialize:
            new_requests = materialize(batch_df.distinct())
            if not (
                batch_date_range := get_date_range(
                    new_requests, "asked_at", margin_days=1
                )
            ):
                return
            requests_table.insert_missing(new_requests)
            ranges = materialize(
                _get_recompute_ranges(
                    new_requests, sessions_table.read(batch_date_range[0])
                )
            )
            date_range = get_date_range(ranges, "since", "until")
            recomputed = materialize(
                sessionize_requests(
                    _filter_to_ranges(
                        requests_table.read(*date_range), "asked_at", ranges
                    )
                )
            )
            stale_keys = _filter_to_ranges(
                sessions_table.read(*date_range), "session_start", ranges
            ).select(sessions_table.key)
            sessions_table.replace(
                stale_keys.union(recomputed.select(sessions_table.key)), recomputed
            )

    process_available_batches(
        requests.filter(F.isnotnull("user_id")).select(REQUESTS_SCHEMA.names),
        folder,
        process_batch,
    )
    return sessions_table.read()


def sessionize_requests(requests: DataFrame) -> DataFrame:
    """Split each user's distinct requests into sessions wherever inactivity exceeds `SESSION_GAP`.

    Requests in the same half-hour bucket always share a session, so they are pre-aggregated. This leaves at most
    48 rows per user and day to sort, regardless of the user's request volume.
    """
    user_window = Window.partitionBy("user_id").orderBy("first")
    starts_session = F.col("first") > F.lag("last").over(user_window) + SESSION_GAP
    return (
        requests.groupBy(
            "user_id",
            hour_start("asked_at"),
            F.floor(F.minute("asked_at") / SESSION_GAP_MINUTES),
        )
        .agg(
            F.min("asked_at").alias("first"),
            F.max("asked_at").alias("last"),
            F.count("*").alias("requests"),
        )
        .withColumn("starts_session", starts_session)
        .withColumn("session", F.count_if("starts_session").over(user_window))
        .groupBy("user_id", "session")
        .agg(F.min("first"), F.max("last"), F.sum("requests"))
        .drop("session")
        .toDF(*SESSIONS_SCHEMA.names)
    )


def _get_recompute_ranges(new_requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each user's `since` to `until` range, covering the new requests and all sessions within `SESSION_GAP`."""
    ranges = new_requests.groupBy("user_id").agg(
        F.min("asked_at").alias("since"), F.max("asked_at").alias("until")
    )
    is_within_gap = (F.col("session_end") >= F.col("since") - SESSION_GAP) & (
        F.col("session_start") <= F.col("until") + SESSION_GAP
    )
    affected_sessions = (
        sessions.join(ranges, "user_id")
        .filter(is_within_gap)
        .select("user_id", "session_start", "session_end")
    )
    return (
        ranges.union(affected_sessions)
        .groupBy("user_id")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )


def _filter_to_ranges(df: DataFrame, time_col: str, ranges: DataFrame) -> DataFrame:
    return join_salted(df, ranges, ["user_id"]).filter(
        F.col(time_col).between(F.col("since"), F.col("until"))
    )
