"""Reports on the assistant's request log: table usage, statement shapes and the impact of policy changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.assistant.audit import (
    MALFORMED,
    NOT_SELECT,
    OK,
    Policy,
    audit_log,
    describe_log,
)
from barlake.assistant.sql_text import normalise_statement


def summarise_table_usage(requests: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Count the statements and distinct users that reference each table, including disallowed tables."""
    return (
        audit_log(requests, policy)
        .filter(~F.col("reason").isin(MALFORMED, NOT_SELECT))
        .withColumn("table_name", F.explode("tables"))
        .groupBy("table_name", policy.allows(F.col("table_name")).alias("is_allowed"))
        .agg(
            F.count("*").alias("statement_count"),
            F.count_if(F.col("reason") != OK).alias("refused_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.min("asked_at").alias("first_asked_at"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )


def summarise_statement_shapes(
    requests: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Count requests and users for the approved statements, grouped by normalised SQL with literals masked."""
    return (
        audit_log(requests, policy)
        .filter(F.col("reason") == OK)
        .groupBy(normalise_statement("statement").alias("shape"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def policy_change_impact(
    requests: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count requests and users for each pair of reason codes under `old_policy` and `new_policy`."""
    return (
        describe_log(requests)
        .groupBy(
            old_policy.reason().alias("old_reason"),
            new_policy.reason().alias("new_reason"),
        )
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
