"""Validate a table or stream of SQL statements against the read-only policy without executing them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.assistant import sql_text
from barlake.assistant.sql_traits import with_traits
from barlake.functions.logic import any_of
from barlake.operators.columns import with_columns_evaluated_once
from barlake.operators.joins import join_salted
from barlake.sources import scratch
from barlake.sources.scratch import Materializer

FACT_TABLE = "fact_ohlcv"
STAR_TABLES = ("dim_tickers", "dimtime", FACT_TABLE)

# Denylist of substrings, matched case-insensitively anywhere in a statement, even inside words, literals or comments.
DANGEROUS_PATTERNS = (
    ";--",
    "/*",
    "*/",
    "UNION",
    "PG_SLEEP",
    "DROP",
    "ALTER",
    "TRUNCATE",
    "INSERT",
    "UPDATE",
    "DELETE",
)

OK = "OK"
MALFORMED = "MALFORMED"
NOT_SELECT = "NOT_SELECT"


@dataclass(frozen=True)
class Policy:
    """Validation rules for SQL statements. The fact table is large, so queries on it require a LIMIT by default."""

    allowed_tables: tuple[str, ...] = STAR_TABLES
    max_limit: int = 500
    require_limit_on_fact: bool = True
    dangerous_patterns: tuple[str, ...] = DANGEROUS_PATTERNS

    def allows(self, table: Column) -> Column:
        """Check whether a lower-case table name is in the allowlist. Qualified names are always rejected."""
        return table.isin(
            [name.lower() for name in self.allowed_tables]
        ) & ~table.contains(".")

    def reason(self) -> Column:
        """Return the reason code of the first rule that a `describe_statements` row violates, or OK."""
        reads_fact = F.array_contains("tables", FACT_TABLE)
        # Passing the text through a higher-order function upper-cases it once rather than once per pattern.
        is_dangerous = F.exists(
            F.array(F.upper("statement")), self._has_dangerous_pattern
        )
        return (
            F.when(~F.col("is_well_formed"), MALFORMED)
            .when(~F.col("is_one_select"), NOT_SELECT)
            .when(~F.forall("tables", self.allows), "TABLE_NOT_ALLOWED")
            .when(is_dangerous, "DANGEROUS_PATTERN")
            .when(F.col("row_limit") < 1, "LIMIT_NOT_POSITIVE")
            .when(F.col("row_limit") > self.max_limit, "LIMIT_TOO_LARGE")
            .when(
                reads_fact & F.isnull("row_limit") & F.lit(self.require_limit_on_fact),
                "LIMIT_REQUIRED",
            )
            .when(reads_fact & F.col("selects_star"), "STAR_ON_FACT")
            .otherwise(OK)
        )

    def _has_dangerous_pattern(self, text: Column) -> Column:
        return any_of(
            text.contains(pattern.upper()) for pattern in self.dangerous_patterns
        )


def clean_completions(requests: DataFrame) -> DataFrame:
    """Replace `completion` with its SQL `statement`, stripping code fences and flagging them in `had_fence`."""
    cleaned_columns = {
        "statement": sql_text.strip_fences("completion"),
        "had_fence": sql_text.has_fence("completion"),
    }
    return requests.withColumns(cleaned_columns).drop("completion")


def describe_statements(
    statements: DataFrame, pin: Materializer | None = scratch.pin
) -> DataFrame:
    """Add the columns that a policy needs to validate each `statement`.

    Most statements differ only in their literals, so the expensive analysis runs once per distinct masked statement
    and is materialized and joined back. If `pin` is None it runs on every row, which suits a single statement.
    """
    masked = statements.withColumn("code", sql_text.mask_statement("statement"))
    if pin:
        described = join_salted(
            masked, pin(with_traits(masked.select("code").distinct())), ["code"], "left"
        )
    else:
        described = with_traits(masked)
    is_well_formed = (
        (F.col("statement") != "")
        & F.col("is_balanced")
        & sql_text.has_closed_quotes("statement")
    )
    return described.withColumn("is_well_formed", is_well_formed.eqNullSafe(True)).drop(
        "is_balanced"
    )


def describe_log(requests: DataFrame, pin: Materializer = scratch.pin) -> DataFrame:
    """Return the deduplicated requests in the assistant's log, each with its statement and that statement's traits."""
    statements = clean_completions(requests).drop("question", "had_fence")
    return describe_statements(statements, pin).drop("code").distinct()


def audit_log(
    requests: DataFrame, policy: Policy = Policy(), pin: Materializer = scratch.pin
) -> DataFrame:
    """Add the policy's `reason` code to the output of `describe_log`."""
    return with_columns_evaluated_once(
        describe_log(requests, pin), reason=policy.reason()
    )


def verdicts(requests: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each request's validation result, including its SQL only when valid."""
    is_valid = F.col("reason") == OK
    return audit_log(requests, policy).select(
        "request_id",
        is_valid.alias("is_valid"),
        "reason",
        F.when(is_valid, F.col("statement")).alias("validated_sql"),
    )
