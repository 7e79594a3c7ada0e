"""Validate a single statement and run it against the star schema as Spark SQL.

This guards against a model's mistakes. It is no substitute for access control on the cluster.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.assistant.audit import OK, Policy, clean_completions, describe_statements
from barlake.assistant.sql_text import COMMENT, LITERAL, QUOTED_NAME
from barlake.sources.scratch import checkpoint

StarTables = Mapping[str, DataFrame]

# Built-in functions that call Java code or resolve a table name at runtime.
UNSAFE_FUNCTIONS = ("reflect", "try_reflect", "java_method", "identifier")

_CURRENT_DATE_PATTERN = r"\bcurrent_date\b(?:\s*\(\s*\))?"
_DIALECT_REWRITE_PATTERN = re.compile(
    rf"(?P<literal>{LITERAL})|(?P<name>{QUOTED_NAME})|(?P<today>{_CURRENT_DATE_PATTERN})|{COMMENT}|;",
    re.IGNORECASE,
)


class StatementRefused(ValueError):
    """Raised when a statement is rejected before execution, for the given `reason`."""

    def __init__(self, reason: str) -> None:
        super().__init__(f"statement refused: {reason}")
        self.reason = reason


class StatementFailed(RuntimeError):
    """Raised when Spark fails to execute an approved statement."""


def run_statement(
    spark: SparkSession,
    star: StarTables,
    sql: str,
    policy: Policy = Policy(),
    today: date | None = None,
) -> DataFrame:
    """Validate `sql`, with or without code fences, run it against the `star` tables and return the result.

    Execution is eager, so errors are raised here and are never mistaken for a result.
    If given, `today` replaces CURRENT_DATE.
    """
    request = clean_completions(
        spark.sql("SELECT CAST(? AS STRING) AS completion", args=[sql])
    )
    traits = describe_statements(request, pin=None)
    reason, statement = traits.select(
        _rejection_reason(spark, policy), "statement"
    ).first()
    if reason != OK:
        raise StatementRefused(reason)
    query = _build_query_template(star, _to_spark_dialect(statement, today))
    try:
        if _find_disallowed_tables(spark, star, query, policy):
            raise StatementRefused("TABLE_NOT_ALLOWED")
        return checkpoint(spark.sql(query, **star))
    except (PySparkException, Py4JJavaError) as error:
        raise StatementFailed(_summarise_error(error)) from error


def _rejection_reason(spark: SparkSession, policy: Policy) -> Column:
    """Return the policy's reason code, or OUTSIDE_CODE if an otherwise approved statement uses unsafe Spark features.

    These are Java calls, UDFs, scripts, variable substitution and backtick-quoted file paths.
    """
    udf_names = [
        row.function.rpartition(".")[2]
        for row in spark.sql("SHOW USER FUNCTIONS").collect()
    ]
    function_pattern = "|".join(
        re.escape(name.lower()) for name in (*UNSAFE_FUNCTIONS, *udf_names)
    )
    unsafe_pattern = (
        rf'\b(?:{function_pattern})"?\s*+\(|\.\s*+"?\w++"?\s*+\(|\busing\b\s*+[^(]|`'
    )
    is_unsafe = F.col("code").rlike(unsafe_pattern) | F.col("statement").contains("${")
    return F.coalesce(
        F.nullif(policy.reason(), F.lit(OK)),
        F.when(is_unsafe, "OUTSIDE_CODE").otherwise(OK),
    )


def _to_spark_dialect(statement: str, today: date | None) -> str:
    """Strip comments and semicolons, convert ANSI quoting to Spark's and replace CURRENT_DATE if `today` is given."""

    def rewrite_token(match: re.Match) -> str:
        if match["literal"]:
            return match["literal"].replace("\\", "\\\\")
        if match["name"]:
            return "`" + match["name"][1:-1].replace('""', '"') + "`"
        if match["today"]:
            return f"DATE '{today}'" if today else match["today"]
        return " "

    return _DIALECT_REWRITE_PATTERN.sub(rewrite_token, statement)


def _build_query_template(star: StarTables, sql: str) -> str:
    """Wrap `sql` in a `spark.sql` template that binds the `star` tables by name and leaves no views in the session.

    Spark executes commands eagerly, so `sql` is enclosed in parentheses, where only a query is valid syntax.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in star)
    escaped_sql = sql.replace("{", "{{").replace("}", "}}")
    return f"WITH {ctes} ({escaped_sql})"


def _find_disallowed_tables(
    spark: SparkSession, star: StarTables, query: str, policy: Policy
) -> list[str]:
    """Return the tables and paths in Spark's query plan that the policy does not allow.

    Spark's grammar supports table references that the audit misses. Names not in the catalog are treated as CTEs.
    """
    plan = spark.sql(f"EXPLAIN EXTENDED {query}", **star).first().plan
    relations = {
        name.lower() for name in re.findall(r"'UnresolvedRelation \[(.*?)\], \[", plan)
    }
    unlisted_relations = relations - {name.lower() for name in policy.allowed_tables}
    return [
        name
        for name in unlisted_relations
        if not re.fullmatch(r"[\w ]+", name) or spark.catalog.tableExists(f"`{name}`")
    ]


def _summarise_error(error: Exception) -> str:
    """Return the first line of a Spark error, without the query plan and stack trace."""
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(cause).strip().partition("\n")[0]
