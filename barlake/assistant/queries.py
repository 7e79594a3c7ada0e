"""Entry points that run the assistant's jobs on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.assistant import audit, latest_prices, questions, usage
from barlake.assistant.audit import STAR_TABLES, Policy
from barlake.assistant.read_only import StarTables, run_statement
from barlake.operators.calendar import build_calendar
from barlake.sources.inputs import read_bars, read_table, read_tickers

# Allows `dim_time`, the name models often use for the calendar table, and makes LIMIT optional but lowers its maximum.
PROPOSED_POLICY = Policy(
    allowed_tables=(*STAR_TABLES, "dim_time"), max_limit=50, require_limit_on_fact=False
)

BUSIEST_SECTOR_QUARTERS = """
SELECT t.sector, d.year, d.quarter,
       SUM(f.close_price * f.volume) AS traded_value,
       COUNT(*) AS bar_count,
       COUNT(DISTINCT f.symbol) AS symbol_count
FROM fact_ohlcv f
JOIN dimtime d ON d.date = f.date
JOIN dim_tickers t ON t.symbol = f.symbol
GROUP BY t.sector, d.year, d.quarter
ORDER BY traded_value DESC, d.year, d.quarter, t.sector NULLS LAST
LIMIT 50
"""


def completion_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the code fences from each logged completion."""
    return audit.clean_completions(
        _read_requests(spark, data_dir).select("request_id", "completion").distinct()
    )


def statement_audit(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Validate each logged statement against the read-only policy."""
    return audit.verdicts(_read_requests(spark, data_dir), policy)


def read_only_sql(
    spark: SparkSession, data_dir: str, sql: str = BUSIEST_SECTOR_QUARTERS
) -> DataFrame:
    """Validate and run one statement. The default returns the sector-quarters with the highest traded value."""
    return run_statement(spark, _read_star_tables(spark, data_dir), sql)


def agent_question_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each logged question to SQL, validate it against the policy and return its results."""
    return questions.answer_questions(
        _read_requests(spark, data_dir), _read_star_tables(spark, data_dir)
    )


def latest_price_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged latest-price statement as of its request date."""
    return latest_prices.latest_price_answers(
        _read_requests(spark, data_dir), read_bars(spark, data_dir)
    )


def statement_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged statements and distinct users that reference each table."""
    return usage.summarise_table_usage(_read_requests(spark, data_dir))


def statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and users for the approved statements, grouped by normalised SQL."""
    return usage.summarise_statement_shapes(_read_requests(spark, data_dir))


def policy_change_impact(
    spark: SparkSession, data_dir: str, proposed_policy: Policy = PROPOSED_POLICY
) -> DataFrame:
    """Compare audit results for the whole log under the default policy and a proposed one."""
    return usage.policy_change_impact(
        _read_requests(spark, data_dir), Policy(), proposed_policy
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_requests")


def _read_star_tables(spark: SparkSession, data_dir: str) -> StarTables:
    return dict(
        zip(
            STAR_TABLES,
            (
                read_tickers(spark, data_dir),
                build_calendar(spark),
                read_bars(spark, data_dir),
            ),
        )
    )
