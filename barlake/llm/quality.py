"""Document quality rules, with failures stored as a bitmask in a metrics table.

The texts are scanned once: the table stores each document's metrics and one bit per failed rule. A policy is a set
of masks over those bits, so applying a different policy or running rule ablations works from the bitmask column
without rescanning the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.text_measures import ABUSIVE_WORDS, compute_text_metrics

# Failure predicates over the text metrics `m`. A rule's bit index is its position here, so new rules go at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 50,
    "repetitive": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbol_heavy": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "few_letters": lambda m: 100 * m.n_lettered_words < 70 * m.n_words,
    "shouting": lambda m: 100 * m.n_upper_words > 50 * m.n_words,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    "no_stop_words": lambda m: m.n_stop_words < 2,
    "duplicate_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "bullet_list": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "teasers": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    # Based on a word list. The default list is English; `word_lists` learns more words from labelled documents.
    "abusive": lambda m: (m.n_abusive_words >= 2)
    & (200 * m.n_abusive_words > m.n_words),
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule, or more than `tolerated` of the `warnings`."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_warnings = F.bit_count(failure_bits.bitwiseAND(rule_bitmask(self.warnings)))
        return (failure_bits.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repetitive"))
PROSE_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "few_letters", "shouting"),
    warnings=(
        "odd_word_length",
        "no_stop_words",
        "duplicate_lines",
        "bullet_list",
        "teasers",
    ),
)
CURRENT_POLICY = QualityPolicy(
    3, fatal=(*PROSE_POLICY.fatal, "abusive"), warnings=PROSE_POLICY.warnings
)
POLICIES = (BASE_POLICY, PROSE_POLICY, CURRENT_POLICY)


def write_quality_metrics(
    docs: DataFrame, path: str, abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Write each row's `doc_id`, metrics and `failure_bits` to the new directory `path`, and return the stored table.

    Null or empty text has all-zero metrics and fails `too_short`. Duplicate rows and null ids are preserved.
    """
    nested_metrics = docs.select(
        "doc_id", compute_text_metrics("text", abusive_words).alias("measured")
    )
    metrics = nested_metrics.select(
        "doc_id", "measured.*", _failure_bits(F.col("measured")).alias("failure_bits")
    )
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add `kept`, `policy_version` and `failed_rules`, which includes failed rules that the policy doesn't enforce."""
    bits = F.col("failure_bits")
    failed = F.array_compact(
        F.array(
            *[
                F.when(bits.bitwiseAND(rule_bitmask([rule])) != 0, rule)
                for rule in RULES
            ]
        )
    )
    result_columns = {
        "kept": policy.keeps(bits),
        "policy_version": F.lit(policy.version),
        "failed_rules": failed,
    }
    return metrics.withColumns(result_columns)


def drop_low_quality(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    abusive_words: Sequence[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Return the rows that pass `policy`. Failure bits are computed inline for each row, avoiding a shuffle."""
    return docs.filter(
        policy.keeps(_failure_bits(compute_text_metrics("text", abusive_words)))
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Iterable[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count failing documents per policy version and rule, and the documents and words regained by disabling the rule.

    `always_with` and `ever_with` are the bitwise AND and OR of the failing documents' bitmasks, or null if none fail.
    """
    bits = F.col("failure_bits")
    rule_bit = F.col("rule_bit")
    mask_counts = metrics.groupBy(bits).agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = [
        F.struct(
            F.lit(rule).alias("rule"), F.lit(rule_bitmask([rule])).alias("rule_bit")
        )
        for rule in RULES
    ]
    policy_results = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            (
                policy.keeps(bits.bitwiseAND(F.bitwise_not(rule_bit)))
                & ~policy.keeps(bits)
            ).alias("is_regained"),
        )
        for policy in policies
    ]
    ablations = mask_counts.select("*", F.inline(F.array(*rules))).select(
        "*", F.inline(F.array(*policy_results))
    )
    fails_rule = bits.bitwiseAND(rule_bit) != 0
    is_regained = F.col("is_regained")
    return ablations.groupBy("policy_version", "rule").agg(
        F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias("failing_docs"),
        F.sum(F.when(is_regained, F.col("n_docs")).otherwise(0)).alias("regained_docs"),
        F.sum(F.when(is_regained, F.col("n_words")).otherwise(0)).alias(
            "regained_words"
        ),
        F.bit_and(F.when(fails_rule, bits)).alias("always_with"),
        F.bit_or(F.when(fails_rule, bits)).alias("ever_with"),
    )


def _failure_bits(metrics: Column) -> Column:
    return sum(
        predicate(metrics).cast("bigint") * rule_bitmask([rule])
        for rule, predicate in RULES.items()
    )
