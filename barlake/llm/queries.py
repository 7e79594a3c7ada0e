"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import quality
from barlake.llm.decontamination import contamination_report, find_leaks
from barlake.llm.inputs import has_corpus_table, read_corpus_table
from barlake.llm.licences import scan_licences
from barlake.llm.line_dedup import drop_repeated_lines
from barlake.llm.mixing import round_robin_weights, plan_mix
from barlake.llm.pii import find_personal_data
from barlake.llm.pii_candidates import BASE_KINDS
from barlake.llm.simhash import near_duplicate_groups
from barlake.llm.style_tree import extract_main_text
from barlake.llm.text_measures import ABUSIVE_WORDS
from barlake.llm.token_files import read_token_files, write_token_files
from barlake.llm.word_lists import learn_abusive_words
from barlake.operators.joins import join_salted
from barlake.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = {"source": round_robin_weights(5, 2, 1)}
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents. Return each one's total and dropped line counts and remaining text's hash."""
    deduplicated = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of those spans, and all PII spans as kind:start:end."""
    detections = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialise(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(serialise(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        serialise(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and how many words it contributes to the mix."""
    mix = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sources = mix.groups.select(
        F.array("value").alias("key"),
        F.col("group_size").alias("source_size"),
        "target",
    )
    joined = join_salted(
        mix.sizes.withColumn("key", F.array("source")),
        sources,
        ["key"],
        spread_by=["doc_id"],
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.with_copies(joined).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest doc_id among its near duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category, and the ids of the matched legal sentences."""
    scanned = scan_licences(read_corpus_table(spark, data_dir, "documents"))
    csv_columns = [
        F.array_join(name, ",").alias(name) for name in ("licences", "sentence_ids")
    ]
    return scanned.select("doc_id", "category", *csv_columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest containment score."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to scratch space and read back each document's token offset, token count and checksum."""
    return token_round_trip(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
    )


def token_round_trip(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to `path` and summarise their contents. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    write_token_files(
        docs,
        path,
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)),
        EOS_TOKEN_ID,
    )
    return read_token_files(docs.sparkSession, path, with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails the base policy, and the current policy's result."""
    results = quality.apply_policy(_build_quality_metrics(spark, data_dir))
    base_failed = (~quality.BASE_POLICY.keeps(F.col("failure_bits"))).alias(
        "base_failed"
    )
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id",
        *metric_names,
        base_failed,
        "kept",
        "failure_bits",
        failed_rules,
        "policy_version",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing documents per policy version and rule, and the documents regained by disabling the rule."""
    return quality.compute_rule_ablations(_build_quality_metrics(spark, data_dir))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def abusive_words_of(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the default abusive words, plus words learned from labelled documents if a `labels` table exists."""
    if not has_corpus_table(spark, data_dir, "labels"):
        return ABUSIVE_WORDS
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return sorted({*ABUSIVE_WORDS, *learn_abusive_words(docs, labels)})


def _build_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.write_quality_metrics(
        docs, new_scratch_path(spark, "ledger"), abusive_words_of(spark, data_dir)
    )
