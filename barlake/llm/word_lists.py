"""Extend the word list of the "abusive" quality rule using labelled documents in any language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.text_measures import normalize_words
from barlake.sources.scratch import workspace


def learn_abusive_words(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 10_000,
    min_docs: int = 5,
    min_lift: float = 20.0,
    max_words: int = 10_000,
) -> list[str]:
    """Return words found in at least `min_docs` toxic documents, at `min_lift` or more times their rate in clean ones.

    `labels` has `doc_id` and `toxic` (0 or 1). The list is fitted on at most `examples_per_label` ids per label,
    sampled by hash, and is limited to the `max_words` most frequent qualifying words. An id with both labels is toxic,
    and duplicate ids use the text that sorts last. Null ids, labels and texts contribute no words. The list is empty
    unless there are examples of both labels.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("is_toxic"))
    )
    is_toxic = F.col("is_toxic")
    count_exprs = F.count_if(is_toxic).alias("n_toxic"), F.count_if(~is_toxic).alias(
        "n_clean"
    )
    label_counts = doc_labels.agg(*count_exprs).first()
    toxic_ids = _sample_ids(
        doc_labels.filter(is_toxic), label_counts.n_toxic, examples_per_label
    )
    clean_ids = _sample_ids(
        doc_labels.filter(~is_toxic), label_counts.n_clean, examples_per_label
    )
    examples = docs.select("doc_id", "text").join(
        F.broadcast(toxic_ids.union(clean_ids)), "doc_id"
    )
    with workspace(docs.sparkSession) as materialize:
        texts = examples.groupBy("doc_id", "is_toxic").agg(F.max("text").alias("text"))
        doc_words = materialize(
            texts.select(
                "is_toxic", F.array_distinct(normalize_words("text")).alias("words")
            )
        )
        n_toxic, n_clean = doc_words.agg(*count_exprs).first()
        words = doc_words.select("is_toxic", F.explode("words").alias("word")).filter(
            "word != ''"
        )
        # Apply add-one smoothing to the clean counts, so that absence from a small clean sample doesn't inflate lift.
        meets_min_lift = F.col("n_toxic") * (n_clean + 1) >= min_lift * n_toxic * (
            F.col("n_clean") + 1
        )
        candidates = (
            words.groupBy("word")
            .agg(*count_exprs)
            .filter(meets_min_lift & (F.col("n_toxic") >= min_docs))
        )
        return [
            row.word
            for row in candidates.orderBy(F.desc("n_toxic"), "word")
            .limit(max_words)
            .collect()
        ]


def _sample_ids(ids: DataFrame, n_ids: int, max_rows: int) -> DataFrame:
    """Sample about `max_rows` of the `n_ids` rows by hash, never more. Filters first so few rows reach the limit."""
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(n_ids, 1)))
    return (
        ids.filter(hash_bucket < max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )
