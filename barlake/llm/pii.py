"""PII detection using weak supervision, without hand-labelled examples.

1. A single pass over the texts extracts candidate spans, and pattern, gazetteer and context labelers vote on each.
2. Expectation-maximisation estimates each labeler's reliability from vote agreement across the corpus.
3. The resulting probabilities are soft labels for a logistic span classifier. It also uses shape and context
   features, so it can classify spans on which the labelers abstain or disagree.

See Dawid and Skene (1979), and Ratner et al., "Data Programming" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.pii_candidates import KINDS, candidates
from barlake.llm.pii_labelers import LABELERS, N_FEATURES, features, build_mention
from barlake.llm.text import as_numpy, lengths_to_offsets, segment_ids, make_text_udf
from barlake.sources.scratch import pin

register_pickle_by_value(__name__)

SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "is_base": pa.bool_(),
}
EVIDENCE_FIELDS = {"votes": pa.list_(pa.int8()), "features": pa.list_(pa.int16())}
SPAN_SCHEMA = "kind: string, start: int, end: int, is_base: boolean"
EVIDENCE_SCHEMA = "votes: array<tinyint>, features: array<smallint>"

# Prior accuracy of each labeler, and the prior's strength as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
RELIABILITY_BOUNDS = (0.6, 0.98)


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities, and classifier weights for labeler votes and hashed features."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def probabilities(self, spans: pa.StructArray) -> np.ndarray:
        """Return the probability that each candidate span is PII."""
        votes, span_ids, feature_ids = _extract_evidence(spans)
        return _sigmoid(
            votes @ self.vote_weights
            + np.bincount(span_ids, self.feature_weights[feature_ids], len(votes))
        )


def find_personal_data(
    docs: DataFrame, threshold: float = 0.6, examples_per_pattern: int = 500
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`: `kind`, `start`, `end` (code points, exclusive) and `is_base`.

    Base spans are always included; other candidates need a probability above `threshold`. Spans are sorted by start,
    then kind. Null or empty text has no spans. Duplicate rows and null ids each produce their own output row.

    Reliabilities are estimated from all votes. The classifier is fitted on at most `examples_per_pattern` candidates
    per combination of kind and vote pattern. The labelers can produce fewer than 300 such combinations.
    """
    labelled = pin(docs.select("doc_id", label_candidates("text").alias("candidates")))
    model = fit_span_model(
        labelled.select(F.inline("candidates")), examples_per_pattern
    )
    return labelled.select(
        "doc_id", filter_accepted_spans("candidates", model, threshold).alias("spans")
    )


def label_candidates(text: Column | str) -> Column:
    """Return the candidate spans of a text, each with its labeler `votes` and hashed `features`."""

    def label_spans(text: str) -> Iterator[tuple]:
        for span in candidates(text):
            mention = build_mention(text, span)
            yield *span, [labeler(mention) for labeler in LABELERS], features(mention)

    def vote_on_candidates(texts: pa.Array) -> pa.Array:
        labelled_spans = [list(label_spans(text)) for text in as_numpy(texts)]
        return pa.array(
            labelled_spans, pa.list_(pa.struct(SPAN_FIELDS | EVIDENCE_FIELDS))
        )

    return make_text_udf(
        vote_on_candidates, f"array<struct<{SPAN_SCHEMA}, {EVIDENCE_SCHEMA}>>"
    )(text)


def fit_span_model(spans: DataFrame, examples_per_pattern: int = 500) -> SpanModel:
    """Fit the label model and classifier to labelled candidates, one per row. The result is deterministic."""
    votes, counts = spans.groupBy("votes").count().orderBy("votes").toArrow().columns
    reliabilities = estimate_reliabilities(
        _vote_matrix(votes.combine_chunks()), as_numpy(counts)
    )
    window = Window.partitionBy("kind", "votes").orderBy("draw")
    hashed = spans.withColumn("draw", F.xxhash64("start", "features"))
    sample = hashed.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= examples_per_pattern
    )
    examples = (
        sample.select("draw", F.struct("votes", "features").alias("evidence"))
        .toArrow()
        .sort_by("draw")
    )
    return _fit_classifier(examples["evidence"].combine_chunks(), reliabilities)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from distinct rows of `votes` and their `counts`.

    Assumes that labelers make independent errors and are better than chance, and that both classes are equally likely.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(max_iterations):
        pii_probs = _sigmoid(votes @ _log_odds(reliabilities))
        n_correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        estimate = (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, *RELIABILITY_BOUNDS)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def filter_accepted_spans(
    labelled_spans: Column | str, model: SpanModel, threshold: float = 0.6
) -> Column:
    """Filter a text's candidates to base spans and spans scoring above `threshold`, sorted by start and kind."""

    def classify_spans(span_lists):
        spans = span_lists.flatten()
        text_ids = segment_ids(
            lengths_to_offsets(span_lists.value_lengths().to_numpy())
        )
        indices = np.flatnonzero(
            as_numpy(spans.field("is_base")) | (model.probabilities(spans) > threshold)
        )
        kind_order = np.array(
            [KINDS.index(kind) for kind in as_numpy(spans.field("kind"))[indices]]
        )
        indices = indices[
            np.lexsort(
                (
                    kind_order,
                    spans.field("start").to_numpy()[indices],
                    text_ids[indices],
                )
            )
        ]
        accepted = pa.StructArray.from_arrays(
            [spans.field(name).take(indices) for name in SPAN_FIELDS], SPAN_FIELDS
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_ids[indices], np.arange(len(span_lists) + 1)), accepted
        )

    return F.arrow_udf(classify_spans, f"array<struct<{SPAN_SCHEMA}>>")(labelled_spans)


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with its kind, e.g. `[EMAIL]`. Spans must be sorted; overlaps are merged into the first."""

    def redact(text: str, spans: list[dict] | None) -> str:
        parts, cursor = [], 0
        for span in spans or ():
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(redact, as_numpy(texts), spans.to_pylist()), pa.string())

    return make_text_udf(redact_texts, "string")(text, spans)


def _fit_classifier(
    examples: pa.StructArray,
    reliabilities: np.ndarray,
    n_iterations: int = 100,
    l2_penalty: float = 4.0,
) -> SpanModel:
    """Fit a logistic regression on soft labels with AdaGrad, regularised towards the label model where data is sparse.

    Each example is also trained with its votes masked, forcing the features to predict the label on their own.
    """
    votes, span_ids, feature_ids = _extract_evidence(examples)
    labels = _sigmoid(votes @ _log_odds(reliabilities))
    prior = np.concatenate([_log_odds(reliabilities), np.zeros(N_FEATURES)])
    weights = prior.copy()
    squared_grad_sum = np.ones(len(prior))
    vote_weights, feature_weights = np.split(weights, [len(LABELERS)])
    for _ in range(n_iterations):
        feature_logits = np.bincount(span_ids, feature_weights[feature_ids], len(votes))
        errors = _sigmoid(feature_logits + votes @ vote_weights) - labels
        combined_errors = errors + _sigmoid(feature_logits) - labels
        gradient = np.concatenate(
            [
                errors @ votes,
                np.bincount(feature_ids, combined_errors[span_ids], N_FEATURES),
            ]
        )
        gradient += l2_penalty * (weights - prior)
        squared_grad_sum += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squared_grad_sum)
    return SpanModel(reliabilities, vote_weights, feature_weights)


def _extract_evidence(
    spans: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vote matrix, and the flattened features as parallel arrays of span indices and feature ids."""
    feature_lists = spans.field("features")
    span_ids = segment_ids(lengths_to_offsets(feature_lists.value_lengths().to_numpy()))
    return (
        _vote_matrix(spans.field("votes")),
        span_ids,
        feature_lists.flatten().to_numpy().astype(np.int64),
    )


def _vote_matrix(votes: pa.Array) -> np.ndarray:
    return votes.flatten().to_numpy().reshape(-1, len(LABELERS)).astype(float)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
