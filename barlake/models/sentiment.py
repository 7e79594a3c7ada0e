"""Sentiment classification of feedback text, so that unrated feedback can also be counted."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import to_calendar_date
from barlake.functions.remarks import rating_label, words
from barlake.sources.scratch import pin

LABELS = ["negative", "positive"]

# Terms are hashed into this many buckets, which bounds the model size regardless of vocabulary size.
NUM_HASH_FEATURES = 2**16

SMOOTHING = 0.05


def classify_remarks(feedback: DataFrame, cutoff: date) -> DataFrame:
    """Train on rated remarks before `cutoff`, and classify every remark on or after it using only its text."""
    remarks = feedback.filter(F.col("remark").rlike(r"\S")).select(
        "feedback_id",
        "remark",
        rating_label().alias("label"),
        (to_calendar_date("given_at") < cutoff).alias("is_past"),
    )
    remarks = pin(remarks.distinct())
    train_df = remarks.filter(F.col("is_past") & F.isnotnull("label"))
    recent_df = remarks.filter(~F.col("is_past"))
    return with_predicted_label(recent_df, train_df).select(
        "feedback_id", "label", "predicted_label"
    )


def with_predicted_label(remarks: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add `predicted_label` using a Naive Bayes model fitted on the `remark` and `label` columns of `train_df`."""
    label_counts = dict(train_df.groupBy("label").count().collect())
    if len(label_counts) < len(LABELS):
        fallback_label = next(iter(label_counts), LABELS[-1])
        return remarks.withColumn("predicted_label", F.lit(fallback_label))

    # Give both classes equal total weight; otherwise the minority class might never be predicted.
    is_positive = F.col("label") == LABELS[1]
    class_weight = F.when(
        is_positive, label_counts[LABELS[0]] / label_counts[LABELS[1]]
    ).otherwise(1.0)
    examples = _with_term_features(train_df).withColumns(
        {"target": is_positive.cast("double"), "weight": class_weight}
    )
    model = NaiveBayes(labelCol="target", weightCol="weight", smoothing=SMOOTHING).fit(
        examples
    )
    predicted = F.lit(LABELS)[F.col("prediction").cast("int")]
    return model.transform(_with_term_features(remarks)).select(
        *remarks.columns, predicted.alias("predicted_label")
    )


def _with_term_features(remarks: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram `features`.

    Bigrams capture negation, and binary term counts limit the influence of long remarks.
    """
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        remarks.withColumn("words", words("remark"))
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )
