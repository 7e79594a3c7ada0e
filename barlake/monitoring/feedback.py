"""User feedback metrics per model version: weekly votes, retraining triggers and common themes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import week_start
from barlake.functions.remarks import phrases, rating_label
from barlake.models.sentiment import with_predicted_label
from barlake.operators.dedupe import deduplicate_by_max
from barlake.operators.joins import join_lookup
from barlake.sources.scratch import pin

RETRAIN_MIN_VOTES = 10
RETRAIN_NEGATIVE_PERCENT = 30

# A phrase is a theme for a sentiment only if its mention rate exceeds this multiple of the opposite sentiment's.
THEME_MIN_LIFT = 3
THEME_MIN_MENTIONS = 5


def weekly_votes(feedback: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Aggregate votes per model version and week, flagging weeks with enough negative votes to trigger retraining.

    Only a user's latest vote per forecast counts. Anonymous votes can't be deduplicated by user, so they all count.
    """
    votes = (
        feedback.filter(F.col("rating").between(1, 5))
        .withColumn("anonymous_vote", F.when(F.isnull("user_id"), F.col("feedback_id")))
        .drop("remark")
    )
    # Deduplicating before the join is safe: if a user's latest vote predates the forecast, so do their earlier ones.
    latest_votes = deduplicate_by_max(
        votes, ["forecast_id", "user_id", "anonymous_vote"], ["given_at", "feedback_id"]
    )
    meets_negative_threshold = (
        F.col("negative_count") * 100 >= F.col("vote_count") * RETRAIN_NEGATIVE_PERCENT
    )
    return (
        _with_forecast(latest_votes, forecasts)
        .groupBy(
            "model_id", week_start(F.col("given_at").cast("date")).alias("week_start")
        )
        .agg(
            F.count("*").alias("vote_count"),
            F.count_if(rating_label() == "negative").alias("negative_count"),
            F.avg("rating").alias("mean_rating"),
        )
        .withColumn(
            "needs_retraining",
            (F.col("vote_count") >= RETRAIN_MIN_VOTES) & meets_negative_threshold,
        )
    )


def feedback_themes(
    feedback: DataFrame, forecasts: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` most frequent phrases per model version and sentiment.

    A phrase is a clause of a remark. Sentiment comes from the rating; without a clear rating, it is predicted from
    the text by a classifier trained on the labelled remarks. Phrases common to both sentiments, such as greetings,
    are excluded. `share` is the fraction of the version's remarks with that sentiment that contain the phrase.
    """
    comments = feedback.select(
        "feedback_id",
        "forecast_id",
        "given_at",
        "remark",
        rating_label().alias("label"),
    )
    comments = pin(comments.filter(F.col("remark").rlike(r"\S")).distinct())
    classified = with_predicted_label(comments, comments.filter(F.isnotnull("label")))
    remarks = _with_forecast(classified, forecasts).withColumns(
        {
            "sentiment": F.coalesce("label", "predicted_label"),
            "phrases": phrases("remark"),
        }
    )
    # Append a null sentinel phrase to each remark so that one aggregation counts both remarks and mentions.
    mentions = remarks.filter(F.size("phrases") > 0).withColumn(
        "phrase", F.explode(F.array_append("phrases", None))
    )
    counts = pin(
        mentions.groupBy("model_id", "sentiment", "phrase").agg(
            F.count("*").alias("mention_count")
        )
    )
    totals = counts.filter(F.isnull("phrase")).select(
        "model_id", "sentiment", F.col("mention_count").alias("remarks")
    )

    rank_window = Window.partitionBy("model_id", "sentiment").orderBy(
        F.desc("mention_count"), "phrase"
    )
    return (
        counts.join(_find_polarized_phrases(counts, totals), ["sentiment", "phrase"])
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .join(totals, ["model_id", "sentiment"])
        .select(
            "model_id",
            "sentiment",
            "position",
            "phrase",
            "mention_count",
            (F.col("mention_count") / F.col("remarks")).alias("share"),
        )
    )


def _with_forecast(feedback: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join feedback to forecasts to add `model_id`, dropping feedback that is unmatched or predates its forecast."""
    forecast_lookup = forecasts.select("forecast_id", "model_id", "made_at").distinct()
    return join_lookup(feedback, forecast_lookup, ["forecast_id"]).filter(
        F.col("given_at") >= F.col("made_at")
    )


def _find_polarized_phrases(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the (`sentiment`, `phrase`) pairs that pass the mention and lift thresholds across all model versions."""
    sentiment_totals = totals.groupBy("sentiment").agg(
        F.sum("remarks").alias("remarks")
    )
    other_rate = F.sum("rate").over(Window.partitionBy("phrase")) - F.col("rate")
    return (
        counts.dropna()
        .groupBy("sentiment", "phrase")
        .agg(F.sum("mention_count").alias("mentions"))
        .join(sentiment_totals, "sentiment")
        .withColumn("rate", F.col("mentions") / F.col("remarks"))
        .withColumn("other_rate", other_rate)
        .filter(
            (F.col("mentions") >= THEME_MIN_MENTIONS)
            & (F.col("rate") > THEME_MIN_LIFT * F.col("other_rate"))
        )
        .select("sentiment", "phrase")
    )
