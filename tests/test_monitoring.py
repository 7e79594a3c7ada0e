"""Tests for sketch accuracy against exact counts, feedback themes, and idempotency of monitors that persist metrics."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from random import Random

import pytest
from pyspark.sql import functions as F

from barlake.monitoring import deliveries, queries
from barlake.monitoring.feedback import feedback_themes
from barlake.monitoring.profiles import QUANTILES, monthly_quantiles, popular_terms
from barlake.schemas import (
    FEEDBACK_SCHEMA,
    FORECASTS_SCHEMA,
    PRICE_LOOKUPS_SCHEMA,
    RAW_BARS_SCHEMA,
)
from tests.builders import at, bar, make_bars_df, day, make_df, raw
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("monitor", "table"),
    [
        (queries.landing_quality_metrics, "landing_quality"),
        (queries.approx_active_symbols, "delivery_sketches"),
        (queries.volatility_drift, "volatility_drift"),
        (queries.return_drift, "return_drift"),
        (queries.forecast_accuracy, "forecast_accuracy"),
        (queries.forecast_error_alerts, "forecast_alerts"),
        (queries.retraining_triggers, "retraining_requests"),
    ],
)
def test_rerun_does_not_duplicate_rows(spark, sample_dir, tmp_path, monitor, table):
    counts = []
    for _ in range(2):
        monitor(spark, sample_dir, metrics_dir=str(tmp_path))
        counts.append(spark.read.parquet(f"{tmp_path}/{table}").count())
    assert counts[0] == counts[1] > 0


def test_drift_metrics_for_other_cutoff_dates_are_preserved(
    spark, sample_dir, tmp_path
):
    cutoffs = day("2025-10-01"), day("2025-11-01")
    counts = [
        (cutoff, queries.return_drift(spark, sample_dir, cutoff, str(tmp_path)).count())
        for cutoff in cutoffs
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/return_drift").groupBy("divided_on").count(),
        counts,
    )


def test_sketches_estimate_counts_for_any_date_range(spark):
    sunday = at("2026-02-01 23:59")
    monday = at("2026-02-02")
    tuesday = at("2026-02-03")
    rows = [raw(f"S{n}", "2026-01-30", landed_at=sunday) for n in range(20000)]
    timestamps = at("2026-01-30 10:00"), at("2026-01-31 10:00")
    rows += [
        raw(f"S{n}", None, datetime=timestamps[n % 2], landed_at=monday)
        for n in range(10000, 30000)
    ]
    rows += [raw("", None, landed_at=tuesday)] * 3
    sketches_df = deliveries.build_daily_sketches(make_df(spark, RAW_BARS_SCHEMA, rows))
    assert {
        row[:2]: row[2:]
        for row in collect_rows(deliveries.activity_by_period(sketches_df))
    } == {
        ("day", sunday.date()): pytest.approx((20000, 20000, 20000), rel=0.05),
        ("day", monday.date()): pytest.approx((20000, 20000, 20000), rel=0.05),
        ("day", tuesday.date()): (3, 1, 0),
        ("week", day("2026-01-26")): pytest.approx((20000, 20000, 20000), rel=0.05),
        ("week", monday.date()): pytest.approx((20003, 20001, 20000), rel=0.05),
        ("all", None): pytest.approx((40003, 30001, 35000), rel=0.05),
    }
    activity_df = deliveries.activity_between(sketches_df, sunday.date(), monday.date())
    assert collect_rows(activity_df) == [
        (40000, pytest.approx(30000, rel=0.05), pytest.approx(35000, rel=0.05))
    ]


def test_quantiles_are_observed_values_within_rank_error(spark):
    rng = Random(0)
    rows = [
        bar(
            f"S{n}",
            "2025-01-31",
            high_price=rng.uniform(90, 150),
            volume=rng.randrange(10**9),
        )
        for n in range(30000)
    ]
    bars_df = make_bars_df(spark, [*rows, bar("A", "2025-02-01", 0, volume=0)])
    actual = {
        (row.month_start.month, row.metric): row
        for row in monthly_quantiles(bars_df).collect()
    }
    assert set(actual) == {(1, "volatility"), (1, "volume"), (2, "volume")}
    for (month, metric), row in actual.items():
        values = sorted(
            float(value)
            for (value,) in collect_rows(
                bars_df.filter(F.month("date") == month).select(metric)
            )
        )
        assert row.value_count == len(values)
        for name, probability in QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - probability * len(values)) <= 0.002 * len(values) + 1
                for rank in ranks
            )


def test_popular_terms_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    terms = (
        [" Élan", "élan "] * 7000
        + ["just enough"] * 250
        + ["too rare"] * 124
        + [f"t{n}" for n in range(35626)]
    )
    Random(0).shuffle(terms)
    rows = [
        {"lookup_id": i, "term": term}
        for i, term in enumerate([*terms, None, "", "  "])
    ]
    duplicates = [row for row in rows if row["term"] == "too rare"] * 5
    actual = {
        row.term: row[1:]
        for row in popular_terms(
            make_df(spark, PRICE_LOOKUPS_SCHEMA, rows + duplicates)
        ).collect()
    }
    assert actual == {
        "élan": (pytest.approx(14000, abs=125), 50000),
        "just enough": (pytest.approx(250, abs=125), 50000),
    }


def test_themes_are_phrases_associated_with_one_sentiment(spark):
    # Synthetic remarks as (forecast_id, rating, text).
    remarks = (
        [(1, 5, "Hello, spot on!")] * 6
        + [(1, 4, "Hello. Très  précis; spot on, SPOT ON")] * 5
        + [(1, 5, None)]
    )
    remarks += [(2, 1, "hello, way off")] * 7 + [
        (2, 2, "spot on"),
        (2, 3, "way off"),
        (9, 1, "way off"),
        (1, 5, "rare"),
    ]
    remarks += [(2, None, "Way off.")]
    feedback = [
        {
            "feedback_id": i,
            "forecast_id": forecast_id,
            "given_at": at("2025-01-02"),
            "rating": rating,
            "remark": text,
        }
        for i, (forecast_id, rating, text) in enumerate(remarks)
    ]
    forecasts = [
        {"forecast_id": i, "model_id": 10 * i, "made_at": at("2025-01-01")}
        for i in (1, 2)
    ]
    assert_same_rows(
        feedback_themes(
            make_df(spark, FEEDBACK_SCHEMA, feedback * 2),
            make_df(spark, FORECASTS_SCHEMA, forecasts * 2),
        ),
        [
            (10, "positive", 1, "spot on", 11, 11 / 12),
            (10, "positive", 2, "très précis", 5, 5 / 12),
            # Seven remarks with a negative rating, one with a neutral rating and one unrated.
            (20, "negative", 1, "way off", 9, 9 / 10),
        ],
    )
