"""Linear models fitted by Spark ML, and a store that keeps every trained version with its test errors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from barlake.schemas import DATE, DOUBLE, INT, LONG, STRING, make_schema
from barlake.sources.table import Table

# A small ridge penalty keeps the solution unique when features are constant or collinear.
RIDGE_PENALTY = 1e-8

_VERSION_KEY_SCHEMA = make_schema(model_name=STRING, version_no=INT)
MODELS_SCHEMA = make_schema(
    _VERSION_KEY_SCHEMA,
    trained_before=DATE,
    intercept=DOUBLE,
    weights=MapType(STRING, DOUBLE),
)
TEST_ERRORS_SCHEMA = make_schema(
    _VERSION_KEY_SCHEMA, test_count=LONG, model_error=DOUBLE, naive_error=DOUBLE
)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def predict(self) -> Column:
        """Return the prediction as a Column expression over the feature columns."""
        return sum(
            (weight * F.col(feature) for feature, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_linear(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    fallback: LinearModel,
) -> LinearModel:
    """Fit a linear model in one pass using the normal equations. Return `fallback` if `train_df` is empty."""
    if train_df.isEmpty():
        return fallback
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol=target_col, solver="normal", regParam=RIDGE_PENALTY
    ).fit(vectors)
    return LinearModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )


class ModelStore:
    """Versioned model storage under `root`. Saving appends a new version; existing versions are immutable."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.models = Table(
            spark, f"{root}/linear_models", MODELS_SCHEMA, _VERSION_KEY_SCHEMA.names
        )
        self.test_errors = Table(
            spark, f"{root}/test_errors", TEST_ERRORS_SCHEMA, _VERSION_KEY_SCHEMA.names
        )

    def save(self, name: str, model: LinearModel, trained_before: date) -> int:
        """Save `model` as the next version of `name` and return its version number."""
        (latest_version_no,) = (
            self.models.read()
            .filter(F.col("model_name") == name)
            .agg(F.max("version_no"))
            .first()
        )
        version_no = (latest_version_no or 0) + 1
        weights = F.create_map(
            *[F.lit(item) for entry in model.weights.items() for item in entry]
        )
        values = (name, version_no, trained_before, model.intercept, weights)
        self.models.append(
            self.spark.range(1)
            .select([F.lit(value) for value in values])
            .toDF(*MODELS_SCHEMA.names)
        )
        return version_no

    def load(self, name: str, version_no: int) -> LinearModel:
        """Load a saved model version, raising `KeyError` if it does not exist."""
        row = (
            self.models.read()
            .filter((F.col("model_name") == name) & (F.col("version_no") == version_no))
            .first()
        )
        if row is None:
            raise KeyError(f"{name} has no version {version_no}")
        return LinearModel(row.intercept, dict(sorted(row.weights.items())))

    def record_errors(self, name: str, version_no: int, metrics: DataFrame) -> None:
        """Upsert the test error metrics for a model version."""
        self.test_errors.recover()
        self.test_errors.upsert(
            metrics.withColumns(
                {"model_name": F.lit(name), "version_no": F.lit(version_no)}
            )
        )
