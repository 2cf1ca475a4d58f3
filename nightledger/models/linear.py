"""Linear models that are fitted by Spark ML and applied as plain column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nightledger import storage
from nightledger.operators.scaling import checkpoint_reliably

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new path as a single-row Parquet table."""
        terms = {"intercept": self.intercept, **self.weights}
        df = spark.range(1, numPartitions=1).select(
            *(lit(v).alias(k) for k, v in terms.items())
        )
        df.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        terms = spark.read.parquet(storage.escape_glob(path)).first().asDict()
        return cls(terms.pop("intercept"), terms)


def fit_least_squares(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    intercept: bool = True,
) -> LinearModel:
    """Fit a ridge regression. If the training set is empty, the model predicts 0."""
    train_df = checkpoint_reliably(train_df.select(*feature_cols, label_col))
    if train_df.where(col(label_col) != 0).isEmpty():
        return LinearModel(0.0, {})
    label_varies = train_df.agg(F.min(label_col) < F.max(label_col)).first()[0]
    regression = LinearRegression(
        labelCol=label_col,
        regParam=RIDGE_PENALTY,
        fitIntercept=intercept or not label_varies,
        solver="normal",
    )
    return _fit(regression, train_df, feature_cols)


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, weight_col: str
) -> LinearModel:
    """Fit a logistic regression on a 0/1 label. With one class, fit only a smoothed intercept."""
    train_df = checkpoint_reliably(
        train_df.select(*feature_cols, label_col, weight_col)
    )
    totals = dict(train_df.groupBy(label_col).sum(weight_col).collect())
    if len(totals) < 2:
        return LinearModel(
            math.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1)), {}
        )
    regression = LogisticRegression(
        labelCol=label_col, weightCol=weight_col, regParam=RIDGE_PENALTY, tol=1e-4
    )
    return _fit(regression, train_df, feature_cols)


def _fit(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> LinearModel:
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(assembled)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(feature_cols, weights)))
