"""Logistic regression: fitted with MLlib, stored as a table and scored as a column expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.models.features import FEATURES, LABEL, Scaling
from cohortscope.runtime import create_small_dataframe

INTERCEPT = "intercept"
# L2 penalty: objective = mean log loss + PENALTY * sum of squared feature coefficients.
PENALTY = 0.0005


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with standardized coefficients and their scaling statistics.

    The scaling also covers the label, whose mean is the positive rate in the training data.
    """

    scaling: Scaling
    intercept: float
    coefficients: Mapping[str, float]

    @property
    def saw_both_labels(self) -> bool:
        """Whether the training data had both classes. If not, the model predicts a constant."""
        return self.scaling.deviations[LABEL] > 0

    def contribution(self, feature: str) -> Column:
        """Return the feature's log-odds contribution relative to its mean, or 0 if it is null."""
        return self.scaling.standardized(feature) * self.coefficients[feature]

    def score(self, features: DataFrame, name: str = "risk") -> DataFrame:
        """Add the predicted probability as column `name`."""
        log_odds = sum(map(self.contribution, FEATURES), F.lit(self.intercept))
        return features.withColumn(name, 1 / (1 + F.exp(-log_odds)))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model as one row per term. The intercept row stores the label statistics."""
        means = self.scaling.means
        stddevs = self.scaling.deviations
        n_rows = self.scaling.n_rows
        rows = [(INTERCEPT, self.intercept, means[LABEL], stddevs[LABEL], n_rows)]
        for name, coefficient in self.coefficients.items():
            rows.append((name, coefficient, means[name], stddevs[name], n_rows))
        schema = "term string, coefficient double, mean double, deviation double, n_rows bigint"
        return create_small_dataframe(spark, rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write `terms` as Parquet to a new directory."""
        self.terms(spark).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        terms = {row.term: row for row in spark.read.parquet(path).collect()}
        terms[LABEL] = intercept = terms.pop(INTERCEPT)
        scaling = Scaling(
            {name: row["mean"] for name, row in terms.items()},
            {name: row.deviation for name, row in terms.items()},
            intercept.n_rows,
        )
        coefficients = {name: terms[name].coefficient for name in FEATURES}
        return cls(scaling, intercept.coefficient, coefficients)


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression. Missing features are imputed with the training mean."""

    penalty: float = PENALTY
    tolerance: float = 1e-6

    def fit(self, training: DataFrame) -> LogisticModel:
        """Fit the scaling and coefficients on labelled records. Scans the input twice."""
        scaling = Scaling.fit(training, [*FEATURES, LABEL])
        if not scaling.deviations[LABEL]:
            n_cases = scaling.means[LABEL] * scaling.n_rows
            smoothed_odds = (n_cases + 1) / (scaling.n_rows - n_cases + 1)
            return LogisticModel(
                scaling, math.log(smoothed_odds), dict.fromkeys(FEATURES, 0.0)
            )
        # Double the penalty because MLlib scales its L2 term by 1/2.
        estimator = LogisticRegression(
            regParam=2 * self.penalty, tol=self.tolerance, maxIter=500
        )
        model = estimator.fit(training.withColumn("features", scaling.vector(FEATURES)))
        coefficients = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        return LogisticModel(scaling, model.intercept, coefficients)
