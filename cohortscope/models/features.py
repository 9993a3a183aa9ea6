"""Model inputs: ten clinical and lifestyle features and the diagnosis label."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import alias_columns
from cohortscope.operators.columns import drop_missing, with_projection_barrier
from cohortscope.patients.variables import (
    body_mass_index,
    reordered_pressures,
    status,
    valid_value,
)

LABEL = "label"
FEATURES = (
    "age_years",
    "gender",
    "ap_hi",
    "ap_lo",
    "cholesterol",
    "gluc",
    "smoke",
    "alco",
    "active",
    "bmi",
)
# Differences within this tolerance are treated as floating-point error.
MIN_STDDEV = 1e-9


def build_feature_table(
    prepared: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select `keep_cols`, the features and the label, with invalid values set to null."""
    features = {
        name: body_mass_index() if name == "bmi" else valid_value(name)
        for name in FEATURES
    }
    return prepared.select(
        *keep_cols, *alias_columns(features), status("cardio").alias(LABEL)
    )


def complete_cases(
    prepared: DataFrame,
    keep_cols: Sequence[str] = (),
    names: Sequence[str] = (*FEATURES, LABEL),
) -> DataFrame:
    """Return records with valid values in all the named columns and `ap_hi >= ap_lo`."""
    features = build_feature_table(
        prepared.filter(F.col("ap_hi") >= F.col("ap_lo")), keep_cols
    )
    return drop_missing(
        with_projection_barrier(features.select(*keep_cols, *names)), names
    )


def all_cases(prepared: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return features for every record, correcting swapped blood pressure readings."""
    return build_feature_table(prepared.withColumns(reordered_pressures()), keep_cols)


@dataclass(frozen=True)
class Scaling:
    """Per-column means and sample standard deviations, computed over `n_rows` records."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> Self:
        """Compute statistics in one pass. Constant or empty columns get a stddev of exactly 0."""
        n_rows, *stats = df.agg(
            F.count("*"), *(_mean_and_stddev(F.col(name)) for name in names)
        ).first()
        means = {name: mean or 0.0 for name, (mean, _) in zip(names, stats)}
        stddevs = {name: stddev or 0.0 for name, (_, stddev) in zip(names, stats)}
        return cls(means, stddevs, n_rows)

    def standardized(self, name: str) -> Column:
        """Return the column's z-score, or 0 if the column is constant or the value is null."""
        if not self.deviations[name]:
            return F.lit(0.0)
        return F.zeroifnull((F.col(name) - self.means[name]) / self.deviations[name])

    def vector(self, names: Sequence[str]) -> Column:
        """Assemble the standardized columns into an MLlib vector."""
        return array_to_vector(F.array(*map(self.standardized, names)))


def _mean_and_stddev(column: Column) -> Column:
    """Aggregate to [mean, sample stddev], with a null stddev for a constant column."""
    has_variance = F.max(column) - F.min(column) > MIN_STDDEV
    return F.array(F.avg(column), F.when(has_variance, F.stddev_samp(column)))
