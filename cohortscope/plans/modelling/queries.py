"""Heart-disease modelling and patient segmentation."""

from pyspark.sql import DataFrame, SparkSession

from cohortscope.models import importance, risk, segments, selection
from cohortscope.plans.inputs import read_prepared_records


def cardio_logistic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic model; return each feature's odds ratio per standard deviation."""
    return risk.odds_ratios(read_prepared_records(spark, data_dir), output_dir)


def cardio_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the logistic model's loss of fit when each feature is dropped."""
    return importance.feature_importance(read_prepared_records(spark, data_dir))


def evaluate_cardio_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic model on exams before July 2025 and evaluate it on exams from then on."""
    return risk.evaluate_on_later_exams(read_prepared_records(spark, data_dir))


def cardio_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration of predicted risks on a temporal holdout set."""
    return risk.temporal_holdout_calibration(read_prepared_records(spark, data_dir))


def score_cardio_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model and write a risk score for every record, even those with missing values."""
    return risk.score_records(read_prepared_records(spark, data_dir), output_dir)


def explain_patient_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each record's predicted risk into per-feature contributions."""
    return risk.explain_risk(read_prepared_records(spark, data_dir))


def cross_validate_cardio_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold linear and tree predictions for diagnosed records, split by patient."""
    output = selection.cross_validate(
        read_prepared_records(spark, data_dir), output_dir
    )
    return output.latest("predictions")


def tune_cardio_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank linear, forest and boosted models on held-out patients and save the best."""
    return selection.tune(read_prepared_records(spark, data_dir), output_dir)


def patient_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the records into five segments by age, BMI and blood pressure."""
    return segments.find_segments(
        read_prepared_records(spark, data_dir), output_dir
    ).latest("members")
