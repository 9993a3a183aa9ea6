"""Training, evaluation, scoring and explanation jobs for the logistic heart disease model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import alias_columns
from cohortscope.models.features import FEATURES, LABEL, all_cases, complete_cases
from cohortscope.models.logistic import Logistic, LogisticModel
from cohortscope.operators.columns import drop_missing
from cohortscope.operators.roc import compute_probability_metrics
from cohortscope.patients.variables import age_bin
from cohortscope.runtime import cached
from cohortscope.sources.output import OutputFolder

FIRST_TEST_DAY = date(2025, 7, 1)


def odds_ratios(prepared: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Fit on complete cases, save the `model`, and return the odds ratio of each term.

    Feature odds ratios are per standard deviation. Returns no rows unless both classes are present.
    """
    spark = prepared.sparkSession
    model = fit_to_convergence(complete_cases(prepared))
    with OutputFolder(spark, output_dir).commit() as commit:
        model.save(spark, commit.path("model"))
    ratios = model.terms(spark).select(
        "term", F.exp("coefficient").alias("odds_ratio"), "n_rows"
    )
    return ratios.filter(F.lit(model.saw_both_labels))


def score_temporal_holdout(
    prepared: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on complete cases before `first_test_day` and score those on or after it."""
    exam_date = F.col("exam_ts").cast("date")
    keep_cols = ["gender_label"]
    model = fit_to_convergence(
        complete_cases(prepared.filter(exam_date < first_test_day))
    )
    test_df = complete_cases(prepared.filter(exam_date >= first_test_day), keep_cols)
    return model.score(test_df.filter(F.lit(model.saw_both_labels)))


def evaluate_on_later_exams(
    prepared: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Compute temporal holdout mean risk, Brier score and AUC: overall, by gender and by age bin."""
    cohorts = F.explode(F.array(F.lit("all"), "gender_label", age_bin()))
    scored = score_temporal_holdout(prepared, first_test_day).withColumn(
        "cohort", cohorts
    )
    return compute_probability_metrics(scored, ["cohort"], "risk", LABEL).drop(
        "log_loss"
    )


def temporal_holdout_calibration(
    prepared: DataFrame, first_test_day: date = FIRST_TEST_DAY, n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed case rates on the holdout, in equal-width risk bins."""
    bin_index = F.least((F.col("risk") * n_bins).cast("int"), F.lit(n_bins - 1))
    return (
        score_temporal_holdout(prepared, first_test_day)
        .groupBy((bin_index / n_bins).alias("risk_from"))
        .agg(
            F.count("*").alias("n"),
            F.sum(LABEL).alias("n_cases"),
            F.avg("risk").alias("mean_risk"),
            F.avg(LABEL).alias("case_rate"),
        )
    )


def score_records(prepared: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Train on all labelled records, save the `model`, and write `scores` for every record.

    The model is reloaded before scoring to guarantee that the saved copy reproduces the scores.
    """
    spark = prepared.sparkSession
    features = all_cases(prepared, ["row_pos"])
    with OutputFolder(spark, output_dir).commit() as commit:
        fit_to_convergence(features).save(spark, commit.path("model"))
        scored = LogisticModel.load(spark, commit.path("model")).score(features)
        predicted = (F.col("risk") >= 0.5).cast("int").alias("predicted")
        return commit.write(
            "scores", scored.select("row_pos", LABEL, "risk", predicted)
        )


def explain_risk(prepared: DataFrame, model: LogisticModel | None = None) -> DataFrame:
    """Return each record's risk and its feature contributions relative to the average patient.

    `base_log_odds` and the ten `from_*` columns sum to the log odds of `risk`. `main_factor` is
    the feature with the largest positive contribution, if any. If `model` is omitted, one is
    trained as in `score_records`.
    """
    features = all_cases(prepared, ["row_pos"])
    if model is None:
        model = fit_to_convergence(features)
    contributions = {f"from_{name}": model.contribution(name) for name in FEATURES}
    contribution_structs = (
        F.struct(F.col(col_name).alias("size"), F.lit(name).alias("feature"))
        for col_name, name in zip(contributions, FEATURES)
    )
    largest = F.greatest(*contribution_structs)
    base = F.lit(model.intercept).alias("base_log_odds")
    explained = model.score(features).select(
        "row_pos", "risk", base, *alias_columns(contributions)
    )
    return explained.withColumn(
        "main_factor", F.when(largest["size"] > 0, largest["feature"])
    )


def fit_to_convergence(features: DataFrame) -> LogisticModel:
    """Fit a logistic model on all labelled rows, with a tolerance tight enough for reporting."""
    with cached(drop_missing(features, [LABEL]).select(*FEATURES, LABEL)) as training:
        return Logistic(tolerance=1e-10).fit(training)
