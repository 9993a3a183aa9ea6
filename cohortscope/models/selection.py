"""Model selection: cross-validation and hyperparameter tuning on held-out patients."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.expressions import alias_columns
from cohortscope.models.features import LABEL, all_cases
from cohortscope.models.logistic import Logistic, LogisticModel
from cohortscope.models.trees import Boosting, Ensemble, Forest, TreeModel
from cohortscope.operators.columns import drop_missing, stack_values
from cohortscope.operators.roc import compute_probability_metrics
from cohortscope.runtime import (
    limit_task_size,
    run_concurrently,
    limit_codegen_method_size,
    create_small_dataframe,
)
from cohortscope.sources.files import list_dir, temporary_table
from cohortscope.sources.output import OutputFolder

N_FOLDS = 5
COMPARED = {"linear": Logistic(), "trees": Forest(trees=12, depth=6)}
DEFAULT_CANDIDATES = (
    Logistic(penalty=0.0005),
    Logistic(penalty=0.05),
    Forest(trees=16, depth=5),
    Forest(trees=16, depth=8),
    Boosting(depth=3),
    Boosting(depth=4),
)
LEADERBOARD_SCHEMA = (
    "position int, family string, settings string, n_held_out bigint, "
    "log_loss double, auc double, brier double, is_best boolean"
)


def patient_fold(n_folds: int = N_FOLDS) -> Column:
    """Assign a deterministic fold by hashing the ID, keeping each patient's records in one fold."""
    return F.pmod(F.xxhash64(F.coalesce("id", "row_pos")), F.lit(n_folds)).cast("int")


def cross_validate(prepared: DataFrame, output_dir: str | None = None) -> OutputFolder:
    """Run k-fold cross-validation for a linear model and a tree model.

    Commits out-of-fold `predictions` for every labelled record and `metrics` per model and fold.
    """
    spark = prepared.sparkSession
    labelled_df = _folded(prepared)
    fold = F.col("fold")
    with _deduplicated(labelled_df) as training:
        fit_tasks = [
            partial(_fit_folds, family, training) for family in COMPARED.values()
        ]
        models_by_fold = zip(*run_concurrently(spark, fit_tasks))
    risk_cols = [f"risk_{name}" for name in COMPARED]
    scored_folds = (
        _score_with_models(
            labelled_df.filter(fold == fold_id), dict(zip(risk_cols, models))
        )
        for fold_id, models in enumerate(models_by_fold)
    )
    predictions = reduce(DataFrame.union, scored_folds).select(
        "row_pos", LABEL, "fold", *risk_cols
    )
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit, limit_codegen_method_size(spark):
        saved_predictions = commit.write("predictions", predictions)
        risk_by_model = dict(zip(COMPARED, map(F.col, risk_cols)))
        stacked = stack_values(
            saved_predictions, ["fold", LABEL], risk_by_model, "model", "risk"
        )
        with limit_task_size(saved_predictions):
            commit.write(
                "metrics",
                compute_probability_metrics(stacked, ["model", "fold"], "risk", LABEL),
            )
    return output


def tune(
    prepared: DataFrame,
    output_dir: str | None = None,
    candidates: Sequence[Logistic | Ensemble] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Rank the candidates by log loss on a holdout set of 20% of patients.

    Commits the `leaderboard` and the best `model`, without refitting. Returns the leaderboard.
    """
    spark = prepared.sparkSession
    labelled_df = _folded(prepared)
    is_held_out = F.col("fold") == 0
    estimators = {
        f"candidate{index}": candidate for index, candidate in enumerate(candidates)
    }
    with _deduplicated(labelled_df.filter(~is_held_out)) as training:
        fit_tasks = [partial(candidate.fit, training) for candidate in candidates]
        models = dict(zip(estimators, run_concurrently(spark, fit_tasks)))
    scored = _score_with_models(labelled_df.filter(is_held_out), models)
    predictions = scored.unpivot(LABEL, list(models), "name", "risk")
    metrics = dict.fromkeys(models, (0, None, None, None))
    with limit_task_size(labelled_df):
        for row in compute_probability_metrics(
            predictions, ["name"], "risk", LABEL
        ).collect():
            metrics[row.name] = (row.n, row.log_loss, row.auc, row.brier)
    ranking = sorted(metrics, key=lambda name: metrics[name][1] or 0)
    rows = [
        (
            position,
            *_describe_candidate(estimators[name]),
            *metrics[name],
            position == 1,
        )
        for position, name in enumerate(ranking, 1)
    ]
    with OutputFolder(spark, output_dir).commit() as commit:
        best_model = models[ranking[0]]
        best_model.save(spark, commit.path(f"model/{type(best_model).__name__}"))
        return commit.write(
            "leaderboard", create_small_dataframe(spark, rows, LEADERBOARD_SCHEMA)
        )


def load_best_model(spark: SparkSession, output_dir: str) -> LogisticModel | TreeModel:
    """Load the best model from the latest `tune` run. Its `score` expects `all_cases` output."""
    path = OutputFolder(spark, output_dir).latest_path("model")
    (class_name,) = list_dir(spark, path)
    model_class = {"LogisticModel": LogisticModel, "TreeModel": TreeModel}[class_name]
    return model_class.load(spark, f"{path}/{class_name}")


def _folded(prepared: DataFrame) -> DataFrame:
    labelled_df = drop_missing(all_cases(prepared, ["row_pos", "id"]), [LABEL])
    return labelled_df.withColumn("fold", patient_fold())


@contextmanager
def _deduplicated(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield deduplicated training data, as duplicates add no information about other patients."""
    deduped_df = rows.drop("row_pos").distinct()
    # Sort so that the sampled split thresholds are reproducible across runs.
    sorted_df = deduped_df.sortWithinPartitions(*deduped_df.columns)
    with limit_task_size(rows), temporary_table(sorted_df) as training:
        yield training


def _fit_folds(
    family: Logistic | Ensemble, training: DataFrame
) -> list[LogisticModel | TreeModel]:
    """Fit one model per fold sequentially; concurrent fits could cache four copies of the data."""
    return [
        family.fit(training.filter(F.col("fold") != fold_id))
        for fold_id in range(N_FOLDS)
    ]


def _score_with_models(
    rows: DataFrame, models: Mapping[str, LogisticModel | TreeModel]
) -> DataFrame:
    for name, model in models.items():
        rows = model.score(rows, name)
    return rows


def _describe_candidate(candidate: Logistic | Ensemble) -> tuple[str, str]:
    return type(candidate).__name__.lower(), json.dumps(asdict(candidate))
