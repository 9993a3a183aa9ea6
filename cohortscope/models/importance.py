"""Drop-column feature importance for the logistic regression model.

Eleven separate MLlib fits would scan the data about two hundred times. Newton's method needs about
six passes, each shared by all eleven models: tasks compute per-partition sums of the losses,
gradients and Hessians with NumPy, and Spark aggregates the partial sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import alias_columns
from cohortscope.models.features import FEATURES, LABEL, Scaling, complete_cases
from cohortscope.models.logistic import INTERCEPT, PENALTY
from cohortscope.runtime import cached, create_small_dataframe

IMPORTANCE_SCHEMA = (
    "feature string, loss_full double, loss_without double, loss_ratio double"
)
# A fit has converged when the next Newton step's expected objective decrease is below this.
TOLERANCE = 1e-9
MAX_ITERATIONS = 100


def feature_importance(prepared: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Return the minimum objective with and without each feature; empty for single-class data."""
    rows = []
    with cached(complete_cases(prepared)) as training:
        scaling = Scaling.fit(training, [*FEATURES, LABEL])
        if scaling.deviations[LABEL]:
            features = {name: scaling.standardized(name) for name in FEATURES}
            design_df = training.select(
                LABEL, F.lit(1.0).alias(INTERCEPT), *alias_columns(features)
            )
            # Model 0 includes every term; model k drops term k.
            term_masks = ~np.eye(len(FEATURES) + 1, dtype=bool)
            term_masks[0, 0] = True
            baseline, *losses = _minimum_losses(design_df, term_masks, penalty).tolist()
            rows = [
                (name, baseline, loss, loss / baseline)
                for name, loss in zip(FEATURES, losses)
            ]
    return create_small_dataframe(prepared.sparkSession, rows, IMPORTANCE_SCHEMA)


def _minimum_losses(
    design_df: DataFrame, term_masks: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each model's minimum objective. Row m of `term_masks` selects the terms of model m."""
    ridge = np.full(term_masks.shape[1], penalty)
    ridge[0] = 0
    coefficients = np.zeros(term_masks.shape)
    steps = np.zeros(term_masks.shape)
    best_loss = np.full(len(term_masks), np.inf)
    expected_gain = np.full(len(term_masks), np.inf)
    for _ in range(MAX_ITERATIONS):
        unconverged = np.flatnonzero(expected_gain > TOLERANCE)
        if not unconverged.size:
            return best_loss - expected_gain
        trials = (coefficients + steps)[unconverged]
        derivatives = _mean_derivatives(design_df, trials)
        for model, trial, loss, gradient, hessian in zip(
            unconverged, trials, *derivatives
        ):
            objective = loss + ridge @ trial**2
            if objective > best_loss[model]:
                steps[model] /= 2
                continue
            mask = term_masks[model]
            penalized_gradient = (gradient + 2 * ridge * trial)[mask]
            penalized_hessian = (hessian + np.diag(2 * ridge))[np.ix_(mask, mask)]
            coefficients[model], best_loss[model] = trial, objective
            steps[model, mask] = -np.linalg.solve(penalized_hessian, penalized_gradient)
            expected_gain[model] = -penalized_gradient @ steps[model, mask] / 2
    raise RuntimeError(f"the fits did not converge in {MAX_ITERATIONS} passes")


def _mean_derivatives(
    design_df: DataFrame, coefficients: np.ndarray
) -> list[np.ndarray]:
    """Compute the mean log loss, gradient and Hessian for each row of `coefficients`."""
    n_models, n_terms = coefficients.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_models * (1 + n_terms + n_terms**2))
        for batch in batches:
            values = np.array(
                [column.to_numpy() for column in batch.columns], dtype=float
            )
            labels, terms = values[0], values[1:]
            log_odds = coefficients @ terms
            softplus = np.logaddexp(0, log_odds)
            probs = np.exp(log_odds - softplus)
            losses = softplus.sum(axis=1) - log_odds @ labels
            gradients = (probs - labels) @ terms.T
            hessians = [(terms * weights) @ terms.T for weights in probs * (1 - probs)]
            sums += np.concatenate(
                [[len(labels)], losses, gradients.ravel(), np.ravel(hessians)]
            )
        yield pa.record_batch({"slot": np.arange(len(sums)), "part": sums})

    partials_df = design_df.mapInArrow(aggregate_partition, "slot bigint, part double")
    n_rows, *sums = (
        total for _, total in sorted(partials_df.groupBy("slot").sum("part").collect())
    )
    means = np.array(sums) / n_rows
    losses, gradients, hessians = np.split(means, [n_models, n_models * (1 + n_terms)])
    return [
        losses,
        gradients.reshape(n_models, -1),
        hessians.reshape(n_models, n_terms, -1),
    ]
