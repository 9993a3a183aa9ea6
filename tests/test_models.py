"""Tests for model agreement with a NumPy reference fit and accuracy on held-out patients."""

import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortscope import runtime
from cohortscope.models import importance, risk, segments, selection
from cohortscope.models.features import FEATURES, all_cases
from cohortscope.models.logistic import Logistic, LogisticModel
from cohortscope.models.trees import Forest
from cohortscope.plans.catalog import load_reference_sql
from cohortscope.plans.inputs import read_prepared_records
from cohortscope.plans.modelling import queries
from cohortscope.sources.output import OutputFolder
from cohortscope.sources.tables import read_table, stream_table
from cohortscope.streaming.risk import CardioRiskJob
from tests.helpers import (
    age_band,
    collect_column,
    connect_duckdb,
    deliver_in_batches,
    rows,
    stop_after_writing,
    read_table_rows,
)

PLAUSIBLE_RANGE_FILTER = (
    "0 <= age_years < 120 and 120 <= height <= 220 and 30 <= weight <= 200"
    " and 80 <= ap_hi <= 250 and 40 <= ap_lo <= 150 and ap_hi >= ap_lo"
)


def patients(data_dir):
    """Return the prepared records as a pandas DataFrame with binary flags and BMI."""
    with connect_duckdb(data_dir) as connection:
        pdf = (
            connection.sql(load_reference_sql()["prepare_patients"])
            .to_arrow_table()
            .to_pandas()
        )
    flags = {name: np.floor(pdf[name]) for name in ("smoke", "alco", "active")}
    return pdf.assign(bmi=10000 * pdf.weight / pdf.height**2, **flags).set_index(
        "row_pos"
    )


def complete(pdf):
    required = [
        "gender_label",
        "chol_label",
        "gluc_label",
        "smoke",
        "alco",
        "active",
        "cardio",
    ]
    return pdf.query(PLAUSIBLE_RANGE_FILTER).dropna(subset=required)


def fit(training, feature_names=FEATURES):
    """Fit ridge logistic regression by gradient descent; return (weights, objective, predictor)."""
    features = training[list(feature_names)].astype(float)
    labels = training.cardio.to_numpy()

    def build_design(pdf):
        scaled = ((pdf[list(feature_names)] - features.mean()) / features.std()).fillna(
            0
        )
        return np.column_stack([np.ones(len(pdf)), scaled])

    design_matrix = build_design(training)
    ridge = np.array([0] + [0.0005] * len(feature_names))
    weights = np.zeros(len(ridge))
    for _ in range(3000):
        risks = 1 / (1 + np.exp(-design_matrix @ weights))
        weights -= (
            design_matrix.T @ (risks - labels) / len(labels) + 2 * ridge * weights
        )
    objective = -np.log(np.where(labels, risks, 1 - risks)).mean() + ridge @ weights**2
    return (
        weights,
        objective,
        lambda pdf: 1 / (1 + np.exp(-(build_design(pdf) * weights).sum(1))),
    )


def compute_auc(scores, labels):
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_odds_ratios_match_reference_fit(request, spark, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    training = complete(patients(data_dir))
    actual = queries.cardio_logistic_model(spark, data_dir, tmp_path)
    expected = dict(zip(["intercept", *FEATURES], np.exp(fit(training)[0])))
    assert dict(rows(actual, "term", "odds_ratio")) == pytest.approx(expected, rel=1e-6)
    assert set(collect_column(actual, "n_rows")) == {len(training)}
    saved_model = LogisticModel.load(
        spark, OutputFolder(spark, tmp_path).latest_path("model")
    )
    assert saved_model.scaling.means["bmi"] == pytest.approx(training.bmi.mean())
    assert saved_model.scaling.deviations["bmi"] == pytest.approx(training.bmi.std())


def test_constant_feature_has_no_effect(spark, small_dir):
    women = read_prepared_records(spark, small_dir).where("gender = 1")
    assert dict(rows(risk.odds_ratios(women), "term", "odds_ratio"))["gender"] == 1
    ratios = dict(rows(importance.feature_importance(women), "feature", "loss_ratio"))
    assert ratios["gender"] == pytest.approx(1, abs=1e-9)


def test_feature_importance_matches_drop_column_refit(spark, small_dir):
    training = complete(patients(small_dir))
    actual = queries.cardio_feature_importance(spark, small_dir).collect()
    assert [row.feature for row in actual] == list(FEATURES)
    full_loss = fit(training)[1]
    for feature, *losses in actual:
        reduced_loss = fit(training, [name for name in FEATURES if name != feature])[1]
        assert losses == pytest.approx(
            [full_loss, reduced_loss, reduced_loss / full_loss], rel=1e-9
        )


def test_feature_importance_converges_under_perfect_separation(spark, small_dir):
    separable = read_prepared_records(spark, small_dir).withColumn(
        "cardio", F.col("smoke")
    )
    ratios = dict(
        rows(importance.feature_importance(separable), "feature", "loss_ratio")
    )
    assert ratios.pop("smoke") > 10
    assert all(1 - 1e-9 <= ratio < 1.1 for ratio in ratios.values())


def test_evaluation_and_calibration_use_temporal_split(spark, medium_dir):
    valid = complete(patients(medium_dir))
    test = valid[valid.exam_ts >= "2025-07-01"]
    test = test.assign(risk=fit(valid[valid.exam_ts < "2025-07-01"])[2](test))
    groupings = test.groupby("gender_label"), test.groupby(test.age_years.map(age_band))
    cohorts = {
        "all": test,
        **{name: group for grouping in groupings for name, group in grouping},
    }
    actual = {
        name: metrics
        for name, *metrics in rows(queries.evaluate_cardio_model(spark, medium_dir))
    }
    assert actual.keys() == cohorts.keys()
    for name, group in cohorts.items():
        brier = ((group.risk - group.cardio) ** 2).mean()
        auc = compute_auc(group.risk, group.cardio)
        expected = [len(group), group.cardio.sum(), group.risk.mean(), brier, auc]
        assert actual[name] == pytest.approx(expected, rel=1e-5)
    expected = [
        (
            bin_start,
            len(group),
            group.cardio.sum(),
            group.risk.mean(),
            group.cardio.mean(),
        )
        for bin_start, group in test.groupby(np.floor(test.risk * 10) / 10)
    ]
    calibration = sorted(queries.cardio_model_calibration(spark, medium_dir).collect())
    assert np.array(calibration) == pytest.approx(np.array(expected), rel=1e-5)


def test_every_record_has_calibrated_risk_and_explanation(spark, small_dir, tmp_path):
    pdf = patients(small_dir)
    scores = (
        queries.score_cardio_risk(spark, small_dir, tmp_path)
        .toPandas()
        .set_index("row_pos")
    )
    scored = pdf.join(scores)
    assert len(scores) == len(pdf) and scored.risk.between(0, 1).all()
    assert scored.label.equals(scored.cardio)
    assert (scored.predicted == (scored.risk >= 0.5)).all()
    valid = scored.dropna(subset=["label", "ap_hi"])
    assert valid.risk.mean() == pytest.approx(valid.label.mean(), abs=0.01)
    assert compute_auc(valid.risk, valid.label) > compute_auc(valid.ap_hi, valid.label)

    explained = (
        queries.explain_patient_risk(spark, small_dir).toPandas().set_index("row_pos")
    )
    contributions = explained.filter(like="from_").rename(
        columns=lambda c: c.removeprefix("from_")
    )
    reconstructed_risk = 1 / (
        1 + np.exp(-explained.base_log_odds - contributions.sum(axis=1))
    )
    assert np.allclose(reconstructed_risk, explained.risk, rtol=1e-12)
    assert np.allclose(explained.risk, scores.risk[explained.index], atol=1e-4)
    top_feature = contributions.idxmax(axis=1).where(contributions.max(axis=1) > 0, "")
    assert explained.main_factor.fillna("").equals(top_feature)


def test_cross_validation_groups_by_patient_and_reports_fold_metrics(
    spark, small_dir, tmp_path
):
    predictions = queries.cross_validate_cardio_models(
        spark, small_dir, tmp_path
    ).toPandas()
    pdf = (
        patients(small_dir)
        .dropna(subset="cardio")
        .join(predictions.set_index("row_pos"))
    )
    assert len(pdf) == len(predictions) and (pdf.label == pdf.cardio).all()
    assert (pdf.groupby("id").fold.nunique() == 1).all()
    assert (
        pdf.groupby("id")
        .fold.first()
        .value_counts(normalize=True)
        .between(0.1, 0.3)
        .all()
    )
    valid = pdf.dropna(subset="ap_hi")
    for name in ("risk_linear", "risk_trees"):
        assert pdf[name].between(0, 1).all()
        assert compute_auc(valid[name], valid.label) > compute_auc(
            valid.ap_hi, valid.label
        )
    metrics = OutputFolder(spark, tmp_path).latest("metrics").collect()
    assert len(metrics) == 10
    for row in metrics:
        fold = pdf[pdf.fold == row.fold]
        risks = fold[f"risk_{row.model}"]
        log_loss = -np.log(np.where(fold.label, risks, 1 - risks)).mean()
        assert (row.auc, row.log_loss) == pytest.approx(
            (compute_auc(risks, fold.label), log_loss)
        )

    # Check for label leakage: flipping a fold's labels must not change its predictions.
    cardio = F.when(selection.patient_fold() == 0, 1 - F.col("cardio")).otherwise(
        F.col("cardio")
    )
    flipped = read_prepared_records(spark, small_dir).withColumn("cardio", cardio)
    rescored = (
        selection.cross_validate(flipped)
        .latest("predictions")
        .where("fold = 0")
        .toPandas()
    )
    risks = rescored.set_index("row_pos").filter(like="risk_")
    assert np.allclose(risks, pdf.loc[risks.index, risks.columns], atol=1e-5)


def test_cross_validation_fits_folds_sequentially(spark, awkward_dir, monkeypatch):
    active_fits, concurrency_counts = [], []

    class LogisticSpy(Logistic):
        def fit(self, training):
            active_fits.append(training)
            time.sleep(0.2)
            concurrency_counts.append(len(active_fits))
            model = super().fit(training)
            active_fits.pop()
            return model

    monkeypatch.setattr(selection, "COMPARED", {"linear": LogisticSpy()})
    selection.cross_validate(read_prepared_records(spark, awkward_dir))
    assert concurrency_counts == [1] * selection.N_FOLDS


@pytest.mark.parametrize("case", ["only the pressure varies", "a third are copies"])
def test_both_models_meet_systolic_baseline_auc_within_tolerance(
    spark, small_dir, case
):
    df = read_prepared_records(spark, small_dir)
    if case == "only the pressure varies":
        constants = dict.fromkeys(
            ["gender", "cholesterol", "gluc", "smoke", "alco", "active"], 1
        )
        constants |= {"age_years": 50.0, "height": 170, "weight": 70.0, "ap_lo": 80}
        df = df.withColumns({name: F.lit(value) for name, value in constants.items()})
    else:
        record = df.where("cardio = 1 AND ap_hi = 140").orderBy("row_pos").limit(1)
        row_positions = F.explode(F.sequence(F.lit(-1500).cast("bigint"), F.lit(-1)))
        df = df.union(record.withColumn("row_pos", row_positions))
    predictions = selection.cross_validate(df).latest("predictions")
    valid = predictions.join(df.where("ap_hi IS NOT NULL"), "row_pos").toPandas()
    for name in ("risk_linear", "risk_trees"):
        assert (
            compute_auc(valid[name], valid.label)
            >= compute_auc(valid.ap_hi, valid.label) - 0.01
        )


def test_streaming_risk_job_reuses_model_across_restarts(spark, small_dir, tmp_path):
    prepared = read_prepared_records(spark, small_dir)
    output_dir = tmp_path / "out"
    for batch_index in deliver_in_batches(small_dir, "patient_updates", tmp_path, 3):
        # Only the first run may fit a model, so later runs get an empty training set.
        job = CardioRiskJob(
            spark, prepared.limit(0) if batch_index else prepared, output_dir
        )
        stream = stream_table(spark, tmp_path, "patient_updates")
        if batch_index == 1:
            with stop_after_writing("changes"):
                job.catch_up(stream)
        actual = job.catch_up(stream).toPandas().set_index("id").sort_index()

    updates = pd.DataFrame(read_table_rows(small_dir, "patient_updates")).dropna(
        subset="id"
    )
    valid = updates[updates.op.isin(["upsert", "delete"])]
    ordered = valid.sort_values(["changed_ts", "update_id"], na_position="first")
    latest = (
        ordered.groupby("id")
        .tail(1)
        .query("op == 'upsert'")
        .set_index("id")
        .sort_index()
    )
    assert list(actual.update_id) == list(latest.update_id)
    records = read_table(spark, small_dir, "patient_updates").distinct()
    records = records.withColumns({"row_pos": F.col("update_id"), "cardio": F.lit(0)})
    records.write.parquet(f"{tmp_path}/patient_records.parquet")
    scorable = complete(patients(tmp_path))
    risks = pd.Series(fit(complete(patients(small_dir)))[2](scorable), scorable.index)
    assert np.allclose(
        actual.risk, risks.reindex(actual.update_id), rtol=1e-5, equal_nan=True
    )
    assert actual.scorable.equals(actual.risk.notna())
    changes = job.output.accumulated("changes").toPandas()
    replayed = changes.sort_values(["changed_ts", "update_id"], na_position="first")
    assert set(replayed.groupby("id").tail(1).query("not deleted").id) == set(
        actual.index
    )


def test_tuning_saves_best_model(spark, small_dir, tmp_path):
    leaderboard = (
        queries.tune_cardio_model(spark, small_dir, tmp_path)
        .orderBy("position")
        .toPandas()
    )
    assert set(leaderboard.family) == {"logistic", "forest", "boosting"}
    assert (
        leaderboard.log_loss.is_monotonic_increasing and (leaderboard.auc > 0.65).all()
    )
    assert list(leaderboard.position[leaderboard.is_best]) == [1]
    assert compute_holdout_auc(spark, small_dir, tmp_path) == pytest.approx(
        leaderboard.auc[0]
    )


def test_tuning_is_unaffected_by_duplicate_records(spark, small_dir):
    df = read_prepared_records(spark, small_dir)
    training_positives = df.where(
        (selection.patient_fold() != 0) & (F.col("cardio") == 1)
    )
    record = df.where(F.col("row_pos") == training_positives.first().row_pos)
    duplicates = record.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(1500)))
    ).drop("copy")
    baseline, actual = (
        selection.tune(t, None, [Logistic()]) for t in (df, df.union(duplicates))
    )
    assert actual.first().log_loss == pytest.approx(baseline.first().log_loss, rel=1e-5)


def test_best_ensemble_model_can_be_loaded(spark, small_dir, tmp_path):
    candidates = [Logistic(penalty=1000), Forest(trees=4, depth=3)]
    leaderboard = selection.tune(
        read_prepared_records(spark, small_dir), tmp_path, candidates
    )
    best = leaderboard.where("is_best").first()
    assert best.family == "forest"
    assert compute_holdout_auc(spark, small_dir, tmp_path) == pytest.approx(best.auc)


def compute_holdout_auc(spark, data_dir, output_dir):
    holdout = read_prepared_records(spark, data_dir).where(
        selection.patient_fold() == 0
    )
    features = all_cases(holdout.where("cardio IS NOT NULL"))
    scored = selection.load_best_model(spark, output_dir).score(features).toPandas()
    return compute_auc(scored.risk, scored.label)


def test_segments_are_compact_and_numbered_by_size(spark, small_dir, tmp_path):
    feature_names = list(segments.SEGMENT_FEATURES)
    pdf = patients(small_dir).query(PLAUSIBLE_RANGE_FILTER)[feature_names].astype(float)
    members = (
        queries.patient_segments(spark, small_dir, tmp_path)
        .toPandas()
        .set_index("row_pos")
    )
    assert sorted(members.index) == sorted(pdf.index)
    segment = members.segment[pdf.index]
    points = (pdf - pdf.mean()) / pdf.std()
    sizes = segment.value_counts().sort_index()
    centroids = points.groupby(segment).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert list(sizes.index) == [0, 1, 2, 3, 4] and sizes.is_monotonic_decreasing
    assert (distances.argmin(axis=1) == segment).mean() > 0.97
    assert (
        distances[range(len(points)), segment].sum()
        < 0.6 * (points**2).to_numpy().sum()
    )
    profiles = (
        OutputFolder(spark, tmp_path).latest("profiles").orderBy("segment").toPandas()
    )
    assert list(profiles.n) == list(sizes)
    assert np.allclose(profiles[feature_names], pdf.groupby(segment).mean())


def test_clustering_limits_rows_per_partition(spark, small_dir, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    row_counts, original_fit = [], segments.KMeans.fit

    def spy_fit(k_means, points):
        row_counts.extend(
            collect_column(points.groupBy(F.spark_partition_id()).count(), "count")
        )
        return original_fit(k_means, points)

    monkeypatch.setattr(segments.KMeans, "fit", spy_fit)
    members = queries.patient_segments(spark, small_dir)
    assert members.count() == len(patients(small_dir).query(PLAUSIBLE_RANGE_FILTER))
    assert max(row_counts) < 300


def test_fewer_distinct_points_than_k_yield_one_segment_each(spark, small_dir):
    constants = {"age_years": 50.0, "height": 170, "weight": 70.0, "ap_lo": 80}
    df = read_prepared_records(spark, small_dir).withColumns(
        {k: F.lit(v) for k, v in constants.items()}
    )
    df = df.withColumn("ap_hi", F.when(F.col("row_pos") <= 10, 160).otherwise(120))
    profiles = segments.find_segments(df).latest("profiles")
    assert rows(profiles, "segment", "ap_hi") == [(0, 120), (1, 160)]


def test_two_dense_clusters_still_populate_all_segments(spark, small_dir):
    constants = {"age_years": 50.0, "height": 170, "ap_hi": 120, "ap_lo": 80}
    df = read_prepared_records(spark, small_dir).withColumns(
        {k: F.lit(v) for k, v in constants.items()}
    )
    df = df.withColumn(
        "weight", 50 + F.col("row_pos") % 2 * 100 + F.col("row_pos") / 1000
    )
    assert segments.find_segments(df).latest("profiles").count() == 5


@pytest.mark.parametrize("condition", ["false", "cardio = 0"])
def test_empty_or_single_class_input_is_scored_with_empty_reports(
    spark, awkward_dir, condition
):
    df = read_prepared_records(spark, awkward_dir).where(condition)
    for report in (
        risk.odds_ratios,
        risk.evaluate_on_later_exams,
        importance.feature_importance,
    ):
        assert report(df).isEmpty()
    predictions = selection.cross_validate(df).latest("predictions")
    assert (
        predictions.where("greatest(risk_linear, risk_trees) < 0.1").count()
        == df.count()
    )
    assert risk.score_records(df).where("risk < 0.1").count() == df.count()
    assert selection.tune(df).count() == len(selection.DEFAULT_CANDIDATES)
    assert segments.find_segments(df).latest("members").isEmpty() == df.isEmpty()
