"""Tests comparing trees trained on aggregated cell counts with MLlib trees trained on individual rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from cohortscope.models import cells, trees
from cohortscope.models.features import FEATURES
from cohortscope.models.trees import Boosting, Forest, TreeModel


@pytest.fixture(scope="module")
def records(spark):
    # Synthetic patient data.
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(1, 3, (6000, len(FEATURES))) * 1.0, columns=FEATURES
    )
    pdf["age_years"] = rng.uniform(30, 70, len(pdf))
    pdf["ap_hi"] = rng.normal(130, 15, len(pdf)).round(-1)
    log_odds = (pdf.age_years - 50) / 10 + (pdf.ap_hi - 130) / 20 * pdf.cholesterol
    pdf["label"] = (rng.logistic(size=len(pdf)) < log_odds).astype(int)
    vector = array_to_vector(F.array(*FEATURES))
    return (
        spark.createDataFrame(pdf)
        .coalesce(2)
        .withColumn("features", vector)
        .localCheckpoint()
    )


def test_boosting_matches_mllib_gbt(spark, records, tmp_path, monkeypatch):
    monkeypatch.setattr(cells, "CELLS_PER_BLOCK", 2000)
    monkeypatch.setattr(trees, "TREES_PER_UPDATE", 3)
    monkeypatch.setattr(trees, "TREES_PER_CHECKPOINT", 6)
    boosting = Boosting(depth=3)
    estimator = GBTClassifier(
        maxIter=500, maxDepth=3, stepSize=0.15, minInstancesPerNode=30
    )
    estimator.setParams(
        validationIndicatorCol="validates", validationTol=trees.MIN_LOSS_IMPROVEMENT
    )
    mllib_model = estimator.fit(
        records.withColumn("validates", boosting.is_validation())
    )
    boosting.fit(records).save(spark, f"{tmp_path}/model")
    model = TreeModel.load(spark, f"{tmp_path}/model")
    assert len(model.trees) == mllib_model.getNumTrees > 6
    scored_df = mllib_model.transform(model.score(records))
    risks = scored_df.select(
        "risk", vector_to_array("probability")[1].alias("expected")
    ).toPandas()
    assert np.allclose(risks.risk, risks.expected, rtol=1e-9)


def test_forest_matches_mllib_within_sampling_tolerance(records):
    estimator = RandomForestRegressor(
        numTrees=60, maxDepth=5, minInstancesPerNode=30, seed=1
    )
    mllib_model = estimator.setFeatureSubsetStrategy("0.5").fit(records)
    scored_df = mllib_model.transform(
        Forest(trees=60, depth=5).fit(records).score(records)
    )
    assert (
        scored_df.agg(F.avg(F.abs(F.col("risk") - F.col("prediction")))).first()[0]
        < 0.03
    )


def test_forest_is_independent_of_partitioning(records):
    forest = Forest(trees=3, depth=3)
    assert forest.fit(records) == forest.fit(records.repartition(5))


def test_near_constant_feature_does_not_prevent_splits(records):
    constant_features = {name: F.lit(1.0) for name in FEATURES if name != "ap_hi"}
    df = records.withColumns(
        constant_features | {"smoke": (F.col("age_years") < 30.05).cast("double")}
    )
    model = Forest(trees=12, depth=2).fit(df)
    assert sum(map(bool, model.thresholds)) == 2
    assert all(tree.splits for tree in model.trees)


def test_count_cells_aggregates_all_records_into_bounded_number_of_bins(spark):
    df = spark.range(200_000).selectExpr("id / 7 AS x", "id % 2 AS label")
    thresholds = cells.find_thresholds(df.select("x"), 200_000, seed=1)
    (block,) = (
        cells.count_cells(df, ["x"], thresholds, F.col("x") < 1000)
        .unpersist()
        .collect()
    )
    assert block.bins.tolist() == [list(range(32))]
    assert block.training.sum(axis=1).tolist() == [193_000, 96_500]
    assert block.validation.sum(axis=1).tolist() == [7000, 3500]
