"""Held-out accuracy tests for the quality and toxicity classifiers. Toxic texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortscope.llm import queries
from cohortscope.llm.additive_model import AdditiveModel
from cohortscope.llm.conv_net import ConvNet, embedding_rows
from cohortscope.llm.labelled import binary_labels, draw_sample
from cohortscope.llm.quality_classifier import score_quality, train_quality_model
from cohortscope.llm.toxicity import (
    calibrate_thresholds,
    flag_by_language,
    score_toxicity,
    train_toxicity_model,
)
from cohortscope.runtime import create_small_dataframe
from cohortscope.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_prose,
    with_conflicting_columns,
    random_words,
)

CLASSIFIERS = [
    (train_quality_model, score_quality),
    (train_toxicity_model, score_toxicity),
]


def test_pairwise_terms_learn_feature_interactions():
    x = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (x[:, 1] * x[:, 3] > 0).astype(int)
    for n_pairs, low, high in [(0, 0.4, 0.6), (1, 0.95, 1)]:
        model = AdditiveModel.fit(x[:2000], labels[:2000], np.ones(2000), 30, n_pairs)
        assert (
            low
            < np.mean((model.probabilities(x[2000:]) > 0.5) == labels[2000:])
            <= high
        )
    assert model.terms[-1].features == (1, 3)


def test_wide_filters_learn_word_order():
    rng, labels = random.Random(0), np.arange(600) % 2
    phrases = ["grok you", "you grok"]
    texts = [
        " ".join([*random_words(rng, 9), phrases[label], *random_words(rng, 9)])
        for label in labels
    ]
    rows, counts = embedding_rows(pa.array(texts))
    model = ConvNet()
    model.fit(np.split(rows, len(texts))[:500], labels[:500], np.ones(500), epochs=3)
    assert (
        np.mean((model.probabilities(rows, counts) > 0.5)[500:] == labels[500:]) > 0.95
    )


def test_conv_net_gradients_match_finite_differences():
    model, labels = ConvNet(), np.array([1, 0, 1])
    model.output += np.linspace(-1, 1, len(model.output), dtype=np.float32)
    model.filter_bias += 1
    rows, counts = embedding_rows(pa.array(["one two three four", "five six", ""]))
    model.embeddings[rows] *= 30

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(rows, counts))).mean()

    grads = model.gradients(rows, counts, labels)[0][0]
    initial_loss = compute_loss()
    model.filters += (1e-3 * grads).astype(np.float32)
    assert compute_loss() - initial_loss == pytest.approx(
        1e-3 * np.square(grads).sum(), rel=0.05
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, medium_dir, tmp_path, query, label, least
):
    labels_df = read_table(spark, medium_dir, "labels")
    scores = collect_sorted_by_id(query(spark, medium_dir))
    true_labels = dict(labels_df.select("doc_id", label).collect())
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= least
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out_rows])
    flipped_df = labels_df.withColumn(
        label, F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    masked_columns = {"lang": F.lit("xx"), "source": F.lit("other")}
    docs_df = (
        read_table(spark, medium_dir, "documents")
        .withColumns(masked_columns)
        .repartition(3)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = [
        row.score for row in collect_sorted_by_id(query(spark, str(tmp_path)))
    ]
    assert rerun_scores == pytest.approx([row.score for row in scores], abs=1e-5)


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_scores_edge_case_rows(spark, train, score):
    texts = [*EDGE_CASE_TEXTS, random_prose(random.Random(0))]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "score", "predicted", "label", "x", "draw"
    )
    docs_df = docs_df.union(docs_df).union(docs_df.withColumn("doc_id", F.lit(None)))
    label_rows = [(i, i % 2) for i in range(len(texts))] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    model = train(
        docs_df,
        create_small_dataframe(spark, label_rows, "doc_id bigint, mark int"),
        "mark",
    )
    rows = score(docs_df, model).collect()
    score_by_text = {row.text or "": row.score for row in rows}
    assert len(rows) == 3 * len(texts)
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted in (0, 1) and row["x"] == "theirs"
        assert row.score == pytest.approx(score_by_text[row.text or ""], abs=1e-6)


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_empty_training_set_yields_neutral_scores(spark, train, score):
    docs_df = documents(spark, ["a", "b c"])
    model = train(
        docs_df.limit(0),
        create_small_dataframe(spark, [(0, 1)], "doc_id bigint, mark int"),
        "mark",
    )
    assert {(row.score, row.predicted) for row in score(docs_df, model).collect()} == {
        (0.5, 1)
    }
    assert score(docs_df.limit(0), model).collect() == []


def test_sample_respects_limits_and_weights_preserve_class_proportions(spark):
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "'' AS text", "int(id < 100) AS mark"
    )
    encoded = F.array_repeat(F.lit(0), F.when(F.col("doc_id") < 100, 10).otherwise(1))
    sample = draw_sample(
        docs_df, binary_labels(docs_df, "mark"), encoded, max_docs=50, max_values=200
    )
    assert np.bincount(sample.labels).tolist() == [50, 20]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)


def test_calibrates_thresholds_per_language(spark):
    # Per language: (non-toxic score, toxic score, documents per class).
    languages = {"low": (0.05, 0.26, 10), None: (0.7, 0.9, 10), "fit": (0.1, 0.9, 10)}
    languages["few"] = (0.05, 0.26, 9)
    rows = [
        (k, v[toxic], toxic) for k, v in languages.items() for toxic in (0, 1) * v[2]
    ]
    schema = "doc_id bigint, lang string, score double, toxic int"
    scored_df = create_small_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], schema
    )
    scored_df = with_conflicting_columns(scored_df, "threshold", "_threshold")
    flagged = flag_by_language(
        scored_df, calibrate_thresholds(scored_df, scored_df)
    ).collect()
    expected = {"low": 66 / 256, None: 180 / 256, "fit": 0.5, "few": 0.5}
    assert {row.lang: row.threshold for row in flagged} == expected
    assert all(row.flagged == (row.toxic and row.lang != "few") for row in flagged)
