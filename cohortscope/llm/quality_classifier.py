"""Document quality scoring using an additive model over surface text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.additive_model import AdditiveModel
from cohortscope.llm.arrays import to_list_array
from cohortscope.llm.batches import apply_text_udf
from cohortscope.llm.frames import with_struct_fields
from cohortscope.llm.labelled import binary_labels, draw_sample
from cohortscope.llm.text_features import FEATURES, extract_text_features


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_docs_per_class: int = 20_000,
    cycles: int = 40,
    n_pairs: int = 8,
) -> AdditiveModel:
    """Fit the model on up to `max_docs_per_class` documents per class: good (1) and bad (0).

    Features are extracted on the executors, and texts are never collected. Null, non-binary and
    unmatched labels are ignored. If a class is missing, all texts get the same score.
    """

    def extract_batch_features(texts: pa.Array) -> dict:
        return {
            "x": to_list_array(
                extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
            )
        }

    features = apply_text_udf(extract_batch_features, "x array<double>")["x"]
    sample_limits = (max_docs_per_class, max_docs_per_class * len(FEATURES))
    sample = draw_sample(docs, binary_labels(labels, label), features, *sample_limits)
    feature_matrix = sample.values.reshape(-1, len(FEATURES))
    return AdditiveModel.fit(
        feature_matrix, sample.labels, sample.weights, cycles, n_pairs
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if `score >= threshold` else 0).

    The score depends only on the full, untruncated text, so duplicate texts get the same score.
    Null text is scored as an empty string. Columns with these names are replaced. Empty input
    returns no rows.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"score": model.probabilities(extract_text_features(texts))}

    with_score = with_struct_fields(docs, apply_text_udf(score_batch, "score double"))
    return with_score.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
