"""Document toxicity scoring and per-language threshold calibration."""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.arrays import to_list_array, lengths_to_offsets
from cohortscope.llm.batches import apply_text_udf
from cohortscope.llm.conv_net import ROWS_PER_WORD, ConvNet, embedding_rows
from cohortscope.llm.frames import unique_column_name, with_struct_fields
from cohortscope.llm.labelled import binary_labels, draw_sample
from cohortscope.operators.salting import lookup_join
from cohortscope.runtime import get_shuffle_partitions

DEFAULT_THRESHOLD = 0.5
# A power of two, so that binning a score agrees exactly with comparing it to a threshold.
THRESHOLD_STEPS = 256


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_docs_per_class: int = 10_000,
    max_words_per_class: int = 3_000_000,
    epochs: int = 3,
) -> ConvNet:
    """Train the classifier on a sample of toxic (1) and non-toxic (0) documents.

    Whole documents are sampled from each class until either limit is reached. Labels that are null,
    non-binary or have no matching document are ignored. If a class is missing, all texts get the
    same score.
    """

    def encode_batch(texts: pa.Array) -> dict:
        rows, counts = embedding_rows(texts)
        return {"rows": to_list_array(rows.ravel(), counts * ROWS_PER_WORD)}

    features = apply_text_udf(encode_batch, "rows array<int>")["rows"]
    limits = (max_docs_per_class, max_words_per_class * ROWS_PER_WORD)
    sample = draw_sample(docs, binary_labels(labels, label), features, *limits)
    flat_docs = (
        sample.values[start:end]
        for start, end in pairwise(lengths_to_offsets(sample.lengths))
    )
    model = ConvNet()
    examples = [doc.reshape(-1, ROWS_PER_WORD) for doc in flat_docs]
    model.fit(examples, sample.labels, sample.weights, epochs)
    return model


def score_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add `score`, the toxicity probability, and `predicted`: 1 if `score` >= 0.5, otherwise 0.

    The score depends only on the full, untruncated text, so duplicate texts get identical scores.
    Null text is treated as empty. Existing columns with these names are overwritten. Empty input
    returns no rows.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"score": model.probabilities(*embedding_rows(texts))}

    with_score = with_struct_fields(docs, apply_text_udf(score_batch, "score double"))
    return with_score.withColumn(
        "predicted", (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, label: str = "toxic", min_per_class: int = 10
) -> DataFrame:
    """Return the `threshold` for each `lang` that maximises F1 over all its labelled documents.

    Ties are broken by distance to 0.5. Null is treated as a separate language. Languages with fewer
    than `min_per_class` documents in either class are omitted.
    """
    score_bin = F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    labelled = scored.select("doc_id", "lang", score_bin).join(
        binary_labels(labels, label), "doc_id"
    )
    histogram = labelled.groupBy("lang", "step").agg(
        F.count("*").alias("n"), F.sum("label").alias("hits")
    )

    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    n_toxic = F.sum("hits").over(lang_window)
    n_total = F.sum("n").over(lang_window)
    f1 = 2 * F.sum("hits").over(desc_window) / (F.sum("n").over(desc_window) + n_toxic)
    # All thresholds above the next lower non-empty bin, up to this bin, flag the same documents.
    lower_bound = (F.lead("step", default=-1).over(desc_window) + 1) / THRESHOLD_STEPS
    upper_bound = F.col("step") / THRESHOLD_STEPS
    threshold = F.least(F.greatest(F.lit(DEFAULT_THRESHOLD), lower_bound), upper_bound)
    candidates = histogram.select(
        "lang",
        F.struct(
            -f1, F.abs(threshold - DEFAULT_THRESHOLD), threshold.alias("at")
        ).alias("rank"),
        F.least(n_toxic, n_total - n_toxic).alias("n_rarer"),
    )
    eligible = candidates.filter(F.col("n_rarer") >= min_per_class)
    return eligible.groupBy("lang").agg(F.min("rank")["at"].alias("threshold"))


def flag_by_language(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language `threshold` (default 0.5) and `flagged` (`score` >= `threshold`)."""
    join_key = unique_column_name(scored, "_language")
    threshold_col = unique_column_name(scored, "_threshold")
    # Wrap the language in a struct to make the join null-safe.
    keyed = scored.withColumn(join_key, F.struct("lang"))
    lookup = thresholds.select(
        F.struct("lang").alias(join_key), F.col("threshold").alias(threshold_col)
    )
    n_salts = get_shuffle_partitions(scored.sparkSession)
    joined = lookup_join(keyed, lookup, [join_key], "doc_id", n_salts, "left")
    threshold = F.ifnull(F.col(threshold_col), F.lit(DEFAULT_THRESHOLD))
    output_cols = {"threshold": threshold, "flagged": F.col("score") >= threshold}
    return joined.withColumns(output_cols).drop(join_key, threshold_col)
