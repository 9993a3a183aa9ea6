"""Queries that run the operators on the tables in a data directory and report on every document."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.expressions import alias_columns
from cohortscope.llm.decontamination import find_contamination
from cohortscope.llm.jaccard_join import jaccard_join
from cohortscope.llm.labelled import is_held_out
from cohortscope.llm.licenses import distinct_labels, scan_licenses
from cohortscope.llm.packing import pack_documents
from cohortscope.llm.pseudo_likelihood import (
    score_pseudo_likelihood,
    train_masked_model,
)
from cohortscope.llm.quality_classifier import score_quality, train_quality_model
from cohortscope.llm.quality_rules import apply_quality_rules
from cohortscope.llm.sharding import shard_for_key, write_shards
from cohortscope.llm.tokenizer import Tokenizer
from cohortscope.llm.toxicity import (
    calibrate_thresholds,
    flag_by_language,
    score_toxicity,
    train_toxicity_model,
)
from cohortscope.runtime import new_scratch_path, materialize
from cohortscope.sources.tables import read_table

N_SHARDS = 8
# Licence notices for which the report includes exact-match counts and positions.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def equivalent_sql(query: Callable) -> str:
    """Load the equivalent DuckDB SQL for a query. The SQL expects views named after the tables."""
    return (files(__package__) / f"{query.__name__}.sql").read_text(encoding="utf-8")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards and list each written document's size and checksum.

    Null text is treated as empty. `grown_shard` is the document's shard if a ninth were added.
    """
    sharded = write_shards(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark), N_SHARDS
    )
    content = F.ifnull("text", F.lit("")).cast("binary")
    manifest = {
        "size": F.length(content).cast("bigint") + 1,
        "text_crc32": F.crc32(content),
        "law": F.lit("key"),
        "shard": F.col("shard"),
        "slot": F.col("slot"),
        "grown_shard": shard_for_key(F.col("doc_id"), N_SHARDS + 1),
    }
    return sharded.select("doc_id", *alias_columns(manifest))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, training_labels(spark, data_dir))
    )
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets its language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    scores = materialize(scored.select("doc_id", "lang", "score", "predicted"))
    flagged = flag_by_language(scores, calibrate_thresholds(scores, labels))
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return flagged.select(
        "doc_id", held_out, "score", "predicted", "threshold", "flagged"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"), Tokenizer())


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=90
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_cols = {
        "n_items": F.size("item_ids").cast("bigint"),
        "items_sha256": F.sha2(F.array_join("item_ids", ","), 256),
    }
    overlap = find_contamination(docs, benchmark)
    return overlap.select(
        "doc_id", "n_words", "n_hit", *alias_columns(item_cols), "contaminated"
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and pass/fail flags."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_chars"),
        *("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of exact `BASE_PHRASES` matches."""
    base_matches = F.filter(
        "findings",
        lambda finding: (finding.edits == 0) & finding.phrase.isin(*BASE_PHRASES),
    )
    report = {
        "n_base": F.size(base_matches).cast("bigint"),
        "first_word": F.array_min(base_matches["first_word"]),
        "last_word": F.array_max(base_matches["first_word"]),
        "base_labels": F.array_join(distinct_labels(base_matches), ","),
        "labels": F.array_join("labels", ","),
    }
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "n_words", *alias_columns(report), "score")
