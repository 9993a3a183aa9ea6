"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return rows with the
columns of their input; where a stage changes a text, it keeps `n_chars` right.

Every stage works on whole texts of any length and gives no rows for no rows. Other columns may be
null and may have any name, also that of an operator's result.

As a job: spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.expressions import column
from cohortscope.llm.decontamination import find_contamination
from cohortscope.llm.jaccard_join import drop_near_duplicates
from cohortscope.llm.packing import pack_documents
from cohortscope.llm.quality_classifier import score_quality, train_quality_model
from cohortscope.llm.quality_rules import apply_quality_rules
from cohortscope.llm.queries import training_labels
from cohortscope.llm.tokenizer import Tokenizer
from cohortscope.runtime import new_scratch_path
from cohortscope.session import build_session
from cohortscope.sources.files import compute_fingerprint
from cohortscope.sources.output import OutputFolder
from cohortscope.sources.tables import read_table, table_path

INPUT_TABLES = ("documents", "labels", "benchmark")
RESULT_TABLE = "result"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table.

    Null text is scored as empty, and duplicate rows are treated identically. If there are no
    labels, all documents are kept.
    """
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    return (
        score_quality(_pack_passthrough_columns(docs), model)
        .filter(F.col("predicted") == 1)
        .select(*_unpack_passthrough_columns(docs))
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that lose too much text or are repetitive or short.

    Null and empty texts count as too short. Duplicate rows are treated identically.
    """
    return _with_clean_text(
        apply_quality_rules(_pack_passthrough_columns(docs)).filter("kept"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows collapse to one. Texts without words and rows without an id are kept unclustered.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by `benchmark` and remove matching passages from the rest.

    Null and empty texts are unchanged. Duplicate rows are treated identically.
    """
    contamination_df = find_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _with_clean_text(contamination_df.filter(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk.

    Null or empty text counts as one token. Duplicate rows are assigned to different sequences.
    """
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", clean_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's result.

    Each stage commits a Parquet `result` table to `output_dir/<stage>`, which the next stage reads.
    `output_dir` defaults to a new folder under `spark.checkpoint.dir`.

    Rerunning on the same folder resumes after the last completed stage, or restarts from the
    beginning if any input file has changed.
    """
    output_root = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    commit_key = "_".join(
        compute_fingerprint(spark, table_path(sf_dir, table)) for table in INPUT_TABLES
    )
    for stage_name, stage_fn in STAGES:
        output = OutputFolder(spark, f"{output_root}/{stage_name}")
        if not output.is_current(commit_key):
            with output.commit(commit_key) as commit:
                stage_fn(spark, docs, sf_dir).write.parquet(
                    commit.path(RESULT_TABLE), compression="zstd"
                )
        docs = output.latest(RESULT_TABLE)
        commit_key = output.last().name
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct so operator output columns can't overwrite them."""
    passthrough_cols = [column(name) for name in docs.columns if name != "text"]
    return docs.select("text", F.struct(*passthrough_cols).alias("box"))


def _unpack_passthrough_columns(docs: DataFrame) -> list:
    return [
        name if name == "text" else F.col("box")[name].alias(name)
        for name in docs.columns
    ]


def _with_clean_text(cleaned_df: DataFrame, docs: DataFrame) -> DataFrame:
    passthrough = F.col("box")
    clean_text = F.col("clean_text")
    if "n_chars" in docs.columns:
        n_chars = F.length(clean_text).cast(docs.schema["n_chars"].dataType)
        passthrough = F.when(
            clean_text != F.col("text"), passthrough.withField("n_chars", n_chars)
        ).otherwise(passthrough)
    return cleaned_df.withColumns({"text": clean_text, "box": passthrough}).select(
        *_unpack_passthrough_columns(docs)
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
