"""Test the pipeline on a synthetic corpus with a targeted case for every stage."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from cohortscope.runtime import create_small_dataframe
from cohortscope.sources.output import OutputFolder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_prose,
    with_conflicting_columns,
)

N_CLEAN = 60
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "clean_text",
    "contaminated",
    "box",
    "component_id",
)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(0)
    clean = {i: random_prose(rng, rng.randint(8, 60)) for i in range(N_CLEAN)}
    low_quality = {
        100 + i: random_prose(rng, 9).upper().replace(" ", "!! ") for i in range(30)
    }
    benchmark_text = random_prose(rng, 2)
    long_text = random_prose(rng, 60)
    body = random_prose(rng, 20)
    stage_cases = {
        200: "Too short.",
        201: f"{body}\nHome > News > Contact",
        202: clean[0],
        203: clean[1] + " One more.",
        204: f"{random_prose(rng, 6)}\n{benchmark_text}",
        205: f"{long_text}\n{benchmark_text}",
        206: None,
        207: "",
        None: random_prose(rng, 3000),
    }
    texts = [*clean.items(), *low_quality.items(), *stage_cases.items(), (2, clean[2])]
    rows = [
        (i, text, None, rng.choice(["a", "b", None]), len(text or ""))
        for i, text in texts
    ]
    labels = [(i, int(i in clean)) for i in [*clean, *low_quality]]
    return {
        "documents": with_conflicting_columns(
            create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
        ),
        "labels": create_small_dataframe(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_dataframe(
            spark, [(1, benchmark_text)], "item_id bigint, text string"
        ),
    }, {**clean, 201: body, 205: f"{long_text}\n.", None: stage_cases[None]}


def test_pipeline_applies_every_stage_and_retains_clean_documents(
    spark, tmp_path, tables
):
    inputs, expected = tables
    for name, df in inputs.items():
        df.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    outputs = [
        OutputFolder(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    stage_dfs = [output.latest(corpus_pipeline.RESULT_TABLE) for output in outputs]
    assert all(df.dtypes == inputs["documents"].dtypes for df in stage_dfs[:-1])

    classified_ids, filtered_ids, deduped_ids, final_ids = (
        {row.doc_id for row in collect_sorted_by_id(df)} for df in stage_dfs[:-1]
    )
    assert not classified_ids & set(range(100, 130))
    assert filtered_ids == classified_ids - {200, 206, 207}
    assert (filtered_ids - deduped_ids, deduped_ids - final_ids) == ({202, 203}, {204})
    retained_rows = collect_sorted_by_id(stage_dfs[-2])
    assert [(row.doc_id, row.text) for row in retained_rows] == list(expected.items())
    assert all(row.n_chars == len(row.text) for row in retained_rows)
    assert {row[name] for row in retained_rows for name in CONFLICTING_COLUMNS} == {
        "theirs"
    }
    assert {row.doc_id for row in result_df.collect()} == final_ids


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        (corpus_pipeline.clean_lines, 0),
        (corpus_pipeline.keep_one_of_each_group, len(EDGE_CASE_TEXTS)),
        (corpus_pipeline.remove_benchmark_passages, 2 * len(EDGE_CASE_TEXTS)),
    ],
)
def test_downstream_stages_handle_edge_case_rows(
    spark, tmp_path, tables, stage, n_rows
):
    tables[0]["benchmark"].write.parquet(f"{tmp_path}/benchmark.parquet")
    edge_case_rows = [
        (i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    retained_rows = stage(
        spark,
        create_small_dataframe(spark, edge_case_rows * 2, DOCUMENTS_SCHEMA),
        str(tmp_path),
    ).collect()
    assert len(retained_rows) == n_rows and set(map(tuple, retained_rows)) <= set(
        edge_case_rows
    )


def test_restart_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    calls = []

    def duplicate_rows(_, docs, __):
        calls.append("doubled")
        return docs.union(docs)

    def fail_once(_, docs, __):
        calls.append("fails_once")
        return docs.filter(
            F.isnull(F.assert_true(F.col("id") < len(calls), "stopped by the test"))
        )

    def run_pipeline() -> int:
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", duplicate_rows), ("second", fail_once)]
    )
    input_df = spark.range(0, 3, numPartitions=1)
    for name in corpus_pipeline.INPUT_TABLES:
        input_df.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(PySparkException, match="stopped by the test"):
        run_pipeline()
    assert (run_pipeline(), run_pipeline(), calls) == (
        6,
        6,
        ["doubled", "fails_once", "fails_once"],
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet", "append")
    assert (run_pipeline(), calls[3:]) == (12, ["doubled", "fails_once"])


def test_empty_tables_pass_through_every_stage(spark, tmp_path, tables):
    for name, df in tables[0].items():
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
