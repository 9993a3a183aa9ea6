"""Test queries on the sample tables against reference SQL, or labels where there is no SQL."""

import pytest

from cohortscope.llm import queries
from cohortscope.sources.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_components]
)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_matches_sql(
        query(spark, small_dir), queries.equivalent_sql(query), small_dir
    )


def test_line_rules_reject_low_quality_and_keep_high_quality_documents(
    spark, medium_dir
):
    results_df = queries.line_rule_verdicts(spark, medium_dir).where("NOT base_failed")
    labelled_pdf = results_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    low_quality_pass_rate, high_quality_pass_rate = labelled_pdf.groupby(
        "quality"
    ).kept.mean()
    assert low_quality_pass_rate < 0.05 and high_quality_pass_rate > 0.99
