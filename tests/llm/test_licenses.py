"""Tests for license notice detection against exact counts and a reference edit distance.

The misspellings in the test notices are intentional.
"""

import random

import pyarrow as pa
import pytest

from cohortscope.llm.licenses import Notice, NoticeFinder, scan_licenses
from cohortscope.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    plain_words,
    with_conflicting_columns,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
}
LICENSE_PHRASES["cc by nc"] = "cc-by-nc"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_seed_search_finds_all_matches_within_max_edit_distance():
    rng = random.Random(0)
    notice = Notice("mit", "under the mit license", 3)
    finder = NoticeFinder([notice])
    for _ in range(250):
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "e", "é", " ", "t"])
        text = f"So {''.join(chars)}, ok"
        words = plain_words(text)
        passages = (
            " ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j)
        )
        min_distance = min(
            edit_distance(notice.phrase, passage) for passage in passages
        )
        (findings,) = finder.scan(pa.array([text]))["findings"]
        assert [finding[2] for finding in findings] == [min_distance] * (
            min_distance <= 3
        )


def test_findings_include_span_edit_count_and_closest_label(spark):
    texts = [
        "🙂 Released UNDER the\nMIT Licence.",
        "The GNU General Pubilc License, version 3",
        "Apache License, Version 1.1, or CC BY-ND",
        "cc by nc / cc-by-nc",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "score", "labels", "findings"
    )
    typo, versioned, unmatched, repeated = collect_sorted_by_id(scan_licenses(docs_df))
    (finding,) = typo.findings
    assert (finding.label, finding.edits, finding.first_word) == ("mit", 1, 2)
    assert typo.text[finding.start : finding.end] == "UNDER the\nMIT Licence"
    assert typo.score == pytest.approx(20 / 21)
    assert (versioned.labels, unmatched.labels, unmatched.score) == (["gpl-3"], [], 0)
    assert [finding.first_word for finding in repeated.findings] == [0, 3]
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_report_counts_all_exact_matches(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *LICENSE_PHRASES,
        "CC_BY",
        "nc",
        "xcc by nc",
        "under the mit licens",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(". ".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(99)),
    ]
    texts += [texts[-1], "pad " * 50_000 + "cc by nc"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        collect_sorted_by_id(license_report(spark, str(tmp_path))), texts, strict=True
    ):
        words = plain_words(text)
        matches = {
            start: label
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        assert (row.n_words, row.n_base) == (len(words), len(matches))
        assert row.first_word == min(matches, default=None)
        assert row.last_word == max(matches, default=None)
        assert row.base_labels == ",".join(sorted(set(matches.values())))
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )
