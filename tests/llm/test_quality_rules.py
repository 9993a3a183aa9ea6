"""Test line rules on handwritten cases and quality metrics against a Python reference."""

import random
import re
from collections import Counter

from cohortscope.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_prose,
    split_on_whitespace,
    with_conflicting_columns,
)


def compute_quality_metrics(text: str | None) -> dict:
    words = split_on_whitespace(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_brute_force_on_edge_case_and_duplicate_rows(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "A ",
        "b\n",
        "#\t",
        "é.\r\n",
        "🙂 ",
        "\n",
        "c",
        "d ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "n_words", "clean_text"
    )
    rows = apply_quality_rules(docs.union(docs)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        expected = compute_quality_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept is False or (row.kept is True and not row.base_failed)
        assert (row.clean_text is None) == (row.text is None)
        assert row["record"] == row["a.b"] == "theirs"
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_removes_failing_lines_and_rejects_documents_with_excessive_loss(spark):
    body = random_prose(random.Random(1), 12) + '\n\nIt costs $5, "really." \nNo.'
    # Synthetic boilerplate and low-quality lines.
    bad_lines = [
        "Home | News | Contact.",
        "Read our Privacy Policy.",
        "no full stop",
        "WIN!! NOW!! $$$",
    ]
    texts = [
        body,
        "\n".join([*bad_lines[:2], body, *bad_lines[2:]]),
        body + "\n" + "buy### " * 80 + ".",
    ]
    clean, trimmed, rejected = collect_sorted_by_id(
        apply_quality_rules(documents(spark, texts))
    )
    assert clean.clean_text == trimmed.clean_text == rejected.clean_text == body
    assert (clean.kept, trimmed.kept, rejected.kept, rejected.base_failed) == (
        True,
        True,
        False,
        False,
    )
    assert (trimmed.n_navigation_lines, trimmed.n_boilerplate_lines) == (1, 1)
    assert (trimmed.n_punctuation_lines, trimmed.lost_chars) == (
        2,
        len("".join(bad_lines)),
    )


def test_max_lost_percent_is_inclusive(spark):
    docs = documents(spark, ["Fine a.\nxx", "Fine a.\nxxx"])
    rules = QualityRules(min_words=1, max_lost_percent=20)
    assert [
        row.kept for row in collect_sorted_by_id(apply_quality_rules(docs, rules))
    ] == [True, False]
