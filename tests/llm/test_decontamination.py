"""Tests for the suffix automaton and contamination search against brute-force references."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortscope.llm.decontamination import find_contamination
from cohortscope.llm.suffix_automaton import SuffixAutomaton
from cohortscope.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    plain_words,
    with_conflicting_columns,
    random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=15).map(bytes)


def hits(text: str | None, items: list, ngram_size: int) -> tuple[set[int], list[str]]:
    words = plain_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        n = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return hit_positions, sorted(str(item_id) for item_id in item_ids - {None})


@settings(deadline=None, database=None)
@given(st.lists(SEQUENCES, max_size=4), SEQUENCES)
def test_automaton_tracks_longest_match(sequences, text):
    for end, (_, longest_match) in enumerate(SuffixAutomaton(sequences).walk(text), 1):
        lengths = [
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in sequences)
        ]
        assert longest_match == max(lengths, default=0)


@pytest.mark.parametrize("max_bytes_per_pass", [10**6, 150])
def test_hits_match_brute_force_in_single_and_multiple_passes(
    spark, max_bytes_per_pass
):
    rng = random.Random(0)

    def generate_text(n: int) -> str:
        return "".join(
            rng.choice("abABcé7") + rng.choice([" ", ", ", "\n"]) for _ in range(n)
        )

    items = list(
        enumerate(map(generate_text, [3, 4, 4, 5, 6, 9, 12, 20, 30, 8, 7, 15]))
    )
    items += [
        items[5],
        (5, generate_text(8)),
        (None, generate_text(5)),
        (20, None),
        (21, "?"),
        (22, "ONE"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randint(0, 120)) for _ in range(150)),
        items[8][1],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts + texts[-3:]), "spans", "n_hit", "_found"
    )
    result_df = find_contamination(
        docs_df,
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        5,
        5,
        max_bytes_per_pass,
    )
    rows = collect_sorted_by_id(result_df)
    for row in rows:
        words, (hit_positions, item_ids) = plain_words(row.text), hits(
            row.text, items, 5
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert row.contaminated == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
        )
        assert plain_words(row.clean_text) == [
            w for i, w in enumerate(words) if i not in hit_positions
        ]
        assert row["_found"] == "theirs" and (
            hit_positions or row.clean_text == row.text
        )
    assert len(rows) == len(texts) + 3 and rows[-1].longest_match == 30


def test_default_thresholds_are_13_words_and_5_percent(spark):
    item_words = [f"q{i}" for i in range(20)]
    filler = random_words(random.Random(1), 248)
    texts = [
        item_words[:12] + filler,
        item_words[:13] + filler[1:],
        item_words[:13] + filler,
    ]
    benchmark_df = create_small_dataframe(
        spark, [(1, " ".join(item_words))], ITEMS_SCHEMA
    )
    rows = collect_sorted_by_id(
        find_contamination(documents(spark, map(" ".join, texts)), benchmark_df)
    )
    assert [(row.n_hit, row.contaminated) for row in rows] == [
        (0, False),
        (13, True),
        (13, False),
    ]


def test_empty_tables(spark):
    docs_df = documents(spark, ["a b", None])
    benchmark_df = create_small_dataframe(spark, [(1, "a")], ITEMS_SCHEMA)
    assert [
        row.n_hit
        for row in find_contamination(docs_df, benchmark_df.limit(0)).collect()
    ] == [0, 0]
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
