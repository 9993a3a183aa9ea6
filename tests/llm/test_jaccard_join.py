"""Tests for the blocked Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from cohortscope.llm import jaccard_join as joins
from cohortscope.llm import product_blocks, tasks
from cohortscope.llm.sparse_product import Block, overlap_counts
from cohortscope.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower,
    split_on_whitespace,
    with_conflicting_columns,
    random_words,
)


def brute_force_jaccard_join(
    texts: list, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    tokenized = [split_on_whitespace(lower(text)) for text in texts]
    shingles = [
        set(zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))))
        for words in tokenized
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingles)
            if j != i and 100 * len(a & b) >= threshold_pct * len(a | b) > 0
        ]
        for i, a in enumerate(shingles)
    ]
    component_ids = {}
    for root in range(len(shingles)):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = root
                frontier += neighbors[node]
    return [
        (i, len(shingles[i]), component_ids[i], len(neighbors[i]))
        for i in range(len(shingles))
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 2)] = random_words(rng, rng.randint(0, 2))
    return edited


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    hot_doc = random_words(rng, 150)
    shared_prefix = random_words(rng, 60)
    word_stream = random_words(rng, 200)
    originals = [random_words(rng, rng.randint(1, 120)) for _ in range(40)]
    corpus = [apply_random_edits(rng, hot_doc, rng.randint(0, 5)) for _ in range(200)]
    corpus += [
        apply_random_edits(rng, text, rng.randint(0, 3))
        for text in originals
        for _ in range(4)
    ]
    corpus += [shared_prefix + random_words(rng, rng.randint(0, 25)) for _ in range(40)]
    corpus += [word_stream[start : start + 100] for start in range(0, 100, 4)]
    # Templates plus a serial number. At threshold 0.9, short ones link only via the bare template.
    for length, n_bare in [(12, 0), (13, 1), (60, 0)]:
        template = random_words(rng, length)
        corpus += [[*template, f"no{length}-{serial}"] for serial in range(10)] + [
            template
        ] * n_bare
    corpus = [
        *map(" ".join, corpus),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "TWO\n\twords",
    ]
    return rng.sample(corpus, len(corpus))


def test_block_product_matches_dense_product():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n, 400)) < np.geomspace(0.002, 1, 400) for n in (150, 90)
    )
    blocks = (Block(len(matrix), *np.nonzero(matrix)) for matrix in (left, right))
    assert np.array_equal(overlap_counts(*blocks), left.astype(int) @ right.T)


@pytest.mark.parametrize(
    ("size", "percent", "counted"), [(3, 90, True), (5, 80, False)]
)
def test_results_match_brute_force(spark, monkeypatch, texts, size, percent, counted):
    monkeypatch.setattr(product_blocks, "MAX_SIDE_ROWS", 16)
    monkeypatch.setattr(product_blocks, "MIN_SIDE_ROWS", 3)
    monkeypatch.setattr(tasks, "MAX_TASKS", 5)
    docs_df = with_conflicting_columns(
        documents(spark, texts), "size", "row", "digest", "row_block", "n_links"
    )
    joined_df = joins.jaccard_join(docs_df, size, percent, counted, block_bytes=40_000)
    expected = [
        row[: 3 + counted] for row in brute_force_jaccard_join(texts, size, percent)
    ]
    assert list(map(tuple, collect_sorted_by_id(joined_df))) == expected


def test_counts_large_near_duplicate_cluster_without_all_pairs_product(
    spark, monkeypatch
):
    rng, n, tile_dfs = random.Random(1), 1500, []
    original = random_words(rng, 500)
    docs_df = documents(
        spark, [" ".join(apply_random_edits(rng, original, i % 4)) for i in range(n)]
    )

    def capture_tiles(*args):
        tile_dfs.append(product_blocks.tiles(*args))
        return tile_dfs[0]

    monkeypatch.setattr(joins, "tiles", capture_tiles)
    joined = joins.jaccard_join(docs_df).collect()
    assert {(row.component_id, row.n_links) for row in joined} == {(0, n - 1)}
    assert tile_dfs[0].count() < n


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    text = "a b c d e f g h i j"
    rows = [
        (1, text),
        (2, text[:-4]),
        (3, text[6:]),
        (None, text),
        (5, "x"),
        (5, "x"),
        (5, "y"),
    ]
    docs_df = create_small_dataframe(
        spark, [*rows, (4, "y")], "doc_id bigint, text string"
    )
    expected = [
        (1, 10, 1, 1),
        (2, 8, 1, 1),
        (3, 7, 3, 0),
        (None, 10, None, 0),
        (4, 1, 4, 1),
    ]
    joined = joins.jaccard_join(docs_df, shingle_words=1).collect()
    assert Counter(map(tuple, joined)) == Counter(expected + [(5, 1, 4, 1)] * 3)


def test_deduplication_keeps_one_copy_and_all_null_id_rows(spark):
    expected = [("a", 1), ("b", 1), ("c", 3), ("a", None), ("a", None), (None, 4)]
    rows = [*expected, ("a", 1), ("A", 2), ("A", 2), (None, 4)]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "text string, doc_id bigint"), "n_rows"
    )
    deduplicated_df = joins.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


@pytest.mark.parametrize("wordless", [[], [None, None, " ", " "]])
def test_empty_or_blank_input_produces_no_links(spark, wordless):
    joined = collect_sorted_by_id(joins.jaccard_join(documents(spark, wordless)))
    assert list(map(tuple, joined)) == [(i, 0, i, 0) for i in range(len(wordless))]
