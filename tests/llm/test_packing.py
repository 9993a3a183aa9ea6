"""Brute-force and round-trip tests for conflict-constrained best-fit bin packing."""

import random
from collections import Counter, defaultdict

import pytest

from cohortscope.llm.packing import (
    BIN_BITS,
    OpenBins,
    assemble_sequences,
    pack_documents,
)
from cohortscope.llm.tokenizer import Tokenizer
from cohortscope.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def test_places_each_piece_in_best_fit_bin_without_conflicts():
    rng = random.Random(0)
    bins = OpenBins(100)
    bin_contents = defaultdict(list)
    for _ in range(600):
        size, source, cluster = (
            rng.randint(1, 70),
            rng.choice([0, 1, 1, 2, 4]),
            rng.choice([0, 1]),
        )
        bin_loads = {
            bin_id: sum(piece[0] for piece in pieces)
            for bin_id, pieces in bin_contents.items()
            if not any(piece[1] & source or piece[2] & cluster for piece in pieces)
        }
        best_fit_load = max(
            (n for n in bin_loads.values() if n + size <= 100), default=0
        )
        bin_id, offset = bins.place(size, source, cluster)
        assert offset == best_fit_load and (
            bin_loads[bin_id] == offset if offset else bin_id not in bin_contents
        )
        bin_contents[bin_id].append((size, source, cluster))


def test_sequences_contain_each_token_exactly_once_without_conflicts(spark, tokenizer):
    rng, capacity = random.Random(1), 256
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, rng.randint(1, 12)) for _ in range(150)),
        *["Copy."] * 40,
    ]
    rows = [
        (i, text, rng.choice(["hot", "hot", "a", "b", None]))
        for i, text in enumerate(texts)
    ]
    rows += [rows[20], rows[20], (None, "No id.", "a"), (21, "Same id.", None)]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )
    docs_df = with_conflicting_columns(
        docs_df, "cluster", "count", "pool", "copy", "n_tokens", "bin_id"
    )
    packed_df = pack_documents(docs_df, tokenizer, capacity, docs_per_pool=60)
    pieces = packed_df.collect()
    sequences = assemble_sequences(docs_df, packed_df, tokenizer).collect()

    tokens_by_doc = defaultdict(list)
    tokens_by_bin = {row.bin_id: row.input_ids for row in sequences}
    for p in sorted(pieces, key=lambda piece: piece.piece):
        tokens_by_doc[p.doc_id, p.text_hash, p["copy"]] += tokens_by_bin[p.bin_id][
            p.bin_offset :
        ][: p.n_tokens]
    expected = ((i, *tokenizer.encode((text or "").encode())) for i, text, _ in rows)
    assert Counter(
        (key[0], *tokens) for key, tokens in tokens_by_doc.items()
    ) == Counter(expected)
    assert sum(map(len, tokens_by_bin.values())) == sum(
        piece.n_tokens for piece in pieces
    )
    assert max(map(len, tokens_by_bin.values())) == capacity
    assert all(p.n_tokens == p.doc_tokens or p.doc_tokens > capacity for p in pieces)
    for conflict_key in ("source", "text_hash"):
        assert (
            max(
                Counter(
                    (p.bin_id, p[conflict_key]) for p in pieces if p[conflict_key]
                ).values()
            )
            == 1
        )

    repacked_df = pack_documents(
        docs_df.repartition(3), tokenizer, capacity, docs_per_pool=60
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)
    assert pack_documents(docs_df.limit(0), tokenizer).collect() == []


def test_heavily_duplicated_row_is_distributed_evenly_across_pools(spark, tokenizer):
    rng = random.Random(4)
    rows = [(i, random_prose(rng, 1)) for i in range(200)] + [(-1, "Sent again.")] * 103
    docs_df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    packed_df = pack_documents(docs_df, tokenizer, 128, source=None, docs_per_pool=31)
    duplicates = packed_df.filter("doc_id = -1").collect()
    assert sorted(p["copy"] for p in duplicates) == list(range(103))
    assert (
        sorted(Counter(p.bin_id >> BIN_BITS for p in duplicates).values())
        == [10] * 7 + [11] * 3
    )
    sequences = assemble_sequences(docs_df, packed_df, tokenizer).collect()
    assert Counter(i for row in sequences for i in row.doc_ids) == Counter(
        i for i, _ in rows
    )


def test_packing_efficiency_is_high_without_conflicts(spark, tokenizer):
    rng = random.Random(2)
    docs_df = documents(
        spark, [random_prose(rng, rng.randint(1, 12)) for _ in range(500)]
    )
    pieces = pack_documents(
        docs_df, tokenizer, 512, source=None, cluster="doc_id"
    ).collect()
    assert sum(p.n_tokens for p in pieces) > 0.98 * 512 * len(
        {p.bin_id for p in pieces}
    )


def test_segmentation_preserves_tokens_of_typical_text(tokenizer):
    line = random_prose(random.Random(3), 1).encode() + b"\n"
    assert tokenizer.encode(line * 900)[:-1] == tokenizer.encode(line)[:-1] * 900
